"""Small edge-case tables, far dirtier than real data. All values, including the corrupted text, are synthetic.

The data is skewed: one unit key, one VIN and one group of exact duplicates each make up about a third of their table.
"""

import random

from roadledger.schemas import RECORD_TABLES, UNITS
from tests.support.tables import timestamp_at, make_delivery_rows, vin

_COUNTS = (
    ["0"] * 8
    + ["1"] * 5
    + ["2", "3", "1.9", "0.9", " 2", "1 ", "01", "+1", "-1", "-0.5", "1e0", ".5", "5."]
)
_COUNTS += [
    "NA",
    "",
    "two",
    "NaN",
    "Infinity",
    "1e999",
    "1,0",
    "2147483647",
    "99999999999",
    "５",
    None,
]
_RATINGS = [
    "GRADE 2",
    "GRADE 5",
    "GRADE 9 WRECKED",
    "GRADE 10",
    "GRADE 15",
    "GRADE 3-5",
    "GRADE ５",
    "007",
]
_RATINGS += ["12345678901", "UNMARKED", "NA", "", None]
_VALUES = {
    "veh_body_styl_id": ["SALOON CAR, 4 DOORS"] * 4
    + ["MOTORCYCLE"] * 3
    + [
        "CARGO MOVER",
        "PATROL MOTORCYCLE",
        "saloon  car, 4 doors",
        " MOTORCYCLE",
        "UNDETERMINED",
        "NA",
        "",
        None,
    ],
    "veh_make_id": ["ALDER"] * 8
    + [f"MAKE {n}" for n in range(16)]
    + ["alder ", "SKÅL", "skål", "🚗", "￮", "NA", None],
    "veh_color_id": ["CHALK"] * 6 + [f"SHADE {n}" for n in range(14)] + ["NA", None],
    "veh_lic_state_id": ["XU"] * 25
    + [f"S{n}" for n in range(30)]
    + ["xu", "NA", "NA", None, None],
    "fin_resp_type_id": ["FULL COVER", "FULL COVER", "LAPSED", "na", "NA", None],
    "veh_dmag_scl_1_id": _RATINGS,
    "veh_dmag_scl_2_id": _RATINGS + [None] * 10,
    "tot_injry_cnt": _COUNTS,
    "death_cnt": _COUNTS + ["0"] * 20,
    "veh_mod_id": ["ONE", "ONE", "TWO", "NA", None],
    "veh_mod_year": [
        "2015",
        "1999",
        "0",
        "9999",
        "0042",
        "'08",
        "2015 ",
        "2015\n",
        "２０１５",
        "NA",
        None,
    ],
    "prsn_injry_sev_id": ["KILLED", "KILLED", "HURT", "UNHURT", "killed", "NA", None],
    "prsn_gndr_id": ["MALE", "MALE", "FEMALE", "FEMALE", "Male", "MALE ", "NA", None],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "GROUP  B", "NA", None],
    "prsn_alc_rslt_id": ["Positive", "Positive", "POSITIVE", "Negative", "NA", None],
    "drvr_zip": ["07001"] * 4
    + [f"7500{n}" for n in range(8)]
    + ["7001", "NA", "", None],
    "prsn_nbr": ["1", "2", "01", None],
    "prsn_age": ["25", "70", "999", "40s", None],
    "prsn_rest_id": ["BELTED", "UNBELTED", "NO HELMET", None],
    "drvr_lic_restric_id": [
        "NO LIMITS",
        "UNLICENSED",
        "UNLICENSED FOR THIS CLASS",
        "NA",
        None,
    ],
    "charge": ["SPEEDING"] * 3
    + ["NO COVER"] * 2
    + [
        "speeding",
        " NO  COVER ",
        "SPEEDOMETER",
        'IGNORED "SHUT", TWICE',
        "A\\B\\",
        "café",
        "CAFÉ",
        "TWO\r\nLINES",
    ]
    + ["\tTABBED\t", "NA", "na", " ", "", None],
    "damaged_property": [
        "WIRE FENCE",
        "wire fence, 2 gates",
        "FENCE\\GATE",
        '6" PIPE',
        "CAFÉ",
        "x1y",
        "柵",
        "",
        None,
    ],
}


def make_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def skewed_choice(common_value, *alternatives):
        return common_value if rng.random() < 0.5 else rng.choice(alternatives)

    def random_timestamp():
        offsets = {
            "days": [0, 0, 7, 14, 30, 31, 60, 365, 366],
            "minutes": [0, 0, 60, 150],
            "microseconds": [0, 0, 1],
        }
        return (
            None
            if rng.random() < 0.08
            else timestamp_at(**{unit: rng.choice(offsets[unit]) for unit in offsets})
        )

    def random_value(column: str):
        if column.endswith("_ts"):
            return random_timestamp()
        if column == "vin":
            valid_vin = vin(rng.randrange(size // 4))
            typo_index = rng.randrange(len(valid_vin))
            mistyped_vin = (
                valid_vin[:typo_index]
                + rng.choice("Xx É🚗")
                + valid_vin[typo_index + 1 :]
            )
            return skewed_choice(
                vin(0),
                valid_vin,
                valid_vin,
                valid_vin,
                mistyped_vin,
                valid_vin[:11],
                "NA",
                None,
            )
        return rng.choice(_VALUES[column])

    def generate_rows(table, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            crash_id = rng.choice(
                [*map(str, range(size // 8)), "7 ", "07", "", "é", "a\nb", None, None]
            )
            crash_id, unit_nbr = skewed_choice(
                ("9999", "1"), (crash_id, rng.choice(["1", "1", "2", "3", "01", None]))
            )
            keys = {"crash_id": crash_id, "unit_nbr": unit_nbr}
            rows.append(
                {
                    name: keys[name] if name in keys else random_value(name)
                    for name in table.columns
                }
            )
        rows += rng.choices(rows, k=count // 10) + [rows[0]] * (count // 2)
        rng.shuffle(rows)
        return rows

    def generate_csv_lines(table, count: int) -> list[str]:
        columns = rng.sample([*table.columns, "desk_nbr"], k=len(table.columns) + 1)

        def format_field(value) -> str:
            text = (
                ""
                if value is None
                else " ".join(str(value).splitlines()).replace('"', '""')
            )
            return (
                f'"{text}"'
                if "," in text or '"' in text or rng.random() < 0.1
                else text
            )

        header = rng.choice(["", "\N{BYTE ORDER MARK}"]) + ",".join(
            format_field(skewed_choice(c.upper(), c)) for c in columns
        )
        lines = [*rng.choice([[], ["", "  "]]), header]
        for row in generate_rows(table, count):
            fields = [
                format_field(row.get(name, rng.choice(["", "7"]))) for name in columns
            ]
            malformed_rows = [
                fields[:-2],
                [*fields, "surplus"],
                [*fields[:3], '"unclosed'],
                [""],
                ["  "],
                [header],
                ["", ""],
            ]
            lines.append(
                ",".join(fields if rng.random() < 0.8 else rng.choice(malformed_rows))
            )
        return lines

    deliveries = [
        {table.file_name: generate_csv_lines(table, n) for table in RECORD_TABLES}
        for n in (60, 20, 20, 4, 4, 4, 4, 4)
    ]
    deliveries[3]["units_use.csv"] = deliveries[3].pop(UNITS.file_name)
    deliveries[4][UNITS.file_name] = ['CRASH_ID,"UNIT_NBR', "1,1"]
    deliveries[5][UNITS.file_name] = ["CRASH_ID,VIN,crash_id", "1,A,2", ",B,3"]
    deliveries[6][UNITS.file_name] = ["", " "]
    deliveries[7][UNITS.file_name] = [",".join(UNITS.required)]
    deliveries.append({"notes.txt": ["nothing to report"]})

    tables = {
        table.name: generate_rows(
            table, size // 10 if table.name == "damages" else size
        )
        for table in RECORD_TABLES
    }
    lines = [
        line
        for delivery_id, files in enumerate(deliveries)
        for line in make_delivery_rows(delivery_id, files)
    ]
    return {**tables, "csv_lines": rng.sample(lines, k=len(lines))}
