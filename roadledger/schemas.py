"""Schemas and keys for the five record tables, and the raw format in which offices deliver them.

All columns are nullable strings, as read from CSV, except the report and crash timestamps. Keys are not enforced, so
they can be null, duplicated or inconsistently formatted.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CRASH_KEY = ("crash_id",)
UNIT_KEY = ("crash_id", "unit_nbr")


@dataclass(frozen=True)
class Table:
    """The name and schema of a stored table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def only(self, *columns: str) -> "Table":
        """Return this table definition with its schema pruned to ``columns``."""
        return Table(self.name, StructType([self.schema[name] for name in columns]))


@dataclass(frozen=True)
class RecordTable(Table):
    """A table delivered as a CSV file with a fixed name. ``required`` lists the columns that the reports need."""

    file_name: str
    required: tuple[str, ...]


def _schema(*names: str) -> StructType:
    return StructType(
        [
            StructField(n, TimestampNTZType() if n.endswith("_ts") else StringType())
            for n in names
        ]
    )


_PERSON_CODES = (
    "prsn_injry_sev_id",
    "prsn_gndr_id",
    "prsn_ethnicity_id",
    "prsn_alc_rslt_id",
    "drvr_zip",
)
_UNIT_CODES = (
    "veh_body_styl_id",
    "veh_make_id",
    "veh_color_id",
    "veh_lic_state_id",
    "fin_resp_type_id",
    "veh_dmag_scl_1_id",
    "veh_dmag_scl_2_id",
    "tot_injry_cnt",
    "death_cnt",
)

PERSONS = RecordTable(
    name="persons",
    schema=_schema(
        *UNIT_KEY, *_PERSON_CODES, "prsn_nbr", "prsn_age", "prsn_rest_id", "report_ts"
    ),
    file_name="Primary_Person_use.csv",
    required=(*UNIT_KEY, *_PERSON_CODES),
)
UNITS = RecordTable(
    name="units",
    schema=_schema(
        *UNIT_KEY,
        "vin",
        *_UNIT_CODES,
        "veh_mod_id",
        "veh_mod_year",
        "crash_ts",
        "report_ts"
    ),
    file_name="Units_use.csv",
    required=(*UNIT_KEY, *_UNIT_CODES),
)
DAMAGES = RecordTable(
    name="damages",
    schema=_schema(*CRASH_KEY, "damaged_property", "report_ts"),
    file_name="Damages_use.csv",
    required=CRASH_KEY,
)
RESTRICTIONS = RecordTable(
    name="restrictions",
    schema=_schema(*UNIT_KEY, "drvr_lic_restric_id", "report_ts"),
    file_name="Restrict_use.csv",
    required=(*UNIT_KEY, "drvr_lic_restric_id"),
)
CHARGES = RecordTable(
    name="charges",
    schema=_schema(*UNIT_KEY, "charge", "report_ts"),
    file_name="Charges_use.csv",
    required=(*UNIT_KEY, "charge"),
)
RECORD_TABLES = (PERSONS, UNITS, DAMAGES, RESTRICTIONS, CHARGES)

# One row per line of a delivered CSV file. A delivery is one input folder from one office.
CSV_LINES = Table(
    name="csv_lines",
    schema=StructType(
        [
            StructField("delivery_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
)

# Historical charges manually labelled with an offence code. There is no join key to the other tables.
CODED_CHARGES = Table(
    name="coded_charges",
    schema=StructType(
        [StructField("example_id", LongType()), *_schema("charge", "offence_code")]
    ),
)
