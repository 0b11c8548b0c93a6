from pathlib import Path

import pytest

from roadledger.plans.reports import layouts, questions, single
from roadledger.plans.reports.load_account import summarise_load
from roadledger.plans.reports.suite import all_reports, run_reports
from roadledger.schemas import PERSONS, UNITS
from roadledger.sources.csv_folder import InvalidInputError, read_csv_folder
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import make_df, write_tables
from tests.support.worked_example import write_example

EXAMPLE_REPORTS = {
    "analysis_1_op.txt": "Number of crashes in which male person killed: 2",
    "analysis_2_op.txt": "Two wheelers booked for crashes: 2",
    "analysis_3_op.txt": "TX state has highest number of accidents(3) involving females.",
    "analysis_4_op": "VEH_MAKE_ID,sum(death_injury_count),injury_rank\nGMC,0,5\nKIA,,6\n",
    "analysis_5_op": """\
VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID,count(PRSN_ETHNICITY_ID),body_ethnic_rank
MOTORCYCLE,E2,2,1
"PASSENGER CAR, 2-DOOR",E1,1,1
"PASSENGER CAR, 2-DOOR",E2,1,1
"PASSENGER CAR, 4-DOOR",E1,2,1
POLICE CAR/TRUCK,E3,1,1
POLICE MOTORCYCLE,E1,1,1
VAN,,0,1
""",
    "analysis_6_op": "DRVR_ZIP,count,zip_rank\n07001,2,1\n75004,1,2\n75008,1,2\n",
    "analysis_7_op.txt": (
        "Count of Distinct Crash IDs where No Damaged Property was observed and Damage Level is above 4 and car\n"
        "    avails Insurance:2"
    ),
    "analysis_8_op": "VEH_MAKE_ID\nFORD\nNA\nNISSAN\n",
}


def read_report_texts(output_dir: Path) -> dict[str, str]:
    """Return the text of each report, keyed by name. A CSV report must have exactly one part file."""
    texts = {}
    for path in output_dir.glob("analysis_*"):
        (file,) = path.glob("*.csv") if path.is_dir() else [path]
        texts[path.name] = file.read_text(encoding="utf-8")
    return texts


def test_batch_overwrites_stale_output_with_expected_reports(spark, tmp_path):
    output_dir = tmp_path / "out"
    (output_dir / "analysis_4_op").mkdir(parents=True)
    (output_dir / "analysis_4_op" / "part-left-over.csv").write_text("stale")
    (output_dir / "analysis_1_op.txt").write_text("stale " * 50)
    run_reports(spark, write_example(tmp_path / "in"), str(output_dir))
    assert read_report_texts(output_dir) == EXAMPLE_REPORTS


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        (
            {"Charges_use.csv": None, "Damages_use.csv": None},
            "lacks Damages_use.csv, Charges_use.csv",
        ),
        (
            {"Charges_use.csv": "CRASH_ID,OFFENCE\n1,SPEEDING\n"},
            "Charges_use.csv lacks UNIT_NBR, CHARGE",
        ),
        ({"Damages_use.csv": ""}, "Damages_use.csv lacks CRASH_ID"),
    ],
)
def test_invalid_input_raises_before_writing_output(
    spark, tmp_path, changes, complaint
):
    with pytest.raises(InvalidInputError, match=complaint):
        run_reports(
            spark, write_example(tmp_path / "in", changes), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_load_summary_counts_rows_crashes_and_cells(spark, tmp_path):
    assert_same_rows(
        summarise_load(
            spark, write_example(tmp_path, {"Damages_use.csv": "CRASH_ID\n"})
        ).collect(),
        [
            ("persons", 9, 9, 7, 2, 0),
            ("units", 11, 10, 8, 3, 15),
            ("damages", 0, 0, 0, 0, 0),
            ("restrictions", 7, 7, 5, 0, 1),
            ("charges", 8, 8, 6, 0, 0),
        ],
    )


def test_csv_report_values_are_trimmed_quoted_and_escaped(spark, tmp_path):
    styles = [' 6" LIFT ', "A, B", " ", None]
    data_dir = write_tables(
        tmp_path, units=[{"veh_body_styl_id": style} for style in styles]
    )
    single.top_ethnicity_by_body_style(spark, data_dir, str(tmp_path / "new" / "out"))
    lines = read_report_texts(tmp_path / "new" / "out")["analysis_5_op"].splitlines()
    assert lines[1:] == [",,0,1", ",,0,1", r'"6\" LIFT",,0,1', '"A, B",,0,1']


def test_state_report_is_empty_for_empty_input(spark, empty_dir, tmp_path):
    (tmp_path / "analysis_3_op.txt").write_text("stale")
    assert single.top_state_female_crashes(spark, empty_dir, str(tmp_path)).isEmpty()
    assert read_report_texts(tmp_path) == {"analysis_3_op.txt": ""}


@pytest.mark.parametrize(
    ("states", "winner"), [(["b", None, "NA", "Z"], "NA"), ([None], None)]
)
def test_state_ties_break_in_ascending_order_with_nulls_last(spark, states, winner):
    units = make_df(
        spark, UNITS, [{"crash_id": "1", "veh_lic_state_id": state} for state in states]
    )
    persons = make_df(spark, PERSONS, [{"crash_id": "1", "prsn_gndr_id": "FEMALE"}])
    (row,) = layouts.FEMALE_CRASH_STATE.present(
        questions.find_top_state(units, persons)
    ).collect()
    assert row == (
        winner,
        1,
        f"{winner or 'null'} state has highest number of accidents(1) involving females.",
    )


def test_report_queries_accept_custom_filters_and_ranks(spark, tmp_path):
    records = read_csv_folder(spark, write_example(tmp_path))
    units, persons = records.units, records.persons
    assert questions.count_crashes_with_victim(persons, gender="FEMALE").collect() == [
        (1,)
    ]
    assert questions.count_units_of_style(units, style="VAN").collect() == [(1,)]
    assert questions.find_top_state(units, persons, gender="MALE").collect() == [
        ("TX", 4)
    ]
    top_makes = questions.rank_makes_by_casualties(units, first=1, last=2)
    assert_same_rows(top_makes.collect(), [("FORD", 4, 1), ("HONDA", 4, 1)])
    assert questions.rank_alcohol_zips(
        persons, units, style_contains="CYCLE"
    ).collect() == [("75002", 2, 1)]
    severe_crash_count = questions.count_crashes_without_property_damage(
        units, records.damages, rating_pattern="10"
    )
    assert severe_crash_count.collect() == [(1,)]
    top_colour_makes = questions.rank_speeding_makes(
        units, records.restrictions, records.charges, colours=1
    )
    assert_same_rows(top_colour_makes.collect(), [("FORD", 1, 1), ("NA", 1, 1)])
