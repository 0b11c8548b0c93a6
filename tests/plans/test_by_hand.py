"""Test edge cases against hand-computed results and check that shared metrics are consistent across jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadledger.catalog import get_all_jobs
from roadledger.plans.warehouse import release
from roadledger.schemas import PERSONS
from tests.support.plain_sql import assert_same_rows
from tests.support.tables import timestamp_at, make_df, vin, write_tables

JOBS = get_all_jobs()
CAR = {"veh_body_styl_id": "HATCH CAR", "veh_lic_state_id": "S", "veh_color_id": "RED"}


def row(crash_id, unit_nbr, **values) -> dict:
    return {"crash_id": crash_id, "unit_nbr": unit_nbr, **values}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def test_crash_summary_deduplicates_only_unit_records(run):
    injury_unit = row(
        "1", "1", tot_injry_cnt="1.9", death_cnt=" 0.9", crash_ts=timestamp_at(days=2)
    )
    actual = run(
        "crash_summary",
        units=[
            injury_unit,
            injury_unit,
            {**injury_unit, "crash_ts": timestamp_at()},
            row("1", None, tot_injry_cnt="5"),
            row(None, "1"),
        ],
        persons=[
            row(
                "1",
                "9",
                prsn_injry_sev_id="KILLED",
                prsn_gndr_id="FEMALE",
                prsn_alc_rslt_id="POSITIVE",
            )
        ]
        * 2,
        charges=[
            row("2", None, charge="SPEEDOMETER"),
            row("1", "1", charge="speeding"),
        ],
        restrictions=[row("2", "1", drvr_lic_restric_id="UNLICENSED")],
        damages=[{"crash_id": "01"}],
    )
    expected = [
        ("1", timestamp_at(), 1, 4, 2, 2, 1, 0, True, False, False, False),
        ("2", None, 0, None, 0, 0, 1, 0, False, False, True, True),
        ("01", None, 0, None, 0, 0, 0, 1, False, False, False, False),
    ]
    assert_same_rows(actual, expected)


def test_unit_fact_flags_are_non_null_and_null_keys_do_not_match(run):
    damaged_unit = row(
        "1", "1", **CAR, fin_resp_type_id="FULL", veh_dmag_scl_2_id="GRADE 15"
    )
    actual = run(
        "unit_facts",
        units=[
            damaged_unit,
            damaged_unit,
            row("1", "01", fin_resp_type_id="NA", veh_dmag_scl_1_id="GRADE 10"),
            row(None, None),
        ],
        restrictions=[
            row("1", "1", drvr_lic_restric_id=text) for text in ("UNLICENSED", "NA")
        ]
        + [row("1", "01")],
        charges=[row("1", "1", charge="OVERSPEED"), row(None, None, charge="SPEED")],
        persons=[row("1", "1", prsn_alc_rslt_id="Positive")] * 2,
        damages=[{"crash_id": "1", "damaged_property": "NOTHING"}, {"crash_id": None}],
    )
    expected = [
        ("1", "1", *[True] * 9),
        ("1", "01", *[False] * 8, True),
        (None, None, *[False] * 9),
    ]
    assert_same_rows([(*fact[:2], *fact[4:]) for fact in actual], expected)


def test_new_version_starts_only_when_tracked_values_change(run):
    filings = [
        (0, None),
        (1, None),
        (2, "10"),
        (2, "9"),
        (2, None),
        (3, "9"),
        (4, None),
    ]
    units = [
        row("1", "1", report_ts=timestamp_at(days=day), tot_injry_cnt=count)
        for day, count in filings
    ]
    units += [
        row("1", "1", tot_injry_cnt="7"),
        row("1", None, report_ts=timestamp_at()),
    ]
    actual = run("unit_version_history", units=units)
    expected = [
        (1, None, timestamp_at(), timestamp_at(days=2)),
        (2, "9", timestamp_at(days=2), timestamp_at(days=4)),
        (3, None, timestamp_at(days=4), None),
    ]
    assert_same_rows([(*version[2:4], *version[6:]) for version in actual], expected)


def test_speeding_funnel_requires_a_single_filing_to_pass_all_steps(run):
    partial_matches = [
        row("2", "1", **{**CAR, column: "NA"})
        for column in ("veh_lic_state_id", "veh_color_id")
    ]
    actual = run(
        "speeding_funnel_by_make",
        units=[
            row("1", "1", **CAR),
            row("1", "1", **CAR, veh_make_id="NA"),
            *partial_matches,
            row("3", "1", **CAR),
            CAR,
        ],
        restrictions=[
            row(crash, "1", drvr_lic_restric_id="UNLICENSED" if crash == "3" else "NA")
            for crash in "123"
        ],
        charges=[row(crash, "1", charge="SPEED") for crash in "1123"],
    )
    assert_same_rows(actual, [(None, 3, 3, 2, 1, 1), ("NA", 1, 1, 1, 1, 1)])


def test_body_style_pairs_require_distinct_units_and_count_once_per_crash(run):
    styles = {
        "1": ["1A", "1B"],
        "2": ["1A", "2A", "3A", "4B"],
        "3": ["1B", "2A"],
        "4": ["1A", "2NA"],
    }
    units = [
        row(crash, spec[0], veh_body_styl_id=spec[1:])
        for crash, specs in styles.items()
        for spec in specs
    ]
    persons = [row(crash, None, prsn_injry_sev_id="KILLED") for crash in "133"]
    actual = run(
        "body_style_collision_pairs",
        units=[*units, row("4", None, veh_body_styl_id="B")],
        persons=persons,
    )
    assert_same_rows(actual, [("A", "A", 1, 0), ("A", "B", 2, 1)])


def test_orphan_records_report_first_applicable_reason(run):
    actual = run(
        "orphan_records",
        units=[row("1", "1"), row("2", None), row(None, None)],
        persons=[
            row("1", "1"),
            row("1", "01"),
            row("1", "01"),
            row("2", None),
            row("9", None),
            row("1 ", "1"),
        ],
        charges=[row("2", "1")],
        damages=[{"crash_id": crash} for crash in ("2", None, None)],
    )
    person_orphans = [
        ("1", "01", "no_unit", 2),
        ("2", None, "null_key", 1),
        ("9", None, "null_key", 1),
    ]
    person_orphans += [("1 ", "1", "no_crash", 1)]
    other_orphans = [
        ("charges", "2", "1", "no_unit", 1),
        ("damages", None, None, "null_key", 2),
    ]
    assert_same_rows(
        actual, [("persons", *orphan) for orphan in person_orphans] + other_orphans
    )


def test_fault_ratios_require_two_known_drivers_with_exactly_one_charged(run):
    ages = {"1": "19", "2": "104"}
    drivers = [
        row(crash, unit, prsn_nbr="1", prsn_age=age)
        for crash in "12345"
        for unit, age in ages.items()
    ]
    second_unit_charges = {"1": "NOTHING CHARGED.", "2": "NA", "5": "nothing charged"}
    actual = run(
        "driver_fault_ratios",
        units=[row(crash, unit) for crash in "12345" for unit in ("1", "2", None)]
        + [row("3", "3")],
        persons=[
            *drivers,
            *drivers,
            row("4", "1", prsn_nbr="1", prsn_age="18"),
            row("1", "1", prsn_nbr="2"),
        ],
        charges=[row(crash, "1", charge="X") for crash in "12345"]
        + [row(crash, "2", charge=text) for crash, text in second_unit_charges.items()],
    )
    assert_same_rows(actual, [(10, None, 2, 0, None), (None, None, 0, 2, 0.0)])


def test_vehicle_register_resolves_conflicts_by_crash_count_then_recency_then_min_value(
    run,
):
    columns = (
        "crash_id",
        "report_ts",
        "veh_make_id",
        "veh_color_id",
        "veh_mod_id",
        "veh_body_styl_id",
    )
    filings = [("1", timestamp_at(days=9), "B", "RED", "NA", "UNDETERMINED")] * 3
    filings += [
        ("2", None, "A", "BLUE", "Y", None),
        ("3", None, "A", "NA", "X", None),
        (None, timestamp_at(), "B", "BLUE"),
    ]
    [actual] = run(
        "vehicle_register",
        units=[{"vin": vin(1), **dict(zip(columns, filing))} for filing in filings],
    )
    assert actual == (
        vin(1),
        3,
        "A",
        "X",
        None,
        None,
        "RED",
        "veh_color_id,veh_make_id,veh_mod_id",
    )


def test_release_assigns_remaining_persons_to_first_k_anonymous_level(run):
    zip_codes = (
        ["11111-2"] * 5
        + ["11112"]
        + ["22221"] * 3
        + ["22222"] * 2
        + [None] * 2
        + ["1234"] * 2
    )
    persons = [
        row("1", str(i), drvr_zip=zip_code, prsn_age="47")
        for i, zip_code in enumerate(zip_codes)
    ]
    actual = run(
        "public_person_release",
        persons=persons + [row("2", "1", drvr_zip="11111", prsn_age="9")] * 5,
    )
    expected = {
        (0, "11111", 40): 5,
        (1, "222", 40): 5,
        (2, None, 40): 5,
        (3, None, None): 1,
    }
    assert Counter(person[:3] for person in actual) == expected


def test_release_violating_k_anonymity_is_not_written(spark, tmp_path):
    anonymised_df = release.anonymise_persons(
        make_df(spark, PERSONS, [row("1", unit) for unit in "123"]), smallest_group=3
    )
    with pytest.raises(release.DisclosureError):
        release.publish_release(anonymised_df, str(tmp_path / "release"))
    assert not (tmp_path / "release").exists()


def test_curation_accounts_for_every_row_and_keeps_the_latest_filing(spark, tmp_path):
    original = {"veh_make_id": "ACE", "report_ts": timestamp_at()}
    latest = {"veh_make_id": " ace", "report_ts": timestamp_at(days=1)}
    units = [
        row("7", "1", **original),
        row("07 ", "1.0", **original),
        row("7", "01", **latest),
        row("8", None),
    ]
    charges = [row("7", "01"), row("7", "1"), row("07", "2")]
    data_dir = write_tables(
        tmp_path,
        units=units,
        charges=charges,
        damages=[{"crash_id": "8"}, {"crash_id": None}],
    )
    audit_df = JOBS["curated_dataset"](spark, data_dir, str(tmp_path))
    outcomes = {
        "units": ["kept", "copy", "superseded"],
        "charges": ["kept", "copy", "orphan"],
    }
    expected = [
        (table, "7", outcome, 1) for table in outcomes for outcome in outcomes[table]
    ]
    expected += [
        ("units", "8", "no_key", 1),
        ("damages", "8", "orphan", 1),
        ("damages", None, "no_key", 1),
    ]
    assert_same_rows(audit_df.collect(), expected)

    curated_df = spark.read.parquet(str(tmp_path / "curated" / "units.parquet"))
    assert curated_df.select("crash_id", "unit_nbr", *original).collect() == [
        ("7", "1", "ACE", timestamp_at(days=1))
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "charges.parquet"))
    assert quarantine_df.collect() == [("07", "2", None, None, "orphan")]


def test_curation_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = JOBS["curated_dataset"](spark, odd_dir, str(tmp_path)).where(
        "outcome = 'kept'"
    )
    assert_same_rows(
        JOBS["curated_dataset"](spark, str(tmp_path / "curated")).collect(),
        first_run_df.collect(),
    )


def test_shared_metrics_are_consistent_across_jobs(spark, sample_dir):
    def run_job(job_name):
        return JOBS[job_name](spark, sample_dir)

    speeding_counts = dict(
        run_job("top_speeding_makes").select("veh_make_id", "unit_count").collect()
    )
    assert (
        speeding_counts.items()
        <= dict(
            run_job("speeding_funnel_by_make")
            .select("veh_make_id", "speeding")
            .collect()
        ).items()
    )
    facts_df = run_job("unit_facts")
    flagged_by_make = facts_df.where(
        "is_car AND top_state AND top_colour AND licensed AND speeding"
    ).groupBy("veh_make_id")
    assert (
        speeding_counts.items()
        <= dict(
            flagged_by_make.agg(F.count_distinct("crash_id", "unit_nbr")).collect()
        ).items()
    )

    severe_crash_count = (
        facts_df.where("is_car AND insured AND severe AND NOT property_damage")
        .select("crash_id")
        .distinct()
        .count()
    )
    assert (
        severe_crash_count
        == run_job("insured_severe_no_property_damage").first()["crash_count"]
    )
    assert severe_crash_count == run_job("stream_severe_no_damage_watchlist").count()
    assert (
        run_job("stream_male_fatality_crashes").count()
        == run_job("male_fatality_crashes").first()["crash_count"]
    )
    batch_df = run_job("makes_by_casualty_rank")
    streaming_df = run_job("stream_make_casualty_ranking").where(
        "injury_rank BETWEEN 5 AND 15"
    )
    assert_same_rows(
        streaming_df.select(*batch_df.columns).collect(), batch_df.collect()
    )
