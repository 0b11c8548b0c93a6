"""Tests for model accuracy on held-out data and robustness to sparse or empty input."""

import json
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from roadledger.plans.models import (
    body_styles,
    casualty_counts,
    fatality_risk,
    text_families,
    zip_segments,
)
from roadledger.schemas import PERSONS, UNITS
from roadledger.sources.tables import create_small_df
from tests.support.plain_sql import assert_same_rows, run_sql
from tests.support.tables import make_df, write_tables

KEY = {"crash_id": "1", "unit_nbr": "1"}


def read_stored_score(output_dir) -> dict:
    (file,) = output_dir.glob("*/held_out_score.json")
    return json.loads(file.read_text())


def check_split(scored) -> None:
    held_out_by_crash = scored.groupby("crash_id", dropna=False)["held_out"]
    assert (held_out_by_crash.nunique() == 1).all()
    assert 0.15 <= held_out_by_crash.first().mean() <= 0.25


def test_fatality_risk_ranks_held_out_vehicles(spark, sample_dir, tmp_path):
    scored = fatality_risk.fatality_risk_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    check_split(scored)
    test_df = scored[scored.held_out]
    risk_diffs = np.subtract.outer(
        test_df.risk[test_df.fatal].to_numpy(), test_df.risk[~test_df.fatal].to_numpy()
    )
    auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert auc > 0.8
    assert read_stored_score(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.01)

    unseen_dfs = make_df(
        spark, UNITS, [{**KEY, "veh_body_styl_id": "HOVERCRAFT"}]
    ), make_df(spark, PERSONS, [KEY])
    model = PipelineModel.load(str(tmp_path / "fatality_risk" / "model"))
    assert (
        0
        < fatality_risk.score_risk(
            model, fatality_risk.build_vehicle_features(*unseen_dfs)
        ).first()["risk"]
        < 1
    )


def test_casualty_model_beats_mean_baseline_on_held_out_rows(
    spark, sample_dir, tmp_path
):
    scored = casualty_counts.casualty_count_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    check_split(scored)
    test_df = scored[scored.held_out]
    mse = ((test_df.casualties - test_df.expected_casualties) ** 2).mean()
    assert (
        mse
        < 0.9
        * (
            (test_df.casualties - scored.casualties[~scored.held_out].mean()) ** 2
        ).mean()
    )
    assert read_stored_score(tmp_path)["mean_squared_error"] == pytest.approx(mse)


def test_casualty_model_does_not_clip_large_counts(spark, tmp_path):
    templates = [
        {"veh_body_styl_id": "BUS", "tot_injry_cnt": "150"},
        {"veh_body_styl_id": "TRAM", "tot_injry_cnt": "300"},
    ]
    units = [
        {**KEY, **templates[i % 2], "crash_id": str(i), "death_cnt": "0"}
        for i in range(12_000)
    ]
    casualty_counts.casualty_count_model(
        spark, write_tables(tmp_path, units=units), str(tmp_path)
    )
    score = read_stored_score(tmp_path)
    assert (
        score["rows"] > 2000
        and score["mean_squared_error"] < 0.01 * score["baseline_mean_squared_error"]
    )


def test_vehicle_features_do_not_clip_occupant_count_or_age(spark):
    units = make_df(spark, UNITS, [KEY])
    persons = make_df(spark, PERSONS, [{**KEY, "prsn_age": "104"}] * 23)
    assert fatality_risk.build_vehicle_features(units, persons).select(
        "occupants", "oldest_decade"
    ).first() == (23, 10)


def test_style_model_beats_majority_baseline_on_held_out_rows(
    spark, sample_dir, tmp_path
):
    scored = body_styles.body_style_imputation(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    check_split(scored)
    test_df = scored[scored.held_out & scored.known_style.notna()]
    accuracy = (test_df.predicted_style == test_df.known_style).mean()
    assert accuracy > test_df.known_style.value_counts(normalize=True).max() + 0.4
    assert set(scored.predicted_style) <= set(
        scored.known_style[~scored.held_out].dropna()
    )
    assert read_stored_score(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_style_prediction_uses_most_specific_matching_rule(spark):
    def make_features(*vehicles):
        columns = ("veh_make_id", "veh_mod_id", "veh_body_styl_id")
        rows = [
            {"unit_nbr": str(i), **dict(zip(columns, vehicle))}
            for i, vehicle in enumerate(vehicles)
        ]
        return body_styles.build_filing_features(make_df(spark, UNITS, rows))

    labelled = (
        [("A", "X", "VAN")] * 2
        + [("B", "X", "CAR")] * 3
        + [("A", "NA", "BUS")] * 4
        + [(None, None, "RIG")] * 5
    )
    model = body_styles.fit_style_model(
        make_features(*labelled, *[("A", "X", "UNDETERMINED")] * 9)
    )
    predicted = body_styles.predict_styles(
        model, make_features((" a", "X"), ("NEW", "X"), ("A", "NEW"), ("NEW", None))
    )
    assert [
        row["predicted_style"] for row in predicted.orderBy("unit_nbr").collect()
    ] == ["VAN", "CAR", "BUS", "RIG"]


@pytest.fixture(params=["odd_dir", "empty_dir", "one row"])
def poor_dir(request, tmp_path) -> str:
    if request.param == "one row":
        return write_tables(
            tmp_path,
            units=[{**KEY, "tot_injry_cnt": "0", "death_cnt": "0"}],
            persons=[KEY],
        )
    return request.getfixturevalue(request.param)


def test_fatality_risk_scores_every_vehicle_on_edge_case_data(spark, poor_dir):
    scored = fatality_risk.fatality_risk_model(spark, poor_dir).collect()
    labels_sql = """
        SELECT crash_id, unit_nbr, bool_or(prsn_injry_sev_id = 'KILLED') IS TRUE
        FROM persons SEMI JOIN units USING (crash_id, unit_nbr)
        GROUP BY ALL
    """
    assert_same_rows([row[:3] for row in scored], run_sql(poor_dir, labels_sql))
    assert all(0 <= row["risk"] <= 1 for row in scored)


def test_casualty_and_style_models_score_every_filing_on_edge_case_data(
    spark, poor_dir
):
    filings = run_sql(
        poor_dir,
        "SELECT crash_id, unit_nbr, report_ts FROM (SELECT DISTINCT * FROM units)",
    )
    casualty_predictions = casualty_counts.casualty_count_model(
        spark, poor_dir
    ).collect()
    assert_same_rows([row[:3] for row in casualty_predictions], filings)
    assert all(0 <= row["expected_casualties"] < np.inf for row in casualty_predictions)

    style_predictions = body_styles.body_style_imputation(spark, poor_dir).collect()
    assert_same_rows([row[:3] for row in style_predictions], filings)
    training_styles = {
        row["known_style"] for row in style_predictions if not row["held_out"]
    } - {None}
    assert {row["predicted_style"] for row in style_predictions} <= (
        training_styles or {None}
    )


def test_zip_codes_are_assigned_to_nearest_centroid(spark, sample_dir):
    zips = zip_segments.zip_risk_segments(spark, sample_dir).collect()
    profiles_sql = """
        SELECT
            drvr_zip,
            count(*) AS n,
            count(*) FILTER (prsn_alc_rslt_id = 'Positive') / n,
            count(*) FILTER (prsn_gndr_id = 'MALE') / n,
            count(*) FILTER (prsn_injry_sev_id = 'KILLED') / n
        FROM persons WHERE drvr_zip <> 'NA' GROUP BY drvr_zip HAVING n >= 10
    """
    assert_same_rows([row[:5] for row in zips], run_sql(sample_dir, profiles_sql))
    shares = np.array([row[2:5] for row in zips])
    segments = np.array([row["segment"] for row in zips])
    assert set(segments) == {0, 1, 2, 3}
    points = shares / shares.std(axis=0)
    distances = [
        np.linalg.norm(points - points[segments == segment].mean(axis=0), axis=1)
        for segment in range(4)
    ]
    assert (np.argmin(distances, axis=0) == segments).mean() >= 0.98


@pytest.mark.parametrize("males", [[], [3, 3], [0, 0, 10], [0] * 200 + [1, 2, 10]])
def test_segment_count_matches_distinct_profile_count(spark, males):
    rows = [
        {
            "drvr_zip": str(zip_code),
            "prsn_gndr_id": "MALE" if i < male_count else "FEMALE",
        }
        for zip_code, male_count in enumerate(males)
        for i in range(10)
    ]
    zips = zip_segments.segment_zips(
        zip_segments.profile_zips(make_df(spark, PERSONS, rows))
    )
    assert {row["segment"] for row in zips.collect()} == set(range(len(set(males))))


def test_empty_segment_is_reseeded_from_farthest_point(spark):
    points = create_small_df(
        spark,
        [([value],) for value in (0.0, 1.0, 10.0, 11.0, 50.0)],
        "point array<double>",
    )
    assert sorted(zip_segments.fill_empty_segments(points, [[5.0], [900.0]], 3)) == [
        [0.5],
        [10.5],
        [50.0],
    ]


def test_labelled_archive_yields_semantic_offence_families(spark, sample_dir, tmp_path):
    # The extra charges are synthetic.
    speeding = [
        "OVERSPEEDING",
        "DROVE TOO FAST",
        "85 MPH IN A 55 ZONE",
        "FAR TOO FAST IN THE RAIN",
        "spdg",
    ]
    unrelated = [
        "ASSAULT WITH A SPADE",
        "SPEEDOMETER GONE",
        "STOLEN VEHICLE",
        "BREACH OF COURT ORDER",
        "OUT OF TUNE",
    ]
    extra_rows = [
        {"charge": text}
        for text in speeding + unrelated + ["VEHICULAR MANSLAUGHTER"] * 2
    ]
    data_dir = write_tables(
        tmp_path,
        charges=pq.read_table(f"{sample_dir}/charges.parquet").to_pylist() + extra_rows,
    )
    shutil.copyfile(
        f"{sample_dir}/coded_charges.parquet", tmp_path / "coded_charges.parquet"
    )
    charges = text_families.charge_offence_families(
        spark, data_dir, str(tmp_path)
    ).collect()

    family_by_charge = {row["charge"]: row["family"] for row in charges}
    assert {row["charge"] for row in charges if row["speeding"]} & {
        *speeding,
        *unrelated,
    } == set(speeding)
    assert family_by_charge["VEHICULAR MANSLAUGHTER"] == "vehicular manslaughter"
    assert (
        family_by_charge["STOLEN VEHICLE"]
        != family_by_charge["TOO CLOSE TO THE VEHICLE AHEAD"]
    )
    assert (
        family_by_charge["BREACH OF COURT ORDER"]
        == family_by_charge["OUT OF TUNE"]
        == "other"
    )
    alcohol_charges = [
        "AT THE WHEEL AFTER DRINKING",
        "BREATH READING OVER THE MARK",
        "OPEN BOTTLE WITHIN REACH",
    ]
    assert {family_by_charge[text] for text in alcohol_charges} == {"alcohol"}
    assert read_stored_score(tmp_path)["accuracy"] > 0.9


def test_detects_speeding_in_unseen_charge_text(spark, tmp_path):
    # The charges and their typos are synthetic.
    templates = [
        "EXCESS SPEED",
        "SPEEDING NEAR A SCHOOL",
        "UNSAFE SPEED IN FOG",
        "NO INSURANCE",
        "SPEEDOMETER BROKEN",
    ]
    rng = random.Random(1)
    generated = [
        rng.choice(templates) + rng.choice(["", "", " (WARNED)", f" TKT {i}"])
        for i in range(1000)
    ]
    unseen = {
        "excess spd": True,
        "SPEDING NEAR A SCHOL": True,
        "UNSAFE SPXED IN FOG (WARNED)": True,
        "RACED AT HIGH SPEED": True,
        "OVERSPEEDING": True,
        "ASSAULT WITH A SPADE": False,
        "WITNESS SAW NOTHING; " * 500 + "EXCESS SPEED": True,
        "SPEEDOMETER BROKN": False,
        "NO INSURANCE: HIT AT LOW SPEED": False,
        "NA": False,
        None: False,
    }
    data_dir = write_tables(
        tmp_path, charges=[{"charge": text} for text in [*generated, *unseen]]
    )
    charges = text_families.charge_offence_families(spark, data_dir).collect()
    assert len(charges) == len(generated) + len(unseen)
    assert {
        row["charge"]: row["speeding"] for row in charges if row["charge"] in unseen
    } == unseen
    assert {row["wording"] for row in charges} == {None, *map(str.lower, templates)}
    assert {row["family"] for row in charges} == {
        "speeding",
        "no insurance",
        "speedometer broken",
        "other",
        None,
    }


def test_property_topics_group_by_object_not_damage_type(spark, sample_dir):
    damages = text_families.damaged_property_topics(spark, sample_dir).toPandas()
    assert damages.topic.notna().mean() > 0.9
    topics = set()
    for property_type in (
        "WIRE FENCE",
        "STEEL BARRIER",
        "LAMP POST",
        "BRICK WALL",
        "CAFÉ AWNING",
    ):
        matches_prefix = damages.damaged_property.str.match(
            rf"(\d+ FT OF )?{property_type}", case=False, na=False
        )
        shares = damages.topic[matches_prefix].value_counts(
            normalize=True, dropna=False
        )
        assert shares.iloc[0] > 0.95
        topics.add(shares.index[0])
    assert len(topics) == 5


def test_property_topics_preserve_all_rows_on_edge_case_data(spark, poor_dir):
    damages = text_families.damaged_property_topics(spark, poor_dir).collect()
    assert_same_rows([row[:3] for row in damages], run_sql(poor_dir, "FROM damages"))
