"""Generalise person records for public release, enforcing k-anonymity on ZIP, age, gender and ethnicity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.numbers import age_band
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.joins import Lookup
from roadledger.schemas import PERSONS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

MIN_GROUP_SIZE = 5
_MAX_MASK_LEVEL = 3
_QUASI_IDENTIFIERS = ("age_band", "prsn_gndr_id", "prsn_ethnicity_id")
_PASSTHROUGH_COLUMNS = ("prsn_injry_sev_id", "prsn_alc_rslt_id", "prsn_rest_id")


class DisclosureError(RuntimeError):
    """Raised when a release would expose a quasi-identifier combination shared by too few people."""


def anonymise_persons(
    persons: DataFrame, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Deduplicate persons and mask each row at the lowest ``mask_level`` where its group reaches ``smallest_group``.

    Group sizes exclude rows already released at a lower level. Level 0 keeps five ZIP digits, level 1 keeps three and
    level 2 keeps none. Level 3 suppresses all four quasi-identifiers.
    """
    zip5 = F.when(F.col("drvr_zip").rlike(r"\A[0-9]{5}"), F.left("drvr_zip", F.lit(5)))
    quasi_identifiers = F.struct(
        zip5.alias("zip_area"), age_band().alias("age_band"), *_QUASI_IDENTIFIERS[1:]
    )
    deduplicated_df = stage(
        deduplicate_rows(
            persons.withColumn("traits", quasi_identifiers),
            "traits",
            *_PASSTHROUGH_COLUMNS,
        )
    )

    # The windows run over aggregated groups, so each window partition has at most one row per five-digit ZIP.
    zip_areas = [
        F.col("traits.zip_area"),
        F.left("traits.zip_area", F.lit(3)),
        F.lit(None).cast("string"),
    ]
    mask_level = F.col("mask_level")
    groups = (
        deduplicated_df.groupBy("traits")
        .count()
        .withColumn("mask_level", F.when(F.col("count") >= smallest_group, 0))
    )
    for level in (1, 2):
        window = Window.partitionBy(
            zip_areas[level], *(f"traits.{name}" for name in _QUASI_IDENTIFIERS)
        )
        unassigned_count = F.sum(F.when(mask_level.isNull(), F.col("count"))).over(
            window
        )
        groups = groups.withColumn(
            "mask_level",
            F.coalesce(mask_level, F.when(unassigned_count >= smallest_group, level)),
        )

    return (
        Lookup.of(groups.select("traits", "mask_level"))
        .join_to(deduplicated_df, ["traits"])
        .select(
            F.coalesce(mask_level, F.lit(_MAX_MASK_LEVEL)).alias("mask_level"),
            F.get(F.array(*zip_areas), mask_level).alias("zip_area"),
            *(
                F.when(mask_level.isNotNull(), F.col("traits")[name]).alias(name)
                for name in _QUASI_IDENTIFIERS
            ),
            *_PASSTHROUGH_COLUMNS,
        )
    )


def publish_release(
    release_df: DataFrame, path: str, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Validate group sizes and overwrite the release at ``path``.

    Raises ``DisclosureError`` before writing if any group that is not fully suppressed is too small.
    """
    groups = (
        release_df.where(F.col("mask_level") < _MAX_MASK_LEVEL)
        .groupBy("mask_level", "zip_area", *_QUASI_IDENTIFIERS)
        .count()
    )
    if violation_count := groups.where(F.col("count") < smallest_group).count():
        raise DisclosureError(
            f"{violation_count} combinations of traits have fewer than {smallest_group} rows"
        )
    return write_table(release_df, path)


@job
def public_person_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish k-anonymised person records (k = 5) without IDs or timestamps."""
    release_df = anonymise_persons(read_table(spark, data_dir, PERSONS))
    return publish_release(
        release_df,
        files.join(resolve_output_folder(spark, output_dir), "person_release"),
    )
