"""Cluster ZIP codes by the alcohol, gender and fatality profile of their person records."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    is_alcohol_positive,
    is_killed,
    is_known,
    is_male,
)
from roadledger.schemas import PERSONS
from roadledger.sources.scratch import stage_with_metrics
from roadledger.sources.tables import read_table

_SHARE_COLUMNS = ("alcohol_share", "male_share", "killed_share")


def profile_zips(persons: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute the alcohol-positive, male and fatality shares for each known ZIP code.

    ZIP codes with fewer than ``min_rows`` person rows are dropped because their shares are unreliable.
    """
    conditions = zip(_SHARE_COLUMNS, (is_alcohol_positive(), is_male(), is_killed()))
    return (
        persons.where(is_known("drvr_zip"))
        .groupBy("drvr_zip")
        .agg(
            F.count("*").alias("person_rows"),
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in conditions
            ),
        )
        .where(F.col("person_rows") >= min_rows)
    )


def segment_zips(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised shares.

    No segment is empty as long as there are at least ``num_segments`` distinct profiles.
    """
    means = {f"mean_{name}": F.avg(name) for name in _SHARE_COLUMNS}
    stddevs = {f"spread_{name}": F.stddev_pop(name) for name in _SHARE_COLUMNS}
    staged = stage_with_metrics(profiles, **means, **stddevs)
    num_clusters = (
        staged.table.select(*_SHARE_COLUMNS).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return staged.table.withColumn("segment", F.lit(0))

    z_scores = (
        (F.col(name) - staged.totals[f"mean_{name}"])
        / (staged.totals[f"spread_{name}"] or 1.0)
        for name in _SHARE_COLUMNS
    )
    points = staged.table.withColumn("point", F.array(*z_scores))
    k_means = KMeans(k=num_clusters, seed=0, maxIter=200, tol=1e-3)
    model = k_means.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    centroids = fill_empty_segments(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )
    return points.withColumn("segment", _nearest_centre(centroids)["segment"]).drop(
        "point"
    )


def fill_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Return the centroids of ``num_segments`` non-empty clusters.

    ``points`` must contain at least that many distinct ``point`` values. Each missing centroid is reseeded at the
    point farthest from its nearest centroid, and Lloyd iterations then run until convergence. Every step lowers the
    sum of squared distances, so the loop terminates.
    """
    is_first_iteration = True
    while True:
        mean = F.array(
            *(F.avg(F.col("point")[axis]) for axis in range(len(centroids[0])))
        ).alias("mean")
        by_segment = points.withColumn("nearest", _nearest_centre(centroids)).groupBy(
            "nearest.segment"
        )
        clusters = sorted(
            by_segment.agg(
                mean, F.max(F.struct("nearest.distance", "point")).alias("farthest")
            ).collect()
        )
        if len(clusters) == num_segments and (
            is_first_iteration
            or all(
                math.dist(row.mean, centroids[row.segment]) < 1e-6 for row in clusters
            )
        ):
            return centroids
        centroids, is_first_iteration = [row.mean for row in clusters], False
        if len(clusters) < num_segments:
            centroids.append(max(row.farthest for row in clusters).point)


def _nearest_centre(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` and index (``segment``) of the centroid nearest to ``point``."""
    distances = (
        sum((F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    )
    candidates = (
        F.struct(dist.alias("distance"), F.lit(i).alias("segment"))
        for i, dist in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))


@job
def zip_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment ZIP codes by their alcohol, gender and fatality profile, to target safety campaigns."""
    return segment_zips(profile_zips(read_table(spark, data_dir, PERSONS)))
