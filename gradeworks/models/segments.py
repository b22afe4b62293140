"""Segment pupils by study and social habits, using k-means on standardised features."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.statistics import varies, weighted_mean
from gradeworks.models.training import within_ranges
from gradeworks.session import run_concurrently
from gradeworks.sources.parquet import write_parquet
from gradeworks.storage import cached, materialize, create_small_table

logger = logging.getLogger(__name__)

HABITS = ("studytime", "failures", "goout", "dalc", "walc", "absences")
SEGMENTS = 5

# K-means converges to a local optimum, so run several initialisations and keep the best.
_N_INITIALISATIONS = 6
# A run has converged when no centroid moves further than this many standard deviations.
_TOLERANCE = 0.02
_PARTITION_POINTS = 100_000


@dataclass(frozen=True)
class Segmentation:
    """Segment centroids in the original units, with a standardisation factor per habit."""

    centres: np.ndarray
    scale: np.ndarray

    def distances(self) -> Column:
        """Return an array of squared standardised distances from the row to each centroid."""

        def build_distance_sql(centroid: np.ndarray) -> str:
            terms = zip(HABITS, centroid, self.scale)
            return " + ".join(
                f"pow(({name} - {mean}D) * {factor}D, 2)"
                for name, mean, factor in terms
            )

        return F.expr(
            f"array({', '.join(map(build_distance_sql, self.centres))})"
        ).cast("array<double>")

    def nearest(self) -> Column:
        """Return the zero-based index of the row's nearest centroid."""
        return (
            F.array_position(self.distances(), F.array_min(self.distances())) - 1
        ).cast("int")


def segment_pupils(
    gold: DataFrame, profile_path: str, n_segments: int = SEGMENTS, max_steps: int = 100
) -> DataFrame:
    """Assign a ``segment`` to each row with valid habits and compute its squared distance from the segment mean.

    Each segment's size and mean habits are written to ``profile_path``. The table is scanned twice: once
    to count its distinct points, all of which are used for fitting, and once to assign the rows. A warning
    is logged if k-means has not converged after ``max_steps`` iterations.
    """
    valid_df = gold.filter(within_ranges(*HABITS)).select("row_id", *HABITS)
    points = materialize(valid_df.groupBy(*HABITS).agg(F.count("*").alias("rows")))
    scale = _standardising_factors(points)
    segmentation = Segmentation(
        _fit_centroids(points, scale, n_segments, max_steps), scale
    )
    profile = _profile_segments(points, segmentation)
    means = Segmentation(segmentation.centres.copy(), scale)
    for row in profile:
        means.centres[row["segment"]] = [row[name] for name in HABITS]

    schema = ", ".join(
        ["segment int", "n bigint", *(f"{name} double" for name in HABITS)]
    )
    write_parquet(create_small_table(gold.sparkSession, profile, schema), profile_path)
    assigned = valid_df.withColumn("segment", segmentation.nearest())
    return assigned.select(
        "row_id", "segment", F.get(means.distances(), "segment").alias("sq_distance")
    )


def _profile_segments(points: DataFrame, segmentation: Segmentation) -> list[dict]:
    """Return the count and mean habits of the rows assigned to each centroid."""
    by_segment = points.groupBy(segmentation.nearest().alias("segment"))
    stats = by_segment.agg(
        F.sum("rows").alias("n"),
        *(weighted_mean(name, "rows").alias(name) for name in HABITS),
    )
    return [row.asDict() for row in sorted(stats.collect())]


def _standardising_factors(points: DataFrame) -> np.ndarray:
    """Return the reciprocal of each habit's population standard deviation, or 0 for a constant habit."""

    def inverse_stddev(name: str) -> Column:
        variance = weighted_mean(F.pow(name, 2), "rows") - F.pow(
            weighted_mean(name, "rows"), 2
        )
        return F.when(varies(name) & (variance > 0), F.pow(variance, -0.5)).otherwise(
            0.0
        )

    return np.array(points.agg(*map(inverse_stddev, HABITS)).first())


def _fit_centroids(
    points: DataFrame, scale: np.ndarray, n_segments: int, max_steps: int
) -> np.ndarray:
    """Run weighted k-means on all distinct points and return the best run's centroids in the original units."""
    n_points = points.count()
    if n_points <= n_segments or n_segments == 1:
        return np.array(
            points.select(*HABITS).orderBy(*HABITS).take(n_segments), float
        ).reshape(-1, len(HABITS))
    # Initial centroids are sampled per partition, so partition and sort by value to keep the result deterministic.
    sorted_df = points.repartition(
        1 + n_points // _PARTITION_POINTS, *HABITS
    ).sortWithinPartitions(*HABITS)
    standardised = array_to_vector(
        F.array(*(F.col(name) * float(factor) for name, factor in zip(HABITS, scale)))
    )
    make_kmeans = partial(
        KMeans, k=n_segments, weightCol="rows", tol=_TOLERANCE, maxIter=max_steps
    )
    with cached(sorted_df.select(standardised.alias("features"), "rows")) as weighted:
        fit_tasks = (
            partial(make_kmeans(seed=seed).fit, weighted)
            for seed in range(_N_INITIALISATIONS)
        )
        best = min(
            run_concurrently(points.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    if best.summary.numIter >= max_steps:
        logger.warning("The segments had not settled after %d steps.", max_steps)
    return np.array(best.clusterCenters()) / np.where(scale > 0, scale, 1)
