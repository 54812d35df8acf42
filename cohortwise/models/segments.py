"""Cluster patients into three segments for comparison with the three rule-based risk categories."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import RISK_CATEGORIES
from cohortwise.functions.clinical import is_plausible
from cohortwise.models import NotConvergedError
from cohortwise.plans.staging import stage

# Age comes first, so sorting centroids orders the segments by mean age.
FEATURES = ("age", "bmi", "systolic_bp", "hba1c")
_SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)

Centroid = tuple[float, ...]


class _Clustering(NamedTuple):
    """The centroids used to assign rows, and the mean of each non-empty cluster keyed by centroid index."""

    centres: list[Centroid]
    means: dict[int, Centroid]


def patient_segments(
    cohort: DataFrame, tolerance: float = 0.01, max_iterations: int = 100
) -> DataFrame:
    """Assign rows with plausible age, BMI, blood pressure and HbA1c to segments numbered by ascending mean age.

    Runs k-means on the standardized features until the fraction of reassigned rows is at most ``tolerance``.
    Initializing from the risk category means needs no random seed and guarantees segments at least as compact
    as the categories. Raises :class:`NotConvergedError` if k-means does not converge within ``max_iterations``.
    """
    output_cols = ["patient_id", *FEATURES, "risk_category"]
    eligible = stage(
        cohort.filter(is_plausible(*FEATURES)).select(*output_cols), "segment-rows"
    )
    points = _standardize(eligible)
    initial_centroids = sorted(
        tuple(row.mean)
        for row in points.groupBy("risk_category").agg(_mean_point()).collect()
    )
    if not initial_centroids:
        return eligible.withColumn("segment", F.lit(1))

    centroids, means = _fit_k_means(
        points, initial_centroids, len(RISK_CATEGORIES), tolerance, max_iterations
    )
    age_order = sorted(means, key=means.get)
    return points.select(
        *output_cols,
        F.array_position(F.lit(age_order), _nearest_centroid(centroids))
        .cast("int")
        .alias("segment"),
    )


def _standardize(df: DataFrame) -> DataFrame:
    feature_stats = df.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in FEATURES
        )
    ).first()
    return df.withColumns(
        {
            scaled_name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, scaled_name, (mean, stddev) in zip(
                FEATURES, _SCALED_FEATURES, feature_stats
            )
        }
    )


def _mean_point() -> Column:
    return F.array(*(F.avg(name) for name in _SCALED_FEATURES)).alias("mean")


def _squared_distances(centroids: Sequence[Centroid]) -> str:
    sums = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_SCALED_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(sums)})"


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the zero-based index of the centroid nearest to each row."""
    distances = _squared_distances(centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _assign_clusters(
    points: DataFrame, centroids: list[Centroid], previous: _Clustering | None
) -> tuple[_Clustering, float]:
    """Assign rows to their nearest centroid. Return the clustering and the fraction reassigned since ``previous``."""
    is_reassigned = (
        F.col("cluster") != _nearest_centroid(previous.centres)
        if previous
        else F.lit(True)
    )
    clusters = (
        points.withColumn("cluster", _nearest_centroid(centroids))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_reassigned).alias("moved"),
            _mean_point(),
        )
        .collect()
    )
    means = {row.cluster: tuple(row.mean) for row in sorted(clusters)}
    return _Clustering(centroids, means), sum(row.moved for row in clusters) / sum(
        row.n for row in clusters
    )


def _fit_k_means(
    points: DataFrame,
    centroids: list[Centroid],
    k: int,
    tolerance: float,
    max_iterations: int,
) -> _Clustering:
    """Run Lloyd's algorithm with one aggregation per iteration.

    Returns the second-to-last clustering, because the final iteration measures how many of that clustering's rows
    are closer to another cluster's mean.
    """
    candidate = None
    for _ in range(max_iterations):
        clustering, reassigned_fraction = _assign_clusters(points, centroids, candidate)
        if candidate and reassigned_fraction <= tolerance:
            return candidate
        candidate = clustering
        centroids = list(clustering.means.values())
        if len(centroids) < k and (new_centroid := _farthest_point(points, centroids)):
            candidate = None
            centroids = [*centroids, new_centroid]
    raise NotConvergedError(
        f"The segments were still moving after {max_iterations} iterations"
    )


def _farthest_point(
    points: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid to seed a missing cluster, or None if all distances are 0."""
    min_distance_sql = f"array_min({_squared_distances(centroids)})"
    distance, *point = points.selectExpr(
        f"max(struct({min_distance_sql}, {', '.join(_SCALED_FEATURES)}))"
    ).first()[0]
    return tuple(point) if distance > 1e-18 else None
