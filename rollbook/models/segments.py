"""Student segmentation by enrollment count, completion rate and drop rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, stddev_pop

from rollbook.functions.sql import exprs
from rollbook.model import Database
from rollbook.plans.lineage import checkpoint
from rollbook.sources.store import Store

SEGMENTS = "student_segments"
PROFILES = "segment_profiles"

_FEATURES = ("enrollments", "completed_share", "dropped_share")
_MAX_ITERATIONS = 60


def segment_students(
    db: Database, store: Store, k: int = 5, seed: int = 42
) -> DataFrame:
    """Persist and return each enrolled student's `segment`, and persist each segment's size and feature means.

    Features are standardized and clustered with k-means. Most students share a feature vector with
    many others, so the model is fitted on the distinct vectors, weighted by student count.
    """
    students_df = checkpoint(
        db.enrollment.groupBy("student_id").agg(
            *exprs(
                "count(*) AS enrollments",
                "count_if(status = 'completed') / count(*) AS completed_share",
                "count_if(status = 'dropped') / count(*) AS dropped_share",
            )
        )
    )
    scaled_exprs = _standardized_features(students_df)
    points_df = students_df.groupBy(*_FEATURES).count().sortWithinPartitions(*_FEATURES)
    centroids = _fit_centroids(
        checkpoint(
            points_df.selectExpr(
                f"array({', '.join(scaled_exprs)}) AS features", "count"
            )
        ),
        k,
        seed,
    )

    distances_sql = ", ".join(
        _squared_distance(scaled_exprs, centroid) for centroid in centroids
    )
    nearest_expr = (
        f"array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1"
    )
    segments_df = students_df.selectExpr("*", f"CAST({nearest_expr} AS int) AS segment")
    mean_exprs = (f"avg({feature}) AS mean_{feature}" for feature in _FEATURES)
    profiles_df = segments_df.groupBy("segment").agg(
        *exprs("count(*) AS students", *mean_exprs)
    )
    return (
        store.latest()
        .write({SEGMENTS: segments_df, PROFILES: profiles_df})
        .commit()
        .table(SEGMENTS)
    )


def _standardized_features(students_df: DataFrame) -> list[str]:
    """Return SQL expressions that scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = students_df.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in _FEATURES)
    ).first()
    return [
        f"({feature} - {mean:.9f}D) / {stddev:.9f}D" if round(stddev or 0, 9) else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, stats)
    ]


def _fit_centroids(points_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the k-means centroids in ascending order. With at most `k` points, each is its own centroid."""
    first_points = points_df.take(k + 1)
    if len(first_points) <= k:
        return sorted(point["features"] for point in first_points) or [
            [0.0] * len(_FEATURES)
        ]
    vectors_df = points_df.withColumn("features", array_to_vector("features"))
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=_MAX_ITERATIONS).fit(
        vectors_df
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _squared_distance(feature_exprs: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({expr} - ({value:.9f}D), 2)"
        for expr, value in zip(feature_exprs, centroid)
    )
