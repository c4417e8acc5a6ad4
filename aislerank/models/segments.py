"""Cluster users into preference segments by their model vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, when, zip_with

from aislerank.functions.numbers import dot, vector_mean
from aislerank.models.factors import vector_width
from aislerank.sources.scratch import checkpoint


def _with_distances(users: DataFrame, width: int) -> DataFrame:
    """Add each user's squared distance to their segment's centroid."""
    centroids = users.groupBy("segment").agg(
        vector_mean("factors", width).alias("mean")
    )
    offset = zip_with("factors", "mean", lambda factor, mean: factor - mean)
    # Safe to broadcast: one row per segment.
    return (
        users.join(broadcast(centroids), "segment")
        .withColumn("distance", dot(offset, offset))
        .drop("mean")
    )


def _fill_empty_segments(users: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Fill each empty k-means segment with the farthest outlier among segments that have several distinct vectors."""
    used_segments = {
        row.segment for row in users.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(n_segments)) - used_segments):
        splittable = (
            users.groupBy("segment")
            .agg((F.min("factors") < F.max("factors")).alias("mixed"))
            .filter("mixed")
        )
        candidates = _with_distances(
            users.join(broadcast(splittable), "segment", "left_semi"), width
        )
        outlier = candidates.orderBy(desc("distance"), "factors").first()
        if outlier is None:
            break
        is_outlier = col("factors") == lit(outlier.factors).cast(
            users.schema["factors"].dataType
        )
        users = checkpoint(
            users.withColumn(
                "segment", when(is_outlier, empty_segment).otherwise(col("segment"))
            )
        )
    return users


def user_segments(users: DataFrame, n_segments: int = 8, seed: int = 42) -> DataFrame:
    """Return each user's k-means ``segment`` and squared ``distance`` to its centroid.

    Identical vectors share a segment, and no segment is empty unless there are fewer distinct vectors than segments.
    """
    vectors = users.select("user_id", "factors")
    if vectors.isEmpty():
        return vectors.select(
            "user_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    width = vector_width(vectors)
    points = vectors.withColumn("features", array_to_vector("factors"))
    # The default solver fails when there are fewer distinct vectors than segments.
    model = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=30,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(points)
    assigned = _fill_empty_segments(
        checkpoint(model.transform(points).drop("features")), n_segments, width
    )
    return _with_distances(assigned, width).select("user_id", "segment", "distance")
