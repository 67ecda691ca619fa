"""Segments of users with a similar mix of activity, such as builders, reviewers and onlookers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.ranking import with_global_row_numbers
from forgepulse.sources.storage import materialize, persisted


def developer_segments(events: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster users into ``k`` segments by the shares of their event types, with k-means.

    ``distance`` is how far a user's shares lie from the mean of the segment.
    """
    shares = materialize(
        events.dropna(subset=["username", "event_type"])
        .groupBy("username", "event_type")
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("username")),
        )
    )
    return _with_centroid_distances(
        shares.join(_assign_clusters(shares, k, seed), "username")
    )


def _assign_clusters(shares: DataFrame, k: int, seed: int) -> DataFrame:
    types = with_global_row_numbers(
        shares.select("event_type").distinct(), ["event_type"]
    )
    if not (type_count := types.count()):
        return shares.select("username", F.lit(0).alias("segment"))
    entry = F.struct(
        (F.col("position") - 1).alias("index"), F.col("share").alias("value")
    )
    features = _sparse_vector(F.sort_array(F.collect_list(entry)), type_count).alias(
        "features"
    )
    indexed = shares.join(broadcast_if_small(types), "event_type")
    with persisted(indexed.groupBy("username").agg(features)) as profiles:
        model = KMeans(
            k=k, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
        ).fit(profiles)
        return materialize(model.transform(profiles).select("username", "segment"))


def _sparse_vector(entries: Column, size: int) -> Column:
    """An MLlib vector from sorted ``index, value`` entries. Only a parser can make one in SQL."""
    parts = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["value"],
    }
    vector = F.struct(*(F.lit(part).alias(name) for name, part in parts.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _with_centroid_distances(shares: DataFrame) -> DataFrame:
    """Measure each user against the segment's mean, without listing the types a user lacks.

    Each user's shares sum to 1, so all the shares of a segment sum to its number of users.
    """
    segment = Window.partitionBy("segment")
    means = materialize(
        shares.groupBy("segment", "event_type")
        .agg(F.sum("share").alias("sum"))
        .withColumn("mean", F.col("sum") / F.sum("sum").over(segment))
        # Sums of decimals can be subtracted without leaving a residue under the square root.
        .withColumn("square", (F.col("mean") ** 2).cast("decimal(26, 25)"))
        .withColumn("all_squares", F.sum("square").over(segment))
    )
    in_own_types = F.sum((F.col("share") - F.col("mean")) ** 2)
    in_other_types = F.max("all_squares") - F.sum("square")
    return (
        shares.join(broadcast_if_small(means), ["segment", "event_type"])
        .groupBy("username")
        .agg(
            F.sum("events").alias("total_events"),
            F.max("segment").alias("segment"),
            F.sqrt(in_own_types + in_other_types).alias("distance"),
        )
    )
