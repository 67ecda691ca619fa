"""Precomputed totals for drilling down by year, language and kind of event."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.measures import sum_or_zero

# The bit set in ``level`` when each dimension is rolled up.
LEVEL_BITS = {"year": 4, "language": 2, "event_type": 1}

# An event adds at most 16 subtotals to task memory: eight levels each for its user and repository.
_EVENTS_PER_TASK = 150_000


def activity_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event counts, exact distinct user and repository counts, and commits.

    ``events`` must be cleaned and have a ``commits`` column. ``level`` ranges from 0 (finest grain)
    to 7 (grand total) and distinguishes a subtotal from a null event type.

    ``cube`` with two distinct counts would shuffle 24 copies of every event. Instead, events are
    pre-aggregated at the finest grain per member (user or repository) and repartitioned by member,
    so the subtotals are computed without shuffling members again.

    Spark sizes tasks by shuffle bytes, but the subtotals are many times larger. Events are
    therefore counted eagerly, so a larger log gets more partitions rather than larger ones.
    """
    default_parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(events.count() / _EVENTS_PER_TASK)
    )
    dimensions = list(LEVEL_BITS)
    members = F.array(
        F.struct(F.lit(True).alias("is_user"), F.col("username").alias("member")),
        F.struct(F.lit(False).alias("is_user"), F.col("repo_name").alias("member")),
    )
    base_aggregates = (
        events.withColumnRenamed("event_year", "year")
        .select(*dimensions, "commits", F.inline(members))
        .groupBy("is_user", "member", *dimensions)
        .agg(F.count("*").alias("events"), F.sum("commits").alias("commits"))
    )
    masked_dimensions = {
        name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in LEVEL_BITS.items()
    }
    member_subtotals = (
        base_aggregates.repartition(num_partitions, "is_user", "member")
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(sum(LEVEL_BITS.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy("is_user", "member", "level", *dimensions)
        .agg(F.sum("events").alias("events"), F.sum("commits").alias("commits"))
    )
    is_user = F.col("is_user")
    return member_subtotals.groupBy("level", *dimensions).agg(
        F.sum(F.when(is_user, F.col("events"))).alias("event_count"),
        F.count(F.when(is_user, F.col("member"))).alias("users"),
        F.count_if(~is_user).alias("repos"),
        sum_or_zero(F.when(is_user, F.col("commits"))).alias("commits"),
    )
