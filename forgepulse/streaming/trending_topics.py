"""Rank the most mentioned topics over a sliding window that advances hourly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.analyses.rollups import explode_topics
from forgepulse.analyses.topics import MAX_TOPIC_RANK
from forgepulse.functions.dates import DAY_SECONDS, HOUR_SECONDS, time_bucket
from forgepulse.operators.ranking import filter_top_ranks
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import child_path, materialize, release
from forgepulse.streaming.live_events import accepted_events
from forgepulse.streaming.runner import start_stream


def start_trending_topics(
    lines: DataFrame,
    folder: str,
    interval: str | None = None,
    window_hours: int = 6,
    max_rank: int = MAX_TOPIC_RANK,
) -> StreamingQuery:
    """Publish topic rankings for each sliding window of ``window_hours``, including open windows.

    Each mention is counted once in its hourly bucket instead of once per overlapping window. Spark
    keeps the totals without a watermark, so out-of-order archives are still counted. Each batch
    upserts the changed totals and re-ranks only the affected windows.
    """
    spark = lines.sparkSession
    schema = "hour bigint, topic string, count bigint"
    hourly_table = KeyedTable(
        spark, child_path(folder, "hourly"), schema, ["hour"], "hour div 24"
    )
    ranking_table = _ranking_table(spark, folder)

    def expand_hours(hours: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
        hour_range = F.sequence(F.col("hour") + min_offset, F.col("hour") + max_offset)
        return hours.select(F.explode(hour_range).alias("hour")).distinct()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch, because each re-evaluation would update the streaming state again.
        updates = materialize(batch_df)
        try:
            hours = updates.select("hour").distinct()
            # Totals increase monotonically, so the maximum is the latest value, even on a retry.
            merged = (
                hourly_table.rows_for(hours).union(updates).groupBy("hour", "topic")
            )
            hourly_table.upsert(merged.agg(F.max("count").alias("count")))
            offset = window_hours - 1
            hourly_counts = hourly_table.rows_for(expand_hours(hours, -offset, offset))
            windows = _window_counts(
                hourly_counts, expand_hours(hours, -offset, 0), window_hours
            )
            ranking_table.upsert(
                filter_top_ranks(windows, "window_start", "mentions", max_rank)
            )
        finally:
            release(updates)

    events = accepted_events(lines).withColumn(
        "hour", time_bucket(F.col("event_time"), HOUR_SECONDS)
    )
    totals = explode_topics(events, "hour").groupBy("hour", "topic").count()
    sink = totals.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_stream(
        spark, sink, child_path(folder, "checkpoint"), interval, large_state=True
    )


def read_trending_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current topic ranking for each window."""
    return _ranking_table(spark, folder).read()


def _window_counts(
    hourly_counts: DataFrame, start_hours: DataFrame, window_hours: int
) -> DataFrame:
    """Sum mentions per topic for the windows that begin at ``start_hours``."""
    hour = F.col("hour")
    return (
        hourly_counts.withColumn(
            "start", F.explode(F.sequence(hour - window_hours + 1, hour))
        )
        .join(start_hours.toDF("start"), "start", "left_semi")
        .groupBy(
            F.timestamp_seconds(F.col("start") * HOUR_SECONDS).alias("window_start"),
            "topic",
        )
        .agg(F.sum("count").alias("mentions"))
    )


def _ranking_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "window_start timestamp, topic string, mentions bigint, rank int"
    partition_expr = f"unix_seconds(window_start) div {DAY_SECONDS}"
    return KeyedTable(
        spark, child_path(folder, "rankings"), schema, ["window_start"], partition_expr
    )
