"""Streaming event and commit counts per hour and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.dates import DAY_SECONDS, HOUR_SECONDS, time_bucket
from forgepulse.functions.measures import sum_or_zero
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import child_path, persisted
from forgepulse.streaming.live_events import validate_lines, set_aside
from forgepulse.streaming.runner import start_stream

_GROUP_KEYS = ("hour_start", "event_type")
_MEASURES = ("event_count", "commits")


def start_hourly_activity(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts, including incomplete hours, and quarantine rejected lines.

    Each line is read and parsed once for both outputs. Each batch increments the stored counts for
    its hours, so out-of-order and backfilled archives are still counted. The batch ID is committed
    with the counts, which makes retries idempotent.
    """
    spark = lines.sparkSession
    table = _count_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress().get("batch", -1):
            return
        with persisted(batch_df):
            set_aside(batch_df.filter("reason IS NOT NULL"), folder, batch_id)
            accepted = batch_df.filter("reason IS NULL").select(
                *_GROUP_KEYS, *_MEASURES
            )
            stored = table.rows_for(accepted.select("hour_start").distinct())
            totals = (sum_or_zero(name).alias(name) for name in _MEASURES)
            table.upsert(
                accepted.union(stored).groupBy(*_GROUP_KEYS).agg(*totals),
                batch=batch_id,
            )

    hour = time_bucket(F.col("event_time"), HOUR_SECONDS)
    projected = validate_lines(lines).select(
        F.timestamp_seconds(hour * HOUR_SECONDS).alias("hour_start"),
        F.col("event.type").alias("event_type"),
        F.lit(1).alias("event_count"),
        F.col("event.payload.size").alias("commits"),
        "file_name",
        F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
        "reason",
    )
    sink = projected.writeStream.foreachBatch(process_batch)
    return start_stream(spark, sink, child_path(folder, "checkpoint"), interval)


def read_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current counts by UTC hour of event time."""
    return _count_table(spark, folder).read()


def _count_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "hour_start timestamp, event_type string, event_count bigint, commits bigint"
    )
    partition_expr = f"unix_seconds(hour_start) div {DAY_SECONDS}"
    return KeyedTable(
        spark, child_path(folder, "hours"), schema, ["hour_start"], partition_expr
    )
