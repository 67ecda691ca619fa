"""Parse and validate the live stream of archive lines, which arrive in archive-hour order.

An event is *accepted* if its event time falls in its file's hour or the two preceding hours.
Measuring lateness against the file instead of Spark's watermark makes the results independent of
batch boundaries and prevents clock skew from advancing the watermark into the future.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.events.cleaning import flatten_events
from forgepulse.functions.dates import (
    HOUR_SECONDS,
    archive_hour,
    time_bucket,
    parse_zoned_timestamp,
)
from forgepulse.schemas import ANALYSED_EVENT
from forgepulse.sources.archives import parse_records
from forgepulse.sources.storage import child_path, read_or_empty
from forgepulse.streaming.runner import write_batch

MAX_DELAY_HOURS = 2


def accepted_events(lines: DataFrame) -> DataFrame:
    """Return flattened accepted events with ``commits``, ``event_time`` and ``archive_hour``."""
    time_cols = ("event_time", "archive_hour")
    accepted = (
        validate_lines(lines)
        .filter(F.col("reason").isNull())
        .select("event.*", *time_cols)
    )
    return flatten_events(
        accepted, commits="payload.size", **{name: name for name in time_cols}
    )


def set_aside(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Quarantine a batch's rejected lines as ``file_name, line_text, reason``."""
    write_batch(
        lines.select("file_name", "line_text", "reason"),
        child_path(folder, "set_aside"),
        batch_id,
    )


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name, line_text, reason`` for the lines rejected by the job in ``folder``."""
    schema = "file_name string, line_text string, reason string"
    return read_or_empty(
        spark, child_path(folder, "set_aside"), schema, "parquet"
    ).drop("batch")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, adding ``event``, its timestamps and a ``reason`` if rejected."""
    parsed = parse_records(lines, ANALYSED_EVENT).withColumns(
        {
            "event_time": parse_zoned_timestamp(F.col("event.created_at")),
            "archive_hour": archive_hour(F.col("file_name")),
        }
    )
    arrival_hour, event_hour = (
        time_bucket(F.col(c), HOUR_SECONDS) for c in ("archive_hour", "event_time")
    )
    delay_hours = arrival_hour - event_hour
    reason = (
        F.when(F.col("event").isNull(), "malformed")
        .when(delay_hours.isNull(), "no_time")
        .when(delay_hours > MAX_DELAY_HOURS, "late")
        .when(delay_hours < 0, "future")
    )
    return parsed.withColumn("reason", reason)
