"""Incremental ingestion of hourly archives into Parquet.

Gzip files are not splittable and JSON parsing is slow, so each archive should be read only once.
Events and malformed lines are written to two partitions of one file sink, which commits them
atomically, so every line is stored exactly once across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.sources.archives import parse_records, stream_archive_lines
from forgepulse.sources.storage import read_or_empty
from forgepulse.streaming.runner import start_stream

_TABLE_SCHEMA = f"{schemas.EVENT}, file_name string, line_text string, kind string, archive_day string"
_EVENT, _MALFORMED = "event", "malformed"


def ingest_archive(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> None:
    """Append all unprocessed archives to the table, blocking until none remain.

    Files must arrive atomically, for example by being renamed into ``landing_folder``.
    """
    is_malformed = F.col("event").isNull()
    records = parse_records(
        stream_archive_lines(spark, landing_folder, files_per_batch)
    ).select(
        "event.*",
        "file_name",
        F.when(is_malformed, F.col("line_text")).alias("line_text"),
        F.when(is_malformed, _MALFORMED).otherwise(_EVENT).alias("kind"),
        F.substring("file_name", 1, 10).alias("archive_day"),
    )
    writer = records.writeStream.format("parquet").partitionBy("kind", "archive_day")
    start_stream(
        spark, writer.option("path", table_path), checkpoint_path
    ).awaitTermination()


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the nested events ingested so far, with their ``file_name`` and ``archive_day``."""
    return (
        _read_ingest_table(spark, table_path)
        .filter(F.col("kind") == _EVENT)
        .drop("line_text", "kind")
    )


def read_malformed_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the quarantined malformed lines as ``file_name, line_text``."""
    malformed = _read_ingest_table(spark, table_path).filter(
        F.col("kind") == _MALFORMED
    )
    return malformed.select("file_name", "line_text")


def describe_ingest(spark: SparkSession, table_path: str) -> DataFrame:
    """Count the events, distinct event IDs and malformed lines in each ingested file."""
    return (
        _read_ingest_table(spark, table_path)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("kind") == _EVENT).alias("events"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("kind") == _MALFORMED).alias("malformed_lines"),
        )
    )


def _read_ingest_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, _TABLE_SCHEMA, "parquet")
