"""Streaming jobs over nested events that may arrive out of order or more than once.

These jobs accept arbitrarily late events, so they set no watermark. Each job stores its output and
checkpoint in one ``folder`` and resumes when restarted with the same folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.analyses.languages import rank_languages
from forgepulse.analyses.rollups import yearly_language_counts
from forgepulse.events.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    clean_events,
    flatten_events,
)
from forgepulse.functions.dates import utc_year_start, parse_zoned_timestamp
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import child_path, list_names, persisted, read_or_empty
from forgepulse.streaming.runner import start_stream, upsert_sink

_RANKING_SCHEMA = "year int, language string, event_count bigint, rank int"
_CLEAN_EVENT_SCHEMA = """
    event_id string, event_type string, username string, repo_name string, language string,
    stars bigint, forks bigint, open_issues bigint, topics array<string>, created_at string,
    event_year int
"""
_SNAPSHOT_SCHEMA = """
    repo_name string, event_id string, seen_at timestamp, language string, stars bigint,
    forks bigint, open_issues bigint, topics array<string>
"""


def start_language_popularity(
    raw: DataFrame,
    folder: str,
    interval: str | None = None,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Publish the current yearly language ranking after every batch.

    The state is one count per year and language.
    """
    spark = raw.sparkSession
    table = _ranking_table(spark, folder)
    counts = yearly_language_counts(
        clean_events(flatten_events(raw), min_year, max_year)
    )
    sink = counts.writeStream.outputMode("complete").foreachBatch(
        lambda all_counts, _: table.replace(rank_languages(all_counts))
    )
    return start_stream(spark, sink, child_path(folder, "checkpoint"), interval)


def read_language_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently published language ranking."""
    return _ranking_table(spark, folder).read()


def start_clean_events(
    raw: DataFrame,
    folder: str,
    interval: str | None = None,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Append each clean event to a table exactly once.

    Duplicates are identical in all columns, so they map to the same month partition however late
    they arrive. Each batch is deduplicated against only the IDs in its own month partitions, and
    the stream is stateless. A retried batch skips rows it already wrote and appends the rest.
    """
    sink = clean_events(
        flatten_events(raw), min_year, max_year
    ).writeStream.foreachBatch(
        lambda batch_df, _: _append_new_events(batch_df, child_path(folder, "events"))
    )
    return start_stream(
        raw.sparkSession, sink, child_path(folder, "checkpoint"), interval
    )


def read_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean events written so far, suitable as input to any analysis."""
    return read_or_empty(
        spark, child_path(folder, "events"), _CLEAN_EVENT_SCHEMA, "parquet"
    ).drop("month")


def start_repo_snapshots(
    raw: DataFrame,
    folder: str,
    interval: str | None = None,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Upsert the latest snapshot for each repository name, by event time and then event ID.

    A late event never overwrites a newer one. Partial aggregation limits the shuffle to one
    snapshot per repository per task, and each batch writes only the repositories it updated.
    """
    spark = raw.sparkSession
    seen_at = F.col("seen_at")
    in_year_range = (seen_at >= utc_year_start(min_year)) & (
        seen_at < utc_year_start(max_year + 1)
    )
    snapshot = F.struct(
        "event_id", seen_at, "language", "stars", "forks", "open_issues", "topics"
    )
    latest_snapshots = (
        flatten_events(raw)
        .withColumn("seen_at", parse_zoned_timestamp(F.col("created_at")))
        .filter(F.col("repo_name").isNotNull() & in_year_range)
        .groupBy("repo_name")
        .agg(F.max_by(snapshot, F.struct(seen_at, "event_id")).alias("snapshot"))
        .select("repo_name", "snapshot.*")
    )
    sink = upsert_sink(latest_snapshots, _snapshot_table(spark, folder))
    return start_stream(
        spark, sink, child_path(folder, "checkpoint"), interval, large_state=True
    )


def read_repo_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored snapshot for each repository name."""
    return _snapshot_table(spark, folder).read()


def _append_new_events(batch_df: DataFrame, path: str) -> None:
    spark = batch_df.sparkSession
    deduplicated = batch_df.dropDuplicates(["event_id"]).withColumn(
        "month", F.substring("created_at", 1, 7)
    )
    with persisted(deduplicated) as events:
        batch_partitions = {
            f"month={month}" for (month,) in events.select("month").distinct().collect()
        }
        if partition_paths := [
            child_path(path, name)
            for name in list_names(spark, path)
            if name in batch_partitions
        ]:
            stored_ids = spark.read.schema("event_id string").parquet(*partition_paths)
            duplicate_ids = stored_ids.join(
                broadcast_if_small(events.select("event_id")), "event_id", "semi"
            )
            events = events.join(duplicate_ids, "event_id", "left_anti")
        events.hint("rebalance", "month").write.partitionBy("month").parquet(
            path, "append"
        )


def _ranking_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        child_path(folder, "ranking"),
        _RANKING_SCHEMA,
        ["year", "language"],
        partitions=1,
    )


def _snapshot_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, child_path(folder, "snapshots"), _SNAPSHOT_SCHEMA, ["repo_name"]
    )
