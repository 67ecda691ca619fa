"""Maintain a yearly language ranking, rewriting only the partitions affected by late events.

The folder holds four tables:

- ``log_counts``: the log's event counts for all languages, so that a previously unranked language
  can enter the ranking with its full count;
- ``log_ids``: the log's event ids, so that the log never needs to be rescanned;
- ``late_events``: the latest delivery of each id not in the log, with a null year if invalid;
- ``ranking``: the published table, partitioned by year and always derivable from the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.analyses.languages import rank_languages
from forgepulse.analyses.rollups import yearly_language_counts
from forgepulse.events.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    clean_events,
    flatten_events,
    mark_clean_events,
)
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.schemas import ANALYSED_EVENT
from forgepulse.sources.archives import Archives, latest_deliveries
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.results import write_results
from forgepulse.sources.storage import child_path, materialize, replacing

_COUNTS_SCHEMA = "year int, language string, event_count bigint"
_LATE_EVENT_SCHEMA = "event_id string, line_id bigint, event_year int, language string"


def store_ranking(
    raw_events: DataFrame,
    folder: str,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> None:
    """Rebuild the ranking from the log's nested events, clearing any stored late events."""
    spark = raw_events.sparkSession
    flat_events = flatten_events(raw_events)
    tables = {
        "log_counts": yearly_language_counts(
            clean_events(flat_events, min_year, max_year)
        ),
        "log_ids": flat_events.select("event_id"),
    }
    write_results(spark, tables, folder, "parquet")
    late_table = _late_events_table(spark, folder)
    if late_table.progress():
        late_table.replace(late_table.read().limit(0))
    with replacing(spark, folder, "ranking") as path:
        _current_ranking(spark, folder).write.partitionBy("year").parquet(path)


def refresh_ranking(
    spark: SparkSession,
    archives: Archives,
    folder: str,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> list[int]:
    """Apply events from new archives that are missing from the log, and return the years rewritten.

    Only the latest delivery of an id across all refreshes is counted, so a redelivery can change
    an event's year or language, or retract it. The result does not depend on how archives are
    batched, ordered or replayed, and an interrupted refresh is safe to rerun.
    """
    late_table = _late_events_table(spark, folder)
    processed_files = late_table.progress().get("files", [])
    if new_files := archives.other_than(processed_files):
        latest = latest_deliveries(archives.lines(new_files), ANALYSED_EVENT)
        flagged = mark_clean_events(
            flatten_events(latest, line_id="line_id"), min_year, max_year
        )
        incoming = materialize(
            flagged.select("event_id", "line_id", "event_year", "language")
        )
        late_table.upsert(
            _filter_new_arrivals(incoming, late_table, folder),
            files=processed_files + new_files,
        )

    updated = materialize(_current_ranking(spark, folder))
    stored = read_ranking(spark, folder)
    diff = (
        updated.unionByName(stored).groupBy(*stored.columns).count().filter("count = 1")
    )
    changed_years = sorted(year for (year,) in diff.select("year").distinct().collect())
    partitions = {
        f"year={year}": updated.filter(F.col("year") == year).drop("year")
        for year in changed_years
    }
    write_results(spark, partitions, child_path(folder, "ranking"), "parquet")
    return changed_years


def read_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored ranking. ``refreshed`` flags the years that have late events."""
    reader = spark.read.schema(f"{_COUNTS_SCHEMA}, rank int, refreshed boolean")
    return reader.parquet(child_path(folder, "ranking")).select(
        "year", "language", "event_count", "rank", "refreshed"
    )


def _filter_new_arrivals(
    incoming: DataFrame, late_table: KeyedTable, folder: str
) -> DataFrame:
    """Return incoming events that are not in the log and are newer than any stored delivery."""
    log_ids = late_table.spark.read.schema("event_id string").parquet(
        child_path(folder, "log_ids")
    )
    matched_ids = log_ids.join(
        broadcast_if_small(incoming.select("event_id")), "event_id", "left_semi"
    )
    existing = late_table.rows_for(incoming).selectExpr(
        "event_id", "line_id AS known_line_id"
    )
    late_events = incoming.join(matched_ids.distinct(), "event_id", "left_anti").join(
        existing, "event_id", "left"
    )
    return late_events.filter("coalesce(line_id > known_line_id, true)").drop(
        "known_line_id"
    )


def _current_ranking(spark: SparkSession, folder: str) -> DataFrame:
    log_counts = spark.read.schema(_COUNTS_SCHEMA).parquet(
        child_path(folder, "log_counts")
    )
    late_counts = yearly_language_counts(
        _late_events_table(spark, folder).read().dropna(subset="event_year")
    )
    grouped = log_counts.unionByName(late_counts).groupBy("year", "language")
    ranking = rank_languages(grouped.agg(F.sum("event_count").alias("event_count")))
    refreshed_years = late_counts.select(
        "year", F.lit(True).alias("refreshed")
    ).distinct()
    return ranking.join(refreshed_years, "year", "left").fillna({"refreshed": False})


def _late_events_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, child_path(folder, "late_events"), _LATE_EVENT_SCHEMA, ["event_id"]
    )
