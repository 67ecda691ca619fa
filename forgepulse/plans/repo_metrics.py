"""Update repository metrics incrementally in daily batches, without rescanning the history."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analyses.repositories import with_activity_score
from forgepulse.analyses.rollups import (
    REPOSITORY_KEY,
    merge_repository_metrics,
    repository_metrics,
)
from forgepulse.events.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    clean_events,
    flatten_events,
)
from forgepulse.schemas import ANALYSED_EVENT
from forgepulse.sources.archives import Archives, parse_lines
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import materialize, release

# Store the sets of event types and years, because distinct counts are not additive.
_METRICS_SCHEMA = """
    repo_name string, language string, max_stars bigint, max_forks bigint, max_topics int,
    total_events bigint, event_types array<string>, years array<int>
"""


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of mergeable metrics, keyed by repository."""
    return KeyedTable(spark, path, _METRICS_SCHEMA, REPOSITORY_KEY)


def initialize_metrics_table(
    raw_events: DataFrame,
    table: KeyedTable,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> None:
    """Populate the table from the log's nested events, unless it is already initialized."""
    if not table.progress():
        table.replace(_compute_metrics(raw_events, min_year, max_year), files=[])


def upsert_archive_days(
    archives: Archives,
    table: KeyedTable,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> None:
    """Upsert metrics from unprocessed archives, in one batch per day, oldest first.

    Progress is tracked per file, not per day, so a day's files may arrive across runs and out of
    order. Only the repositories present in a batch are shuffled and written.
    """
    processed_files = table.progress().get("files", [])
    for _, day_files in groupby(
        archives.other_than(processed_files), key=lambda name: name[:10]
    ):
        batch_files = list(day_files)
        raw_events = parse_lines(archives.lines(batch_files), ANALYSED_EVENT).select(
            "event.*"
        )
        batch_metrics = materialize(_compute_metrics(raw_events, min_year, max_year))
        processed_files += batch_files
        merged = merge_repository_metrics(
            table.rows_for(batch_metrics).unionByName(batch_metrics)
        )
        table.upsert(merged, files=processed_files)
        release(batch_metrics)


def read_metrics(table: KeyedTable) -> DataFrame:
    """Return each repository's maximum stars and forks, event count and activity score."""
    return with_activity_score(table.read()).drop("max_topics", "event_types", "years")


def _compute_metrics(raw_events: DataFrame, min_year: int, max_year: int) -> DataFrame:
    return repository_metrics(
        clean_events(flatten_events(raw_events), min_year, max_year)
    )
