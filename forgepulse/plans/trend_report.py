"""Main batch job: clean the events once, run the eight analyses and publish their results."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.analyses import (
    contributors,
    ecosystem,
    languages,
    repositories,
    stars,
    topics,
)
from forgepulse.analyses.rollups import aggregate_event_counts, repository_metrics
from forgepulse.events import cleaning
from forgepulse.functions.measures import EVENT_COUNT_COLUMN, sum_or_zero
from forgepulse.schemas import ANALYSED_EVENT
from forgepulse.sources.archives import read_archive
from forgepulse.sources.event_log import read_events
from forgepulse.sources.results import read_result, write_results
from forgepulse.sources.storage import materialize, persisted


class ResultSpec(NamedTuple):
    """A result's compute function, output schema and control column for reconciliation."""

    compute: Callable[..., DataFrame]
    schema: str
    control_column: str


ANALYSES = {
    "language_popularity": ResultSpec(
        languages.language_popularity,
        "year int, language string, event_count bigint, rank int",
        "event_count",
    ),
    "top_repos": ResultSpec(
        repositories.top_repos,
        "repo_name string, language string, max_stars bigint, max_forks bigint,"
        " total_events bigint",
        "total_events",
    ),
    "topic_trends": ResultSpec(
        topics.topic_trends,
        "year int, topic string, count bigint, rank int",
        "count",
    ),
    "yoy_growth": ResultSpec(
        languages.yoy_growth,
        "year int, language string, event_count bigint, prev_year_count bigint,"
        " growth_rate double, absolute_change bigint",
        "event_count",
    ),
    "star_distribution": ResultSpec(
        stars.star_distribution,
        "language string, repo_count bigint, avg_stars double, median_stars bigint,"
        " max_stars bigint, total_stars bigint, stddev_stars double",
        "repo_count",
    ),
    "activity_index": ResultSpec(
        repositories.activity_index,
        "repo_name string, language string, total_events bigint, distinct_event_types bigint,"
        " years_active bigint, max_stars bigint, activity_score bigint",
        "total_events",
    ),
    "ecosystem_health": ResultSpec(
        ecosystem.ecosystem_health,
        "language string, total_repos bigint, total_stars bigint, total_forks bigint,"
        " avg_topics double, total_events bigint, avg_stars_per_repo double,"
        " avg_forks_per_repo double, health_score double",
        "total_events",
    ),
    "user_profiles": ResultSpec(
        contributors.user_profiles,
        "username string, total_events bigint, repos_contributed bigint, languages_used bigint,"
        " years_active bigint, max_repo_stars bigint, favorite_language string,"
        " primary_activity string",
        "total_events",
    ),
}
CLEANING_REPORT = ResultSpec(
    cleaning.cleaning_counts,
    "total_records bigint, clean_records bigint, removed_records bigint, removed_pct double",
    "clean_records",
)
RESULTS = {**ANALYSES, "cleaning_report": CLEANING_REPORT}


def run_trend_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    min_year: int = cleaning.FIRST_YEAR,
    max_year: int = cleaning.LAST_YEAR,
) -> None:
    """Publish the report for a JSON Lines event log."""
    raw_events = read_events(spark, input_path, ANALYSED_EVENT)
    publish_report(raw_events, output_folder, min_year, max_year)


def run_archive_report(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    min_year: int = cleaning.FIRST_YEAR,
    max_year: int = cleaning.LAST_YEAR,
) -> None:
    """Publish the report for a folder of hourly archives. Malformed lines count as removed."""
    raw_events = read_archive(spark, archive_folder, schema=ANALYSED_EVENT)
    publish_report(raw_events, output_folder, min_year, max_year)


def publish_report(
    raw_events: DataFrame,
    output_folder: str,
    min_year: int = cleaning.FIRST_YEAR,
    max_year: int = cleaning.LAST_YEAR,
) -> None:
    """Compute and write all ``RESULTS`` from nested events, replacing any previous output.

    Parsing the input costs more than any analysis, so it is materialized once as a narrow columnar
    table. That table is scanned four times: for the two shared rollups, the topics and the most
    active users.
    """
    flagged = cleaning.mark_clean_events(
        cleaning.flatten_events(raw_events), min_year, max_year
    )
    flagged = materialize(flagged.drop("event_id", "open_issues", "created_at"))
    events = flagged.filter(F.col("event_year").isNotNull())
    with persisted(repository_metrics(events)), persisted(
        aggregate_event_counts(flagged)
    ) as event_counts:
        results = _compute_results(events, event_counts)
        # Concurrent jobs would each recompute an uncached rollup, so warm each cache with a single
        # consumer first, alongside the result that needs neither rollup.
        first_batch = ("top_repos", "cleaning_report", "topic_trends")
        write_results(
            raw_events.sparkSession,
            {name: results.pop(name) for name in first_batch},
            output_folder,
        )
        write_results(raw_events.sparkSession, results, output_folder)


def read_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the stored results, keyed by name. Missing results are empty DataFrames."""
    return {
        name: read_result(spark, folder, name, spec.schema)
        for name, spec in RESULTS.items()
    }


def ranking_with_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored language ranking with the total and clean record counts."""
    report = read_report(spark, folder)
    count_columns = ("total_records", "clean_records")
    return report["language_popularity"].withColumns(
        {
            column: report["cleaning_report"].select(column).scalar()
            for column in count_columns
        }
    )


def describe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``result, row_count, control_total`` per stored result, for input reconciliation."""
    summaries = (
        df.agg(
            F.lit(name).alias("result"),
            F.count("*").alias("row_count"),
            sum_or_zero(RESULTS[name].control_column).alias("control_total"),
        )
        for name, df in read_report(spark, folder).items()
    )
    return reduce(DataFrame.union, summaries)


def _compute_results(
    events: DataFrame, event_counts: DataFrame
) -> dict[str, DataFrame]:
    """Build all results from the clean ``events``. Count-only analyses reuse ``event_counts``."""
    language_counts = event_counts.filter("NOT by_user")
    user_counts = event_counts.filter("by_user AND clean").withColumnRenamed(
        EVENT_COUNT_COLUMN, "total_events"
    )
    inputs = {
        "language_popularity": language_counts.filter("clean"),
        "yoy_growth": language_counts.filter("clean"),
        "cleaning_report": language_counts,
    }
    # Coalesce: a cache keeps all its shuffle partitions, each sending its top users to one task.
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    options = {"user_profiles": {"totals": user_counts.coalesce(num_partitions)}}
    return {
        name: spec.compute(inputs.get(name, events), **options.get(name, {}))
        for name, spec in RESULTS.items()
    }
