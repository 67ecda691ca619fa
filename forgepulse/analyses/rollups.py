"""Aggregations of cleaned events shared by several analyses.

Catalyst prunes the measures that an analysis doesn't use. When a rollup is persisted, every
analysis of the same events reads it from the cache.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.measures import EVENT_COUNT_COLUMN, count_events

REPOSITORY_KEY = ("repo_name", "language")
CONTRIBUTION_TYPES = ("PushEvent", "PullRequestEvent")


def yearly_language_counts(events: DataFrame) -> DataFrame:
    """``year, language, event_count``."""
    grouped = events.groupBy(F.col("event_year").alias("year"), "language")
    return grouped.agg(count_events(events).alias("event_count"))


def aggregate_event_counts(events: DataFrame) -> DataFrame:
    """Count events by ``(event_year, language)`` and by ``username`` in a single scan.

    ``by_user`` identifies the grouping set, and each set counts every event once in
    ``EVENT_COUNT_COLUMN``. Events with a null year, which cleaning removes, are counted in rows
    where ``clean`` is false.
    """
    flagged = events.withColumn("clean", F.col("event_year").isNotNull())
    language_keys = ("clean", "event_year", "language")
    user_keys = ("clean", "username")
    return flagged.groupingSets(
        [language_keys, user_keys], *language_keys, "username"
    ).agg(
        (F.grouping("username") == 0).alias("by_user"),
        F.count("*").alias(EVENT_COUNT_COLUMN),
    )


def repository_metrics(events: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate metrics by repository key (name and language) and ``group_columns``.

    Every event contains a snapshot of its repository, so stars, forks and topic count are
    aggregated with ``max``. ``event_types`` and ``years`` are low-cardinality sets.
    """
    return events.groupBy(*group_columns, *REPOSITORY_KEY).agg(
        F.max("stars").alias("max_stars"),
        F.max("forks").alias("max_forks"),
        F.max(F.array_size("topics")).alias("max_topics"),
        F.count("*").alias("total_events"),
        F.collect_set("event_type").alias("event_types"),
        F.collect_set("event_year").alias("years"),
    )


def merge_repository_metrics(metrics: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`repository_metrics` into one row per repository."""
    return metrics.groupBy(*REPOSITORY_KEY).agg(
        *(F.max(name).alias(name) for name in ("max_stars", "max_forks", "max_topics")),
        F.sum("total_events").alias("total_events"),
        *(
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in ("event_types", "years")
        ),
    )


def explode_topics(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-empty topic, with ``columns`` and the lowercased ``topic``."""
    exploded = events.select(*columns, F.explode("topics").alias("topic"))
    return exploded.filter(F.col("topic") != "").withColumn("topic", F.lower("topic"))


def yearly_topic_counts(events: DataFrame) -> DataFrame:
    """Return ``year, topic, count``, counting mentions rather than repositories."""
    mentions = explode_topics(events, "event_year")
    return mentions.groupBy(F.col("event_year").alias("year"), "topic").count()


def contributions(events: DataFrame) -> DataFrame:
    """Filter to push and pull request events with a non-null username."""
    is_contribution = F.col("event_type").isin(*CONTRIBUTION_TYPES)
    return events.filter(is_contribution & F.col("username").isNotNull())
