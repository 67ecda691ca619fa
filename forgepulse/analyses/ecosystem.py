"""Ecosystem health scores from 0 to 100 for each language."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import repository_metrics

HEALTH_METRICS = (
    "total_repos",
    "total_stars",
    "total_forks",
    "total_events",
    "avg_topics",
)
POINTS_PER_METRIC = 20


def ecosystem_health(events: DataFrame) -> DataFrame:
    """Score each language by its repositories, stars, forks, events and topics, highest first.

    Each metric contributes up to 20 points, normalized by its maximum across languages. The
    unpartitioned window that computes the maximums processes only one row per language.
    """
    language_metrics = _aggregate_language_metrics(events)
    scored = language_metrics.withColumn(
        "health_score", _health_score(Window.partitionBy())
    )
    return scored.orderBy(F.desc("health_score"), "language")


def ecosystem_health_by_year(events: DataFrame) -> DataFrame:
    """Score and rank languages within each year, and include the previous year's rank."""
    year_window = Window.partitionBy("year")
    prev_year_window = (
        Window.partitionBy("language").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _aggregate_language_metrics(
            events.withColumn("year", F.col("event_year")), "year"
        )
        .select("year", "language", _health_score(year_window).alias("health_score"))
        .withColumn(
            "rank", F.dense_rank().over(year_window.orderBy(F.desc("health_score")))
        )
        .withColumn("prev_rank", F.max("rank").over(prev_year_window))
    )


def _aggregate_language_metrics(events: DataFrame, *group_columns: str) -> DataFrame:
    return (
        repository_metrics(events, *group_columns)
        .groupBy(*group_columns, "language")
        .agg(
            F.count("*").alias("total_repos"),
            F.sum("max_stars").alias("total_stars"),
            F.sum("max_forks").alias("total_forks"),
            F.round(F.avg("max_topics"), 2).alias("avg_topics"),
            F.sum("total_events").alias("total_events"),
            F.round(F.avg("max_stars"), 2).alias("avg_stars_per_repo"),
            F.round(F.avg("max_forks"), 2).alias("avg_forks_per_repo"),
        )
    )


def _health_score(window: WindowSpec) -> Column:
    def score_metric(metric: str) -> Column:
        max_value = F.max(metric).over(window)
        return F.coalesce(
            F.when(max_value > 0, F.col(metric) / max_value * POINTS_PER_METRIC),
            F.lit(0.0),
        )

    # Round half to even.
    return F.rint(sum(map(score_metric, HEALTH_METRICS)) * 100) / 100
