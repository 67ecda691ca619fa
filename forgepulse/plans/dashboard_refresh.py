"""Publish dashboard views from the stored report without reading the raw events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dashboard import views
from forgepulse.plans.trend_report import read_report
from forgepulse.sources.results import read_result, write_results

_LABEL_COLUMNS = ("repo_name", "topic", "language")


def build_views(
    report: dict[str, DataFrame], year: int | None = None
) -> dict[str, DataFrame]:
    """Build the dashboard views, keyed by name. ``year`` applies only to single-year views."""
    popularity = report["language_popularity"]
    return {
        "overview_stats": views.overview_stats(popularity, report["cleaning_report"]),
        "language_timeline": views.language_timeline(popularity),
        "language_share": views.language_share(popularity, year),
        "repo_leaderboard": views.repo_leaderboard(report["top_repos"]),
        "topic_share": views.topic_share(report["topic_trends"], year),
        "growth_leaders": views.growth_leaders(report["yoy_growth"], year),
        "avg_star_leaders": views.avg_star_leaders(report["star_distribution"]),
        "total_star_leaders": views.total_star_leaders(report["star_distribution"]),
        "activity_leaderboard": views.activity_leaderboard(report["activity_index"]),
        "health_leaders": views.health_leaders(report["ecosystem_health"]),
        "ecosystem_radar": views.ecosystem_radar(report["ecosystem_health"]),
    }


def refresh_dashboard(
    spark: SparkSession, result_folder: str, view_folder: str, year: int | None = None
) -> DataFrame:
    """Overwrite the dashboard views and return a summary of the stored output.

    Missing report results produce empty views. Returns ``view_name, row_count, leader``, where
    ``leader`` is the label at position 1.
    """
    views_by_name = build_views(read_report(spark, result_folder), year)
    write_results(spark, views_by_name, view_folder)
    summaries = (
        _describe_view(name, read_result(spark, view_folder, name, view.schema.toDDL()))
        for name, view in views_by_name.items()
    )
    return reduce(DataFrame.union, summaries)


def _describe_view(name: str, view: DataFrame) -> DataFrame:
    label_col = next(
        (column for column in _LABEL_COLUMNS if column in view.columns), None
    )
    leader = (
        F.min_by(label_col, "position") if label_col else F.lit(None).cast("string")
    )
    return view.agg(
        F.lit(name).alias("view_name"),
        F.count("*").alias("row_count"),
        leader.alias("leader"),
    )
