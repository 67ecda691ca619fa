"""Chart-ready views of the analysis results.

The inputs are small aggregates (a few rows per language or year, or a top-N list) rather than
events, so unpartitioned windows are safe here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import REPOSITORY_KEY
from forgepulse.events.cleaning import LAST_FULL_YEAR
from forgepulse.functions.measures import percent, sum_or_zero
from forgepulse.operators.ranking import global_top_n
from forgepulse.operators.series import pack_series, unpack_series

RADAR_AXES = {
    "repos_pct": "total_repos",
    "stars_pct": "total_stars",
    "forks_pct": "total_forks",
    "activity_pct": "total_events",
    "topics_pct": "avg_topics",
}


def overview_stats(popularity: DataFrame, cleaning_report: DataFrame) -> DataFrame:
    """Count the events processed, distinct languages ranked and years covered."""
    combined = popularity.unionByName(
        cleaning_report.select("clean_records"), allowMissingColumns=True
    )
    return combined.agg(
        sum_or_zero("clean_records").alias("events_processed"),
        F.count_distinct("language").alias("languages"),
        F.count_distinct("year").alias("years_covered"),
    )


def language_timeline(popularity: DataFrame, n: int = 10) -> DataFrame:
    """Return a yearly series for the first ``n`` languages to appear in the ranking.

    These are the top languages of the earliest year, not of all time. Years in which a language
    isn't ranked are filled with 0.
    """
    yearly_counts = popularity.withColumn(
        "years", F.array_sort(F.collect_set("year").over(Window.partitionBy()))
    ).withColumn(
        "debut", F.min(F.struct("year", "rank")).over(Window.partitionBy("language"))
    )
    language_series = pack_series(
        yearly_counts, ["language", "debut", "years"], "year", "event_count"
    )
    top_series = global_top_n(language_series, ["debut", "language"], n)
    return unpack_series(top_series, F.col("years"), "year", "event_count").drop(
        "debut", "years"
    )


def language_share(
    popularity: DataFrame, year: int | None = None, n: int = 15
) -> DataFrame:
    """Return each top language's share of the top-``n`` total for ``year`` (default: latest)."""
    return _with_share(
        _top_n_for_year(popularity, "language", "event_count", n, year), "event_count"
    )


def topic_share(trends: DataFrame, year: int | None = None, n: int = 12) -> DataFrame:
    """Return each top topic's share of the top-``n`` total for ``year`` (default: latest)."""
    return _with_share(_top_n_for_year(trends, "topic", "count", n, year), "count")


def growth_leaders(
    growth: DataFrame,
    year: int | None = None,
    n: int = 15,
    default_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Return the ``n`` fastest-growing languages for one year.

    If ``year`` is omitted, uses ``default_year`` (the last full year), falling back to the latest
    year when it has no growth rates.
    """
    top_languages = _top_n_for_year(
        growth, "language", "growth_rate", n, year, default_year
    )
    return top_languages.drop("prev_year_count", "absolute_change").withColumn(
        "is_growing", F.col("growth_rate") >= 0
    )


def repo_leaderboard(top_repos: DataFrame, n: int = 50) -> DataFrame:
    """Rank the top ``n`` repositories by stars."""
    return global_top_n(top_repos, [F.desc("max_stars"), *REPOSITORY_KEY], n)


def activity_leaderboard(activity: DataFrame, n: int = 50) -> DataFrame:
    """Rank the top ``n`` repositories by activity score."""
    return global_top_n(
        activity.drop("max_stars"), [F.desc("activity_score"), *REPOSITORY_KEY], n
    )


def avg_star_leaders(distribution: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` languages by mean stars per repository, with their medians."""
    return _top_languages(distribution, n, "avg_stars", "median_stars")


def total_star_leaders(distribution: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` languages by total stars, adding the total in millions."""
    stars_millions = F.round(F.col("total_stars") / 1_000_000, 1)
    return _top_languages(distribution, n, "total_stars").withColumn(
        "stars_millions", stars_millions
    )


def health_leaders(health: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` languages by ecosystem health score."""
    return _top_languages(health, n, "health_score")


def ecosystem_radar(health: DataFrame, n: int = 5, pool: int = 15) -> DataFrame:
    """Return the top ``n`` languages' health metrics as percentages of the top-``pool`` maximum."""

    def normalise(metric: str) -> Column:
        # Scale to whole hundredths: doubles represent integers exactly, but not a mean like 2.11.
        hundredths = F.round(F.col(metric) * 100.0)
        return F.round(
            percent(hundredths, F.max(hundredths).over(Window.partitionBy())), 1
        )

    candidates = _top_languages(health, pool, "health_score", *RADAR_AXES.values())
    axes = [normalise(metric).alias(axis) for axis, metric in RADAR_AXES.items()]
    return candidates.select("position", "language", *axes).filter(
        F.col("position") <= n
    )


def _top_languages(
    df: DataFrame, n: int, metric_col: str, *extra_cols: str
) -> DataFrame:
    selected = df.select("language", metric_col, *extra_cols)
    return global_top_n(selected, [F.desc(metric_col), "language"], n)


def _top_n_for_year(
    df: DataFrame,
    label_col: str,
    metric_col: str,
    n: int,
    year: int | None,
    default_year: int | None = None,
) -> DataFrame:
    """Select a year and its top ``n`` rows in a single pass by sorting the target year first."""
    if year is not None:
        df = df.filter(F.col("year") == year)
    year_order = [F.col("year").eqNullSafe(default_year).desc(), F.desc("year")]
    top_rows = global_top_n(df, [*year_order, F.desc(metric_col), label_col], n)
    return (
        top_rows.withColumn(
            "shown_year", F.first("year").over(Window.orderBy("position"))
        )
        .filter(F.col("year") == F.col("shown_year"))
        .select("year", "position", *df.drop("year", "rank").columns)
    )


def _with_share(df: DataFrame, metric_col: str) -> DataFrame:
    total = F.sum(metric_col).over(Window.partitionBy())
    return df.withColumn("share_pct", percent(F.col(metric_col), total))
