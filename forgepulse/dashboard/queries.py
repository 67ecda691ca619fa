"""Dashboard views computed directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.analyses import queries as analyses
from forgepulse.analyses.languages import rank_languages
from forgepulse.analyses.rollups import yearly_language_counts
from forgepulse.dashboard import views
from forgepulse.events.queries import clean_events


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events processed, languages ranked and years covered."""
    yearly_counts = yearly_language_counts(clean_events(spark, data_dir))
    # The yearly counts sum to the clean event count, which avoids a second scan of the log.
    clean_counts = yearly_counts.select(F.col("event_count").alias("clean_records"))
    return views.overview_stats(rank_languages(yearly_counts), clean_counts)


def language_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled yearly series for the first ten languages to appear in the ranking."""
    return views.language_timeline(analyses.language_popularity(spark, data_dir))


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's top 15 languages by event count, with their shares."""
    return views.language_share(analyses.language_popularity(spark, data_dir))


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's top 12 topics by mention count, with their shares."""
    return views.topic_share(analyses.topic_trends(spark, data_dir))


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last full year's 15 fastest-growing languages."""
    return views.growth_leaders(analyses.yoy_growth(spark, data_dir))


def repo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 repositories by stars."""
    return views.repo_leaderboard(analyses.top_repos(spark, data_dir))


def activity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 repositories by activity score."""
    return views.activity_leaderboard(analyses.activity_index(spark, data_dir))


def avg_star_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 languages by mean stars."""
    return views.avg_star_leaders(analyses.star_distribution(spark, data_dir))


def total_star_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 languages by total stars."""
    return views.total_star_leaders(analyses.star_distribution(spark, data_dir))


def health_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 languages by health score."""
    return views.health_leaders(analyses.ecosystem_health(spark, data_dir))


def ecosystem_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised health metrics for the top five languages by health score."""
    return views.ecosystem_radar(analyses.ecosystem_health(spark, data_dir))
