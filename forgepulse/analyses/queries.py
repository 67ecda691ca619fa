"""Run the analyses with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analyses import (
    contributors,
    cube,
    ecosystem,
    languages,
    repositories,
    sketches,
    stars,
    topics,
)
from forgepulse.events import cleaning
from forgepulse.events.queries import clean_events, flatten_events
from forgepulse.sources.storage import create_scratch_folder
from forgepulse.sources.tables import read_table


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by event count within each year."""
    return languages.language_popularity(clean_events(spark, data_dir))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per language across all years."""
    return languages.language_totals(clean_events(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per language."""
    return languages.yoy_growth(clean_events(spark, data_dir))


def yoy_growth_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per language, with zero growth for its first year."""
    return languages.yoy_growth_all_years(clean_events(spark, data_dir))


def year_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth per language over the days covered by the incomplete final year."""
    return languages.year_to_date_growth(clean_events(spark, data_dir))


def language_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's monthly event count, share and moving average."""
    return languages.language_monthly_trend(clean_events(spark, data_dir))


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most starred repositories."""
    return repositories.top_repos(clean_events(spark, data_dir))


def top_repos_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most starred repository names, regardless of language."""
    return repositories.top_repos_by_name(clean_events(spark, data_dir))


def activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 repositories by activity score."""
    return repositories.activity_index(clean_events(spark, data_dir))


def weighted_repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's repository snapshot by stars, forks and open issues."""
    return repositories.weighted_repo_health(clean_events(spark, data_dir))


def star_gain_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 repositories by stars gained."""
    return repositories.star_gain_leaders(clean_events(spark, data_dir))


def repo_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contributor concentration per repository."""
    return repositories.repo_contributor_concentration(clean_events(spark, data_dir))


def repo_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's language history as time intervals."""
    return repositories.repo_language_history(flatten_events(spark, data_dir))


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of stars across each language's repositories."""
    return stars.star_distribution(clean_events(spark, data_dir))


def event_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and maximum of stars across each language's events."""
    return stars.event_star_stats(clean_events(spark, data_dir))


def star_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure star concentration per language."""
    return stars.star_concentration(clean_events(spark, data_dir))


def ecosystem_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each language's ecosystem health from 0 to 100."""
    return ecosystem.ecosystem_health(clean_events(spark, data_dir))


def ecosystem_health_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's health score and rank by year."""
    return ecosystem.ecosystem_health_by_year(clean_events(spark, data_dir))


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most mentioned topics."""
    return topics.topic_trends(clean_events(spark, data_dir))


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic across all years, without normalizing topic names."""
    return topics.topic_totals(clean_events(spark, data_dir))


def topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's fastest growing and declining topics."""
    return topics.topic_growth(clean_events(spark, data_dir))


def language_topic_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between languages and topics."""
    return topics.language_topic_affinity(clean_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most active users with their favorite language and primary activity."""
    return contributors.user_profiles(clean_events(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly cohort retention for each language's contributors."""
    return contributors.contributor_retention(clean_events(spark, data_dir))


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by year-over-year transition in favorite language."""
    return contributors.language_migration(clean_events(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of year, language and event type."""
    raw_events = read_table(spark, data_dir, "repo_events")
    flattened_events = cleaning.flatten_events(raw_events, commits="payload.size")
    return cube.activity_cube(cleaning.clean_events(flattened_events))


def approx_language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and repositories per language."""
    return sketches.approx_language_reach(clean_events(spark, data_dir))


def approx_rolling_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over the trailing twelve months from stored monthly sketches."""
    sketch_dir = create_scratch_folder(spark, "sketches")
    sketches.store_monthly_sketches(clean_events(spark, data_dir), sketch_dir)
    return sketches.approx_rolling_contributors(
        sketches.read_monthly_sketches(spark, sketch_dir)
    )


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stars per language and year."""
    return sketches.approx_star_quantiles(clean_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent users, repositories and topics."""
    return sketches.approx_heavy_hitters(clean_events(spark, data_dir))
