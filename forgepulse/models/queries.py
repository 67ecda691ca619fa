"""Entry points that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.events.queries import clean_events, flatten_events
from forgepulse.models import (
    churn,
    language_forecasts,
    language_inference,
    recommendations,
    segments,
    star_forecast,
)


def language_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each language's yearly trend five years ahead."""
    return language_forecasts.language_trend_forecast(clean_events(spark, data_dir))


def language_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual monthly event counts per language for the last full year."""
    return language_forecasts.language_monthly_forecast(clean_events(spark, data_dir))


def repo_star_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual star counts per repository for the last full year."""
    return star_forecast.repo_star_forecast(clean_events(spark, data_dir))


def repo_language_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the language of each new or unlabelled repository from its topics."""
    return language_inference.repo_language_inference(flatten_events(spark, data_dir))


def contributor_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's churn probability for the last full year."""
    return churn.contributor_churn(clean_events(spark, data_dir))


def developer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by event type distribution."""
    return segments.developer_segments(clean_events(spark, data_dir))


def repo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen repositories per active user, flagging those later interacted with."""
    return recommendations.repo_recommendations(clean_events(spark, data_dir))
