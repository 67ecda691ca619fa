"""Entry points that run the network analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.events.queries import clean_events
from forgepulse.network import people, topics


def developer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the graph linking actors to repository owners."""
    return people.developer_influence(clean_events(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users who contribute to the same repositories."""
    return people.collaboration_components(clean_events(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar repositories for each repository by user overlap."""
    return people.related_repos(clean_events(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic pairs that co-occur in repositories."""
    return topics.topic_cooccurrence(clean_events(spark, data_dir))


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every topic to a technology area."""
    return topics.topic_communities(clean_events(spark, data_dir))


def topic_area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most mentioned technology areas."""
    events = clean_events(spark, data_dir)
    return topics.topic_area_trends(events, topics.topic_communities(events))
