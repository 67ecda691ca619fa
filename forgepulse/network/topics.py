"""Topic co-occurrence, and community detection to group topics into technology areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import explode_topics, yearly_topic_counts
from forgepulse.analyses.topics import MAX_TOPIC_RANK
from forgepulse.functions.measures import max_by_weight
from forgepulse.operators.communities import MAX_ITERATIONS, find_communities
from forgepulse.operators.joins import find_hot_keys, salted_join
from forgepulse.operators.overlap import overlapping_pairs
from forgepulse.operators.ranking import filter_top_ranks
from forgepulse.sources.storage import materialize


def topic_cooccurrence(events: DataFrame) -> DataFrame:
    """Return topic pairs shared by at least two repository names, with their Jaccard index."""
    pairs = overlapping_pairs(explode_topics(events, "repo_name").toDF("group", "item"))
    return pairs.toDF("topic_a", "topic_b", "repo_count", "similarity")


def topic_communities(
    events: DataFrame, max_iterations: int = MAX_ITERATIONS, seed: int = 0
) -> DataFrame:
    """Assign every topic to a technology area: ``topic, area, area_topics, repo_count, is_core``.

    Areas are the communities of the co-occurrence graph, whose topics are marked ``is_core``.
    Long-tail topics outside the graph inherit the most common area of their repositories, or form
    a singleton area if there is none. An area is named after its most widely used topic.
    ``area_topics`` is its size, and ``repo_count`` the number of repository names with the topic.
    Community detection fails if it does not converge within ``max_iterations``.
    """
    tags = materialize(explode_topics(events, "repo_name").distinct())
    edges = overlapping_pairs(tags.toDF("group", "item")).withColumnRenamed(
        "similarity", "weight"
    )
    core_topics = find_communities(edges, max_iterations, seed).withColumnRenamed(
        "node", "topic"
    )
    topics = materialize(
        tags.groupBy("topic")
        .agg(F.count("*").alias("repo_count"))
        .join(core_topics, "topic", "left")
        .join(_assign_non_core_topics(tags, core_topics), "topic", "left")
        .withColumn("is_core", F.col("community").isNotNull())
        .withColumn("community", F.coalesce("community", "by_company", "topic"))
    )
    areas = topics.groupBy("community").agg(
        max_by_weight(F.col("topic"), F.col("repo_count")).alias("area"),
        F.count("*").alias("area_topics"),
    )
    topic_areas = salted_join(topics, areas, ["community"])
    return topic_areas.select("topic", "area", "area_topics", "repo_count", "is_core")


def topic_area_trends(
    events: DataFrame, areas: DataFrame, max_rank: int = MAX_TOPIC_RANK
) -> DataFrame:
    """Rank each year's technology ``areas`` by the total mentions of their topics."""
    yearly = (
        yearly_topic_counts(events)
        .join(areas, "topic")
        .groupBy("year", "area")
        .agg(
            F.sum("count").alias("mentions"),
            max_by_weight(F.col("topic"), F.col("count")).alias("leading_topic"),
        )
    )
    return filter_top_ranks(yearly, "year", "mentions", max_rank)


def _assign_non_core_topics(tags: DataFrame, core_topics: DataFrame) -> DataFrame:
    """Assign each non-core topic to the most common community among its repositories."""

    def most_common_community(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key, "community").count()
        most_common = max_by_weight(F.col("community"), F.col("count"))
        return counts.groupBy(key).agg(most_common.alias("community"))

    repos = most_common_community(tags.join(core_topics, "topic"), "repo_name")
    non_core_tags = tags.join(core_topics, "topic", "left_anti")
    votes = salted_join(
        non_core_tags, repos, ["repo_name"], hot=find_hot_keys(tags, ["repo_name"])
    )
    return most_common_community(votes, "topic").withColumnRenamed(
        "community", "by_company"
    )
