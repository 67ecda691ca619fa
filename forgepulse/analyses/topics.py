"""Topic analyses: mention counts, yearly trends and language affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import (
    REPOSITORY_KEY,
    explode_topics,
    yearly_topic_counts,
)
from forgepulse.functions.measures import percent
from forgepulse.operators.ranking import top_n_per_group, filter_top_ranks
from forgepulse.operators.series import with_previous_year

MAX_TOPIC_RANK = 15


def topic_trends(events: DataFrame, max_rank: int = MAX_TOPIC_RANK) -> DataFrame:
    """Rank each year's topics by case-insensitive mention count."""
    ranked = filter_top_ranks(yearly_topic_counts(events), "year", "count", max_rank)
    return ranked.orderBy("year", "rank", "topic")


def topic_totals(events: DataFrame) -> DataFrame:
    """Count raw topic values, including nulls and empty strings, sorted by descending count."""
    topics = events.select(F.explode("topics").alias("topic"))
    return topics.groupBy("topic").count().orderBy(F.desc("count"), "topic")


def topic_growth(events: DataFrame, n: int = 15) -> DataFrame:
    """Return each year's top ``n`` rising and top ``n`` falling topics by change in mentions.

    A year is included only if both it and the previous year have mentions.
    """
    counts = yearly_topic_counts(events).withColumnRenamed("count", "mentions")
    change = F.col("mentions") - F.col("prev_mentions")
    direction = F.when(change > 0, "rising").when(change < 0, "falling")
    yoy_counts = with_previous_year(counts, "topic", "mentions", "prev_mentions")
    comparable_years = (
        yoy_counts.groupBy("year")
        .agg(F.least(F.max("mentions"), F.max("prev_mentions")).alias("fewest"))
        .filter(F.col("fewest") > 0)
    )
    yoy_changes = yoy_counts.withColumns(
        {"absolute_change": change, "direction": direction}
    )
    top_changes = top_n_per_group(
        yoy_changes.filter(change != 0),
        ["year", "direction"],
        [F.abs(change).desc(), "topic"],
        n,
    )
    return top_changes.join(comparable_years, "year", "left_semi").select(
        "year",
        "direction",
        "position",
        "topic",
        "mentions",
        "prev_mentions",
        "absolute_change",
    )


def language_topic_affinity(events: DataFrame, min_repos: int = 2) -> DataFrame:
    """Measure the association between languages and topics using distinct repository counts.

    ``lift`` is the topic's share of the language's repositories divided by its overall share.
    """
    language_counts = (
        events.groupBy("language")
        .agg(F.count_distinct("repo_name").alias("language_repos"))
        .withColumn("all_repos", F.sum("language_repos").over(Window.partitionBy()))
    )
    pair_counts = (
        explode_topics(events, *REPOSITORY_KEY)
        .groupBy("language", "topic")
        .agg(F.count_distinct("repo_name").alias("repo_count"))
        .withColumn(
            "topic_repos", F.sum("repo_count").over(Window.partitionBy("topic"))
        )
        .filter(F.col("repo_count") >= min_repos)
    )
    language_share = F.col("repo_count") / F.col("language_repos")
    overall_share = F.col("topic_repos") / F.col("all_repos")
    return pair_counts.join(language_counts, "language").select(
        "language",
        "topic",
        "repo_count",
        percent(F.col("repo_count"), F.col("language_repos")).alias("language_pct"),
        (language_share / overall_share).alias("lift"),
    )
