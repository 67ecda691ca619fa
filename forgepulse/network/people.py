"""User graph analyses: influence, collaboration and audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import contributions
from forgepulse.functions.measures import sum_or_zero
from forgepulse.functions.text import is_human_login, repo_owner
from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import salted_join
from forgepulse.operators.overlap import nearest_items
from forgepulse.operators.pagerank import pagerank
from forgepulse.sources.storage import materialize


def developer_influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by PageRank over edges from actors to repository owners, excluding self-loops.

    Unlike a raw star count, this gives more weight to activity from influential accounts.
    """
    edges = events.select(
        F.col("username").alias("source"),
        repo_owner(F.col("repo_name")).alias("target"),
    )
    ranks = pagerank(
        edges.filter(F.col("source") != F.col("target")), iterations, damping
    )
    return ranks.withColumnsRenamed({"node": "username", "rank": "influence"})


def collaboration_components(events: DataFrame) -> DataFrame:
    """Find the connected components of users who contribute to the same repositories.

    Each component is identified by its smallest login. Bots are excluded, as they would connect
    everyone. Each contributor is linked only to the repository's anchor (its smallest login), which
    yields the same components as linking all pairs.
    """
    human_contributions = contributions(events).filter(
        is_human_login(F.col("username"))
    )
    user_repos = materialize(
        human_contributions.select("username", "repo_name").distinct()
    )
    anchors = materialize(
        user_repos.groupBy("repo_name").agg(F.min("username").alias("anchor"))
    )
    edges = (
        salted_join(user_repos, anchors, ["repo_name"])
        .select("username", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "username")

    anchor_repos = anchors.select(
        F.col("anchor").alias("username"), F.lit(1).alias("repos")
    )
    users = materialize(
        user_repos.select("username")
        .unionByName(anchor_repos, allowMissingColumns=True)
        .groupBy("username")
        .agg(sum_or_zero("repos").alias("repos"))
        .join(components, "username", "left")
        .withColumn("component", F.coalesce("component", "username"))
    )
    component_stats = users.groupBy("component").agg(
        F.min("username").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("repos").alias("group_repos"),
    )
    return salted_join(users.drop("repos"), component_stats, ["component"]).drop(
        "component"
    )


def related_repos(events: DataFrame, n: int = 10) -> DataFrame:
    """Find the ``n`` most similar repositories for each repository name by human user overlap.

    Two names are related if at least two users have interacted with both. ``similarity`` is the
    Jaccard index of their user sets.
    """
    repo_users = events.filter(is_human_login(F.col("username"))).select(
        "repo_name", "username"
    )
    return nearest_items(repo_users.toDF("item", "group"), n).withColumnsRenamed(
        {"item": "repo_name", "other": "related_name", "shared": "shared_users"}
    )
