"""Reconcile stored account records with the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.measures import max_by_weight
from forgepulse.functions.text import null_if_empty


def account_inventory(
    users: DataFrame, repos: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize the stored records, including duplicates, for each username in any input."""
    user_details = users.select(
        F.col("login").alias("username"),
        F.lit(True).alias("has_user"),
        "followers",
        "bio",
    )
    repo_stats = repos.groupBy("username").agg(
        F.count("*").alias("repo_rows"),
        F.sum("stargazers_count").alias("star_sum"),
        F.sum(F.array_size("topics")).alias("topic_items"),
    )
    event_stats = events.groupBy("username").agg(
        F.count("*").alias("event_rows"), F.max("created_at").alias("last_event_at")
    )
    count_columns = ("repo_rows", "event_rows", "star_sum", "topic_items")
    return (
        user_details.join(repo_stats, "username", "full")
        .join(event_stats, "username", "full")
        .select(*user_details.columns, *count_columns, "last_event_at")
        .fillna({"has_user": False, **dict.fromkeys(count_columns, 0)})
    )


def profile_reconciliation(
    users: DataFrame, repos: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile each account's repositories with its activity in the cleaned ``events``.

    ``same_language`` indicates whether both sources give the same favorite language.
    """
    owned_repos = repos.select(
        "username", F.col("full_name").alias("repo_name"), "language"
    ).distinct()
    favorite_language = max_by_weight(null_if_empty(F.col("language")), F.col("count"))
    ownership = (
        owned_repos.groupBy("username", "language")
        .count()
        .groupBy("username")
        .agg(
            F.sum("count").alias("owned_repos"),
            favorite_language.alias("owned_language"),
        )
    )
    ownership_lookup = owned_repos.select(
        "username", "repo_name", F.lit(True).alias("is_own")
    )
    activity = (
        events.groupBy("username", "repo_name", "language")
        .agg(F.count("*").alias("events"))
        .join(ownership_lookup, ["username", "repo_name"], "left")
        .groupBy("username", "language")
        .agg(
            F.sum("events").alias("count"),
            F.sum(F.when(F.col("is_own"), F.col("events"))).alias("own"),
        )
        .groupBy("username")
        .agg(
            F.sum("count").alias("log_events"),
            F.sum("own").alias("own_repo_events"),
            favorite_language.alias("log_language"),
        )
    )
    return (
        users.select(F.col("login").alias("username"))
        .join(ownership, "username", "left")
        .join(activity, "username", "left")
        .fillna(0, ["owned_repos", "log_events", "own_repo_events"])
        .withColumn("same_language", F.col("owned_language") == F.col("log_language"))
    )
