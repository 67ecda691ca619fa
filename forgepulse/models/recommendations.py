"""Recommendations of repositories that a user hasn't interacted with yet.

A candidate's score estimates the probability that it is the user's next new repository. It combines
two signals: recent site-wide popularity, and popularity among the repositories of owners the user
has already interacted with. The same two signals generate the candidates, so no user is ever scored
against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.events.cleaning import LAST_FULL_YEAR, event_date
from forgepulse.functions.measures import exponential_decay
from forgepulse.functions.text import is_human_login, repo_owner
from forgepulse.operators.joins import HOT_KEY_ROWS, salted_join
from forgepulse.operators.ranking import top_n_per_group, with_global_row_numbers
from forgepulse.sources.storage import materialize

# Both values were tuned by backtesting on 2023 and 2024.
INTERACTION_HALF_LIFE_DAYS = 120
OWNER_WEIGHT = 0.2


def repo_recommendations(
    events: DataFrame, year: int = LAST_FULL_YEAR, n: int = 10
) -> DataFrame:
    """Recommend ``n`` unseen repository names to each human user active the year before ``year``.

    The model uses only events before ``year``. ``hit`` indicates whether the user interacted with
    the repository in ``year``. A user gets fewer than ``n`` only if fewer repositories are unseen.
    """
    interactions = materialize(_user_repo_interactions(events, year))
    history = interactions.filter(F.col("attention").isNotNull())
    users = materialize(
        history.groupBy("username")
        .agg(
            F.count("*").alias("known_repos"), F.bool_or("is_recent").alias("is_active")
        )
        .filter("is_active")
    )
    popularity = history.groupBy("repo_name").agg(
        F.sum("attention").cast("double").alias("attention")
    )
    repos = with_global_row_numbers(popularity, [F.desc("attention"), "repo_name"])

    global_share = F.try_divide(
        F.max("attention"), repos.select(F.sum("attention")).scalar()
    )
    scored = (
        _trending_candidates(users, repos, n)
        .unionByName(_owner_candidates(users, history, repos.drop("position"), n))
        .groupBy("username", "repo_name")
        .agg((global_share + OWNER_WEIGHT * F.max("owner_score")).alias("score"))
    )
    candidates = scored.join(interactions, ["username", "repo_name"], "left")
    unseen = candidates.filter(F.col("attention").isNull())
    return top_n_per_group(
        unseen, ["username"], [F.desc("score"), "repo_name"], n
    ).select(
        "username",
        "position",
        "repo_name",
        F.coalesce("hit", F.lit(False)).alias("hit"),
    )


def _user_repo_interactions(events: DataFrame, year: int) -> DataFrame:
    """Aggregate events to one row per human user and repository.

    ``attention`` decays exponentially from 1 after the last event before ``year``, and is null if
    there is no such event. It is a decimal so that its sums don't depend on row order.
    """
    last_seen = F.max(F.when(F.col("event_year") < year, event_date()))
    days_ago = F.datediff(F.make_date(F.lit(year), F.lit(1), F.lit(1)), last_seen)
    recency_weight = exponential_decay(days_ago, INTERACTION_HALF_LIFE_DAYS).cast(
        "decimal(8, 7)"
    )
    return (
        events.filter(is_human_login(F.col("username")) & (F.col("event_year") <= year))
        .groupBy("username", "repo_name")
        .agg(
            recency_weight.alias("attention"),
            (F.year(last_seen) == year - 1).alias("is_recent"),
            (F.max("event_year") == year).alias("hit"),
        )
    )


def _trending_candidates(users: DataFrame, repos: DataFrame, n: int) -> DataFrame:
    """Select enough top site-wide repositories per user to leave ``n`` unseen candidates."""
    ranges = users.select(
        "username", F.lit(1).alias("first"), (F.col("known_repos") + n).alias("last")
    )
    return _join_position_ranges(ranges, repos).select(
        "username", "repo_name", "attention", F.lit(0.0).alias("owner_score")
    )


def _owner_candidates(
    users: DataFrame, history: DataFrame, repos: DataFrame, n: int
) -> DataFrame:
    """Select the top repositories of each owner in a user's history, plus the user's own.

    Enough are selected per owner that ``n`` remain after excluding those the user has already seen.
    """
    repos_with_owner = repos.withColumn("owner", repo_owner(F.col("repo_name")))
    ranked = with_global_row_numbers(
        repos_with_owner, ["owner", F.desc("attention"), "repo_name"]
    )
    owners = ranked.groupBy("owner").agg(
        F.sum("attention").alias("owner_attention"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    user_owners = (
        history.select("username", repo_owner(F.col("repo_name")).alias("owner"))
        .union(users.select("username", "username"))
        .groupBy("username", "owner")
        .count()
        .join(users.select("username", "known_repos"), "username")
    )
    last = F.least("last", F.col("first") + F.col("count") + n - 1)
    ranges = materialize(
        salted_join(materialize(user_owners), owners, ["owner"]).withColumn(
            "last", last
        )
    )
    affinity = F.col("count") / (F.col("known_repos") + 1)
    owner_score = affinity * F.col("attention") / (F.col("owner_attention") + 1)
    return _join_position_ranges(ranges, ranked.drop("owner")).select(
        "username", "repo_name", "attention", owner_score.alias("owner_score")
    )


def _join_position_ranges(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each row to positions ``first`` through ``last`` of ``ranked``, exploding in blocks."""
    block_end = F.least(F.col("block") + HOT_KEY_ROWS - 1, "last")
    positions = (
        ranges.withColumn(
            "block", F.explode(F.sequence("first", "last", F.lit(HOT_KEY_ROWS)))
        )
        .repartition("username", "block")
        .withColumn("position", F.explode(F.sequence("block", block_end)))
        .drop("first", "last", "block")
    )
    return salted_join(positions, ranked, ["position"])
