"""Build account profiles in batch from stored records.

The site paginates an account's repositories and events, and a profile covers the first page of
each: the ``limit`` most starred repositories and the ``limit`` latest events. Pass ``limit=None``
to include all records. Duplicate records are counted once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.text import null_if_empty
from forgepulse.operators.ranking import Order, top_n_per_group

PAGE_SIZE = 100
TOP_N = 10
MAX_DESCRIPTION_LENGTH = 100
MAX_TOPICS = 5
NOT_AVAILABLE = "N/A"

_USER_DEFAULTS = {
    **dict.fromkeys(("name", "avatar_url", "bio", "location", "company"), ""),
    **dict.fromkeys(("public_repos", "followers", "following"), 0),
    "created_at": "",
}
_SUMMARY_DEFAULTS = {
    "total_stars": 0,
    "total_forks": 0,
    "favorite_language": NOT_AVAILABLE,
    "primary_activity": NOT_AVAILABLE,
    "languages_used": 0,
}
_LIST_DEFAULTS = {"top_repos": [], "language_breakdown": [], "activity_breakdown": []}


def account_languages(
    repos: DataFrame, n: int = TOP_N, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Return each account's top ``n`` languages by repository count."""
    ranked = _rank_languages(repos, limit).filter(F.col("position") <= n)
    return ranked.select("username", "position", "language", "count")


def account_activity(
    events: DataFrame, n: int = TOP_N, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Return each account's ``n`` most common recent event types. A null type counts as ``""``."""
    ranked = _rank_event_types(events, limit).filter(F.col("position") <= n)
    return ranked.select("username", "position", "event_type", "count")


def account_top_repos(repos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each account's ``n`` most starred repositories, with details truncated for display."""
    repo_details = _format_repo_details(repos).distinct()
    return (
        top_n_per_group(repo_details, ["username"], [F.desc("stars"), "name"], n)
        .select("username", "position", *repo_details.drop("username").columns)
        .fillna({"language": NOT_AVAILABLE})
    )


def account_summary(
    repos: DataFrame, events: DataFrame, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Return stars, forks, favorite language, primary activity and language count per account."""
    joined = _summarize_repos(repos, limit).join(
        _summarize_events(events, limit), "username", "full"
    )
    return joined.select("username", *_with_defaults(_SUMMARY_DEFAULTS))


def account_profiles(
    users: DataFrame,
    repos: DataFrame,
    events: DataFrame,
    usernames: Collection[str] | None = None,
    limit: int | None = PAGE_SIZE,
) -> DataFrame:
    """Build one nested profile per user record: attributes, summary and three top-N lists.

    Nulls are replaced with defaults. ``usernames`` filters the inputs to those accounts; unknown
    usernames produce no rows.
    """
    users = users.withColumnRenamed("login", "username")
    if usernames is not None:
        is_requested = F.col("username").isin(list(usernames))
        users, repos, events = (
            records.filter(is_requested) for records in (users, repos, events)
        )
    top_repos = account_top_repos(repos)
    repo_fields = top_repos.drop("username", "position").columns
    top_repo_lists = top_repos.groupBy("username").agg(
        _collect_top_n(*repo_fields).alias("top_repos")
    )
    return (
        users.join(_summarize_repos(repos, limit), "username", "left")
        .join(_summarize_events(events, limit), "username", "left")
        .join(top_repo_lists, "username", "left")
        .select(
            "username",
            *_with_defaults(_USER_DEFAULTS | _SUMMARY_DEFAULTS | _LIST_DEFAULTS)
        )
    )


def _format_repo_details(repos: DataFrame) -> DataFrame:
    description = F.substring("description", 1, MAX_DESCRIPTION_LENGTH)
    return repos.select(
        "username",
        F.col("full_name").alias("name"),
        "language",
        F.coalesce("stargazers_count", F.lit(0)).alias("stars"),
        F.coalesce("forks_count", F.lit(0)).alias("forks"),
        F.coalesce(description, F.lit("")).alias("description"),
        F.coalesce(F.slice("topics", 1, MAX_TOPICS), F.array()).alias("topics"),
    )


def _deduplicate_and_limit(
    records: DataFrame, order: Order, limit: int | None
) -> DataFrame:
    deduplicated = records.distinct()
    return (
        deduplicated
        if limit is None
        else top_n_per_group(deduplicated, ["username"], order, limit)
    )


def _rank_languages(repos: DataFrame, limit: int | None) -> DataFrame:
    """Aggregate and rank languages per account. A null language has a null ``position``."""
    repo_details = _format_repo_details(repos).drop("description", "topics")
    language = F.col("language")
    rank_window = Window.partitionBy("username").orderBy(
        language.isNull(), F.desc("count"), language
    )
    return (
        _deduplicate_and_limit(repo_details, [F.desc("stars"), "name"], limit)
        .groupBy("username", null_if_empty(language).alias("language"))
        .agg(
            F.count("*").alias("count"),
            F.sum("stars").alias("stars"),
            F.sum("forks").alias("forks"),
        )
        .withColumn(
            "position", F.when(language.isNotNull(), F.row_number().over(rank_window))
        )
    )


def _rank_event_types(events: DataFrame, limit: int | None) -> DataFrame:
    rank_window = Window.partitionBy("username").orderBy(F.desc("count"), "event_type")
    return (
        _deduplicate_and_limit(events, [F.desc("created_at"), "id"], limit)
        .groupBy("username", F.coalesce("type", F.lit("")).alias("event_type"))
        .count()
        .withColumn("position", F.row_number().over(rank_window))
    )


def _summarize_repos(repos: DataFrame, limit: int | None) -> DataFrame:
    return (
        _rank_languages(repos, limit)
        .groupBy("username")
        .agg(
            F.sum("stars").alias("total_stars"),
            F.sum("forks").alias("total_forks"),
            F.min_by("language", "position").alias("favorite_language"),
            F.count("language").alias("languages_used"),
            _collect_top_n("language", "count").alias("language_breakdown"),
        )
    )


def _summarize_events(events: DataFrame, limit: int | None) -> DataFrame:
    return (
        _rank_event_types(events, limit)
        .groupBy("username")
        .agg(
            F.min_by("event_type", "position").alias("primary_activity"),
            _collect_top_n("event_type", "count").alias("activity_breakdown"),
        )
    )


def _collect_top_n(*fields: str) -> Column:
    """Collect ``fields`` from the first ``TOP_N`` rows into an array ordered by ``position``."""
    entry = F.struct("position", F.struct(*fields).alias("entry"))
    return F.sort_array(F.collect_list(F.when(F.col("position") <= TOP_N, entry)))[
        "entry"
    ]


def _with_defaults(defaults: dict[str, object]) -> list[Column]:
    return [
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in defaults.items()
    ]
