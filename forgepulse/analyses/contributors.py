"""Contributor activity, retention and language migration.

The log can be heavily skewed toward a single login, so events are always pre-aggregated before
they are grouped by user. A user's events are never collected into a list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.events.cleaning import LAST_YEAR
from forgepulse.functions.measures import max_by_weight, percent
from forgepulse.operators.joins import MAX_BROADCAST_ROWS
from forgepulse.operators.series import count_at, pack_series, unpack_series

UNKNOWN_ACTIVITY = "Unknown"


def user_profiles(
    events: DataFrame, n: int = 5000, totals: DataFrame | None = None
) -> DataFrame:
    """Profile the ``n`` most active users. Events with a null username count as one user.

    The top users are selected first with a cheap count, so only their events are shuffled for the
    more expensive distinct counts and modes. To save a scan, pass precomputed counts as ``totals``,
    with one ``username, total_events`` row per user.
    """
    order = [F.desc("total_events"), F.asc_nulls_last("username")]
    if totals is None:
        totals = events.groupBy("username").agg(F.count("*").alias("total_events"))
    top_users = (
        totals.orderBy(*order).limit(n).select(F.col("username").alias("chosen"))
    )
    if n <= MAX_BROADCAST_ROWS:
        top_users = F.broadcast(top_users)
    top_user_events = events.join(
        top_users, F.col("username").eqNullSafe(F.col("chosen")), "left_semi"
    )

    dimensions = ("repo_name", "language", "event_year", "event_type")
    dimension_stats = top_user_events.groupingSets(
        [("username", dimension) for dimension in dimensions], "username", *dimensions
    ).agg(F.count("*").alias("events"), F.max("stars").alias("stars"))
    event_count = F.col("events")
    primary_activity = F.coalesce(
        max_by_weight(F.col("event_type"), event_count), F.lit(UNKNOWN_ACTIVITY)
    )
    profiles = dimension_stats.groupBy("username").agg(
        F.sum(F.when(F.col("event_year").isNotNull(), event_count)).alias(
            "total_events"
        ),
        F.count("repo_name").alias("repos_contributed"),
        F.count("language").alias("languages_used"),
        F.count("event_year").alias("years_active"),
        F.max("stars").alias("max_repo_stars"),
        max_by_weight(F.col("language"), event_count).alias("favorite_language"),
        primary_activity.alias("primary_activity"),
    )
    return profiles.orderBy(*order).limit(n)


def contributor_retention(events: DataFrame, max_year: int = LAST_YEAR) -> DataFrame:
    """Compute yearly retention for user cohorts defined by language and first active year."""
    active_user_counts = (
        events.filter(F.col("username").isNotNull())
        .groupBy("language", "username")
        .agg(
            F.min("event_year").alias("cohort_year"),
            F.collect_set("event_year").alias("years"),
        )
        .select("language", "cohort_year", F.explode("years").alias("year"))
        .filter(F.col("year") <= max_year)
        .groupBy("language", "cohort_year", "year")
        .count()
    )
    cohorts = pack_series(
        active_user_counts, ["language", "cohort_year"], "year", "count"
    ).withColumn("cohort_size", count_at(F.col("cohort_year")))
    years = F.sequence("cohort_year", F.lit(max_year))
    return (
        unpack_series(cohorts, years, "year", "active_users")
        .select("language", "cohort_year", "year", "cohort_size", "active_users")
        .withColumn(
            "retention_pct", percent(F.col("active_users"), F.col("cohort_size"))
        )
    )


def language_migration(events: DataFrame) -> DataFrame:
    """Count users by year-over-year transition in favorite language, including no change."""
    favorite_languages = (
        events.filter(F.col("username").isNotNull())
        .groupBy("username", F.col("event_year").alias("year"), "language")
        .count()
        # Repartition by user so the aggregation and the lag window share one shuffle.
        .repartition("username")
        .groupBy("username", "year")
        .agg(max_by_weight(F.col("language"), F.col("count")).alias("to_language"))
    )
    user_window = Window.partitionBy("username").orderBy("year")
    is_consecutive = F.lag("year").over(user_window) == F.col("year") - 1
    prev_language = F.when(is_consecutive, F.lag("to_language").over(user_window))
    from_language_total = F.sum("users").over(
        Window.partitionBy("year", "from_language")
    )
    return (
        favorite_languages.withColumn("from_language", prev_language)
        .filter(F.col("from_language").isNotNull())
        .groupBy("year", "from_language", "to_language")
        .agg(F.count("*").alias("users"))
        .withColumn("share_pct", percent(F.col("users"), from_language_total))
    )
