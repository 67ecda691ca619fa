"""Repository rankings and histories.

Every ranking breaks ties by name, so top-N results are deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import (
    REPOSITORY_KEY,
    contributions,
    repository_metrics,
)
from forgepulse.functions.dates import parse_zoned_timestamp
from forgepulse.functions.measures import percent
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.operators.runs import value_runs


def repository_totals(events: DataFrame) -> DataFrame:
    """Return each repository's maximum stars, maximum forks and event count."""
    return repository_metrics(events).select(
        *REPOSITORY_KEY, "max_stars", "max_forks", "total_events"
    )


def top_repos(events: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most starred repositories, ranking each (name, language) pair separately."""
    return (
        repository_totals(events).orderBy(F.desc("max_stars"), *REPOSITORY_KEY).limit(n)
    )


def top_repos_by_name(events: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most starred repository names, regardless of language."""
    max_stars = events.groupBy("repo_name").agg(F.max("stars").alias("stars"))
    return max_stars.orderBy(F.desc("stars"), "repo_name").limit(n)


def with_activity_score(metrics: DataFrame) -> DataFrame:
    """Add ``activity_score`` to repository metrics: events * event types * years active."""
    num_event_types = F.array_size("event_types").cast("bigint")
    years_active = F.array_size("years").cast("bigint")
    return metrics.withColumns(
        {
            "distinct_event_types": num_event_types,
            "years_active": years_active,
            "activity_score": F.col("total_events") * num_event_types * years_active,
        }
    )


def activity_index(events: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` repositories by activity score."""
    measures = ("total_events", "distinct_event_types", "years_active", "max_stars")
    return (
        with_activity_score(repository_metrics(events))
        .select(*REPOSITORY_KEY, *measures, "activity_score")
        .orderBy(F.desc("activity_score"), *REPOSITORY_KEY)
        .limit(n)
    )


def weighted_repo_health(
    events: DataFrame, weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
) -> DataFrame:
    """Score each event's snapshot by a weighted sum of stars, forks and open issues, highest first.

    Tied scores and duplicate events can skew the sort. Adding the event ID and input partition ID
    to the sort key lets Spark distribute those rows across tasks.
    """
    measures = ("stars", "forks", "open_issues")
    score = sum(
        weight * F.col(measure)
        for weight, measure in zip(weights, measures, strict=True)
    )
    scored = events.select(
        "event_id", *REPOSITORY_KEY, *measures, score.alias("health_score")
    )
    return scored.orderBy(F.desc("health_score"), "event_id", F.spark_partition_id())


def star_gain_leaders(events: DataFrame, n: int = 100) -> DataFrame:
    """Return each year's top ``n`` repository names by stars gained since they were last seen."""
    yearly_stars = (
        events.filter(F.col("stars").isNotNull())
        .groupBy("repo_name", F.col("event_year").alias("year"))
        .agg(F.max("stars").alias("stars"))
    )
    repo_window = Window.partitionBy("repo_name").orderBy("year")
    gains = (
        yearly_stars.withColumn("prev_year", F.lag("year").over(repo_window))
        .withColumn("prev_stars", F.lag("stars").over(repo_window))
        .filter(F.col("prev_year").isNotNull())
        .withColumn("star_gain", F.col("stars") - F.col("prev_stars"))
    )
    return top_n_per_group(
        gains, ["year"], [F.desc("star_gain"), "repo_name"], n
    ).select(
        "year", "position", "repo_name", "stars", "prev_year", "prev_stars", "star_gain"
    )


def repo_contributor_concentration(events: DataFrame) -> DataFrame:
    """Measure contributor concentration per repository name.

    ``core_size`` is the minimum number of contributors who account for more than half of the
    contributions. Contributors with equal counts are grouped into one tier. A repository with c
    contributions has at most sqrt(2c) tiers, so even the largest window partition stays small.
    """
    tiers = (
        contributions(events)
        .groupBy("repo_name", "username")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(F.count("*").alias("people"), F.min("username").alias("first_person"))
        .withColumn("made", F.col("each") * F.col("people"))
    )
    repo_window = Window.partitionBy("repo_name")
    higher_tier_total = F.sum("made").over(repo_window.orderBy(F.desc("each"))) - F.col(
        "made"
    )
    remaining_to_half = F.sum("made").over(repo_window) / 2 - higher_tier_total
    contributors_needed = F.greatest(
        F.floor(remaining_to_half / F.col("each")) + 1, F.lit(0)
    )
    return (
        tiers.withColumn("in_core", F.least(contributors_needed, "people"))
        .groupBy("repo_name")
        .agg(
            F.sum("made").alias("contributions"),
            F.sum("people").alias("contributors"),
            F.max_by("first_person", "each").alias("top_contributor"),
            percent(F.max("each"), F.sum("made")).alias("top_share_pct"),
            F.sum("in_core").alias("core_size"),
        )
    )


def repo_language_history(flattened_events: DataFrame) -> DataFrame:
    """Return the language history of each repository name as time intervals.

    Takes flattened rather than cleaned events: all years are included, but the full timestamp must
    be parseable.
    """
    snapshots = flattened_events.select(
        F.col("repo_name").alias("key"),
        parse_zoned_timestamp(F.col("created_at")).alias("time"),
        F.col("event_id").alias("id"),
        F.col("language").alias("value"),
    )
    runs = value_runs(snapshots.dropna(subset=["key", "time", "value"]))
    return runs.withColumnsRenamed(
        {"key": "repo_name", "value": "language", "observations": "event_count"}
    )
