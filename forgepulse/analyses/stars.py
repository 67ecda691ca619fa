"""Distribution of repository stars per language.

Order statistics are computed from a histogram of star counts to avoid sorting the repositories. A
language with s total stars has at most sqrt(2s) + 1 distinct counts, so the results are exact and
even the largest language fits in one window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import repository_metrics
from forgepulse.functions.measures import percent, sum_or_zero

# Minimum star count of each tier.
TIER_LOWER_BOUNDS = (0, 11, 101, 1_001, 10_001, 50_001)


def star_distribution(events: DataFrame) -> DataFrame:
    """Compute the mean, lower median, max, sum and sample stddev of repository stars per language.

    Repositories with a null star count are included in ``repo_count`` only.
    """
    stars, repos = F.col("stars"), F.col("repos")
    sum_of_squares = F.sum(repos * (stars - F.col("mean")) ** 2)
    return (
        _with_cumulative_counts(_star_histogram(events))
        .withColumn(
            "mean",
            F.sum(stars * repos).over(Window.partitionBy("language")) / F.col("n"),
        )
        .groupBy("language")
        .agg(
            F.sum(repos).alias("repo_count"),
            F.round(F.max("mean"), 2).alias("avg_stars"),
            F.min(F.when(2 * F.col("last_place") >= F.col("n"), stars)).alias(
                "median_stars"
            ),
            F.max(stars).alias("max_stars"),
            F.sum(stars * repos).alias("total_stars"),
            F.round(F.sqrt(F.try_divide(sum_of_squares, F.max("n") - 1)), 2).alias(
                "stddev_stars"
            ),
        )
        .orderBy(F.desc("total_stars"), "language")
    )


def event_star_stats(events: DataFrame) -> DataFrame:
    """Compute the mean, population stddev and max of stars over events, not repositories."""
    return events.groupBy("language").agg(
        F.avg("stars").alias("avg_stars"),
        F.stddev_pop("stars").alias("std_dev"),
        F.max("stars").alias("max_stars"),
    )


def star_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated stars are across each language's repositories.

    Returns the Gini coefficient, the star share of the top 1% and the repository count per tier.
    """
    stars, repos, n, cumulative_count = (
        F.col(name) for name in ("stars", "repos", "n", "last_place")
    )
    total_stars = F.sum(stars * repos)
    # The Gini weight 2i - n - 1, averaged over the ranks i of tied repositories.
    gini_weight = (2 * cumulative_count - repos - n).cast("double")
    gini = F.try_divide(
        F.sum(gini_weight * repos * stars), F.sum(repos).cast("double") * total_stars
    )
    top_repo_count = F.least(
        repos, F.greatest(cumulative_count - (n - F.ceil(n / 100)), F.lit(0))
    )
    return (
        _with_cumulative_counts(_star_histogram(events).filter(stars >= 0))
        .groupBy("language")
        .agg(
            F.sum(repos).alias("repo_count"),
            total_stars.alias("total_stars"),
            gini.alias("gini"),
            percent(F.sum(top_repo_count * stars), total_stars).alias("top_share_pct"),
            _tier_counts(stars, repos).alias("tier_counts"),
        )
    )


def _star_histogram(events: DataFrame) -> DataFrame:
    grouped = repository_metrics(events).groupBy(
        "language", F.col("max_stars").alias("stars")
    )
    return grouped.agg(F.count("*").alias("repos"))


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Add cumulative (``last_place``) and total (``n``) repository counts, excluding null stars."""
    language_window = Window.partitionBy("language")
    repo_count = F.sum(F.when(F.col("stars").isNotNull(), F.col("repos")))
    return histogram.withColumns(
        {
            "last_place": repo_count.over(language_window.orderBy("stars")),
            "n": repo_count.over(language_window),
        }
    )


def _tier_counts(stars: Column, repos: Column) -> Column:
    tail_counts = [
        sum_or_zero(F.when(stars >= bound, repos)) for bound in TIER_LOWER_BOUNDS
    ]
    return F.array(
        *(
            count - next_count
            for count, next_count in zip(tail_counts, [*tail_counts[1:], 0])
        )
    )
