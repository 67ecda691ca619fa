"""Approximate aggregations using fixed-size, mergeable sketches.

Each task aggregates its own partition, so only the sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.events.cleaning import event_month
from forgepulse.sources.results import read_result, write_result

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, an item's count is off by less than 0.03% of all occurrences.
FREQUENT_ITEM_COUNTERS = 10_000

MONTHLY_SKETCHES = "monthly_user_sketches"
MONTHLY_SKETCH_SCHEMA = "language string, month date, users binary"


def approx_language_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct users and repositories per language, by year and overall (null year)."""
    yearly_sketches = events.groupBy("language", F.col("event_year").alias("year")).agg(
        F.count("*").alias("event_count"),
        _distinct_sketch(F.col("username")).alias("users"),
        _distinct_sketch(F.col("repo_name")).alias("repos"),
    )
    return yearly_sketches.groupingSets(
        [("language", "year"), ("language",)], "language", "year"
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("repos")).alias("repos"),
    )


def store_monthly_sketches(events: DataFrame, results_dir: str) -> None:
    """Write one HyperLogLog sketch of distinct users per language and month."""
    sketches = (
        events.filter(F.col("username").isNotNull())
        .groupBy("language", event_month().alias("month"))
        .agg(_distinct_sketch(F.col("username")).alias("users"))
    )
    write_result(sketches, results_dir, MONTHLY_SKETCHES, "parquet")


def read_monthly_sketches(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the sketches written by :func:`store_monthly_sketches`."""
    return read_result(
        spark, results_dir, MONTHLY_SKETCHES, MONTHLY_SKETCH_SCHEMA, "parquet"
    )


def approx_rolling_contributors(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct users from sketches, per month and over the trailing ``months``."""
    month_index = F.year("month") * 12 + F.month("month")
    rolling_window = (
        Window.partitionBy("language").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "language",
        "month",
        F.hll_sketch_estimate("users").alias("month_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(rolling_window)).alias(
            "rolling_users"
        ),
    )


def approx_star_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of repository stars per year and language."""
    quantiles = F.percentile_approx(
        "stars", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(F.col("stars").isNotNull())
        .groupBy(F.col("event_year").alias("year"), "language", "repo_name")
        .agg(F.max("stars").alias("stars"))
        .groupBy("year", "language")
        .agg(
            F.count("*").alias("repo_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users, repositories and topics with at least ``min_share`` of a year's occurrences.

    Runs in one pass with a frequent-items sketch per year and kind. The threshold is 10% below
    ``min_share`` so that estimation error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_items = math.ceil(1 / (0.8 * min_share))
    num_counters = max(FREQUENT_ITEM_COUNTERS, 40 * max_items)
    items = F.concat(F.array("username", "repo_name"), F.coalesce("topics", F.array()))
    pos, item = F.col("place"), F.col("item")
    occurrences = (
        events.select(
            F.col("event_year").alias("year"),
            F.posexplode(items).alias("place", "item"),
        )
        .withColumn(
            "kind", F.when(pos == 0, "actor").when(pos == 1, "repo").otherwise("topic")
        )
        .withColumn("item", F.when(pos < 2, item).when(item != "", F.lower(item)))
        .filter(item.isNotNull())
    )
    top_items = F.call_function(
        "approx_top_k", item, F.lit(max_items), F.lit(num_counters)
    )
    return (
        occurrences.groupBy("year", "kind")
        .agg(top_items.alias("frequent"), F.count("*").alias("total"))
        .select(
            "year", "kind", F.inline("frequent").alias("item", "occurrences"), "total"
        )
        .filter(F.col("occurrences") >= threshold * F.col("total"))
    )


def _distinct_sketch(value: Column) -> Column:
    # Hash values first: the sketch ignores empty strings, which must be counted here.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )
