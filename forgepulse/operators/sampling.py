"""Deterministic weighted sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.draws import RandomColumns
from forgepulse.operators.joins import broadcast_if_small

_NUM_BUCKETS = 256


def assign_weighted(
    df: DataFrame,
    weights: DataFrame,
    key_col: str,
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Assign each row one category, sampled with probability proportional to its ``weight``.

    ``weights`` contains the ``by`` columns, ``weight``, and the category columns to add to ``df``.
    Each row samples from the categories of its own group, and gets null if there are none. The
    random draw depends only on the ``key_col`` value, the ``seed`` and the category column names.

    Each category maps to a subinterval of [0, 1). Splitting that range into equal-width buckets
    turns the interval lookup into an equi-join on evenly distributed keys instead of a range join.
    """
    category_cols = [
        name for name in weights.columns if name != "weight" and name not in by
    ]
    random_value = RandomColumns(F.col(key_col), seed).uniform(".".join(category_cols))
    intervals = broadcast_if_small(
        _cumulative_weight_intervals(weights, category_cols, by)
    )
    join_conditions = [
        *(F.col(name) == F.col(f"_by_{name}") for name in by),
        _cell(random_value) == F.col("_cell"),
        random_value >= F.col("_from"),
        random_value < F.col("_to"),
    ]
    return df.join(intervals, join_conditions, "left").select(
        *df.columns, *category_cols
    )


def _cumulative_weight_intervals(
    weights: DataFrame, category_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*category_cols)
    return (
        weights.filter(F.col("weight") > 0)
        .withColumn("_reach", F.sum("weight").over(ordered_window))
        # Normalize by the final cumulative sum so that the last interval ends at exactly 1.
        .withColumn("_to", F.col("_reach") / F.max("_reach").over(group_window))
        .withColumn("_from", F.lag("_to", default=0.0).over(ordered_window))
        .withColumn(
            "_cell", F.explode(F.sequence(_cell(F.col("_from")), _cell(F.col("_to"))))
        )
        .select(*by, "_cell", "_from", "_to", *category_cols)
        .withColumnsRenamed({name: f"_by_{name}" for name in by})
    )


def _cell(value: Column) -> Column:
    return F.floor(value * _NUM_BUCKETS)
