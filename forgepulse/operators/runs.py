"""Runs of consecutive equal values in each key's timeline (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import DAY_SECONDS, time_bucket
from forgepulse.operators.joins import HOT_KEY_ROWS, find_hot_keys
from forgepulse.sources.storage import materialize


def value_runs(
    observations: DataFrame,
    slice_seconds: int = DAY_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse non-null observations ``(key, time, id, value)`` into SCD Type 2 validity intervals.

    Returns ``key, version, value, valid_from, valid_to, observations``: one row per run of equal
    values when ordered by ``time`` and ``id``. Duplicate observations are counted once.

    Hot keys are partitioned into time slices of ``slice_seconds`` that are sorted independently.
    One summary row per slice is then used to merge runs across slices and assign version numbers.
    """
    hot_keys = find_hot_keys(observations, ["key"], hot_rows)
    is_hot = F.col("pieces").isNotNull()
    time_slice = F.when(is_hot, time_bucket(F.col("time"), slice_seconds)).otherwise(0)
    sliced = (
        observations.distinct()
        .join(hot_keys, "key", "left")
        .withColumn("slice", time_slice)
    )
    partial_runs = materialize(_runs_within_slices(sliced))
    return (
        partial_runs.join(_slice_boundaries(partial_runs), ["key", "slice"])
        .groupBy(
            "key",
            (F.col("runs_before") + F.col("run")).cast("int").alias("version"),
            "value",
        )
        .agg(
            F.min("start").alias("valid_from"),
            F.max_by(F.coalesce("next_start", "next_slice_start"), "slice").alias(
                "valid_to"
            ),
            F.sum("observations").alias("observations"),
        )
    )


def _runs_within_slices(sliced: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("key", "slice")
    ordered_window = slice_window.orderBy("time", "id")
    is_change = ~F.col("value").eqNullSafe(F.lag("value").over(ordered_window))
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.withColumn("is_change", is_change)
        .withColumn("run", F.count_if("is_change").over(cumulative_window))
        .groupBy("key", "slice", "run", "value")
        .agg(F.min("time").alias("start"), F.count("*").alias("observations"))
        .withColumn("next_start", F.lead("start").over(slice_window.orderBy("run")))
    )


def _slice_boundaries(partial_runs: DataFrame) -> DataFrame:
    """Return each slice's run offset (runs ended before its first) and the next slice's start time."""
    slices = partial_runs.groupBy("key", "slice").agg(
        F.max("run").alias("runs"),
        F.min("start").alias("start"),
        F.min_by("value", "run").alias("first_value"),
        F.max_by("value", "run").alias("last_value"),
    )
    ordered_window = Window.partitionBy("key").orderBy("slice")
    continues_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(ordered_window)
    )
    return slices.withColumn(
        "new_runs", F.col("runs") - continues_run.cast("int")
    ).select(
        "key",
        "slice",
        (F.sum("new_runs").over(ordered_window) - F.col("runs")).alias("runs_before"),
        F.lead("start").over(ordered_window).alias("next_slice_start"),
    )
