"""Year-over-year comparison and gap filling for sparse time series of counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_previous_year(
    counts: DataFrame, key_col: str, measure_col: str, previous_col: str
) -> DataFrame:
    """Return yearly counts with the previous calendar year's count in ``previous_col``.

    A key gets a row for every year in which either count exists; a missing count defaults to 0.
    Each count is emitted for both years, so ``counts`` is scanned once and no self-join is needed.
    """
    year = F.col("year")
    count = F.col(measure_col)
    zero = F.lit(0).cast("bigint")
    year_entries = F.array(
        F.struct(
            year.alias("year"), count.alias(measure_col), zero.alias(previous_col)
        ),
        F.struct(
            (year + 1).alias("year"), zero.alias(measure_col), count.alias(previous_col)
        ),
    )
    return (
        counts.select(key_col, F.inline(year_entries))
        .groupBy("year", key_col)
        .agg(
            F.sum(measure_col).alias(measure_col),
            F.sum(previous_col).alias(previous_col),
        )
    )


def pack_series(
    counts: DataFrame, key_cols: Sequence[str], period_col: str, measure_col: str
) -> DataFrame:
    """Collect each key's counts into a ``series`` map, bounded by the number of calendar periods."""
    entries = F.collect_list(F.struct(period_col, measure_col))
    return counts.groupBy(*key_cols).agg(F.map_from_entries(entries).alias("series"))


def count_at(period: Column) -> Column:
    """Look up the count for ``period`` in the ``series`` map, defaulting to 0."""
    return F.coalesce(F.try_element_at("series", period), F.lit(0))


def unpack_series(
    packed: DataFrame, periods: Column, period_col: str, measure_col: str
) -> DataFrame:
    """Expand the ``series`` map to one row per element of ``periods``, filling gaps with 0."""
    exploded = packed.withColumn("_periods", periods).withColumn(
        period_col, F.explode("_periods")
    )
    return exploded.withColumn(measure_col, count_at(F.col(period_col))).drop(
        "series", "_periods"
    )
