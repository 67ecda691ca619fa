"""Ranking, top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.sources.storage import materialize

Order = Sequence[Column | str]


def filter_top_ranks(
    df: DataFrame, group_col: str, measure_col: str, max_rank: int
) -> DataFrame:
    """Add a dense ``rank`` per group by descending ``measure_col`` and keep ranks up to ``max_rank``.

    Ties share a rank, so a group can return more than ``max_rank`` rows.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(group_col).orderBy(F.desc(measure_col))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= max_rank)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a large group is never
    sent whole to one task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def global_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a 1-based ``position`` as the first column.

    The limit is applied first, so the unpartitioned window processes at most ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def with_global_row_numbers(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based row number, ``position``, without shuffling to a single partition.

    Rows are sorted across the cluster and numbered within each partition. Only per-partition
    statistics are combined, to compute each partition's offset.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_partition").agg(
        F.count("*").alias("size"), F.max("_counter").alias("last_counter")
    )
    offset = F.sum("size").over(Window.orderBy("_partition")) - F.col("last_counter")
    offsets = partition_stats.select("_partition", offset.alias("_shift"))
    return numbered.join(F.broadcast(offsets), "_partition").select(
        *df.columns, (F.col("_counter") + F.col("_shift")).alias("position")
    )
