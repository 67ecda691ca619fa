"""Utilities for unordered pairs stored in columns ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``a < b`` and drop self-pairs."""
    return pairs.filter("a != b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each pair in both directions, as columns ``source_col`` and ``target_col``."""
    directions = F.array(
        F.struct(F.col("a").alias(source_col), F.col("b").alias(target_col)),
        F.struct(F.col("b").alias(source_col), F.col("a").alias(target_col)),
    )
    return pairs.select(F.inline(directions), "*").drop("a", "b")
