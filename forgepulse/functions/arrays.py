"""Row-wise aggregations over array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array of integers, treating null elements as 0."""
    return F.aggregate(
        F.array_compact(values), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def array_mode(values: Column) -> Column:
    """Return the most frequent element of a null-free array, breaking ties by first occurrence."""

    def sort_key(value: Column, index: Column) -> Column:
        other_count = F.array_size(F.array_remove(values, value))
        return F.struct(
            other_count.alias("others"), index.alias("place"), value.alias("value")
        )

    return F.array_min(F.transform(F.array_distinct(values), sort_key))["value"]
