"""Column expressions for counts, ratios and weighted aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In a pre-aggregated table, the column holding the number of events each row represents.
EVENT_COUNT_COLUMN = "_tally"


def count_events(events: DataFrame, having: str | None = None) -> Column:
    """Aggregate: count all ``events``, or only those where the ``having`` column is non-null.

    Each row counts as one event unless ``EVENT_COUNT_COLUMN`` is present, in which case that
    column is summed.
    """
    if EVENT_COUNT_COLUMN not in events.columns:
        return F.count(having or "*")
    return sum_or_zero(
        F.when(F.col(having).isNotNull(), F.col(EVENT_COUNT_COLUMN))
        if having
        else EVENT_COUNT_COLUMN
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0.

    Dividing last avoids floating-point error on halfway values, so rounding is predictable.
    """
    return F.try_divide(numerator * 100.0, denominator)


def exponential_decay(age: Column, half_life: float) -> Column:
    """Return a weight that starts at 1 and halves with every ``half_life`` of ``age``."""
    return F.pow(0.5, age / half_life)


def max_by_weight(value: Column, weight: Column) -> Column:
    """Aggregate: return the non-null ``value`` with the largest ``weight``.

    Ties are broken by the smallest value.
    """
    sort_key = F.struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
