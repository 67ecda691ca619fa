"""Language popularity and growth over time.

Every analysis first aggregates events to one count per language and period. Window functions run
only on those counts, so their input size doesn't grow with the number of events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import yearly_language_counts
from forgepulse.events.cleaning import (
    DAYS_IN_LAST_YEAR,
    FIRST_YEAR,
    LAST_YEAR,
    event_date,
    event_month,
)
from forgepulse.functions.measures import percent
from forgepulse.operators.ranking import filter_top_ranks
from forgepulse.operators.series import with_previous_year, pack_series, unpack_series

MAX_LANGUAGE_RANK = 20


def language_popularity(
    events: DataFrame, max_rank: int = MAX_LANGUAGE_RANK
) -> DataFrame:
    """Rank languages by event count within each year."""
    ranked = rank_languages(yearly_language_counts(events), max_rank)
    return ranked.orderBy("year", "rank", "language")


def rank_languages(counts: DataFrame, max_rank: int = MAX_LANGUAGE_RANK) -> DataFrame:
    """Add a dense ``rank`` per year to yearly language counts and keep ranks up to ``max_rank``."""
    return filter_top_ranks(counts, "year", "event_count", max_rank)


def language_totals(events: DataFrame) -> DataFrame:
    """Count events per language across all years, in descending order."""
    return events.groupBy("language").count().orderBy(F.desc("count"), "language")


def yoy_growth(events: DataFrame) -> DataFrame:
    """Compute each language's percentage growth since its previous year with events.

    A language's first year has no baseline and is excluded.
    """
    growth = yoy_growth_all_years(events).filter(F.col("prev_year_count").isNotNull())
    return growth.orderBy("year", F.desc("growth_rate"), "language")


def yoy_growth_all_years(
    events: DataFrame, first_year_rate: float | None = 0.0
) -> DataFrame:
    """Like :func:`yoy_growth`, but include each language's first year with ``first_year_rate``."""
    prev_count = F.lag("event_count").over(
        Window.partitionBy("language").orderBy("year")
    )
    growth = _with_growth(
        yearly_language_counts(events).withColumn("prev_year_count", prev_count)
    )
    return growth.withColumn(
        "growth_rate", F.coalesce("growth_rate", F.lit(first_year_rate))
    )


def year_to_date_growth(
    events: DataFrame,
    days: int = DAYS_IN_LAST_YEAR,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare the first ``days`` days of each year with the same period of the previous year.

    This avoids the misleading drop that full-year growth shows for an incomplete final year.
    """
    counts = yearly_language_counts(events.filter(F.dayofyear(event_date()) <= days))
    with_prev_counts = with_previous_year(
        counts, "language", "event_count", "prev_year_count"
    )
    return _with_growth(
        with_prev_counts.filter(F.col("year").between(min_year + 1, max_year))
    )


def monthly_language_counts(events: DataFrame) -> DataFrame:
    """Return ``month, language, event_count`` for the months in which a language has events."""
    grouped = events.groupBy(event_month().alias("month"), "language")
    return grouped.agg(F.count("*").alias("event_count"))


def language_monthly_trend(events: DataFrame, window_months: int = 12) -> DataFrame:
    """Build a gap-filled monthly series per language, with its share and a moving average."""
    language_series = pack_series(
        monthly_language_counts(events), ["language"], "month", "event_count"
    )
    active_months = F.map_keys("series")
    global_window = Window.partitionBy()
    months = F.sequence(
        F.min(F.array_min(active_months)).over(global_window),
        F.max(F.array_max(active_months)).over(global_window),
        F.make_ym_interval(months=F.lit(1)),
    )
    month_total = F.sum("event_count").over(Window.partitionBy("month"))
    trailing_window = (
        Window.partitionBy("language")
        .orderBy("month")
        .rowsBetween(1 - window_months, 0)
    )
    return unpack_series(language_series, months, "month", "event_count").select(
        "month",
        "language",
        "event_count",
        percent(F.col("event_count"), month_total).alias("share_pct"),
        F.avg("event_count").over(trailing_window).alias("moving_avg"),
    )


def _with_growth(counts: DataFrame) -> DataFrame:
    change = F.col("event_count") - F.col("prev_year_count")
    rate = F.round(percent(change, F.col("prev_year_count")), 2)
    return counts.withColumns({"growth_rate": rate, "absolute_change": change})
