"""Activity forecasts per language.

Both models are closed-form least-squares fits, so one aggregation fits all languages at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.languages import monthly_language_counts
from forgepulse.events.cleaning import FIRST_YEAR, LAST_FULL_YEAR
from forgepulse.operators.series import pack_series, unpack_series

# The level tracks the last few months and the slope the last few years. Damping the slope reduces
# the error when a trend flattens. The values were tuned by backtesting on 2021 to 2024.
LEVEL_HALF_LIFE_MONTHS = 4
SLOPE_HALF_LIFE_MONTHS = 12
SLOPE_DAMPING = 0.8
# Pseudocount that shrinks seasonal factors towards 1. It only matters on sparse data.
SEASON_PRIOR_EVENTS = 50


def language_trend_forecast(
    events: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_FULL_YEAR,
    years_ahead: int = 5,
) -> DataFrame:
    """Fit a linear trend to each language's yearly counts and extrapolate beyond ``last_year``.

    Years without events count as 0. They add nothing to the sums, so no gap filling is needed.
    """
    if last_year <= first_year:
        raise ValueError("a trend needs at least two years")
    years = range(first_year, last_year + 1)
    mean_year = (first_year + last_year) / 2
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    forecast_years = F.sequence(F.lit(last_year + 1), F.lit(last_year + years_ahead))
    predicted = F.greatest(
        F.col("mean") + F.col("slope") * (F.col("year") - mean_year), F.lit(0.0)
    )
    return (
        events.filter(F.col("event_year").between(first_year, last_year))
        .groupBy("language")
        .agg(
            (F.count("*") / len(years)).alias("mean"),
            (F.sum(F.col("event_year") - mean_year) / sum_of_squares).alias("slope"),
        )
        .withColumn("year", F.explode(forecast_years))
        .select("language", "year", "slope", predicted.alias("predicted_events"))
    )


def language_monthly_forecast(
    events: DataFrame, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Forecast each language's monthly event counts for ``year`` using only earlier events.

    Seasonality is pooled across languages, because a small language's monthly counts are mostly
    noise. A linear trend is then fitted to each language's recent, seasonally adjusted counts.
    The output also includes the actual count and a seasonal naive baseline from the prior year.
    """
    series = _with_seasonality(_build_monthly_series(events, year))
    step = F.col("step")
    adjusted = F.col("history") / F.col("season")
    level, level_step = (
        _exponentially_weighted_mean(value, LEVEL_HALF_LIFE_MONTHS)
        for value in (adjusted, step)
    )
    x, y, xx, xy = (
        _exponentially_weighted_mean(value, SLOPE_HALF_LIFE_MONTHS)
        for value in (step, adjusted, step * step, step * adjusted)
    )
    slope = F.coalesce(F.try_divide(xy - x * y, xx - x * x), F.lit(0.0))
    predicted = (level + SLOPE_DAMPING * slope * (step - level_step)) * F.col("season")
    language_window = Window.partitionBy("language").orderBy("month")
    return series.select(
        "language",
        "month",
        "actual_events",
        F.lag("actual_events", 12, 0).over(language_window).alias("baseline_events"),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_events"),
    ).filter(F.year("month") == year)


def _build_monthly_series(events: DataFrame, year: int) -> DataFrame:
    """Build a gap-filled monthly series per language through the end of ``year``.

    ``step`` is 0 in January of ``year``. ``history`` holds the training counts, which are those at
    negative steps.
    """
    counts = monthly_language_counts(events.filter(F.col("event_year") <= year))
    first_month = F.array_min(F.map_keys("series"))
    languages = pack_series(counts, ["language"], "month", "event_count")
    languages_with_history = languages.filter(F.year(first_month) < year)
    months = F.sequence(
        F.min(first_month).over(Window.partitionBy()),
        F.make_date(F.lit(year), F.lit(12), F.lit(1)),
        F.make_ym_interval(months=F.lit(1)),
    )
    step = (F.year("month") - year) * 12 + F.month("month") - 1
    return unpack_series(
        languages_with_history, months, "month", "actual_events"
    ).withColumns({"step": step, "history": F.when(step < 0, F.col("actual_events"))})


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add ``season``, each calendar month's ratio to the centred 12-month moving average."""
    window = Window.partitionBy("language").orderBy("month")
    endpoint_mean = (
        F.lag("total", 6).over(window) + F.lead("total", 6).over(window)
    ) / 2
    moving_average = (
        F.sum("total").over(window.rowsBetween(-5, 5)) + endpoint_mean
    ) / 12

    def smoothed_month_sum(value: Column) -> Column:
        month_window = Window.partitionBy("language", F.month("month"))
        return (
            F.coalesce(F.sum(value).over(month_window), F.lit(0)) + SEASON_PRIOR_EVENTS
        )

    observed = F.when(F.col("usual").isNotNull(), F.col("total"))
    return (
        series.withColumn("total", F.sum("history").over(Window.partitionBy("month")))
        .withColumn("usual", moving_average)
        .withColumn(
            "season", smoothed_month_sum(observed) / smoothed_month_sum(F.col("usual"))
        )
    )


def _exponentially_weighted_mean(value: Column, half_life: int) -> Column:
    """Return the exponentially weighted mean of ``value`` over each language's history."""
    weight = F.when(F.col("step") < 0, F.pow(2.0, (F.col("step") + 1) / half_life))
    language_window = Window.partitionBy("language")
    return F.sum(weight * value).over(language_window) / F.sum(weight).over(
        language_window
    )
