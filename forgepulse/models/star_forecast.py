"""Next-year star count forecasts per repository, trained on historical growth."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.events.cleaning import LAST_FULL_YEAR, event_date
from forgepulse.functions.measures import exponential_decay
from forgepulse.sources.storage import materialize

HALF_LIFE_YEARS = 2.0
# Predicted yearly growth or decline is clipped to a factor of e^5.
MAX_LOG_GROWTH = 5.0

# Typical fraction of the year elapsed when the peak star count is observed.
_PEAK_TIME = 0.6
# Added to every age, so that a repository seen only once has a finite growth rate.
_MIN_AGE_YEARS = 0.1


def repo_star_forecast(
    events: DataFrame,
    year: int = LAST_FULL_YEAR,
    half_life_years: float = HALF_LIFE_YEARS,
) -> DataFrame:
    """Predict the peak star count in ``year`` for each repository name seen in the prior year.

    A linear regression predicts the change in log stars. It is trained on all pairs of consecutive
    years before ``year``, so ``actual_stars`` is held out. Sample weights decay with a half-life of
    ``half_life_years``. Without training data, it predicts no change.
    """
    history = materialize(
        _build_repo_year_snapshots(events.filter(F.col("event_year") <= year))
    )
    examples = history.filter(
        (F.col("year") <= year - 2) & F.col("next_stars").isNotNull()
    ).select(
        _feature_vector(),
        (F.log1p("next_stars") - F.log1p("stars")).alias("label"),
        exponential_decay(year - 2 - F.col("year"), half_life_years).alias("weight"),
    )
    current = history.filter(F.col("year") == year - 1).select("*", _feature_vector())
    if examples.isEmpty():
        current = current.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            solver="normal", regParam=0.001, weightCol="weight"
        )
        current = regression.fit(examples).transform(current)
    log_growth = F.least(
        F.greatest("prediction", F.lit(-MAX_LOG_GROWTH)), F.lit(MAX_LOG_GROWTH)
    )
    return current.select(
        "repo_name",
        F.col("stars").alias("current_stars"),
        F.col("next_stars").alias("actual_stars"),
        F.greatest(F.expm1(F.log1p("stars") + log_growth), F.lit(0.0)).alias(
            "predicted_stars"
        ),
    )


def _build_repo_year_snapshots(events: DataFrame) -> DataFrame:
    """Build a year-end snapshot per repository name and year, with the next year's star count."""
    fractional_year = F.col("event_year") + F.dayofyear(event_date()) / 366
    repo_window = Window.partitionBy("repo_name").orderBy("year")
    return (
        events.filter(F.col("stars") >= 0)
        .groupBy("repo_name", F.col("event_year").alias("year"))
        .agg(
            F.max("stars").alias("stars"),
            F.min("stars").alias("fewest_stars"),
            F.min(fractional_year).alias("first_seen"),
            F.max(fractional_year).alias("last_seen"),
            F.count("*").alias("events"),
        )
        .withColumns(
            {
                "fewest_stars": F.min("fewest_stars").over(repo_window),
                "first_seen": F.min("first_seen").over(repo_window),
                "next_stars": F.max("stars").over(repo_window.rangeBetween(1, 1)),
            }
        )
    )


def _feature_vector() -> Column:
    stars = F.col("stars")
    age = F.col("last_seen") - F.col("first_seen") + _MIN_AGE_YEARS
    horizon = F.col("year") + 1 + _PEAK_TIME - F.col("last_seen")
    age_growth = F.log1p(horizon / age)
    trend_growth = F.log1p(
        (stars - F.col("fewest_stars")) / age * horizon / (stars + 1.0)
    )
    is_unstarred = (stars == 0).cast("double")
    values = F.array(
        F.log1p(stars),
        F.log1p("events"),
        age_growth,
        trend_growth,
        is_unstarred,
        is_unstarred * age_growth,
    )
    return array_to_vector(values).alias("features")
