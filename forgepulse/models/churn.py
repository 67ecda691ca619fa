"""Churn prediction for active users."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import CONTRIBUTION_TYPES
from forgepulse.events.cleaning import LAST_FULL_YEAR, event_date
from forgepulse.functions.measures import exponential_decay
from forgepulse.sources.storage import materialize

HALF_LIFE_YEARS = 1.0


def contributor_churn(
    events: DataFrame,
    year: int = LAST_FULL_YEAR,
    half_life_years: float = HALF_LIFE_YEARS,
) -> DataFrame:
    """Predict the probability that each user active in the prior year has no events in ``year``.

    A logistic regression is trained on all years whose labels were known before ``year`` began, so
    the returned ``churned`` values are held out. To account for drift, sample weights decay with a
    half-life of ``half_life_years``. If either class is missing from the training data, all users
    get its smoothed churn rate.
    """
    history = materialize(
        _build_user_year_history(events.filter(F.col("event_year") <= year))
    )
    examples = history.filter(F.col("year") <= year - 2)
    current = history.filter(F.col("year") == year - 1)
    churned, retained = examples.agg(
        F.count_if("churned"), F.count_if(~F.col("churned"))
    ).first()

    if churned and retained:
        training = examples.select(
            _feature_vector(),
            F.col("churned").cast("double").alias("label"),
            exponential_decay(year - 2 - F.col("year"), half_life_years).alias(
                "weight"
            ),
        )
        regression = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-4, weightCol="weight"
        )
        model = regression.fit(training)
        current = model.transform(current.select("*", _feature_vector()))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((churned + 1) / (churned + retained + 2))
    return current.select(
        "username",
        F.col("events").alias("recent_events"),
        "churned",
        probability.alias("churn_probability"),
    )


def _build_user_year_history(events: DataFrame) -> DataFrame:
    """Build year-end features and a next-year churn label for each user and active year."""
    user_window = Window.partitionBy("username").orderBy("year")
    prev_year = user_window.rangeBetween(-1, -1)
    next_year = user_window.rangeBetween(1, 1)
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("date"))
    return (
        events.filter(F.col("username").isNotNull())
        .withColumn("date", event_date())
        .groupBy("username", F.col("event_year").alias("year"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type").isin(*CONTRIBUTION_TYPES)).alias(
                "contributions"
            ),
            F.bit_count(F.bit_or(month_bit)).alias("active_months"),
            F.dayofyear(F.max("date")).alias("last_day"),
        )
        .withColumns(
            {
                "prev_events": F.coalesce(F.max("events").over(prev_year), F.lit(0)),
                "all_events": F.sum("events").over(user_window),
                "active_years": F.count("*").over(user_window),
                "tenure": F.col("year") - F.min("year").over(user_window) + 1,
                "churned": F.count("*").over(next_year) == 0,
            }
        )
    )


def _feature_vector() -> Column:
    count_cols = ("events", "active_months", "prev_events", "all_events", "tenure")
    values = F.array(
        *map(F.log1p, count_cols),
        F.col("last_day") / 366,
        F.col("contributions") / F.col("events"),
        F.col("active_years") / F.col("tenure"),
    )
    return array_to_vector(values).alias("features")
