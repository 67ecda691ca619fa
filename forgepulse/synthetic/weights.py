"""Weight tables that control the distributions in a synthetic event log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.measures import sum_or_zero
from forgepulse.sources.tables import read_table


class Profile(NamedTuple):
    """Four small lookup tables whose schemas are defined under the same names in ``schemas.TABLES``."""

    year_weights: DataFrame
    language_weights: DataFrame
    type_weights: DataFrame
    topic_vocabulary: DataFrame


def read_profile(spark: SparkSession, data_dir: str) -> Profile:
    """Read a profile from the tables in a data directory."""
    return Profile(*(read_table(spark, data_dir, name) for name in Profile._fields))


def interpolate_weights(
    weights: DataFrame, years: DataFrame, key_col: str = "language"
) -> DataFrame:
    """Interpolate weights for each ``year`` in ``years`` from a sparse weights table.

    Years between two known years are linearly interpolated, treating a key missing from either one
    as weight 0. Years outside the known range use the weights of the nearest known year.
    """
    year = F.col("year")
    lower_year = F.col("before")
    upper_year = F.col("after")
    all_years = (
        years.select(year, F.lit(True).alias("is_wanted"))
        .unionByName(
            weights.select(year, year.alias("known")), allowMissingColumns=True
        )
        .groupBy(year)
        .agg(F.max("is_wanted").alias("is_wanted"), F.max("known").alias("known"))
    )
    prev_known = F.max("known").over(Window.orderBy(year))
    next_known = F.min("known").over(Window.orderBy(year.desc()))
    year_bounds = all_years.withColumns(
        {
            "before": F.coalesce(prev_known, next_known),
            "after": F.coalesce(next_known, prev_known),
        }
    ).filter("is_wanted")

    endpoints = year_bounds.withColumn(
        "end", F.explode(F.array_distinct(F.array(lower_year, upper_year)))
    )
    start_weight = sum_or_zero(F.when(F.col("end") == lower_year, F.col("weight")))
    end_weight = sum_or_zero(F.when(F.col("end") == upper_year, F.col("weight")))
    fraction = F.coalesce(
        F.try_divide(year - lower_year, upper_year - lower_year), F.lit(0.0)
    )
    return (
        endpoints.join(weights.withColumnRenamed("year", "end"), "end")
        .groupBy(year, lower_year, upper_year, key_col)
        .agg((start_weight + fraction * (end_weight - start_weight)).alias("weight"))
        .select(year.cast("int"), key_col, "weight")
    )
