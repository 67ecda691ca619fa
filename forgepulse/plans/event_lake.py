"""Validate the raw event log into a year-partitioned lake table and quarantine invalid rows.

A single pass over the log writes both tables as two zones of ``<folder>/events``::

    zone=lake/outcome=stored/event_year=2024/
    zone=quarantine/outcome=bad_time/...
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.events.cleaning import FIRST_YEAR, LAST_YEAR, event_date
from forgepulse.sources.storage import child_path, replacing

STORED = "stored"

_LAKE, _QUARANTINE = "lake", "quarantine"
_PARTITION_COLUMNS = ("zone", "outcome", "event_year")


def validate_events(
    raw_events: DataFrame, min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR
) -> DataFrame:
    """Add an ``outcome`` column to nested events: the first failed check, or ``"stored"``.

    ``event_year`` is populated only for events that reach the year range check.
    """
    year = F.year(event_date())
    rejection_reason = (
        F.when(F.col("repo.language").isNull(), "no_language")
        .when(F.col("created_at").isNull(), "no_time")
        .when(F.col("repo.name").isNull(), "no_repo_name")
        .when(year.isNull(), "bad_time")
    )
    in_range_outcome = F.when(F.col("event_year").between(min_year, max_year), STORED)
    return (
        raw_events.withColumn("outcome", rejection_reason)
        .withColumn("event_year", F.when(F.col("outcome").isNull(), year))
        .withColumn(
            "outcome",
            F.coalesce("outcome", in_range_outcome, F.lit("year_out_of_range")),
        )
    )


def load_event_lake(
    raw_events: DataFrame,
    folder: str,
    min_year: int = FIRST_YEAR,
    max_year: int = LAST_YEAR,
) -> None:
    """Write every log row, with all its columns, to the lake or the quarantine table.

    Both tables are replaced together, and only after the write completes.
    """
    zone = F.when(F.col("outcome") == STORED, _LAKE).otherwise(_QUARANTINE)
    routed = validate_events(raw_events, min_year, max_year).withColumn("zone", zone)
    with replacing(raw_events.sparkSession, folder, "events") as path:
        # Rebalance to avoid one small file per task per year. Large partitions are still split.
        routed.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
            *_PARTITION_COLUMNS
        ).parquet(path)


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid events. Filtering on ``event_year`` enables partition pruning."""
    return (
        _read_all_zones(spark, folder)
        .filter(F.col("zone") == _LAKE)
        .drop("zone", "outcome")
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows with their rejection ``reason``."""
    rejected = _read_all_zones(spark, folder).filter(F.col("zone") == _QUARANTINE)
    return rejected.drop("zone").withColumnRenamed("outcome", "reason")


def describe_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct ids in both tables, by outcome and year."""
    return (
        _read_all_zones(spark, folder)
        .groupBy("outcome", "event_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


def _read_all_zones(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{schemas.EVENT}, zone string, outcome string, event_year int"
    return spark.read.schema(schema).parquet(child_path(folder, "events"))
