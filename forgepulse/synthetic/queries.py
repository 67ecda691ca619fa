"""Run the synthetic data jobs on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.events import cleaning
from forgepulse.events.queries import clean_events, flatten_events
from forgepulse.operators import sampling
from forgepulse.sources.event_log import read_events
from forgepulse.sources.storage import child_path, create_scratch_folder
from forgepulse.sources.tables import read_table
from forgepulse.synthetic import generator, topics, weights


def interpolate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return language weights for every covered year, interpolating the missing years."""
    years = spark.range(
        cleaning.FIRST_YEAR, cleaning.LAST_YEAR + 1, numPartitions=1
    ).toDF("year")
    return weights.interpolate_weights(
        read_table(spark, data_dir, "language_weights"), years
    )


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event ID, sample a type by weight and a language by its year's weights."""
    year = F.year(cleaning.event_date()).alias("year")
    events = flatten_events(spark, data_dir).select("event_id", year).distinct()
    profile = weights.read_profile(spark, data_dir)
    with_type = sampling.assign_weighted(events, profile.type_weights, "event_id")
    sampled = sampling.assign_weighted(
        with_type, profile.language_weights, "event_id", by=["year"]
    )
    return sampled.withColumnsRenamed(
        {"type": "drawn_type", "language": "drawn_language"}
    )


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean event ID, sample a topic list based on its language and year."""
    year = F.col("event_year").alias("year")
    events = (
        clean_events(spark, data_dir).select("event_id", "language", year).distinct()
    )
    return topics.assign_topics(
        events, read_table(spark, data_dir, "topic_vocabulary"), "event_id"
    )


def synthesize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic log with the real log's row count and return its flattened events."""
    folder = child_path(create_scratch_folder(spark, "synthetic"), "log")
    n_rows = read_table(spark, data_dir, "repo_events").count()
    profile = weights.read_profile(spark, data_dir)
    generator.write_synthetic_log(spark, n_rows, folder, profile=profile)
    return cleaning.flatten_events(read_events(spark, folder))
