"""Read and write the event log as JSON Lines, one nested event per line."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.sources.storage import file_stream


def read_events(
    spark: SparkSession, path: str, schema: str = schemas.EVENT
) -> DataFrame:
    """Read events from a log file or a folder of log files.

    Missing fields and values of the wrong type are null. An unparseable line becomes an all-null
    row, which cleaning removes and the cleaning report counts. This uses Spark's built-in JSON
    reader, which is faster than the strict archive parser but accepts some malformed lines.
    """
    return spark.read.schema(schema).json(path)


def stream_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log files that land in ``folder`` as a stream."""
    return file_stream(spark, files_per_batch).schema(schemas.EVENT).json(folder)


def write_events(events: DataFrame, folder: str) -> None:
    """Write nested events as a new log. Fails if ``folder`` already exists."""
    events.write.json(folder, ignoreNullFields=False)
