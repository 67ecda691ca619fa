"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.sources.storage import child_path, file_stream, read_or_empty


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing ``optional`` table is read as empty."""
    path = child_path(data_dir, f"{name}.parquet")
    if optional:
        return read_or_empty(spark, path, schemas.TABLES[name], "parquet")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    # A streaming source path must be a folder or a glob; this glob matches a file or a folder.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    return (
        file_stream(spark, files_per_batch)
        .schema(schemas.TABLES[name])
        .parquet(pattern)
    )
