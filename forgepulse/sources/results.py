"""Read and write named results in an output folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.text import is_blank
from forgepulse.session import run_concurrently
from forgepulse.sources.storage import child_path, exists, read_or_empty, replacing


def write_result(
    result: DataFrame, folder: str, name: str, file_format: str = "json"
) -> None:
    """Publish ``result`` to ``folder/name``, replacing only its previous version.

    If the write fails, the previous version is preserved. Each task writes its own part file. JSON
    output includes null fields, so that consumers see the same keys in every record.
    """
    with replacing(result.sparkSession, folder, name) as path:
        result.write.save(path, file_format, ignoreNullFields=False)


def write_results(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "json",
) -> None:
    """Publish several results concurrently, each under its own name."""
    run_concurrently(
        spark,
        (
            partial(write_result, df, folder, name, file_format)
            for name, df in results.items()
        ),
    )


def read_result(
    spark: SparkSession, folder: str, name: str, schema: str, file_format: str = "json"
) -> DataFrame:
    """Read a result by name, returning an empty DataFrame if it doesn't exist.

    Supports both the output of :func:`write_result` and a single ``name.json`` file containing
    JSON Lines or one JSON array, optionally pretty-printed.
    """
    path = child_path(folder, name)
    json_file = child_path(folder, f"{name}.json")
    if exists(spark, json_file) and not exists(spark, path):
        is_array = _starts_with_bracket(spark, json_file)
        return spark.read.json(json_file, schema, multiLine=is_array)
    return read_or_empty(spark, path, schema, file_format)


def _starts_with_bracket(spark: SparkSession, path: str) -> bool:
    non_blank_lines = spark.read.text(path).filter(~is_blank(F.col("value")))
    first_row = non_blank_lines.select(F.col("value").rlike(r"^\s*\[")).first()
    return bool(first_row and first_row[0])
