"""Utilities for Hadoop-compatible file systems and shared scratch space for intermediate tables."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUPERSEDED = "_superseded"

_SAFE_NAME_PATTERN = re.compile(r"\w[\w.=-]*")
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting unsafe names to prevent path traversal."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain file or folder name: {name!r}")
    return posixpath.join(folder, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. Creation is atomic because the file is empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` already exists."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if exists(spark, target) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder/name`` only if the block succeeds.

    Any previous version is moved to ``folder/_superseded``, which Spark's readers skip and a
    retention job may expire.
    """
    target = child_path(folder, name)
    attempt_id = uuid.uuid4().hex
    staging_path = child_path(folder, f"_draft-{attempt_id}")
    try:
        yield staging_path
    except BaseException:
        _delete_scratch_folder(spark, staging_path)
        raise
    if exists(spark, target):
        move(
            spark,
            target,
            child_path(child_path(folder, SUPERSEDED), f"{name}-{attempt_id}"),
        )
    move(spark, staging_path, target)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Catalyst prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read ``path``, or return an empty DataFrame with the same schema if it doesn't exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.load(path, file_format, schema)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, oldest first.

    By default, all new files are read in a single micro-batch.
    """
    # Spark would skip files over a week older than the newest one, which loses backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted on application exit."""
    folder = child_path(_get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in shared scratch space and read the table back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also lets
    downstream steps prune columns and choose join strategies from the table's actual size.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.parquet(child_path(folder, "rows"))
    table = spark.read.schema(rows.schema).parquet(child_path(folder, "rows"))
    _scratch_tables[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables from :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so loops don't need to special-case their first iteration.
    """
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            _delete_scratch_folder(table.sparkSession, folder)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgepulse-"))
    return sc.getCheckpointDir()
