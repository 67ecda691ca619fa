"""Start streaming queries with the Spark configuration the jobs require."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import replacing

# No job waits for a watermark to emit rows, so no-data micro-batches are unnecessary.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Keep state that grows with the data on disk in RocksDB, and checkpoint only the changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


def start_stream(
    spark: SparkSession,
    sink: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming query.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = _STREAM_SETTINGS | (_LARGE_STATE_SETTINGS if large_state else {})
    # A query copies the session configuration at startup, so start queries one at a time.
    with _START_LOCK, _override_settings(spark, settings):
        return (
            sink.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Atomically write ``df`` as the ``batch=N`` partition of a Parquet table.

    A retried batch overwrites the output of the previous attempt.
    """
    with replacing(df.sparkSession, table_path, f"batch={batch_id}") as staging_path:
        df.write.parquet(staging_path)


def upsert_sink(aggregate: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a sink that upserts the changed rows of a streaming aggregate.

    The rows are totals, not increments, so retries are idempotent.
    """
    return aggregate.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(updates)
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
