"""Stateful streaming jobs that emit results immediately and update them as late events arrive.

Spark's session windows and stream-stream outer joins emit a row only after the watermark has passed
it, and they keep all state for a key in one task. Jobs built on this module also emit open
(provisional) rows, and store state between batches in a table that ordinary, skew-resistant query
plans can process::

    results/batch=N     the rows finalized by batch N, and those still open after it
    carried/batch=N     the state needed to recompute the open rows
    set_aside/batch=N   rejected lines from archives that arrived after those of a later hour
    journal             the last committed batch and its latest archive hour

A retried batch starts from the same stored state, so it writes the same rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.dates import HOUR_SECONDS, archive_hour
from forgepulse.sources.journal import Journal
from forgepulse.sources.storage import child_path, empty_table, persisted
from forgepulse.streaming.live_events import MAX_DELAY_HOURS, accepted_events, set_aside
from forgepulse.streaming.runner import start_stream, write_batch

OUT_OF_ORDER = "out_of_order"


class BatchContext(NamedTuple):
    """Micro-batch context. ``horizon`` is the watermark: the earliest event time still accepted."""

    folder: str
    batch: int
    horizon: Column


@dataclass(frozen=True)
class WatermarkJob:
    """A stateful streaming job defined by four DataFrame transformations.

    ``evidence`` reduces accepted events to state rows, per ``archive_hour``.
    ``assess`` takes the new and previous state, and adds ``is_open`` and any columns ``report``
    needs to build result rows. ``condense`` optionally compacts the open state before it is stored
    for the next batch.
    """

    evidence: Callable[[DataFrame], DataFrame]
    assess: Callable[[DataFrame, BatchContext], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    result_schema: str
    condense: Callable[[DataFrame, BatchContext], DataFrame] = lambda state, _: state

    def start(
        self, lines: DataFrame, folder: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of archive lines."""
        sink = lines.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._advance(batch_df, batch_id, folder)
        )
        return start_stream(
            lines.sparkSession, sink, child_path(folder, "checkpoint"), interval
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the current results. Rows marked ``is_open`` can still change."""
        schema = f"{self.result_schema}, is_open boolean"
        if not (last_commit := Journal(spark, child_path(folder, "journal")).read()):
            return empty_table(spark, schema)
        results = spark.read.schema(f"{schema}, batch bigint").parquet(
            child_path(folder, "results")
        )
        was_finalized = (F.col("batch") < last_commit["batch"]) & ~F.col("is_open")
        return results.filter(
            was_finalized | (F.col("batch") == last_commit["batch"])
        ).drop("batch")

    def _advance(self, lines: DataFrame, batch_id: int, folder: str) -> None:
        spark = lines.sparkSession
        journal = Journal(spark, child_path(folder, "journal"))
        if (last_commit := journal.read()) and last_commit["batch"] >= batch_id:
            return
        arrival_hour = F.unix_seconds("archive_hour")
        with persisted(self.evidence(accepted_events(lines))) as new_state:
            min_hour, max_hour = new_state.agg(
                F.min(arrival_hour), F.max(arrival_hour)
            ).first()
            if max_hour is None:
                return
            if last_commit and min_hour < last_commit["hour"]:
                set_aside(
                    _select_out_of_order_lines(lines, last_commit["hour"]),
                    folder,
                    batch_id,
                )
                new_state, max_hour = new_state.filter(
                    arrival_hour >= last_commit["hour"]
                ), max(max_hour, last_commit["hour"])
            state = new_state.drop("archive_hour")
            if last_commit:
                previous_state_path = child_path(
                    child_path(folder, "carried"), f"batch={last_commit['batch']}"
                )
                state = state.union(
                    spark.read.schema(state.schema).parquet(previous_state_path)
                )
            watermark = F.timestamp_seconds(
                F.lit(max_hour - MAX_DELAY_HOURS * HOUR_SECONDS)
            )
            self._settle(state, BatchContext(folder, batch_id, watermark))
        journal.write({"batch": batch_id, "hour": max_hour})

    def _settle(self, state: DataFrame, context: BatchContext) -> None:
        with persisted(self.assess(state, context)) as evaluated:
            next_state = self.condense(evaluated.filter("is_open"), context).select(
                *state.columns
            )
            for name, df in (
                ("results", self.report(evaluated)),
                ("carried", next_state),
            ):
                write_batch(df, child_path(context.folder, name), context.batch)


def _select_out_of_order_lines(lines: DataFrame, last_committed_hour: int) -> DataFrame:
    """Return lines from earlier archive hours, whose events could belong to finalized rows."""
    late_lines = lines.filter(
        F.unix_seconds(archive_hour(F.col("file_name"))) < last_committed_hour
    )
    return late_lines.withColumn("reason", F.lit(OUT_OF_ORDER))
