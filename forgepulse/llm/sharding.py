"""Size-balanced sharding based on a fixed set of virtual slots.

Each document is permanently assigned to one of thousands of slots by hashing its id. A small,
versioned map assigns slots to shards. When the corpus or the shard count changes, only a few slots
are reassigned, and all other documents keep their shard.

A hot id, one with several times the rows of an average slot, would overload a single task and
shard. Its rows are distributed round-robin across all slots, starting at the slot it hashes to.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.expressions import empty_if_null
from forgepulse.llm.rows import document_key, number_duplicates, pack_rows, unpack_rows
from forgepulse.llm.slot_maps import SlotMap, SlotMapStore
from forgepulse.sources.storage import materialize

NUM_SLOTS = 4096
MAX_SLOTS = 2**18

# An id is hot if its row count exceeds both this multiple of the per-slot mean and this minimum.
_HOT_SLOTS = 4
_MIN_HOT_ROWS = 32


class _SlotAssignment(NamedTuple):
    rows: DataFrame
    slot_bytes: np.ndarray
    slot_rows: np.ndarray


def virtual_slot(slots: int = NUM_SLOTS) -> Column:
    """Return a document's default slot by hashing its id, or its text if the id is null."""
    return F.pmod(_document_hash(), F.lit(slots)).cast("int")


def assign_shards(
    docs: DataFrame, map_dir: str, shard_count: int, slots: int = NUM_SLOTS
) -> DataFrame:
    """Add ``size, virtual_slot, shard, position, map_version`` to every row.

    Creates or rebalances the slot map in ``map_dir``. ``size`` is the text length in UTF-8 bytes
    plus 1 for a separator, so null text has size 1. Documents are never split, so one that exceeds
    the target shard size produces an oversized shard.

    ``position`` is a contiguous, zero-based index within each shard, ordered by slot, id and text
    hash. Duplicate rows are kept. Sorting is per slot rather than per shard, so choose ``slots``
    such that one task can sort a few of them. A map is written even for empty input. Existing
    columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    rows, slot_bytes, slot_rows = _assign_slots(docs, slots)
    slot_map = SlotMapStore(spark, map_dir).rebalance(slot_bytes, shard_count)

    layout = F.broadcast(spark.createDataFrame(_build_slot_layout(slot_map, slot_rows)))
    index_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key")) - 1
    )
    sharded = (
        rows.withColumn("place", index_in_slot)
        .join(layout, "virtual_slot")
        .withColumns(
            {
                "position": F.col("start") + F.col("place"),
                "map_version": F.lit(slot_map.version),
            }
        )
    )
    return unpack_rows(
        sharded, "size", "virtual_slot", "shard", "position", "map_version"
    )


def write_slots(docs: DataFrame, path: str, slots: int = NUM_SLOTS) -> None:
    """Append documents to a table partitioned by slot, so rebalancing never rewrites data."""
    with_slots = unpack_rows(_assign_slots(docs, slots).rows, "virtual_slot")
    with_slots.hint("rebalance", "virtual_slot").write.parquet(
        path, "append", "virtual_slot"
    )


def read_shard(
    spark: SparkSession, path: str, slot_map: SlotMap, shard: int
) -> DataFrame:
    """Read one shard of a table written by :func:`write_slots`, using partition pruning."""
    return spark.read.parquet(path).filter(
        F.col("virtual_slot").isin(slot_map.slots_of(shard))
    )


def _document_hash() -> Column:
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(id_hash)


def _assign_slots(docs: DataFrame, slots: int) -> _SlotAssignment:
    """Pack rows with ``key, size, virtual_slot``. Only skewed slots need checking for hot ids."""
    if not 1 <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")
    size = F.octet_length(empty_if_null("text")).cast("bigint") + 1
    rows = pack_rows(
        docs,
        lot=_document_hash(),
        key=document_key(),
        size=size,
        virtual_slot=virtual_slot(slots),
    )
    assignment = _collect_slot_stats(rows, slots)
    skew_threshold = max(_MIN_HOT_ROWS, int(_HOT_SLOTS * assignment.slot_rows.mean()))
    skewed_slots = np.flatnonzero(assignment.slot_rows > skew_threshold).tolist()
    if not skewed_slots:
        return assignment

    key_counts = (
        rows.filter(F.col("virtual_slot").isin(skewed_slots)).groupBy("lot").count()
    )
    hot_keys = materialize(
        key_counts.filter(F.col("count") > skew_threshold).select("lot")
    )
    round_robin_slot = ((F.col("virtual_slot") + F.col("copy")) % slots).cast("int")
    return _collect_slot_stats(
        number_duplicates(rows, hot_keys, ["key"]).withColumn(
            "virtual_slot", round_robin_slot
        ),
        slots,
    )


def _collect_slot_stats(rows: DataFrame, slots: int) -> _SlotAssignment:
    slot_bytes, slot_rows = np.zeros((2, slots), np.int64)
    totals = rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, total_size, count in totals.collect():
        slot_bytes[slot], slot_rows[slot] = total_size, count
    return _SlotAssignment(rows, slot_bytes, slot_rows)


def _build_slot_layout(slot_map: SlotMap, slot_rows: np.ndarray) -> pa.Table:
    """Return each slot's shard and its starting row offset within that shard."""
    shard_rows = [0] * slot_map.shard_count
    starts = []
    for shard, count in zip(slot_map.shards, slot_rows.tolist()):
        starts.append(shard_rows[shard])
        shard_rows[shard] += count
    slots = np.arange(len(starts), dtype=np.int32)
    shards = np.array(slot_map.shards, np.int32)
    return pa.table({"virtual_slot": slots, "shard": shards, "start": starts})
