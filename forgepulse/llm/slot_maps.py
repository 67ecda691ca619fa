"""Versioned maps from virtual slots to shards, with one entry per slot regardless of data size."""

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from forgepulse.sources.storage import child_path, create_marker, exists, list_names

TOLERANCE = 0.01

_VERSION_PATTERN = re.compile(r"version-(\d+)")
_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping, where ``shards[slot]`` is a shard id from 0 to ``shard_count - 1``."""

    version: int
    shard_count: int
    shards: tuple[int, ...]

    def slots_of(self, shard: int) -> list[int]:
        return [
            slot
            for slot, assigned_shard in enumerate(self.shards)
            if assigned_shard == shard
        ]


@dataclass(frozen=True)
class SlotMapStore:
    """Directory-backed store for all versions of a slot map. Written versions are immutable."""

    spark: SparkSession
    folder: str

    def read(self, version: int) -> SlotMap:
        row = self.spark.read.parquet(self._path(version)).first()
        return SlotMap(version, row.shard_count, tuple(row.shards))

    def latest(self) -> SlotMap | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for version in sorted(self._versions(), reverse=True):
            if exists(self.spark, child_path(self._path(version), _COMMITTED)):
                return self.read(version)
        return None

    def rebalance(
        self, slot_bytes: np.ndarray, shard_count: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Rebalance the latest map for these slot sizes and commit a new version if it changed.

        Slots on removed shards are reassigned. Other slots move only until the largest and smallest
        shards differ by at most ``tolerance`` times the mean, or no single move can narrow the gap.
        """
        latest = self.latest()
        if shard_count < 1 or latest and len(latest.shards) != len(slot_bytes):
            raise ValueError(
                "a map needs at least one shard and keeps its number of slots"
            )
        shards = (
            np.array(latest.shards) if latest else np.full(len(slot_bytes), shard_count)
        )
        _place_unassigned_slots(shards, slot_bytes, shard_count)
        _rebalance_shards(shards, slot_bytes, shard_count, tolerance)
        updated_shards = tuple(shards.tolist())
        if latest and (latest.shard_count, latest.shards) == (
            shard_count,
            updated_shards,
        ):
            return latest

        version = max(self._versions(), default=0) + 1
        table = pa.table({"shard_count": [shard_count], "shards": [updated_shards]})
        self.spark.createDataFrame(table).write.parquet(self._path(version))
        create_marker(self.spark, child_path(self._path(version), _COMMITTED))
        return SlotMap(version, shard_count, updated_shards)

    def _versions(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, list_names(self.spark, self.folder))
        return [int(match[1]) for match in matches if match]

    def _path(self, version: int) -> str:
        return child_path(self.folder, f"version-{version}")


def _compute_shard_loads(
    shards: np.ndarray, slot_bytes: np.ndarray, shard_count: int
) -> np.ndarray:
    return np.bincount(shards, slot_bytes, shard_count)[:shard_count]


def _place_unassigned_slots(
    shards: np.ndarray, slot_bytes: np.ndarray, shard_count: int
) -> None:
    """Greedily place each unassigned slot on the least-loaded shard, largest slots first."""
    # Add one byte per slot so that empty slots are also spread across shards.
    weights = slot_bytes + 1
    load_heap = sorted(
        zip(_compute_shard_loads(shards, weights, shard_count), range(shard_count))
    )
    for slot in sorted(
        np.flatnonzero(shards >= shard_count), key=lambda slot: -weights[slot]
    ):
        load, shard = load_heap[0]
        shards[slot] = shard
        heapq.heapreplace(load_heap, (load + weights[slot], shard))


def _rebalance_shards(
    shards: np.ndarray, slot_bytes: np.ndarray, shard_count: int, tolerance: float
) -> None:
    """Move slots from the largest shard to the smallest, picking sizes closest to half the gap."""
    loads = _compute_shard_loads(shards, slot_bytes, shard_count)
    while (gap := np.ptp(loads)) > tolerance * loads.mean():
        source_shard = loads.argmax()
        target_shard = loads.argmin()
        candidates = np.flatnonzero(
            (shards == source_shard) & (slot_bytes > 0) & (slot_bytes < gap)
        )
        if not len(candidates):
            return
        slot = candidates[np.abs(slot_bytes[candidates] - gap / 2).argmin()]
        shards[slot] = target_shard
        loads[source_shard] -= slot_bytes[slot]
        loads[target_shard] += slot_bytes[slot]
