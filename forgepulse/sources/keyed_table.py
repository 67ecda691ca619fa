"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.operators.joins import broadcast_if_small, split_by_keys
from forgepulse.sources.journal import Journal
from forgepulse.sources.storage import child_path, empty_table, list_names, stored_bytes

# A partition's layers as (folder, size in bytes) pairs, oldest first.
Layers = list[tuple[str, int]]

# A layer is compacted only once the newer layers total this fraction of its size.
_COMPACTION_RATIO = 0.25

# Above this total delta size, the changed keys are unlikely to be broadcast.
_LARGE_CHANGES_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    Rows are hash-partitioned into ``partitions`` by their key, or by ``locality``, a SQL expression
    over the key that co-locates keys that tend to change together. A write appends a layer to each
    affected partition and is committed once the journal records it. Data files are immutable, so
    an interrupted write loses no data and each DataFrame reads a consistent snapshot.

    When a partition exceeds ``max_layers``, its small recent layers are compacted. Large older
    layers are rewritten only once the accumulated changes are comparable in size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    locality: str | None = None
    partitions: int = 16
    max_layers: int = 8

    def progress(self) -> dict:
        """Return the input progress metadata, which is committed atomically with the data."""
        return self._state()["progress"]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._overlay(list(self._state()["layers"].values()))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for the non-null ``keys``, scanning only their partitions."""
        state = self._state()
        keys = keys.select(*self.key)
        if not state["layers"]:
            return empty_table(self.spark, self.schema)
        partition_ids = keys.select(self._partition(state)).distinct().collect()
        layers = [
            layer
            for (part,) in partition_ids
            for layer in state["layers"].get(str(part), [])
        ]
        return self._latest(
            self._rows(layers).join(broadcast_if_small(keys), keys.columns, "semi")
        )

    def replace(self, rows: DataFrame, **progress) -> None:
        """Overwrite the table with ``rows`` and its progress metadata with ``progress``."""
        self._write(rows, self._state() | {"layers": {}, "progress": progress})

    def upsert(self, rows: DataFrame, **progress) -> None:
        """Insert ``rows``, replacing all stored rows with the same key, and record ``progress``."""
        state = self._state()
        state = self._write(rows, state | {"progress": state["progress"] | progress})
        layers_to_compact = []
        for layers in state["layers"].values():
            if len(layers) > self.max_layers:
                start = _find_compaction_start(layers)
                layers_to_compact += layers[start:]
                del layers[start:]
        if layers_to_compact:
            self._write(self._latest(self._rows(layers_to_compact)), state)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders that a retention job may expire between runs."""
        live_layers = {
            name for layers in self._state()["layers"].values() for name, _ in layers
        }
        write_ids = list_names(self.spark, self._folder())
        stored_layers = (
            name for write_id in write_ids for name in self._layers_of(write_id)
        )
        return [self._folder(name) for name in stored_layers if name not in live_layers]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, child_path(self.path, "journal"))

    def _state(self) -> dict:
        initial_state = {
            "version": 0,
            "partitions": self.partitions,
            "layers": {},
            "progress": {},
        }
        return self._journal.read() or initial_state

    def _partition(self, state: dict) -> Column:
        hash_columns = [F.expr(self.locality)] if self.locality else self.key
        return F.pmod(F.xxhash64(*hash_columns), F.lit(state["partitions"]))

    def _write(self, rows: DataFrame, state: dict) -> dict:
        state["version"] += 1
        write_id = f"{state['version']:010d}-{uuid.uuid4().hex[:8]}"
        metadata_columns = {
            "_part": self._partition(state),
            "_version": F.lit(state["version"]),
        }
        output_df = rows.withColumns(metadata_columns)
        # Splitting large partitions requires adaptive execution, which is off in stateful streams.
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            output_df = output_df.hint("rebalance", "_part")
        output_df.write.partitionBy("_part").parquet(self._folder(write_id))
        for name in self._layers_of(write_id):
            layer = name, stored_bytes(self.spark, self._folder(name))
            state["layers"].setdefault(name.rpartition("=")[2], []).append(layer)
        self._journal.write(state)
        return state

    def _folder(self, *names: str) -> str:
        return posixpath.join(self.path, "data", *names)

    def _layers_of(self, write_id: str) -> list[str]:
        names = list_names(self.spark, self._folder(write_id))
        return [f"{write_id}/{name}" for name in names if name.startswith("_part=")]

    def _rows(self, layers: Iterable[tuple[str, int]]) -> DataFrame:
        schema = f"{self.schema}, _version int"
        if folders := [self._folder(name) for name, _ in layers]:
            return self.spark.read.schema(schema).parquet(*folders)
        return empty_table(self.spark, schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _overlay(self, partitions: list[Layers]) -> DataFrame:
        """Return each key's rows from the newest layer that contains it.

        Unchanged partitions are read without a shuffle, as are the other partitions' base layers
        if the changed keys can be broadcast. For larger deltas, only the base rows that may have
        changed are shuffled.
        """
        unchanged = self._rows(layers[0] for layers in partitions if len(layers) == 1)
        base = self._rows(layers[0] for layers in partitions if len(layers) > 1)
        delta_layers = [layer for layers in partitions for layer in layers[1:]]
        changes = self._rows(delta_layers)
        if sum(size for _, size in delta_layers) > _LARGE_CHANGES_BYTES:
            base, unmatched = split_by_keys(base, changes.select(*self.key))
            unchanged = unchanged.union(unmatched)
        join_condition = [
            F.col(f"base.{c}").eqNullSafe(F.col(f"changes.{c}")) for c in self.key
        ]
        retained = base.alias("base").join(
            changes.alias("changes"), join_condition, "left_anti"
        )
        return unchanged.union(retained).drop("_version").union(self._latest(changes))


def _find_compaction_start(layers: Layers) -> int:
    sizes = [size for _, size in layers]
    candidates = (
        i
        for i, size in enumerate(sizes)
        if sum(sizes[i + 1 :]) >= _COMPACTION_RATIO * size
    )
    return next(candidates, len(layers) - 2)
