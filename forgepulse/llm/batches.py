"""Helpers for processing Arrow batches in bounded chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 * 2**20

_MAX_PENDING_BATCHES = 1000


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES``. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, end in _iter_group_bounds([end_offsets // CHUNK_BYTES]):
        yield texts[start:end]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    for chunk in iter_text_chunks(texts):
        for data in chunk.cast(pa.large_binary()).to_pylist():
            yield data.decode(errors="replace") if data else ""


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the parent list index of each value."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by ``key_cols`` and apply ``func`` to each group, sorted by ``sort_cols``.

    Keys must be non-null integers, and groups must be bounded in size. Unlike ``applyInArrow``,
    this moves many small groups to Python and back in one transfer.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(map(func, _iter_groups(batches, key_cols)))

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .mapInArrow(map_partition, schema)
    )


def _iter_group_bounds(columns: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(columns[0])])


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            columns = [batch[name].to_numpy() for name in key_cols]
            for start, end in _iter_group_bounds(columns):
                yield [column[start] for column in columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.get_total_buffer_size()
        if pending_bytes >= CHUNK_BYTES or len(pending) >= _MAX_PENDING_BATCHES:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
