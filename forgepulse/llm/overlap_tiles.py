"""Task-level processing of one Jaccard join tile: a left and a right block of documents.

A tile's rows are sorted by ``fragment``, ``on_right`` and ``doc_id``. A block that is compared with
itself has only left rows, which then serve as both sides.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forgepulse.llm.batches import build_list_array, flatten_lists

_SHINGLE_BATCH_SIZE = 4096


class SimilarPairs(NamedTuple):
    """A tile's ``members``, with the two row indexes and the ``overlap`` of each matching pair."""

    members: pa.RecordBatch
    first: np.ndarray
    second: np.ndarray
    overlap: np.ndarray


def partial_overlaps(fragment: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``segment`` with ``overlaps``: this fragment's shared shingle counts.

    Each left row gets one count per right row.
    """
    num_left, right_start = _tile_side_bounds(fragment)
    num_rows = len(fragment)
    hashes, row_indexes = flatten_lists(fragment["segment"])
    order = np.argsort(hashes)
    hashes = hashes[order]
    row_indexes = row_indexes[order]
    shingle_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)

    overlaps = np.zeros((num_left, num_rows - right_start), np.int32)
    batch_offsets = np.flatnonzero(np.diff(shingle_ids // _SHINGLE_BATCH_SIZE)) + 1
    for columns, rows in zip(
        np.split(shingle_ids, batch_offsets), np.split(row_indexes, batch_offsets)
    ):
        columns = columns % _SHINGLE_BATCH_SIZE
        incidence = np.zeros((num_rows, columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlaps += (incidence[:num_left] @ incidence[right_start:].T).astype(np.int32)

    lengths = (np.arange(num_rows) < num_left) * (num_rows - right_start)
    field_index = fragment.schema.get_field_index("segment")
    return fragment.set_column(
        field_index, "overlaps", build_list_array(overlaps.ravel(), lengths)
    )


def sum_overlaps(
    tile: pa.RecordBatch, threshold: Fraction, num_fragments: int
) -> SimilarPairs:
    """Sum each pair's partial overlaps, and keep the pairs that meet the similarity threshold."""
    members = tile.slice(0, len(tile) // num_fragments)
    num_left, right_start = _tile_side_bounds(members)
    shape = (num_fragments, num_left, len(members) - right_start)
    overlaps = (
        tile["overlaps"].flatten().to_numpy().reshape(shape).sum(axis=0, dtype=np.int64)
    )
    sizes = members["size"].to_numpy()
    unions = sizes[:num_left, None] + sizes[None, right_start:] - overlaps
    first, second = np.nonzero(
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    is_canonical = first < second + right_start
    first = first[is_canonical]
    second = second[is_canonical]
    return SimilarPairs(members, first, second + right_start, overlaps[first, second])


def as_pairs(links: SimilarPairs) -> pa.RecordBatch:
    """Return ``a, b, similarity`` for every link, with ``a < b``."""
    ids = links.members["doc_id"].to_numpy()
    sizes = links.members["size"].to_numpy()
    endpoints = ids[links.first], ids[links.second]
    similarity = links.overlap / (
        sizes[links.first] + sizes[links.second] - links.overlap
    )
    columns = [np.minimum(*endpoints), np.maximum(*endpoints), similarity]
    return pa.record_batch(columns, ["a", "b", "similarity"])


def as_forest(links: SimilarPairs) -> pa.RecordBatch:
    """Return ``doc_id, root, links`` per linked member, preserving connectivity in far fewer rows.

    ``root`` represents the member's component within the tile. ``links`` counts its neighbors,
    including all their ``copies``.
    """
    ids = links.members["doc_id"].to_numpy()
    copies = links.members["copies"].to_numpy()
    endpoints = np.concatenate([links.first, links.second])
    neighbors = np.concatenate([links.second, links.first])
    roots = np.arange(len(ids))
    while (roots[links.first] != roots[links.second]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
        roots = roots[roots]
    counts = np.bincount(endpoints, copies[neighbors], len(ids)).astype(np.int64)
    is_linked = counts > 0
    columns = [ids[is_linked], ids[roots[is_linked]], counts[is_linked]]
    return pa.record_batch(columns, ["doc_id", "root", "links"])


def _tile_side_bounds(batch: pa.RecordBatch) -> tuple[int, int]:
    """Return the number of left rows and the index at which the right rows start."""
    if batch["left_block"][0] == batch["right_block"][0]:
        return len(batch), 0
    num_left = batch["on_right"].false_count
    return num_left, num_left
