"""Per-document shingle profiles for the prefix-filtered Jaccard similarity join.

Two sets with similarity t must overlap in their **prefixes**, the rarest ``1 - t`` of their
shingles. Building the prefixes requires corpus-wide shingle frequencies. Documents are hashed into
partitions of bounded size. Each partition emits one packed message of partial counts per hash
range, and receives the totals for shingles that occur more than once. A shingle present in every
document therefore costs one entry per partition rather than one per document.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.batches import build_list_array, flatten_lists, iter_text_chunks
from forgepulse.llm.expressions import empty_if_null
from forgepulse.llm.shingles import shingle_sets

PART_BYTES = 4 * 2**20

_ROW_BYTES = 64
_HOT_SHINGLE_LOG_FREQUENCY = 7
_ANCHOR_LEVELS = 200
_COUNTS_SCHEMA = "part int, hash_range int, keys array<int>, counts array<int>"
_TOTALS_SCHEMA = "part int, hash_range int, keys array<int>, commonness array<tinyint>"
_PROFILES_SCHEMA = """
    doc_id bigint, size bigint, digest binary, shared bigint, typicality double,
    anchor bigint, prefix array<bigint>, segments array<array<bigint>>
"""


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction, fragments: int
) -> DataFrame:
    """Return one profile row per document. Document ids must be unique and non-null.

    - ``size``: the number of distinct shingles.
    - ``digest``: a 128-bit hash of the shingle set.
    - ``typicality``: the mean log document frequency of the shingles.
    - ``shared``: the number of shingles that also occur in other documents.
    - ``segments``: the shared shingles, as one array per fragment of the hash space.
    - ``prefix``: the shared shingles in the document's prefix, rarest first.
    - ``anchor``: a blocking key that near-duplicates tend to share.

    All of these except ``size`` are null if too many shingles are unique for any match to exist.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(total_bytes / PART_BYTES))
    schema = StructType.fromDDL(_PROFILES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def count_shingles(part: pa.Table) -> pa.Table:
        hashes, _ = _partition_shingle_sets(part, width)
        return _build_count_messages(
            part["part"][0], _encode_hashes(hashes, num_partitions)
        )

    def profile_partition(part: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, sizes = _partition_shingle_sets(part, width)
        log_frequencies = _lookup_log_frequencies(
            _encode_hashes(hashes, num_partitions), totals
        )
        offsets = np.cumsum(sizes)[:-1]
        doc_shingles = zip(
            part["doc_id"].to_pylist(),
            np.split(hashes, offsets),
            np.split(log_frequencies, offsets),
        )
        return pa.Table.from_pylist(
            [_build_profile(*doc, threshold, fragments) for doc in doc_shingles],
            arrow_schema,
        )

    partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions)).cast("int")
    partitioned = texts.withColumn("part", partition_id).repartition("part")
    counts = (
        partitioned.toDF(*partitioned.columns)
        .groupBy("part")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
    )
    totals = counts.groupBy("hash_range").applyInArrow(
        _aggregate_count_messages, _TOTALS_SCHEMA
    )
    return (
        partitioned.groupBy("part")
        .cogroup(totals.groupBy("part"))
        .applyInArrow(profile_partition, schema)
    )


def _partition_shingle_sets(
    part: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    batches = (
        batch for chunk in part["text"].chunks for batch in iter_text_chunks(chunk)
    )
    hashes, sizes = zip(*(shingle_sets(batch, width) for batch in batches))
    return np.concatenate(hashes), np.concatenate(sizes)


def _hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of ``num_ranges`` equal, contiguous ranges of the hash space."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


def _encode_hashes(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Encode each hash as its range index and low 32 bits, which halves the message size.

    A collision inflates a shingle's frequency equally for all documents, so no match is lost.
    """
    return _hash_range_index(hashes, num_ranges) << 32 | hashes.astype(np.uint32)


def _build_count_messages(part: pa.Scalar, codes: np.ndarray) -> pa.Table:
    codes, counts = np.unique(codes, return_counts=True)
    ranges, lengths = np.unique(codes >> 32, return_counts=True)
    return pa.table(
        {
            "part": pa.repeat(part, len(ranges)),
            "hash_range": ranges.astype(np.int32),
            "keys": build_list_array(codes.astype(np.int32), lengths),
            "counts": build_list_array(counts.astype(np.int32), lengths),
        }
    )


def _aggregate_count_messages(messages: pa.Table) -> pa.Table:
    """Sum the partial counts and return each message's shared keys with their log2 frequencies."""
    keys, message_indices = flatten_lists(messages["keys"])
    _, shingle_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(shingle_indices, flatten_lists(messages["counts"])[0])[
        shingle_indices
    ]
    is_shared = totals > 1
    lengths = np.bincount(message_indices[is_shared], minlength=len(messages))
    columns = {
        "part": messages["part"],
        "hash_range": messages["hash_range"],
        "keys": build_list_array(keys[is_shared], lengths),
        "commonness": build_list_array(
            np.log2(totals[is_shared]).astype(np.int8), lengths
        ),
    }
    return pa.table(columns).filter(lengths > 0)


def _lookup_log_frequencies(codes: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return each code's log2 document frequency, which is 0 if it occurs in only one document."""
    if not len(totals):
        return np.zeros(len(codes), np.int8)
    totals = totals.sort_by("hash_range")
    keys, message_indices = flatten_lists(totals["keys"])
    ranges = totals["hash_range"].to_numpy().astype(np.int64)
    shared_codes = ranges[message_indices] << 32 | keys.view(np.uint32)
    indices = np.searchsorted(shared_codes, codes).clip(max=len(shared_codes) - 1)
    return np.where(
        shared_codes[indices] == codes,
        flatten_lists(totals["commonness"])[0][indices],
        0,
    )


def _build_profile(
    doc_id: int,
    hashes: np.ndarray,
    commonness: np.ndarray,
    threshold: Fraction,
    fragments: int,
) -> dict:
    size = len(hashes)
    shared_hashes = hashes[commonness > 0]
    commonness = commonness[commonness > 0]
    prefix_size = len(shared_hashes) - math.ceil(threshold * size) + 1
    if not size or prefix_size < 1:
        return {"doc_id": doc_id, "size": size}

    prefix_indices = np.argsort(commonness, kind="stable")[:prefix_size]
    pivots = np.searchsorted(
        _hash_range_index(shared_hashes, fragments), np.arange(1, fragments)
    )
    signed_hashes = shared_hashes.view(np.int64)
    return {
        "doc_id": doc_id,
        "size": size,
        "digest": xxhash.xxh3_128_digest(hashes.tobytes()),
        "shared": len(shared_hashes),
        "typicality": commonness.sum() / size,
        "anchor": _select_anchor(
            signed_hashes[prefix_indices], commonness[prefix_indices], size
        ),
        "prefix": signed_hashes[prefix_indices],
        "segments": np.split(signed_hashes, pivots),
    }


def _select_anchor(prefix: np.ndarray, commonness: np.ndarray, size: int) -> int:
    """Return the minimum hash among the most frequent shingles in a prefix.

    For hot shingles, the anchor also encodes how much of the prefix they occupy. The few documents
    that could still match the large group sharing those shingles then land in the same blocks,
    which avoids replicating that group to every block.
    """
    anchor_index = commonness.argmax()
    level = (len(prefix) - anchor_index) * _ANCHOR_LEVELS // size
    return prefix[anchor_index] ^ (
        level if commonness[anchor_index] >= _HOT_SHINGLE_LOG_FREQUENCY else 0
    )
