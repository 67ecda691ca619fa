"""Document fingerprints based on FracMinHash sketches.

A sketch is the sorted array of a text's shingle hashes that fall in the lowest ``1 / scale`` of the
hash range (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash",
2022). Sampling is consistent across texts, so sketches merge by union, and the sketch of a
paragraph is a subset of the sketch of its source document, regardless of their relative sizes.

A short text may have no hash in that range. To keep such texts distinguishable, its sketch is a
**sentinel**: a single negative value derived from its minimum hash. Containment ignores sentinels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import build_list_array, iter_text_chunks
from forgepulse.llm.rows import document_key
from forgepulse.llm.shingles import shingle_sets
from forgepulse.sources.storage import materialize

SHINGLE_SIZE = 5
SCALE = 8

_MIN_SENTINEL = -(2**63)


def sketch(text: Column, width: int = SHINGLE_SIZE, scale: int = SCALE) -> Column:
    """Sketch the full text by sampling about one in ``scale`` of its ``width``-word shingles.

    The result depends only on the text, and is empty only for null or blank text.
    """
    if width < 1 or scale < 2:
        raise ValueError("width must be at least 1 and scale at least 2")
    max_hash = _max_hash(scale)

    @F.arrow_udf("array<bigint>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_sketches(chunk, width, max_hash)
                for chunk in iter_text_chunks(texts)
            ]
        )

    return scaled_sketch(text)


def with_fingerprints(
    docs: DataFrame, width: int = SHINGLE_SIZE, scale: int = SCALE
) -> DataFrame:
    """Add or replace a ``fingerprint`` column holding the :func:`sketch` of each row's text.

    Ids are not read, so duplicate rows are preserved. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", sketch(F.col("text"), width, scale))


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    union = F.sort_array(F.array_union(left, right))
    return _sentinel_if_empty(_drop_sentinels(union), F.slice(union, 1, 1))


def downsample_sketch(fingerprint: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without rereading the text."""

    def to_sentinel(value: Column) -> Column:
        return F.when(value >= 0, F.shiftright(value, 1) + _MIN_SENTINEL).otherwise(
            value
        )

    sampled = F.filter(fingerprint, lambda value: value.between(0, _max_hash(scale)))
    return _sentinel_if_empty(
        sampled, F.transform(F.slice(fingerprint, 1, 1), to_sentinel)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches score 1, even if empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    union_size = F.array_size(left) + F.array_size(right) - intersection_size
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if the query is too short."""
    intersection_size = F.array_size(F.array_intersect(query, reference))
    return F.when(
        F.get(query, 0) >= 0, F.try_divide(intersection_size, F.array_size(query))
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    hex_hashes = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def corpus_sketch(fingerprinted: DataFrame) -> DataFrame:
    """Merge all document sketches, returning one row per ``hash`` as the result grows with the corpus."""
    hashes = fingerprinted.select(F.explode_outer("fingerprint").alias("hash"))
    return hashes.filter(F.col("hash") >= 0).distinct()


def containment_in_corpus(fingerprinted: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``doc_id, containment``: the fraction of each document in a :func:`corpus_sketch`.

    Duplicate rows are reported once. Containment is null if a document is blank or too short.
    """
    # Materialize the corpus side so that adaptive query execution can split skewed join partitions.
    corpus_hashes = materialize(corpus).withColumn("known", F.lit(True))
    exploded_hashes = F.explode_outer(_drop_sentinels(F.col("fingerprint")))
    doc_hashes = fingerprinted.select(
        document_key().alias("key"), exploded_hashes.alias("hash")
    )
    score = F.try_divide(F.count("known"), F.count("hash")).alias("containment")
    doc_scores = (
        doc_hashes.join(corpus_hashes, "hash", "left").groupBy("key").agg(score)
    )
    return doc_scores.select("key.doc_id", "containment")


def _compute_sketches(texts: pa.Array, width: int, max_hash: int) -> pa.ListArray:
    hashes, sizes = shingle_sets(texts, width)
    offsets = np.cumsum(sizes) - sizes
    sample_mask = hashes <= max_hash
    sample_mask[offsets[sizes > 0]] = True
    sampled = hashes[sample_mask]
    sentinels = (sampled >> 1).view(np.int64) + _MIN_SENTINEL
    lengths = np.diff(
        np.searchsorted(np.flatnonzero(sample_mask), offsets), append=len(sampled)
    )
    return build_list_array(
        np.where(sampled <= max_hash, sampled.view(np.int64), sentinels), lengths
    )


def _drop_sentinels(fingerprint: Column) -> Column:
    return F.filter(fingerprint, lambda value: value >= 0)


def _sentinel_if_empty(hashes: Column, sentinel: Column) -> Column:
    return F.when(F.array_size(hashes) > 0, hashes).otherwise(sentinel)


def _max_hash(scale: int) -> int:
    return 2**64 // scale - 1
