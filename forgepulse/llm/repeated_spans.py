"""Corpus-wide passage deduplication using sliding sentence spans and word windows.

Each span of a few consecutive sentences is hashed, and the hashes are joined across documents. The
first occurrence of a span is kept and all later ones are removed (Raffel et al., "Exploring the
Limits of Transfer Learning with a Unified Text-to-Text Transformer", 2020).

A passage may begin or end mid-sentence, so word windows are deduplicated by the same rule. To avoid
joining one hash per word, each window gets an anchor: its n-gram with the minimum hash (Schleimer
et al., "Winnowing", 2003). Adjacent windows usually share an anchor and identical windows always
do, so comparing only windows with a repeated anchor produces no false negatives.

Consecutive windows that share an anchor form a segment, whose hash is the ``stretch`` column. An
exact duplicate of an earlier segment is removed in full, so individual windows are compared only
when an anchor's segments differ.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.batches import iter_texts, build_list_array
from forgepulse.llm.rows import document_key, pack_rows, unpack_rows
from forgepulse.operators.joins import split_by_keys
from forgepulse.sources.storage import materialize, release

# A sentence ends at a newline, a full-width terminator, or any other terminator before whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["')\]”’»]*(?=\s))\s*"""
)

_SPANS_SCHEMA = "array<struct<hash bigint, start int, end int, seen_above boolean>>"
_SPAN_FIELDS = [
    ("hash", np.int64),
    ("start", np.int32),
    ("end", np.int32),
    ("seen_above", bool),
]
_ANCHORS_SCHEMA = (
    "array<struct<hash bigint, start int, end int, seen_above boolean, stretch bigint>>"
)
_ANCHOR_FIELDS = [*_SPAN_FIELDS, ("stretch", np.int64)]
_WINDOWS_SCHEMA = "array<struct<hash bigint, number int, seen_above boolean>>"
_WINDOW_FIELDS = [("hash", np.int64), ("number", np.int32), ("seen_above", bool)]
_REMOVED_SPANS_SCHEMA = "array<struct<start int, end int>>"
_IS_DUPLICATE_EXPR = "seen_above OR NOT key.doc_id <=> first_id"

# Anchor length as a fraction of the window width. Affects performance only, never the results.
_ANCHOR_SHARE = 0.4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum span size: ``sentences`` sentences and ``min_words`` words, or ``long_words`` words.

    ``min_words`` excludes short phrases that repeat by chance. ``long_words`` catches long passages
    with little punctuation. Any ``window_words`` consecutive words also count as a span, regardless
    of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 40
    window_words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words, self.window_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def runs(self, word_counts: Iterable[int]) -> list[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at each.

        Together they cover every sentence of any passage that contains at least one span.
        """
        word_offsets = [0, *accumulate(word_counts)]
        spans = set()
        for index, offset in enumerate(word_offsets):
            end = max(
                index + self.sentences,
                bisect_left(word_offsets, offset + self.min_words),
            )
            spans.add(
                (index, min(end, bisect_left(word_offsets, offset + self.long_words)))
            )
            start = min(
                index - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            spans.add(
                (
                    max(
                        start, bisect_right(word_offsets, offset - self.long_words) - 1
                    ),
                    index,
                )
            )
        return sorted(
            span for span in spans if span[0] >= 0 and span[1] < len(word_offsets)
        )


def remove_repeated_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``removed_spans`` and ``removed_chars``.

    Spans are compared by a 64-bit hash that ignores case and whitespace. The earliest occurrence in
    the document with the smallest ``doc_id`` is kept. ``removed_spans`` holds the ``start`` and
    ``end`` of each removed range as code point offsets into the original text.

    No rows are dropped, even if their text becomes empty, and null text stays null. Rows that share
    an id are not deduplicated against each other. Neither are rows with a null id, which rank last.
    Long texts are not truncated, empty input yields empty output, and existing columns with the
    output names are overwritten.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        removal_ranges = _find_removal_ranges(
            docs.select(document_key().alias("key"), "text"), thresholds
        )

    candidates, unchanged = split_by_keys(
        pack_rows(docs, key=document_key()), removal_ranges.select("key")
    )
    with_ranges = candidates.join(_prevent_broadcast(removal_ranges), "key", "left")
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("row.text"))
    edited = with_ranges.withColumn(
        "edit", _remove_ranges(affected_text, thresholds.window_words)
    ).select(
        F.col("row")
        .withField("text", F.coalesce("edit.text", "row.text"))
        .alias("row"),
        "edit.removed_spans",
        "edit.removed_chars",
    )
    defaults = {
        "removed_spans": F.array().cast(_REMOVED_SPANS_SCHEMA),
        "removed_chars": F.lit(0),
    }
    return unpack_rows(edited, *defaults).union(
        unpack_rows(unchanged.withColumns(defaults), *defaults)
    )


def sentence_bounds(text: str) -> list[int]:
    """Return sentence start offsets and the final end offset. Sentences keep trailing whitespace."""
    if not text or text.isspace():
        return [0]
    content_start = len(text) - len(text.lstrip())
    bounds = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text, content_start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _find_removal_ranges(texts: DataFrame, thresholds: SpanThresholds) -> DataFrame:
    """Return ``key, cuts, windows`` for texts with duplicate sentence spans or word windows.

    ``cuts`` holds character ranges and ``windows`` holds window index ranges.
    """
    width = thresholds.window_words
    is_duplicate = F.expr(_IS_DUPLICATE_EXPR)
    spans = _sentence_spans(thresholds).alias("spans")
    anchors = _extract_anchors(width).alias("anchors")
    hashed = materialize(texts.select("key", spans, anchors))
    sentence_ranges = _find_repeated_ranges(
        hashed, "spans", cuts=F.when(is_duplicate, F.array("start", "end"))
    )
    segments = _find_repeated_segments(hashed)
    release(hashed)

    candidates = segments.filter(F.array_size("suspects") > 0).select("key", "suspects")
    prefiltered_texts, _ = split_by_keys(texts, candidates.select("key"))
    candidate_texts = prefiltered_texts.join(_prevent_broadcast(candidates), "key")
    windows = materialize(
        candidate_texts.select("key", _candidate_windows(width).alias("spans"))
    )
    single_window = F.array("number", F.col("number") + 1)
    window_ranges = _find_repeated_ranges(
        windows, "spans", windows=F.when(is_duplicate, single_window)
    )
    release(windows)

    segment_ranges = segments.filter(F.array_size("windows") > 0).select(
        "key", "windows"
    )
    all_ranges = sentence_ranges.unionByName(
        segment_ranges.union(window_ranges), allowMissingColumns=True
    )
    return all_ranges.groupBy("key").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("cuts", "windows"))
    )


def _find_repeated_segments(hashed: DataFrame) -> DataFrame:
    """Return, per ``key``, segments to remove (``windows``) or compare by window (``suspects``).

    Exact duplicates need no comparison, because all their windows occur in the earlier segment.
    """
    first_segment = F.min_by("stretch", "key.doc_id").alias("first_stretch")
    segments_differ = (F.min("stretch") != F.max("stretch")).alias("varies")
    is_duplicate = F.expr(
        "seen_above OR (stretch <=> first_stretch AND NOT key.doc_id <=> first_id)"
    )
    window_range = F.array("start", "end")
    return _find_repeated_ranges(
        hashed,
        "anchors",
        first_segment,
        segments_differ,
        windows=F.when(is_duplicate, window_range),
        suspects=F.when(F.col("varies") & ~is_duplicate, window_range),
    )


def _find_repeated_ranges(
    hashed: DataFrame, spans_col: str, *aggregates: Column, **range_exprs: Column
) -> DataFrame:
    """Return ``key`` and one array of merged ranges for each entry in ``range_exprs``.

    Each expression yields a range or null for every element of ``spans_col`` with a repeated hash.
    It may reference ``first_id`` and ``aggregates``, which are computed per hash. Elements that
    occur earlier in the same text are always duplicates, so they skip the join for those columns.
    """
    occurrences = hashed.select("key", F.inline(spans_col))
    local_duplicates = occurrences.filter("seen_above")
    first_occurrences = occurrences.filter("NOT seen_above")
    # Materialize so that AQE can split the skewed join when many documents share a span.
    repeated_hashes = materialize(
        first_occurrences.groupBy("hash")
        .agg(
            F.min("key.doc_id").alias("first_id"),
            F.count("*").alias("count"),
            *aggregates,
        )
        .filter("count > 1")
        .drop("count")
    )
    matches = first_occurrences.join(repeated_hashes, "hash").unionByName(
        local_duplicates, allowMissingColumns=True
    )
    with_ranges = matches.withColumns(range_exprs).dropna(
        "all", subset=list(range_exprs)
    )
    merged_cols = (
        _merge_intervals_column(F.collect_set(name)).alias(name) for name in range_exprs
    )
    ranges = materialize(with_ranges.groupBy("key").agg(*merged_cols))
    release(repeated_hashes)
    return ranges


def _prevent_broadcast(ranges: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as range arrays use far more memory than the planner estimates."""
    return ranges.hint("merge")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _sentence_spans(thresholds: SpanThresholds) -> Column:
    def hash_spans(text: str) -> np.ndarray:
        bounds = sentence_bounds(text)
        words = [text[start:end].lower().split() for start, end in pairwise(bounds)]
        sentences = [" ".join(sentence).encode() for sentence in words]
        spans, first_span_by_hash = [], {}
        for span in thresholds.runs(map(len, words)):
            start_index, end_index = span
            digest = (
                xxhash.xxh3_64_intdigest(b" ".join(sentences[start_index:end_index]))
                - 2**63
            )
            is_duplicate = first_span_by_hash.setdefault(digest, span) is not span
            spans.append((digest, bounds[start_index], bounds[end_index], is_duplicate))
        return np.array(spans, _SPAN_FIELDS)

    @F.arrow_udf(_SPANS_SCHEMA)
    def sentence_spans(texts: pa.Array) -> pa.Array:
        return _spans_to_arrow(map(hash_spans, iter_texts(texts)), _SPAN_FIELDS)

    return sentence_spans("text")


def _extract_anchors(width: int) -> Column:
    """Return the anchors in ``text``, each with the ``start`` and ``end`` index of its windows.

    ``stretch`` is the hash of the segment those windows cover, and ``seen_above`` flags segments
    that occur earlier in the same text.
    """
    anchor_words = max(1, int(width * _ANCHOR_SHARE))
    max_offset = width - anchor_words

    def find_anchors(text: str) -> np.ndarray:
        words = text.lower().split()
        if len(words) < width:
            return np.empty(0, _ANCHOR_FIELDS)
        hashes = _sliding_hashes(words, anchor_words)
        anchor_offsets = sliding_window_view(hashes, max_offset + 1).argmin(axis=1)
        positions, starts = np.unique(
            anchor_offsets + np.arange(len(anchor_offsets)), return_index=True
        )
        bounds = [*starts.tolist(), len(anchor_offsets)]
        segments = (hashes[start : end + max_offset] for start, end in pairwise(bounds))
        segment_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments), np.uint64
        ).view(np.int64)
        is_duplicate = _duplicate_mask(segment_hashes)
        return _build_span_array(
            _ANCHOR_FIELDS,
            hashes[positions],
            starts,
            bounds[1:],
            is_duplicate,
            segment_hashes,
        )

    @F.arrow_udf(_ANCHORS_SCHEMA)
    def window_anchors(texts: pa.Array) -> pa.Array:
        return _spans_to_arrow(map(find_anchors, iter_texts(texts)), _ANCHOR_FIELDS)

    return window_anchors("text")


def _candidate_windows(width: int) -> Column:
    """Hash the windows of ``text`` whose indices fall within the ``suspects`` ranges."""

    def hash_windows(text: str, ranges: list[list[int]]) -> np.ndarray:
        words = text.lower().split()
        indices = np.concatenate([np.arange(start, end) for start, end in ranges])
        passages = (words[start : end + width - 1] for start, end in ranges)
        hashes = np.concatenate(
            [_sliding_hashes(passage, width) for passage in passages]
        )
        return _build_span_array(
            _WINDOW_FIELDS, hashes, indices, _duplicate_mask(hashes)
        )

    @F.arrow_udf(_WINDOWS_SCHEMA)
    def word_windows(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _spans_to_arrow(
            map(hash_windows, iter_texts(texts), _iter_range_lists(ranges)),
            _WINDOW_FIELDS,
        )

    return word_windows("text", "suspects")


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate


def _sliding_hashes(words: list[str], width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive words. Requires ``len(words) >= width``."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    return np.correlate(hashes, _position_weights(width)).view(np.int64)


@cache
def _position_weights(width: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", index) | 1 for index in range(width)], np.uint64
    )


def _build_span_array(fields: list[tuple], *columns: np.ndarray | list) -> np.ndarray:
    spans = np.empty(len(columns[0]), fields)
    for (name, _), column in zip(fields, columns):
        spans[name] = column
    return spans


def _spans_to_arrow(
    spans_by_text: Iterable[np.ndarray], fields: list[tuple]
) -> pa.Array:
    spans = list(spans_by_text)
    span_type = pa.struct({name: pa.from_numpy_dtype(dtype) for name, dtype in fields})
    return build_list_array(
        pa.array(np.concatenate(spans), span_type), list(map(len, spans))
    )


def _iter_range_lists(ranges: pa.Array) -> Iterator[list[list[int]] | None]:
    for row in ranges:
        yield (
            row.values.flatten().to_numpy().reshape(-1, 2).tolist()
            if row.is_valid
            else None
        )


def _merge_intervals(ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Sort ``ranges`` and merge adjacent or overlapping intervals."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _merge_intervals_column(ranges: Column) -> Column:
    @F.arrow_udf("array<array<int>>")
    def merge_ranges(range_lists: pa.Array) -> pa.Array:
        merged = map(_merge_intervals, _iter_range_lists(range_lists))
        return pa.array(merged, pa.list_(pa.list_(pa.int32())), size=len(range_lists))

    return merge_ranges(ranges)


def _remove_ranges(text: Column, width: int) -> Column:
    """Remove ``cuts`` and ``windows`` from ``text``, including each window's trailing whitespace."""

    def edit_text(
        original: str,
        char_ranges: list[list[int]] | None,
        window_ranges: list[list[int]] | None,
    ) -> tuple:
        if char_ranges is None:
            return None, [], 0
        if window_ranges:
            bounds = [
                *(word.start() for word in re.finditer(r"\S+", original)),
                len(original),
            ]
            char_ranges = char_ranges + [
                [bounds[start], bounds[end + width - 1]] for start, end in window_ranges
            ]
        merged = _merge_intervals(char_ranges)
        gaps = pairwise([(0, 0), *merged, (len(original), None)])
        remaining = "".join(original[before[1] : after[0]] for before, after in gaps)
        return remaining, merged, len(original) - len(remaining)

    @F.arrow_udf(
        f"text string, removed_spans {_REMOVED_SPANS_SCHEMA}, removed_chars int"
    )
    def remove_ranges(
        texts: pa.Array, char_ranges: pa.Array, window_ranges: pa.Array
    ) -> pa.Array:
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        fields = {
            "text": texts.type,
            "removed_spans": pa.list_(span_type),
            "removed_chars": pa.int32(),
        }
        edits = map(
            edit_text,
            iter_texts(texts),
            _iter_range_lists(char_ranges),
            _iter_range_lists(window_ranges),
        )
        return pa.array(edits, pa.struct(fields), size=len(texts))

    return remove_ranges(text, "cuts", "windows")
