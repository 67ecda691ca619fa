import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.llm import fingerprints
from forgepulse.llm.fingerprints import sketch, with_fingerprints
from forgepulse.llm.shingles import shingle_sets
from tests.comparison import assert_rows
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_extra_columns_preserved,
    documents,
    make_prose,
    table,
    words,
)


def shingles_of(text, width):
    tokens = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    } - {()}


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\x0b\x1f\xa0"), min_size=1), st.integers(1, 5)
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, width):
    hashes, sizes = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], width)
    hash_sets = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    reference_sets = [shingles_of(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, reference_sets))
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_sketch_keeps_every_hash_below_threshold(spark):
    text = make_prose(1, 500)
    hashes, _ = shingle_sets(pa.array([text]), 5)
    fingerprint = (
        with_fingerprints(documents(spark, [(1, text)]), scale=16).first().fingerprint
    )
    assert fingerprint == [value for value in hashes.tolist() if value < 2**60]
    assert len(fingerprint) == pytest.approx(len(hashes) / 16, rel=0.2)


def test_sketch_containment_and_merge_with_very_different_text_lengths(spark):
    chapter = make_prose("chapter", 200)
    other = make_prose("other", 200)
    book = f"{make_prose('front', 40_000)} {chapter}"
    texts = table(
        spark, [(chapter, f"{chapter} {other}", book)], "a string, b string, c string"
    )
    chapter_sketch, mixed_sketch, book_sketch = (sketch(F.col(name)) for name in "abc")
    full_containment, half_containment, jaccard, merge_matches, downsample_matches = (
        texts.select(
            fingerprints.containment(chapter_sketch, book_sketch),
            fingerprints.containment(mixed_sketch, book_sketch),
            fingerprints.estimate_jaccard(chapter_sketch, book_sketch),
            fingerprints.merge(chapter_sketch, mixed_sketch) == mixed_sketch,
            fingerprints.downsample_sketch(book_sketch, 64)
            == sketch(F.col("c"), scale=64),
        ).first()
    )
    assert (
        full_containment == 1
        and half_containment == pytest.approx(0.5, abs=0.08)
        and 0 < jaccard < 0.01
    )
    assert merge_matches and downsample_matches


def test_short_text_sketches_are_distinct_and_merge_and_downsample_exactly(spark):
    pairs = table(spark, [words(seed, 2) for seed in range(300)], "a string, b string")
    concatenated = F.concat_ws(" ", "a", "b")
    sketch_a, sketch_b, sketch_ab = (
        sketch(text, 1, 4) for text in (F.col("a"), F.col("b"), concatenated)
    )
    result = pairs.select(
        sketch_a[0] < 0,
        fingerprints.containment(sketch_a, sketch_ab),
        fingerprints.estimate_jaccard(sketch_a, sketch_b),
        fingerprints.merge(sketch_a, sketch_b) == sketch_ab,
        fingerprints.downsample_sketch(sketch_ab, 16) == sketch(concatenated, 1, 16),
    )
    expected_too_short = (True, None, 0, True, True)
    expected_sampled = (False, 1, 0, True, True)
    assert set(result.collect()) == {expected_too_short, expected_sampled}


def test_handles_edge_case_rows(spark):
    text = make_prose(1, 20)
    rows = [(1, None), (2, ""), (3, " \n"), (4, text), (4, text), (None, text.upper())]
    result = with_fingerprints(
        documents(spark, rows).withColumn("fingerprint", F.lit("old"))
    )
    assert_extra_columns_preserved(result)
    fingerprint_col = F.col("fingerprint")
    metrics = result.select(
        fingerprints.to_hex(fingerprint_col),
        fingerprints.estimate_jaccard(fingerprint_col, fingerprint_col),
        fingerprints.containment(fingerprint_col, fingerprint_col),
    ).collect()
    assert metrics[:3] == [("", 1.0, None)] * 3
    assert metrics[3:] == [metrics[3]] * 3 and re.fullmatch(
        "([0-9a-f]{16})+", metrics[3][0]
    )
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_containment_in_merged_corpus_sketch(spark):
    first = make_prose(1, 300)
    second = make_prose(2, 300)
    corpus = with_fingerprints(
        documents(spark, [(1, first), (2, second), (3, first), (4, None)])
    )
    new_rows = [
        (5, first),
        (5, first),
        (6, make_prose(3, 300)),
        (None, second),
        (7, ""),
    ]
    result = fingerprints.containment_in_corpus(
        with_fingerprints(documents(spark, new_rows)),
        fingerprints.corpus_sketch(corpus),
    )
    assert_rows(result, [(5, 1.0), (6, 0.0), (None, 1.0), (7, None)])
