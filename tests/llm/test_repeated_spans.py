import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.llm import repeated_spans
from forgepulse.llm.repeated_spans import (
    SpanThresholds,
    remove_repeated_spans,
    sentence_bounds,
)
from forgepulse.sources.storage import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_prose,
    words,
)


def test_sentence_bounds_include_trailing_whitespace():
    sentences = [
        "\n Pi is 3.14, he said. ",
        '"Really?!"\n\n',
        "A line\n",
        "好。",
        "No stop",
    ]
    text = "".join(sentences)
    assert [
        text[start:end] for start, end in pairwise(sentence_bounds(text))
    ] == sentences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 45), max_size=12))
def test_spans_cover_entire_passage_when_thresholds_are_met(word_counts):
    covered = {
        i
        for start, end in SpanThresholds().runs(word_counts)
        for i in range(start, end)
    }
    meets_thresholds = (
        len(word_counts) >= 3 and sum(word_counts) >= 15 or sum(word_counts) >= 40
    )
    assert covered == (set(range(len(word_counts))) if meets_thresholds else set())


def test_span_deduplication_matches_sequential_scan_in_id_order(spark):
    rng = random.Random(4)
    pool = [make_prose(seed, 1) + " " for seed in range(12)]
    docs = [rng.choices(pool, k=rng.randrange(15)) for _ in range(200)]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(docs):
        removed = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                removed.update(range(start, start + 3))
            seen.add(span)
        remaining_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        expected.append(
            (doc_id, remaining_text, sum(len(sentences[i]) for i in removed))
        )
    result = remove_repeated_spans(
        documents(spark, enumerate(map("".join, docs))).repartition(5)
    )
    assert_rows(result.select("doc_id", "text", "removed_chars"), expected)


def test_keeps_short_phrases_and_removes_long_unpunctuated_duplicates(spark):
    short_phrases = "Yes. No. Thanks. "
    run_on = make_prose("run-on", 1, 55)
    rows = [
        (n, f"{short_phrases}{make_prose(n, 3)} {run_on}\n😀 {make_prose(-n, 3)}")
        for n in (1, 2)
    ]
    first, second = (
        remove_repeated_spans(documents(spark, rows)).orderBy("doc_id").collect()
    )
    start = rows[1][1].index(run_on)
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    duplicate = f"{run_on}\n😀 "
    assert second.text == rows[1][1].replace(duplicate, "")
    assert second.removed_spans == [(start, start + len(duplicate))]


def test_removes_mid_sentence_duplicate_at_word_boundaries(spark):
    rows, expected = [], []
    for length in (49, 50, 53, 76, 200):
        passage = words(length, length)
        for sentence_end in (20, 26, 42):
            passage[sentence_end] += "."
        passage = " ".join(passage)
        original = f"It says {passage} here."
        with_quote = f"İ 😀 and {passage.upper()}\tso on."
        rows += [(length, original), (1000 + length, with_quote)]
        deduplicated = (
            ("İ 😀 and so on.", [(8, 9 + len(passage))])
            if length >= 50
            else (with_quote, [])
        )
        expected += [(length, original, []), (1000 + length, *deduplicated)]
    result = remove_repeated_spans(documents(spark, rows)).select(
        "doc_id", "text", "removed_spans"
    )
    assert sorted(result.collect()) == sorted(expected)


@pytest.mark.parametrize("width", [2, 50])
def test_window_deduplication_matches_sequential_scan(spark, width):
    rng = random.Random(width)
    pool = words("pool", 3000) + ["again"] * 70 + ["to", "and", "fro"] * 30
    docs = [["echo"] * 60]
    for _ in range(60):
        starts = rng.choices(range(len(pool)), k=rng.randrange(4))
        docs.append([word for i in starts for word in pool[i : i + rng.randrange(140)]])
    seen, expected = set(), []
    for doc_id, tokens in enumerate(docs):
        removed = set()
        for start in range(len(tokens) - width + 1):
            if (window := tuple(tokens[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        expected.append(
            (doc_id, "".join(f"{w} " for i, w in enumerate(tokens) if i not in removed))
        )
    rows = enumerate("".join(f"{word} " for word in tokens) for tokens in docs)
    windows_only = SpanThresholds(long_words=10**6, window_words=width)
    result = remove_repeated_spans(documents(spark, rows).repartition(5), windows_only)
    assert_rows(result.select("doc_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    text = make_prose(1, 4)
    null_id_text = make_prose(2, 4)
    long_text = make_prose(3, 20_000)
    unchanged = [
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, " \n"),
        *[(None, null_id_text)] * 2,
    ]
    rows = [
        *unchanged,
        (None, text),
        (5, f"{long_text} {text.upper().replace(' ', '  ')}"),
    ]
    result = remove_repeated_spans(documents(spark, rows))
    assert_rows(
        result.select("doc_id", "text"), [*unchanged, (None, ""), (5, f"{long_text} ")]
    )
    assert_extra_columns_preserved(result)


def test_removes_exact_duplicates_without_materializing_windows_or_overlapping_ranges(
    spark, monkeypatch
):
    element_counts = []

    def materialize_and_count_elements(df):
        materialized_df = materialize(df)
        array_columns = [
            name for name, dtype in materialized_df.dtypes if dtype.startswith("array")
        ]
        element_counts.extend(
            materialized_df.select(F.explode(name)).count() for name in array_columns
        )
        return materialized_df

    monkeypatch.setattr(repeated_spans, "materialize", materialize_and_count_elements)
    num_sentences, num_copies = 200, 10
    text = make_prose("copied", num_sentences)
    result = remove_repeated_spans(
        documents(spark, [(n, text) for n in range(num_copies)])
    )
    assert_rows(
        result.select("removed_chars"), [(0,)] + [(len(text),)] * (num_copies - 1)
    )
    num_spans, num_anchors, *downstream_counts = element_counts
    assert max(num_spans, num_anchors) <= num_sentences * num_copies
    assert sum(downstream_counts) == 2 * (num_copies - 1)


@pytest.mark.parametrize("width", [1, 7, 50])
def test_near_duplicates_with_null_and_duplicate_ids_match_brute_force_search(
    spark, width
):
    rng = random.Random(width)
    original = words("original", 300)
    docs = []
    for doc_index in range(40):
        tokens = original[rng.randrange(100) :] + original[: rng.choice([0, 0, 150])]
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(tokens) - 1)
            tokens[i : i + 2] = tokens[i + 1], tokens[i]
        docs.append((rng.choice([None, doc_index // 4]), tokens))
    docs += [docs[0], *[(None, words("unnamed", 70) * 2)] * 2, (50, [])]

    def sliding_windows(tokens):
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    expected = [(51, None)]
    for doc_id, tokens in docs:
        earlier_docs = (
            text for n, text in docs if n is not None and (doc_id is None or n < doc_id)
        )
        seen, removed = {
            window for text in earlier_docs for window in sliding_windows(text)
        }, set()
        for start, window in enumerate(sliding_windows(tokens)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        expected.append(
            (doc_id, "".join(f"{w} " for i, w in enumerate(tokens) if i not in removed))
        )
    rows = [
        (51, None),
        *((doc_id, "".join(f"{w} " for w in tokens)) for doc_id, tokens in docs),
    ]
    windows_only = SpanThresholds(long_words=10**6, window_words=width)
    result = remove_repeated_spans(documents(spark, rows).repartition(3), windows_only)
    assert_rows(result.select("doc_id", "text"), expected)
