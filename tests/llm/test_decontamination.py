import random
import re

import pytest
from pyspark.sql import functions as F

from forgepulse.llm import decontamination
from forgepulse.llm.decontamination import (
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
)
from forgepulse.llm.tables import TABLE_SCHEMAS
from tests.comparison import assert_rows
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_extra_columns_preserved,
    documents,
    final_plan,
    make_prose,
    table,
    with_conflicting_columns,
)


def items(spark, rows):
    return with_conflicting_columns(table(spark, rows, TABLE_SCHEMAS["benchmark"]))


def brute_force_overlap(docs, benchmark, width):
    def tokenize(text):
        return re.findall(
            r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER)
        )

    for doc_id, text in docs:
        doc_tokens, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item_tokens in (
            (item_id, tokenize(item_text)) for item_id, item_text in benchmark
        ):
            size = min(width, len(item_tokens))
            ngrams = [
                item_tokens[i : i + size]
                for i in range(len(item_tokens) - size + 1)
                if size
            ]
            for start in (
                i for i in range(len(doc_tokens)) if doc_tokens[i : i + size] in ngrams
            ):
                matched_positions.update(range(start + 1, start + size + 1))
                matched_item_ids.add(item_id)
        yield doc_id, len(doc_tokens), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize("plan", ["broadcast", "shuffled", "colliding hashes"])
def test_report_matches_brute_force(spark, monkeypatch, plan):
    if plan == "shuffled":
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOW_BYTES", 0)
    if plan == "colliding hashes":
        original_hash = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda c: original_hash(c) % 2 if c == "window" else original_hash(c),
        )
    rng = random.Random(1)

    def make_text(size):
        tokens = rng.choices(["a", "A", "b", "é", "É", "7", "c\xa0d"], k=size)
        return "".join(token + rng.choice([" ", ", ", "\n", "_"]) for token in tokens)

    docs = [(doc_id, make_text(rng.randrange(60))) for doc_id in range(150)]
    docs += [
        docs[0],
        (1, make_text(50)),
        (None, make_text(50)),
        (None, make_text(50)),
        (200, None),
        (201, ""),
    ]
    benchmark = [(item_id, make_text(rng.randrange(2, 12))) for item_id in range(12)]
    benchmark += [
        benchmark[0],
        (20, benchmark[1][1]),
        (None, make_text(9)),
        (21, None),
        (22, "?!"),
    ]
    report = contamination_report(
        documents(spark, docs), items(spark, benchmark), width=4
    )
    assert_rows(report, brute_force_overlap(docs, benchmark, 4))


def test_removes_contaminated_documents_or_spans(spark):
    question = make_prose("question", 2)
    long_text = make_prose("long", 30_000)
    nine_words = " ".join(question.split()[:9])
    rows = [
        (1, f"- Before. {question.upper()}\nAfter."),
        (1, nine_words),
        (2, f"{long_text} {question}"),
        (None, question),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, rows)
    benchmark = items(spark, [(1, question)])
    filtered_docs = drop_contaminated(docs, benchmark)
    scrubbed_docs = remove_contaminated_spans(docs, benchmark)
    clean_rows = [(1, nine_words), (3, None), (3, None)]
    assert_rows(filtered_docs.select("doc_id", "text"), clean_rows)
    scrubbed_rows = [(1, "- Before. After."), (2, f"{long_text} "), (None, "")]
    assert_rows(scrubbed_docs.select("doc_id", "text"), clean_rows + scrubbed_rows)
    assert filtered_docs.columns == scrubbed_docs.columns == docs.columns
    assert_extra_columns_preserved(scrubbed_docs)


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "one two")])
    benchmark = items(spark, [(1, "two")])
    assert_rows(contamination_report(docs, items(spark, [])), [(1, 2, [], [], False)])
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []


def test_ngram_lookup_uses_codegen_and_broadcast_join(spark):
    docs = documents(spark, [(1, make_prose(1, 5))]).coalesce(1)
    plan = final_plan(contamination_report(docs, items(spark, [(1, make_prose(1, 2))])))
    assert re.search(r"\*\(\d+\) BroadcastHashJoin \[hash.*LeftSemi", plan)
    assert re.search(r"\*\(\d+\) Generate explode\(CASE", plan) and "Python" not in plan
