"""Tests for the LLM queries, run against complete data directories."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from forgepulse.definitions import load_sql
from forgepulse.llm import queries, settings
from forgepulse.llm.tables import TABLE_SCHEMAS, read_corpus_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import words, write_folder
from tests.llm.test_pii import reference_spans

ROW_PRESERVING_QUERIES = [
    queries.personal_data,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.shard_layout,
    queries.toxicity_scores,
]
OTHER_QUERIES = [
    queries.source_mixture,
    queries.near_duplicate_components,
    queries.url_verdicts,
]


@pytest.fixture(scope="module")
def texts(spark, medium_data):
    return dict(
        read_corpus_table(spark, medium_data, "documents")["doc_id", "text"].collect()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_components]
)
def test_queries_match_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(medium_data, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    result = query(spark, medium_data)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES + OTHER_QUERIES)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_edge_case_rows_are_preserved(spark, odd_corpus, query):
    doc_ids = (
        read_corpus_table(spark, odd_corpus, "documents").select("doc_id").collect()
    )
    assert Counter(row[:1] for row in query(spark, odd_corpus).collect()) == Counter(
        doc_ids
    )


def test_counts_all_links_in_near_duplicate_cluster(spark, tmp_path):
    prefix = " ".join(words("crowd", 100))
    docs = [(doc_id, f"{prefix} ending{doc_id % 40}") for doc_id in range(42)]
    data_dir = write_folder(
        tmp_path, documents=[*docs, (42, "like no other text"), (43, None)]
    )
    result = queries.near_duplicate_components(spark, data_dir)
    expected = [*((doc_id, 0, 41) for doc_id in range(42)), (42, 42, 0), (43, 43, 0)]
    assert_rows(result.select("doc_id", "component_id", "n_links"), expected)


def test_pii_digests_and_counts_match_reference_spans(spark, medium_data, texts):
    for row in queries.personal_data(spark, medium_data).collect():
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row[1:5] == tuple(
            sum(s[0] == pii_type for s in spans) for pii_type in queries.BASE_PII_TYPES
        )


def test_source_mixture_matches_domain_weights(spark, medium_data):
    mixture_df = queries.source_mixture(spark, medium_data)
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(settings.DOMAIN_WEIGHTS, abs=0.03)


def test_shard_layout_reports_document_size_and_checksum(spark, medium_data, texts):
    layout_df = queries.shard_layout(spark, medium_data).select(
        "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_rows(
        layout_df,
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()],
    )


def test_url_verdicts_use_longest_matching_site_rule(spark, medium_data):
    for row in queries.url_verdicts(spark, medium_data).collect():
        matching_rules = [
            rule
            for rule in settings.SITE_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            assert (row.rule, row.verdict, row.pattern) == (
                rule.name,
                rule.verdict,
                None,
            )
        else:
            assert row.rule is None and row.verdict == (
                "block" if row.pattern else "allow"
            )


def test_toxicity_recall_and_precision_on_holdout_set(spark, large_data):
    labels_df = read_corpus_table(spark, large_data, "labels")
    rows = (
        queries.toxicity_scores(spark, large_data).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
