import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forgepulse.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_levels(languages=None, sources=None):
    return [
        MixtureLevel(F.col("lang"), languages or {}),
        MixtureLevel(F.col("source"), sources or {}),
    ]


def collect_budgets(spark, supply, levels, **options):
    rows = [(path.split("/"), tokens) for path, tokens in supply.items()]
    leaves = table(spark, rows, "path array<string>, tokens bigint")
    return {
        "/".join(r.path): r.budget
        for r in allocate_leaf_budgets(leaves, levels, **options).collect()
    }


@pytest.mark.parametrize(
    "supply, expected",
    [
        ([900, 900, 900], [300, 300, 200]),
        ([100, 900, 900], [100, 500, 200]),
        ([100, 150, 900], [100, 150, 550]),
        ([100, 150, 50], [100, 150, 50]),
    ],
    ids=["enough", "sibling helps", "then the other branch", "all exhausted"],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, supply, expected):
    leaves = ["en/a", "en/b", "de/a"]
    levels = make_levels({"en": 3})
    budgets = collect_budgets(
        spark, dict(zip(leaves, supply)), levels, total_tokens=800, max_epochs=1
    )
    assert budgets == dict(zip(leaves, expected))


def test_integer_budgets_sum_to_total_and_skip_zero_weights(spark):
    supply = {
        "en/a": 90,
        "en/b": 90,
        "en/c": 90,
        "en/junk": 900,
        "de/junk": 900,
        "de/a": 0,
    }
    budgets = collect_budgets(
        spark, supply, make_levels(sources={"junk": 0}), total_tokens=100
    )
    assert budgets == {
        "en/a": 34,
        "en/b": 33,
        "en/c": 33,
        "en/junk": 0,
        "de/junk": 0,
        "de/a": 0,
    }


def test_each_leaf_samples_full_epochs_then_seeded_prefix(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * rng.randint(1, 9), "en", "hot" if n % 20 else "rare")
        for n in range(2000)
    ]
    docs = table(spark, rows, SCHEMA)

    def collect_mixture(docs, total_tokens, seed=0):
        return set(
            mix_sources(
                docs, make_levels(), total_tokens, max_epochs=9, seed=seed
            ).collect()
        )

    sampled_rows = collect_mixture(docs, 2600)
    tokens_by_source = Counter()
    epochs_by_doc = defaultdict(list)
    for row in sampled_rows:
        tokens_by_source[row.source] += row.n_tokens
        epochs_by_doc[row.source, row.doc_id].append(row.epoch)
    assert all(1300 <= total < 1309 for total in tokens_by_source.values())
    rare_epochs = [
        tuple(sorted(epochs))
        for (source, _), epochs in epochs_by_doc.items()
        if source == "rare"
    ]
    assert len(rare_epochs) == 100 and set(rare_epochs) == {(0, 1), (0, 1, 2)}
    assert sampled_rows < collect_mixture(docs.repartition(5), 3900)
    assert sampled_rows != collect_mixture(docs, 2600, seed=1)


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    rows = [
        (n, "a b", "en", "varied") if n % 3 else (0, "c d", "en", "copies")
        for n in range(900)
    ]
    docs = table(spark, rows, SCHEMA)
    row_counts = Counter(mix_sources(docs, make_levels(), 400).collect())
    assert Counter(row.source for row in row_counts.elements()) == {
        "varied": 100,
        "copies": 100,
    }
    assert (
        Counter(mix_sources(docs.repartition(5), make_levels(), 400).collect())
        == row_counts
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, None, None, None),
        (2, "w " * 300_000, "en", "long"),
        (3, "", "en", "empty"),
    ]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA)).withColumn(
        "epoch", F.lit("old")
    )
    mixed = mix_sources(docs, make_levels(), max_epochs=1)
    row_counts = Counter(mixed.select("doc_id", "n_tokens", "epoch").collect())
    assert row_counts == {(1, 2, 0): 2, (None, 0, 0): 1, (2, 300_000, 0): 1}
    assert_extra_columns_preserved(mixed)
