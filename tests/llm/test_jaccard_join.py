import random
from fractions import Fraction
from itertools import combinations

import pytest

from forgepulse.llm import shingle_profiles
from forgepulse.llm.jaccard_join import JaccardJoin
from tests.comparison import assert_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents, words
from tests.llm.test_fingerprints import shingles_of


def brute_force_pairs(shingles, threshold):
    for a, b in combinations(sorted(shingles), 2):
        if overlap := len(shingles[a] & shingles[b]):
            if (
                similarity := Fraction(overlap, len(shingles[a] | shingles[b]))
            ) >= Fraction(str(threshold)):
                yield a, b, float(similarity)


def brute_force_components(shingles, threshold):
    neighbors = {doc_id: set() for doc_id in shingles}
    for a, b, _ in brute_force_pairs(shingles, threshold):
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    for doc_id, doc_shingles in shingles.items():
        duplicate_ids = [
            other for other in neighbors[doc_id] if shingles[other] == doc_shingles
        ]
        yield doc_id, len(doc_shingles), component_ids[doc_id], min(
            [doc_id, *duplicate_ids]
        ), len(neighbors[doc_id])


def make_near_duplicate_corpus():
    """Build rows with random IDs: a near-duplicate cluster, edit chains, boilerplate and tiny texts."""
    rng = random.Random(5)

    def apply_random_edits(original, num_edits):
        tokens = list(original)
        for _ in range(num_edits):
            index = rng.randrange(len(tokens))
            tokens[index : index + 1] = words(rng.randrange(40), rng.randrange(3))
        return tokens

    texts = [
        apply_random_edits(words("crowd", 90), rng.randrange(4)) for _ in range(150)
    ]
    for chain in range(6):
        texts.append(words(f"chain {chain}", 40 + 30 * chain))
        for _ in range(15):
            texts.append(apply_random_edits(texts[-1], 1))
    texts += [words("footer", 40) + words(-i, i % 12) for i in range(60)]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randrange(9)) for _ in range(100)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join, count_links",
    [
        (JaccardJoin(block_size=16), True),
        (JaccardJoin(block_size=16, crowd_size=2), False),
        (JaccardJoin(3, 0.9, fragments=7, block_size=50), False),
    ],
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, configure, join, count_links
):
    monkeypatch.setattr(shingle_profiles, "PART_BYTES", 10_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rows = make_near_duplicate_corpus()
    shingles = {doc_id: shingles_of(text, join.width) for doc_id, text in rows}
    expected = [
        row[: 4 + count_links]
        for row in brute_force_components(shingles, join.threshold)
    ]
    assert_rows(join.components(documents(spark, rows), count_links), expected)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    rng = random.Random(6)
    original = words("crowd", 150)
    rows = []
    for doc_id in range(6000):
        edits = {rng.randrange(150): word for word in words(doc_id, doc_id % 4)}
        rows.append(
            (
                doc_id,
                " ".join(
                    edits.get(*indexed_word) for indexed_word in enumerate(original)
                ),
            )
        )
    candidates = JaccardJoin(block_size=16)._candidates(
        documents(spark, rows), every_link=False
    )
    assert candidates.stars.count() == candidates.classes.count() > 4000
    assert candidates.seats.isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_equivalence_class_pairs_match_brute_force_with_inclusive_threshold(
    spark, threshold
):
    rows = [
        *make_near_duplicate_corpus(),
        *((600 + n, " ".join(words("edge", n))) for n in (6, 10, 11)),
    ]
    representatives = {
        frozenset(shingles_of(text, 2)): doc_id for doc_id, text in sorted(rows)[::-1]
    }
    expected = list(
        brute_force_pairs({v: k for k, v in representatives.items()}, threshold)
    )
    assert threshold in [similarity for *_, similarity in expected]
    assert_rows(
        JaccardJoin(2, threshold, block_size=20).pairs(documents(spark, rows)), expected
    )


def test_deduplicate_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    text = " ".join(words(1, 50))
    long_doc_words = words(2, 100_000)
    expected = [
        (1, text),
        (3, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[:50_000] + words(3, 50_000))),
        (6, "the greater text"),
        *[(7, None), (8, None), (9, ""), (10, " "), (None, text), (None, text)],
    ]
    duplicates = [
        (1, text),
        (2, text.upper()),
        (4, " ".join(long_doc_words[9000:])),
        (6, "a lesser text"),
    ]
    result = JaccardJoin().deduplicate(documents(spark, duplicates + expected))
    assert_rows(result.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result)
