from collections import Counter

import corpus_pipeline
from forgepulse.llm.tables import read_corpus_table
from forgepulse.sources.storage import materialize
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns


def test_applies_every_stage_to_edge_case_rows(spark, odd_corpus):
    docs = with_conflicting_columns(read_corpus_table(spark, odd_corpus, "documents"))
    docs = docs.selectExpr("*", "'own' AS epoch", "'own' AS domain")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["toxicity"] == Counter([1, 1, 2, 3, 4, 5, 6, 8, None])
    assert ids_by_stage["near_duplicates"] == Counter([1, 3, 4, 5, 6, 8, None])
    assert ids_by_stage["decontamination"] == Counter([1, 3, 4, 5, 8, None])
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["sharding"]
        == Counter([5, *[1, 4, 8, None] * 2])
    )
    assert docs.select("shard", "position").distinct().count() == docs.count()
    assert_extra_columns_preserved(docs, replaced=["position"])


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    shards = corpus_pipeline.run(spark, empty_corpus)
    assert shards.isEmpty() and {"doc_id", "text", "shard", "position"} <= set(
        shards.columns
    )
