"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the columns of ``docs``, including
extra ones. Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import settings
from forgepulse.llm.decontamination import drop_contaminated
from forgepulse.llm.jaccard_join import JaccardJoin
from forgepulse.llm.mixing import mix_sources
from forgepulse.llm.rows import pack_rows, unpack_rows
from forgepulse.llm.sharding import assign_shards
from forgepulse.llm.tables import read_corpus_table
from forgepulse.llm.toxicity import drop_toxic
from forgepulse.session import build_session
from forgepulse.sources.storage import materialize, release, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the adapted toxicity lexicon. Null and empty texts are kept."""
    return drop_toxic(docs, settings.toxicity_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Matching uses a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with the same ID
    are deduplicated. Rows with no words or no ID are not compared.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights. Upsampled documents appear as duplicate rows.

    A null language or source is treated as a separate group.
    """
    required_columns = {
        name: F.col(name) for name in ("doc_id", "text", "lang", "source")
    }
    levels = settings.mixture_levels()
    return unpack_rows(
        mix_sources(
            pack_rows(docs, **required_columns), levels, max_epochs=settings.MAX_EPOCHS
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a ``shard`` and a ``position`` in it, including duplicate and empty rows."""
    return assign_shards(
        docs, create_scratch_folder(spark, "slot-map"), settings.NUM_SHARDS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write a new table with one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    shards = run(build_session(), args.data_dir).orderBy("shard", "position")
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
