"""Run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import settings
from forgepulse.llm.decontamination import contamination_report
from forgepulse.llm.expressions import empty_if_null
from forgepulse.llm.jaccard_join import JaccardJoin
from forgepulse.llm.mixing import mix_sources
from forgepulse.llm.pii import with_personal_data
from forgepulse.llm.repeated_spans import remove_repeated_spans
from forgepulse.llm.sharding import assign_shards
from forgepulse.llm.tables import read_corpus_table
from forgepulse.llm.toxicity import TOXICITY_THRESHOLD, with_toxicity
from forgepulse.llm.url_filter import apply_url_rules
from forgepulse.sources.storage import create_scratch_folder

BASE_PII_TYPES = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the base types, plus all spans.

    ``redacted`` is the masked text, or null for documents without PII.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return with_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("personal_data")).alias("spans"),
        F.when(F.array_size("personal_data") > 0, F.col("redacted")).alias("redacted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and with which items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.array_size("hit_words").cast("bigint").alias("n_hit"),
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, weighted by domain and language."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "domain", settings.domain()
    )
    return mix_sources(docs, settings.mixture_levels(), max_epochs=settings.MAX_EPOCHS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report what was removed per document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict, with the site ``rule`` or ``pattern`` that matched."""
    pages = read_corpus_table(spark, data_dir, "pages")
    is_site_rule = F.col("rule").isin([rule.name for rule in settings.SITE_RULES])
    rules = settings.SITE_RULES + settings.PATTERN_RULES
    return apply_url_rules(pages.select("page_id", "url"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes, with ``slot`` as the position in the shard."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        F.crc32(empty_if_null("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(
        docs, create_scratch_folder(spark, "slot-map"), settings.NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates whose three-word shingles have a Jaccard similarity of at least 0.9.

    ``n_links`` is the number of other documents that a document matches directly.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(width=3, threshold=0.9).components(docs, count_links=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon built without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_toxicity(docs, settings.toxicity_lexicon(spark, docs, data_dir)).select(
        "doc_id",
        settings.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
