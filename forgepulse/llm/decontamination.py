"""Detect and remove benchmark contamination in training documents using only built-in functions.

Texts are tokenized into **words**: runs of digits, letters and non-ASCII characters, with A to Z
lowercased, so matching ignores case, punctuation and line breaks. An **n-gram** (the ``window``
column) is ``width`` consecutive words of a benchmark item. A shorter item is a single n-gram, and
an item with no words has none.

The n-gram hashes are broadcast, so documents are scanned against them without a shuffle. Only hash
matches go on to an exact word-for-word comparison, so a hash collision never flags a document.

Null texts have no words. An item with a null ``item_id`` flags documents but isn't listed, and
duplicate items count once. Each document row is evaluated on its own text, regardless of length,
even if its id is null or duplicated. No other column is read, and an empty benchmark flags nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import ascii_lower, let, empty_if_null
from forgepulse.llm.rows import document_key, pack_rows, unpack_rows, exclude_keys
from forgepulse.sources.storage import materialize

NGRAM_SIZE = 10
MAX_BROADCAST_HASHES = 8_000_000
MAX_BROADCAST_WINDOW_BYTES = 32 * 2**20

# Java regexes match a list of single characters with one lookup, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Return ``doc_id, n_words, hit_words, item_ids, contaminated`` for every row of ``docs``.

    ``hit_words`` holds the 1-based positions of the words covered by any matching n-gram, and
    ``item_ids`` lists the benchmark items containing those n-grams. Both are sorted.
    """
    word_counts = docs.select(
        document_key().alias("key"),
        F.array_size(_split_words(empty_if_null("text")))
        .cast("bigint")
        .alias("n_words"),
    )
    return word_counts.join(
        _matches_by_document(docs, benchmark, width), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the documents that contain any benchmark n-gram."""
    contaminated_keys = (
        _find_ngram_matches(docs, benchmark, width).select("key").distinct()
    )
    return exclude_keys(docs, document_key(), contaminated_keys)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all documents."""

    def concat_unmatched(tokens: Column) -> Column:
        unmatched_positions = F.array_except(
            F.sequence(F.lit(1), F.array_size(tokens)), "hit_words"
        )
        return F.array_join(
            F.transform(unmatched_positions, lambda pos: F.element_at(tokens, pos)), ""
        )

    text = F.col("row.text")
    unmatched_text = let(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0),
        concat_unmatched,
    )
    rebuilt_text = F.concat(
        F.regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0), unmatched_text
    )
    cleaned_text = F.when(F.col("hit_words").isNull(), text).otherwise(rebuilt_text)
    matches = _matches_by_document(docs, benchmark, width)
    with_matches = pack_rows(docs, key=document_key()).join(matches, "key", "left")
    return unpack_rows(
        with_matches.withColumn("row", F.col("row").withField("text", cleaned_text))
    )


def _matches_by_document(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    def union_arrays(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    def span_to_positions(span: Column) -> Column:
        return F.sequence(span["start"], span["start"] + span["length"] - 1)

    spans = F.collect_set(F.struct("start", "length"))
    return (
        _find_ngram_matches(docs, benchmark, width)
        .groupBy("key")
        .agg(
            union_arrays(F.transform(spans, span_to_positions)).alias("hit_words"),
            union_arrays(F.collect_set("item_ids")).alias("item_ids"),
        )
    )


def _find_ngram_matches(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``key, start, length, item_ids`` for each benchmark n-gram occurrence in ``docs``."""
    ngrams = materialize(_benchmark_ngrams(benchmark, width))
    ngram_count, total_bytes, lengths = ngrams.agg(
        F.count("*"),
        F.coalesce(
            F.sum(F.octet_length("window") + 8 * F.array_size("item_ids")), F.lit(0)
        ),
        F.collect_set("length"),
    ).first()
    hashes = ngrams.select("hash")
    ngram_lookup = ngrams.select("window", "item_ids")
    if ngram_count <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    if total_bytes <= MAX_BROADCAST_WINDOW_BYTES:
        ngram_lookup = F.broadcast(ngram_lookup)

    tokenized = docs.select(
        document_key().alias("key"), _normalized_words().alias("words")
    )
    exploded_lengths = F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    doc_ngrams = _explode_ngrams(tokenized.withColumn("length", exploded_lengths))
    return (
        doc_ngrams.join(hashes, "hash", "left_semi")
        .transform(_with_ngram_text)
        .join(ngram_lookup, "window")
    )


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select("item_id", _normalized_words().alias("words"))
    with_length = items.withColumn(
        "length", F.least(F.array_size("words"), F.lit(width))
    )
    ngrams = _with_ngram_text(_explode_ngrams(with_length.filter("length > 0")))
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return ngrams.groupBy("hash", "window", "length").agg(item_ids)


def _normalized_words() -> Column:
    return _split_words(ascii_lower(empty_if_null("text")))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _explode_ngrams(tokenized: DataFrame) -> DataFrame:
    """Explode ``words`` into one ``start, window, hash`` row per n-gram of ``length`` words."""
    last_start = F.array_size("words") - F.col("length") + 1
    starts = F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    ngram = F.slice("words", F.col("start"), F.col("length"))
    ngrams = (
        tokenized.withColumn("start", starts).withColumn("window", ngram).drop("words")
    )
    return ngrams.withColumn("hash", F.xxhash64("window"))


def _with_ngram_text(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window", F.array_join("window", " "))
