"""Helpers for packing, filtering and deduplicating rows with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.ranking import Order, top_n_per_group, with_global_row_numbers
from forgepulse.sources.storage import materialize, release


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def exclude_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against the single-column DataFrame ``excluded_keys``.

    ``rows`` is not shuffled as long as ``excluded_keys`` is small enough to broadcast.
    """
    excluded_keys = broadcast_if_small(materialize(excluded_keys.toDF("key")))
    return unpack_rows(pack_rows(rows, key=key).join(excluded_keys, "key", "left_anti"))


def number_duplicates(
    rows: DataFrame, duplicate_keys: DataFrame, order: Order
) -> DataFrame:
    """Add ``copy``, a zero-based row number by ``order`` within each key in ``duplicate_keys``.

    ``duplicate_keys`` contains only the key column. All other rows get 0 and are not sorted. Rows
    with the same key are distributed across tasks, even if they are identical in every column.
    """
    (key,) = duplicate_keys.columns
    duplicate_keys = broadcast_if_small(duplicate_keys)
    # Materialize the tiebreaker so that the ordering is deterministic across task retries.
    tiebreaker = F.monotonically_increasing_id()
    duplicates = materialize(
        rows.join(duplicate_keys, key, "left_semi").withColumn("serial", tiebreaker)
    )
    ranked = with_global_row_numbers(duplicates, [key, *order, "serial"])
    release(duplicates)
    key_offsets = materialize(ranked.groupBy(key).agg(F.min("position").alias("first")))
    duplicate_index = (F.col("position") - F.col("first")).alias("copy")
    numbered = ranked.join(broadcast_if_small(key_offsets), key).select(
        *rows.columns, duplicate_index
    )
    return (
        rows.join(duplicate_keys, key, "left_anti")
        .withColumn("copy", F.lit(0))
        .unionByName(numbered)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. All null ids are kept.

    Only the ids are shuffled to detect duplicates, and only the duplicate rows to resolve them.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = id_counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    rows = pack_rows(docs, doc_id=F.col("doc_id"))
    order = [F.desc("row.text"), F.col("row").cast("string")]
    deduplicated = top_n_per_group(
        rows.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], order, 1
    )
    return unpack_rows(rows.join(duplicate_ids, "doc_id", "left_anti")).union(
        unpack_rows(deduplicated)
    )
