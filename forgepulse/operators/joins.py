"""Join utilities that reduce shuffling and handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000

# Salt buckets hash to arbitrary partitions, so an even load needs several per partition.
_SALT_BUCKETS_PER_PARTITION = 4


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return keys with more than ``hot_rows`` rows, with their salt bucket count in ``pieces``.

    The result is limited to the ``MAX_HOT_KEYS`` most frequent keys, so it is safe to broadcast.
    Any key excluded by this limit accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for column in key:
        rows = rows.filter(F.col(column).isNotNull())
    hot_keys = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > hot_rows)
    )
    top_keys = hot_keys.orderBy(F.desc("_rows"), *key).limit(MAX_HOT_KEYS)
    num_buckets = F.least(
        F.ceil(F.col("_rows") / hot_rows),
        F.lit(_SALT_BUCKETS_PER_PARTITION * num_partitions),
    )
    return F.broadcast(top_keys.select(*key, num_buckets.alias("pieces")))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``rows`` to spread them across tasks.

    Adaptive query execution cannot split a skewed join when one side is aggregated by the join
    key, or when a small input has a large fan-out. Rows with a hot key are salted by a hash of
    their content, and the matching ``lookup`` rows are replicated for each salt bucket.

    Unless ``hot`` is given, ``rows`` is scanned a second time by :func:`find_hot_keys`.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    num_buckets = F.coalesce("pieces", F.lit(1))
    salted_rows = rows.join(hot, list(key), "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_buckets).alias("_piece")
    )
    replicated_lookup = lookup.join(hot, list(key), "left").select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_piece"),
    )
    return salted_rows.join(replicated_lookup, [*key, "_piece"], how).drop("_piece")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly count ``rows`` and add a broadcast hint if there are at most ``max_rows``.

    Assumes narrow rows. Broadcasting avoids shuffling the other side of the join; larger inputs
    fall back to a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with a Bloom filter of ``keys``.

    ``rows`` is scanned once per output but never shuffled, so only the possible matches need an
    exact join. The columns of ``keys`` must have the same types in ``rows``. Matching is null-safe.

    Each key sets a few bits in one of ``MAX_BROADCAST_ROWS`` words, so the broadcast size is
    bounded. Additional keys only increase the false positive rate.
    """
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    word_index = F.pmod(key_hash, F.lit(MAX_BROADCAST_ROWS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = joined.filter(may_match)
    unmatched = joined.filter(~may_match)
    return candidates.select(rows.columns), unmatched.select(rows.columns)


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows like ``dropDuplicates``, shuffling full rows only for possible duplicates.

    ``rows`` is scanned three times, once for the key columns only, and must be deterministic.
    """
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    possible_duplicates, unique_rows = split_by_keys(
        rows, key_counts.filter(F.col("_rows") > 1).select(*key)
    )
    return unique_rows.union(possible_duplicates.dropDuplicates(list(key)))
