"""Exact Jaccard similarity of items that have at least two groups in common.

The input is a table of non-null memberships ``(item, group)``; duplicates are ignored.

A self-join within a group is quadratic in the group's size, so the plain self-join is limited to
groups of at most ``large_group`` items. Larger groups generate a pruned set of candidate pairs, and
their contribution to each intersection size is computed from bitmasks, 64 groups at a time. There
is no sampling or truncation.

Pairs far outnumber memberships, so they are stored as two numeric IDs with ``a < b``. Item IDs are
assigned in order of group count, then name.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.joins import find_hot_keys, salted_join
from forgepulse.operators.pairs import symmetrize_pairs, canonicalize_pairs
from forgepulse.operators.ranking import top_n_per_group, with_global_row_numbers
from forgepulse.sources.storage import materialize

LARGE_GROUP_THRESHOLD = 250

_MIN_SHARED = 2
_MASK_BITS = 64
_GROUP_BIT_EXPR = f"shiftleft(1L, int(group % {_MASK_BITS}))"


class _Memberships(NamedTuple):
    """Membership index, split into small and large groups.

    ``items`` has ``item, size, id``. ``meetings`` has one ``a, b`` co-occurrence row per shared
    small ``group``. ``large`` has the ``id, size, group`` memberships of large groups, numbered
    from 0 by descending size, and ``masks`` encodes them as ``id, word, bits`` bitmasks. The last
    two are None if there are no large groups.
    """

    items: DataFrame
    meetings: DataFrame
    large: DataFrame | None = None
    masks: DataFrame | None = None


def overlapping_pairs(
    memberships: DataFrame, large_group: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return ``a, b, shared, similarity`` for all pairs ``a < b`` sharing at least two groups."""
    index = _index_memberships(memberships, large_group)
    candidates = None
    if index.large is not None:
        # Prefix filtering: items that share two large groups still share one after each item's
        # largest group is dropped, so a single dominant group is never self-joined.
        largest_groups = index.large.groupBy("id").agg(F.min("group").alias("group"))
        remaining = index.large.join(largest_groups, ["id", "group"], "left_anti")
        hot_keys = find_hot_keys(remaining, ["group"], large_group)
        candidates = salted_join(
            _select_join_side(remaining, "a"),
            _select_join_side(remaining, "b"),
            ["group"],
            hot=hot_keys,
        )
        candidates = candidates.filter("a < b")
    return canonicalize_pairs(
        _restore_item_names(
            _count_shared_groups(index.meetings, candidates, index), index
        )
    )


def nearest_items(
    memberships: DataFrame, n: int, large_group: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return ``item, position, other, shared, similarity`` for each item's ``n`` nearest neighbours.

    Ties are broken by ascending ``other``. A cheap first pass gives a lower bound on each item's
    n-th highest similarity. Large groups then generate only candidates that can reach a bound.
    """
    index = _index_memberships(memberships, large_group)
    if index.large is None:
        pairs = _count_shared_groups(index.meetings, None, index)
    else:
        initial_pairs = materialize(
            _count_shared_groups(
                index.meetings, _sorted_neighbor_candidates(index, n), index
            )
        )
        candidates = _contenders(
            index.large,
            _similarity_lower_bounds(initial_pairs, index, n),
            n,
            large_group,
        )
        new_candidates = candidates.join(initial_pairs, ["a", "b"], "left_anti")
        pairs = initial_pairs.union(
            _count_shared_groups(index.meetings.limit(0), new_candidates, index)
        )
    neighbours = symmetrize_pairs(_restore_item_names(pairs, index), "item", "other")
    nearest = top_n_per_group(neighbours, ["item"], [F.desc("similarity"), "other"], n)
    return nearest.select("item", "position", "other", "shared", "similarity")


def _index_memberships(memberships: DataFrame, large_group: int) -> _Memberships:
    """Assign IDs to items and large groups, dropping items and groups too small to form a pair."""
    deduplicated = materialize(memberships.select("item", "group").distinct())
    items = materialize(
        deduplicated.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= _MIN_SHARED)
        .orderBy("size", "item")
        .withColumn("id", F.monotonically_increasing_id())
    )
    group_sizes = (
        deduplicated.groupBy("group")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    with_ids = deduplicated.join(items, "item").select("id", "size", "group")
    hot_keys = find_hot_keys(deduplicated, ["group"])
    members = materialize(salted_join(with_ids, group_sizes, ["group"], hot=hot_keys))

    small = members.filter(F.col("group_size") <= large_group)
    large = members.filter(F.col("group_size") > large_group)
    cooccurrences = (
        _select_join_side(small, "a")
        .join(_select_join_side(small, "b"), "group")
        .filter("a < b")
    )
    if large.isEmpty():
        return _Memberships(items, cooccurrences)
    group_ranks = with_global_row_numbers(
        large["group", "group_size"].distinct(), [F.desc("group_size"), "group"]
    )
    ranked = large.join(group_ranks, "group")
    large = materialize(ranked.selectExpr("id", "size", "position - 1 AS group"))
    by_word = large.groupBy("id", F.expr(f"group div {_MASK_BITS}").alias("word"))
    masks = materialize(by_word.agg(F.bit_or(F.expr(_GROUP_BIT_EXPR)).alias("bits")))
    return _Memberships(items, cooccurrences, large, masks)


def _count_shared_groups(
    cooccurrences: DataFrame, candidates: DataFrame | None, index: _Memberships
) -> DataFrame:
    """Return ``a, b, shared`` for co-occurring or candidate pairs with ``shared >= _MIN_SHARED``."""
    if candidates is not None:
        cooccurrences = cooccurrences.unionByName(
            candidates.select("a", "b"), allowMissingColumns=True
        )
    pairs = cooccurrences.groupBy("a", "b").agg(F.count("group").alias("shared"))
    if index.masks is not None:
        a_masks, b_masks = (
            index.masks.toDF(end, "word", f"{end}_bits") for end in ("a", "b")
        )
        with_a_masks = salted_join(materialize(pairs), a_masks, ["a"], "left")
        with_both_masks = with_a_masks.join(b_masks, ["b", "word"], "left")
        shared = F.expr("max(shared) + coalesce(sum(bit_count(a_bits & b_bits)), 0)")
        pairs = with_both_masks.groupBy("a", "b").agg(shared.alias("shared"))
    return pairs.filter(F.col("shared") >= _MIN_SHARED)


def _sorted_neighbor_candidates(index: _Memberships, n: int) -> DataFrame:
    """Sort items by the bitmask of their largest groups and pair each with the next ``2 * n``."""
    first_words = index.masks.groupBy("id").agg(
        F.min(F.struct("word", "bits")).alias("first")
    )
    sorted_items = with_global_row_numbers(first_words, ["first", "id"])
    next_positions = F.explode(
        F.sequence(F.col("position") + 1, F.col("position") + 2 * n)
    )
    probes = sorted_items.select(
        F.col("id").alias("a"), next_positions.alias("position")
    )
    return canonicalize_pairs(
        probes.join(sorted_items.select(F.col("id").alias("b"), "position"), "position")
    )


def _similarity_lower_bounds(
    pairs: DataFrame, index: _Memberships, n: int
) -> DataFrame:
    """Return ``id, floor``: the n-th highest similarity of each item with at least ``n`` pairs."""
    neighbours = symmetrize_pairs(_with_similarity(pairs, index), "id", "other")
    nearest = top_n_per_group(neighbours, ["id"], [F.desc("similarity")], n)
    return nearest.filter(F.col("position") == n).select(
        "id", F.col("similarity").alias("floor")
    )


def _contenders(
    large: DataFrame, floors: DataFrame, n: int, large_group: int
) -> DataFrame:
    """Return candidate pairs that could reach either item's top ``n`` through large groups alone.

    With an item's large groups sorted by descending size, its path at a group is the prefix ending
    at that group. A pair only needs to join on its last shared group, where the two paths contain
    all the large groups it shares. Candidates are pruned in three ways:

    - An item probes for matches only where its path is long enough to reach its lower bound in
      ``floors``.
    - Among items with the same path, the n + 1 with the fewest groups (ties broken by name) are at
      least as similar to any item as the rest, so only they are kept as join targets.
    - The bitmask of the largest groups (``head``) and the remaining path length (``tail``) give an
      upper bound on similarity, which is checked in the join before an output row is built.

    Each group emits a pair at most once, so the output is never larger than a plain self-join's.
    """
    item_window = Window.partitionBy("id")
    prefix_window = item_window.orderBy("group").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_head = F.col("group") < _MASK_BITS
    # Paths can be long, so represent each with a 128-bit fingerprint.
    path_hashes = {
        f"path_{i}": F.bit_xor(F.xxhash64(F.lit(i), "group")).over(prefix_window)
        for i in (0, 1)
    }
    path_stats = {
        "length": F.count("*").over(prefix_window),
        "tail": F.count_if(~in_head).over(prefix_window),
        "head": F.bit_or(F.when(in_head, F.expr(_GROUP_BIT_EXPR)).otherwise(0)).over(
            item_window
        ),
    }
    can_reach_bound = F.col("length") / F.col("size") >= F.col("floor")
    paths = (
        large.join(floors, "id", "left")
        .fillna(0.0, ["floor"])
        .withColumns(path_hashes | path_stats)
    )
    paths = materialize(
        paths.filter(F.col("length") >= _MIN_SHARED).withColumn(
            "seeks", can_reach_bound
        )
    )
    targets = materialize(top_n_per_group(paths, list(path_hashes), ["id"], n + 1))
    probes = paths.filter("seeks").join(
        targets["id", "group", "position"], ["id", "group"], "left"
    )

    def prefix_columns(df: DataFrame, end: str) -> DataFrame:
        fields = ("id", "size", "floor", "head", "tail", "seeks", "position")
        return df.select(
            "group", *(F.col(name).alias(f"{end}_{name}") for name in fields)
        )

    shared_head = F.expr("a_head & b_head")
    max_shared = F.bit_count(shared_head) + F.least("a_tail", "b_tail")
    is_mutual = F.col("b_seeks") & F.col("a_position").isNotNull()
    lower_bound = F.when(is_mutual, F.least("a_floor", "b_floor")).otherwise(
        F.col("a_floor")
    )
    is_last_shared = ~in_head | F.expr(
        "shiftrightunsigned(a_head & b_head, int(group)) = 1"
    )
    hot_keys = find_hot_keys(paths, ["group"], large_group)
    # Repartition explicitly: the join is expensive for its input size, so sizing by bytes is too coarse.
    repartitioned = probes.repartition(
        int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    candidates = salted_join(
        prefix_columns(repartitioned, "a"),
        prefix_columns(targets, "b"),
        ["group"],
        hot=hot_keys,
    ).filter(
        (~is_mutual | (F.col("a_id") < F.col("b_id")))
        & is_last_shared
        & (max_shared >= _MIN_SHARED)
        & (_jaccard(max_shared) >= lower_bound)
    )
    return canonicalize_pairs(candidates.select("a_id", "b_id").toDF("a", "b"))


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("a_size") + F.col("b_size") - shared)


def _with_similarity(pairs: DataFrame, index: _Memberships) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(index.items.toDF(f"{end}_item", f"{end}_size", end), end)
    return pairs.withColumn("similarity", _jaccard(F.col("shared")))


def _restore_item_names(pairs: DataFrame, index: _Memberships) -> DataFrame:
    named_pairs = _with_similarity(pairs, index).select(
        "a_item", "b_item", "shared", "similarity"
    )
    return named_pairs.toDF("a", "b", "shared", "similarity")


def _select_join_side(members: DataFrame, end: str) -> DataFrame:
    return members.select("group", F.col("id").alias(end))
