"""Candidate generation for the Jaccard similarity join, without enumerating document pairs.

The input is a table of **postings**: one row per equivalence class of identical shingle sets and
``shingle`` in its prefix. Each row has the class's ``doc_id``, ``size`` and ``typicality``, plus
``remaining``, the number of shared shingles from this one onward in rarest-first order.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.joins import broadcast_if_small
from forgepulse.sources.storage import empty_table, materialize

STAR_CLUSTERS_SCHEMA = "doc_id bigint, hub bigint"

# A document with more shingles than this occupies more than one slot in a block.
_SHINGLES_PER_BLOCK_SLOT = 2048


def find_star_clusters(
    postings: DataFrame,
    profiles: DataFrame,
    threshold: Fraction,
    max_shingle_frequency: int,
) -> DataFrame:
    """Return ``doc_id, hub`` for the classes whose similarity to their hub meets ``threshold``.

    A shingle is hot if it occurs in the prefixes of more than ``max_shingle_frequency`` classes.
    A class's hub is the class with the highest ``typicality`` across its hot shingles. One
    comparison per member proves that a star cluster is connected, so its members need no pairwise
    comparisons.
    """
    hub_rank = F.struct("typicality", F.col("doc_id").alias("hub"))
    hot_shingles = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.max(hub_rank).alias("best")
    )
    hot_shingles = materialize(hot_shingles.filter(F.col("n") > max_shingle_frequency))
    if hot_shingles.isEmpty():
        return empty_table(postings.sparkSession, STAR_CLUSTERS_SCHEMA)

    hub_candidates = postings.join(broadcast_if_small(hot_shingles), "shingle").groupBy(
        "doc_id"
    )
    hub_assignments = materialize(hub_candidates.agg(F.max("best")["hub"].alias("hub")))
    shingle_sets = profiles.select("doc_id", "size", "segments")
    hub_ids = broadcast_if_small(hub_assignments.select("hub").distinct())
    hubs = materialize(
        shingle_sets.toDF("hub", "hub_size", "hub_segments").join(hub_ids, "hub")
    )
    hub_pairs = shingle_sets.join(broadcast_if_small(hub_assignments), "doc_id").join(
        hubs, "hub"
    )
    segment_overlaps = F.zip_with(
        "segments", "hub_segments", lambda a, b: F.size(F.array_intersect(a, b))
    )
    overlap = F.aggregate(
        segment_overlaps, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    matches = hub_pairs.filter(
        _meets_threshold(threshold, overlap, F.col("size") + F.col("hub_size"))
    )
    return materialize(matches.select("doc_id", "hub"))


def assign_blocks(
    classes: DataFrame, star_clusters: DataFrame, block_size: int
) -> DataFrame:
    """Return ``doc_id, copies, hub, block``, blocking by hub or else anchor and salting large groups."""
    members = classes.join(star_clusters, "doc_id", "left").withColumn(
        "kin", F.coalesce("hub", "anchor")
    )
    num_slots = F.sum(F.greatest(F.col("size") / _SHINGLES_PER_BLOCK_SLOT, F.lit(1)))
    block_counts = members.groupBy("kin").agg(
        F.ceil(num_slots / block_size).alias("blocks")
    )
    oversized_groups = broadcast_if_small(
        materialize(block_counts.filter("blocks > 1"))
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    block = F.xxhash64("kin", salt).alias("block")
    return members.join(oversized_groups, "kin", "left").select(
        "doc_id", "copies", "hub", block
    )


def assign_tiles(
    postings: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per class and tile (pair of blocks) in which it may have a new match.

    Applies prefix and positional filtering: two matching classes share a prefix shingle, and both
    must have enough shingles remaining at the first such shingle (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). Each posting is checked against summary
    statistics of every block that contains its shingle.
    """
    block_postings = materialize(postings.join(blocks, "doc_id")).withColumn(
        "star", F.struct("hub")
    )
    block_cols = F.col("star").alias("side"), F.col("block").alias("host")
    block_stats = block_postings.groupBy("shingle", *block_cols).agg(
        F.count("*").alias("holders"),
        F.min("size").alias("shortest"),
        F.max("remaining").alias("most_remaining"),
    )
    # Prune same-cluster pairs first, so members don't fan out to every block of their own cluster.
    cluster_pairs = block_postings.join(
        block_stats.select("shingle", "side").distinct(), "shingle"
    )
    block_pairs = cluster_pairs.filter("hub IS NULL OR star != side").join(
        block_stats, ["shingle", "side"]
    )
    best_case = F.least("remaining", "most_remaining"), F.col("size") + F.col(
        "shortest"
    )
    candidates = block_pairs.filter("block != host OR holders > 1")
    return (
        candidates.filter(_meets_threshold(threshold, *best_case))
        .selectExpr(
            "least(block, host) AS left_block",
            "greatest(block, host) AS right_block",
            "block > host AS on_right",
            "doc_id",
            "size",
            "copies",
        )
        .distinct()
    )


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
