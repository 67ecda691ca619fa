"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The join is partitioned vertically (Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017). Shingles are globally ordered by hash and split into
fragments. Overlaps are counted in each fragment separately and then summed per pair.

Four optimizations reduce the work without changing the result:

- Documents with identical shingle sets form an equivalence class, represented by the smallest id.
- In a large cluster of near-duplicates, each is first compared with the most typical one. For
  components, those that match it need not be compared with each other, which keeps the cost linear.
- Classes are grouped into blocks of bounded size, with near-duplicates co-located. A class is
  compared with another block only if a shared rare shingle shows that a match is still possible.
- The overlaps of two blocks take one matrix product per fragment, and are reduced to a spanning
  forest in the task that sums them.

A null or blank text has no shingles and matches nothing. Rows are deduplicated by id, keeping the
greatest text. Rows with a null id are not compared. Texts are never truncated, no other column is
read, and an empty input gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm import overlap_tiles
from forgepulse.llm.batches import map_groups
from forgepulse.llm.candidate_tiles import (
    STAR_CLUSTERS_SCHEMA,
    assign_blocks,
    assign_tiles,
    find_star_clusters,
)
from forgepulse.llm.rows import deduplicate_by_id, exclude_keys
from forgepulse.llm.shingle_profiles import build_shingle_profiles
from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.sources.storage import empty_table, materialize

SHINGLE_SIZE = 5
THRESHOLD = 0.8
NUM_FRAGMENTS = 4
BLOCK_SIZE = 128
HOT_SHINGLE_THRESHOLD = 32


class _Candidates(NamedTuple):
    profiles: DataFrame
    classes: DataFrame
    stars: DataFrame
    seats: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles meet the similarity ``threshold``.

    ``fragments``, ``block_size`` and ``crowd_size`` tune performance and never affect the result.
    """

    width: int = SHINGLE_SIZE
    threshold: float = THRESHOLD
    fragments: int = NUM_FRAGMENTS
    block_size: int = BLOCK_SIZE
    crowd_size: int = HOT_SHINGLE_THRESHOLD

    def __post_init__(self):
        if (
            min(self.width, self.fragments, self.block_size) < 1
            or not 0 < self._ratio <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1]: {self}"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, class_id`` for every document.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` the
        smallest with an identical shingle set. ``count_links`` adds ``n_links``, the number of
        directly linked documents. This requires all pairwise comparisons within a cluster, which
        are distributed across many tasks.
        """
        candidates = self._candidates(deduplicate_by_id(docs), every_link=count_links)
        doc_cols = ["doc_id", F.col("size").alias("n_shingles")]
        profiles = candidates.profiles
        grouped = profiles.select(*doc_cols, "digest").join(
            self._outcomes(candidates), "digest"
        )
        singletons = profiles.filter("digest IS NULL").select(
            *doc_cols, "doc_id", "doc_id", F.lit(0)
        )
        result = grouped.drop("digest").union(singletons)
        return result if count_links else result.drop("n_links")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` for all linked pairs of ``class_id`` values, with a < b."""
        candidates = self._candidates(deduplicate_by_id(docs), every_link=True)
        schema = "a bigint, b bigint, similarity double"
        return self._compare(candidates, overlap_tiles.as_pairs, schema)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, and all rows with a null id."""
        docs = deduplicate_by_id(docs)
        candidates = self._candidates(docs, every_link=False)
        grouped = candidates.profiles.join(self._outcomes(candidates), "digest")
        duplicates = grouped.filter("doc_id != component_id").select("doc_id")
        return exclude_keys(docs, F.col("doc_id"), duplicates)

    @property
    def _ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def _candidates(self, docs: DataFrame, every_link: bool) -> _Candidates:
        docs_with_id = docs.filter(F.col("doc_id").isNotNull())
        profiles = materialize(
            build_shingle_profiles(
                docs_with_id, self.width, self._ratio, self.fragments
            )
        )
        linkable = profiles.filter("digest IS NOT NULL")
        classes = materialize(
            linkable.groupBy("digest", "size", "anchor").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        postings = (
            linkable.join(
                broadcast_if_small(classes.select("doc_id")), "doc_id", "left_semi"
            )
            .select("*", F.posexplode("prefix").alias("place", "shingle"))
            .selectExpr(
                "doc_id", "size", "typicality", "shingle", "shared - place AS remaining"
            )
        )
        if every_link:
            stars = empty_table(docs.sparkSession, STAR_CLUSTERS_SCHEMA)
        else:
            stars = find_star_clusters(postings, profiles, self._ratio, self.crowd_size)
        assignments = assign_tiles(
            postings, assign_blocks(classes, stars, self.block_size), self._ratio
        )
        return _Candidates(profiles, classes, stars, materialize(assignments))

    def _compare(
        self,
        candidates: _Candidates,
        formatter: Callable[[overlap_tiles.SimilarPairs], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Count overlaps per tile and fragment, sum per pair, and pass matches to ``formatter``."""
        threshold, fragments = self._ratio, self.fragments

        def reduce_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
            return formatter(overlap_tiles.sum_overlaps(tile, threshold, fragments))

        assignments = broadcast_if_small(candidates.seats)
        tile_keys = ["left_block", "right_block"]
        segments = assignments.join(
            candidates.profiles.select("doc_id", "segments"), "doc_id"
        ).select(
            *assignments.columns, F.posexplode("segments").alias("fragment", "segment")
        )
        partial_counts = map_groups(
            segments,
            [*tile_keys, "fragment"],
            ["on_right", "doc_id"],
            overlap_tiles.partial_overlaps,
            f"{assignments.schema.toNullable().toDDL()}, fragment int, overlaps array<int>",
        )
        return map_groups(
            partial_counts,
            tile_keys,
            ["fragment", "on_right", "doc_id"],
            reduce_tile,
            schema,
        )

    def _outcomes(self, candidates: _Candidates) -> DataFrame:
        """Return ``digest, component_id, class_id`` and the observed ``n_links`` for each class."""
        schema = "doc_id bigint, root bigint, links bigint"
        forest = self._compare(candidates, overlap_tiles.as_forest, schema)
        forest = materialize(
            forest.union(candidates.stars.withColumn("links", F.lit(0)))
        )
        nodes = materialize(
            connected_components(forest.selectExpr("doc_id AS a", "root AS b"))
        )
        min_ids = materialize(
            nodes.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        labels = nodes.join(min_ids, "component").selectExpr(
            "node AS doc_id", "smallest"
        )
        link_counts = forest.groupBy("doc_id").agg(F.sum("links").alias("links"))
        labeled_classes = candidates.classes.join(labels, "doc_id", "left").join(
            link_counts, "doc_id", "left"
        )
        return materialize(
            labeled_classes.selectExpr(
                "digest",
                "coalesce(smallest, doc_id) AS component_id",
                "doc_id AS class_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
