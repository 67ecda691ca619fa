"""Mix sources to target weights using hierarchical token budgets and only built-in functions.

Documents are grouped into a tree, typically by domain, language and source. The token budget is
allocated top-down in proportion to the weights. Budget that exceeds a node's capacity is
redistributed to its siblings, and goes to other branches only once all siblings are exhausted.

Each leaf then samples its documents epoch by epoch, each in its own seeded order, until its budget
is met. No leaf needs a full sort: a histogram locates the cutoff of the final epoch, and the
documents are filtered against it. Only the texts of duplicate rows are shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.draws import RandomColumns
from forgepulse.llm.rows import document_key, number_duplicates, pack_rows, unpack_rows
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.sources.storage import materialize, release

MAX_EPOCHS = 4


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: each document's ``node``, and the relative weights of sibling nodes.

    Unlisted and null nodes get ``default_weight``. A weight of 0 excludes a branch.
    """

    node: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, name: Column) -> Column:
        entries = [F.lit(part) for entry in self.weights.items() for part in entry]
        weights = F.create_map(*entries).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weights, name), F.lit(float(self.default_weight))
        )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``n_tokens`` and a zero-based ``epoch``.

    ``total_tokens`` defaults to the size of the corpus, and is capped at what ``max_epochs`` can
    supply. ``tokens`` counts a document's tokens and defaults to its :func:`word_count`. A leaf
    samples whole documents until its budget is reached, so it overshoots by less than one document.

    Sampling depends on the seed, ids and texts, never on the partitioning. Rows with the same id
    and text all count and are sampled separately. A null count is treated as 0 tokens. Such
    documents are sampled normally and use no budget, but a leaf with no tokens yields no rows, nor
    does an empty input. Documents are never truncated. Existing ``n_tokens`` and ``epoch`` columns
    are overwritten.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    rows = pack_rows(
        docs,
        path=F.array(*(level.node.cast("string") for level in levels)),
        identity=F.xxhash64(document_key()),
        n_tokens=F.greatest(tokens.cast("bigint"), F.lit(0)),
    )
    rows, sizes = _assign_row_identities(rows)
    leaf_totals = sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    budgets = allocate_leaf_budgets(
        materialize(leaf_totals), levels, total_tokens, max_epochs
    )
    leaves = materialize(
        budgets.filter("budget > 0").selectExpr(
            "path",
            "documents",
            "budget div tokens AS full_epochs",
            "budget % tokens AS remainder",
        )
    )

    sample_key = RandomColumns(F.struct("identity", "full_epochs"), seed).uniform(
        "turn"
    )
    cutoffs = _find_sampling_cutoffs(
        sizes.join(broadcast_if_small(leaves), "path"), sample_key
    )
    plan = materialize(
        leaves.select("path", "full_epochs").join(cutoffs, "path", "left")
    )
    num_epochs = F.col("full_epochs") + F.when(
        sample_key <= F.col("last_turn"), 1
    ).otherwise(0)
    epochs = F.explode(
        F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs.cast("int") - 1))
    )
    sampled = rows.join(broadcast_if_small(plan), "path").withColumn("epoch", epochs)
    return unpack_rows(sampled, "n_tokens", "epoch")


def allocate_leaf_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add an integer ``budget`` per leaf, given its ``path`` (an array of names) and ``tokens``."""
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacity = F.sum(F.when(is_included, F.floor(F.col("tokens") * max_epochs))).alias(
        "capacity"
    )
    corpus_tokens = F.sum("tokens").over(Window.partitionBy("parent"))

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaf_totals.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(capacity, F.sum("tokens").alias("tokens"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets is None:
            total = F.coalesce(F.lit(total_tokens), corpus_tokens)
            children = nodes.withColumn("inherited", total)
        else:
            children = nodes.join(budgets.toDF("parent", "inherited"), "parent")
        budgets = _allocate_child_budgets(children.filter("capacity > 0"))
    return leaf_totals.join(budgets, "path", "left").fillna(0, ["budget"])


def _assign_row_identities(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each duplicate a unique ``identity``; return the rows and their materialized sizes."""
    sizes = materialize(rows.drop("row"))
    duplicate_ids = (
        sizes.groupBy("identity").count().filter("count > 1").select("identity")
    )
    if duplicate_ids.isEmpty():
        return rows, sizes
    numbered = number_duplicates(rows, materialize(duplicate_ids), ["path", "n_tokens"])
    unique_id = F.when(F.col("copy") > 0, F.xxhash64("identity", "copy")).otherwise(
        F.col("identity")
    )
    rows = numbered.withColumn("identity", unique_id).drop("copy")
    release(sizes)
    return rows, materialize(rows.drop("row"))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, redistributing any excess over a child's capacity.

    Children saturate in order of capacity per unit of weight. Assuming that only the first k do
    gives a rate of tokens per unit of weight for the rest. The true rate is the maximum over k.
    """
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    by_ratio_desc = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    saturated_tokens = F.sum("capacity").over(by_ratio_asc) - F.col("capacity")
    rate = (F.col("inherited") - saturated_tokens) / F.sum("weight").over(by_ratio_desc)
    share = F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
    shares = children.withColumn("rate", rate).withColumn("share", share)

    # Distribute the tokens lost to rounding down using the largest remainder method.
    floor_share = F.floor("share")
    leftover_tokens = F.col("inherited") - F.sum(floor_share).over(siblings)
    remainder_rank = F.row_number().over(
        siblings.orderBy(floor_share - F.col("share"), "path")
    )
    budget = F.least(
        floor_share + (remainder_rank <= leftover_tokens).cast("int"), "capacity"
    )
    return shares.select("path", budget.alias("budget"))


def _find_sampling_cutoffs(sizes: DataFrame, sample_key: Column) -> DataFrame:
    """Find each leaf's cutoff key, ``last_turn``, at which its partial epoch fills ``remainder``.

    A leaf of n documents is split into √n buckets by sample key. A running total over the buckets
    finds the one containing the cutoff, and another within that bucket finds the document.
    """

    def find_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
        totals = rows.groupBy("path", "remainder", order_col).agg(
            F.sum("n_tokens").alias("tokens")
        )
        prior_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_col)
        ) - F.col("tokens")
        remaining = totals.withColumn("remainder", F.col("remainder") - prior_tokens)
        return remaining.filter("remainder > 0 AND remainder <= tokens").drop("tokens")

    bucket = F.floor(sample_key * F.ceil(F.sqrt("documents")))
    bucketed = sizes.withColumns({"turn": sample_key, "stretch": bucket})
    cutoff_buckets = broadcast_if_small(materialize(find_cutoff(bucketed, "stretch")))
    candidates = bucketed.drop("remainder").join(cutoff_buckets, ["path", "stretch"])
    return find_cutoff(candidates, "turn").select(
        "path", F.col("turn").alias("last_turn")
    )
