"""PageRank on a table of links.

A node's rank is the sum of its incoming link contributions and a uniform base rank from
teleportation and dangling nodes. The base rank is stored on a virtual node, ``_VIRTUAL_NODE_ID``,
whose outgoing transition weights are summed over all nodes. Each iteration is then one join and one
aggregation, with no global total to collect, so several iterations run as a single query plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.joins import HOT_KEY_ROWS
from forgepulse.sources.storage import materialize, persisted, release

_VIRTUAL_NODE_ID = -1
_ITERATIONS_PER_PLAN = 5


def pagerank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return ``node, in_links, out_links, rank`` for the distinct non-null links ``(source, target)``.

    Ranks start uniform and always sum to 1: a dangling node distributes its rank across all nodes.

    Transitions are partitioned once and cached, with high-degree sources salted into buckets of
    about ``hot_rows`` rows. Each iteration shuffles only ranks, aggregated map-side by target.
    """
    links = materialize(links.select("source", "target").distinct())
    nodes = materialize(_index_nodes(links, hot_rows))
    node_count = max(nodes.count(), 1)
    virtual_node = F.lit(_VIRTUAL_NODE_ID).cast("bigint"), F.lit(
        node_count // hot_rows + 1
    )
    transitions = _build_transition_weights(
        links, nodes, node_count, virtual_node, damping
    )

    salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    incoming_rank = F.sum(F.col("value") * F.col("weight"))
    ranks = (
        nodes.limit(1)
        .select(*virtual_node, F.lit(1 / node_count))
        .toDF("id", "pieces", "value")
    )
    with persisted(
        transitions.repartition("id", "piece").sortWithinPartitions("id", "piece")
    ) as transitions:
        # Populate the cache first so that Spark plans the joins with accurate size statistics.
        transitions.count()
        last_materialized = ranks
        for iteration in range(1, iterations + 1):
            contributions = ranks.select("id", "value", salts).join(
                transitions, ["id", "piece"]
            )
            ranks = (
                contributions.groupBy("to", "to_pieces")
                .agg(incoming_rank)
                .toDF("id", "pieces", "value")
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                ranks = materialize(ranks)
                release(last_materialized)
                last_materialized = ranks

    base_rank = ranks.filter(F.col("id") == _VIRTUAL_NODE_ID).select("value").scalar()
    rank = (F.coalesce("value", F.lit(0.0)) + base_rank).alias("rank")
    return nodes.join(ranks, "id", "left").select("node", "in_links", "out_links", rank)


def _index_nodes(links: DataFrame, hot_rows: int) -> DataFrame:
    """Return each node's in-degree, out-degree, numeric ``id`` and salt bucket count (``pieces``)."""
    return (
        links.select(F.posexplode(F.array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 1).alias("in_links"),
            F.count_if(F.col("end") == 0).alias("out_links"),
        )
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("pieces", F.floor(F.col("out_links") / hot_rows) + 1)
    )


def _build_transition_weights(
    links: DataFrame,
    nodes: DataFrame,
    node_count: int,
    virtual_node: tuple[Column, Column],
    damping: float,
) -> DataFrame:
    """Return the transition ``weight`` from node ``id`` to node ``to`` per unit of rank.

    ``virtual_node`` holds the virtual node's ID and salt bucket count. Links and nodes are
    materialized, so adaptive query execution can split joins skewed by high-degree nodes.
    """
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select("node", "id", "pieces").toDF("target", "to", "to_pieces")
    link_transitions = (
        links.join(sources, "source")
        .join(targets, "target")
        .select(
            "id",
            "pieces",
            "to",
            "to_pieces",
            (damping / F.col("out_links")).alias("weight"),
        )
    )
    teleport_prob = F.when(F.col("out_links") > 0, 1 - damping).otherwise(1.0)
    node_transitions = link_transitions.union(
        nodes.select("id", "pieces", *virtual_node, teleport_prob / node_count)
    )
    virtual_transitions = (
        node_transitions.groupBy("to", "to_pieces")
        .agg(F.sum("weight"))
        .select(*virtual_node, "*")
    )
    salt = F.pmod(F.xxhash64("to"), "pieces")
    return (
        node_transitions.union(virtual_transitions)
        .withColumn("piece", salt)
        .drop("pieces")
    )
