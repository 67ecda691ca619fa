"""Community detection on weighted graphs using modularity-based label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.draws import RandomColumns
from forgepulse.functions.measures import max_by_weight
from forgepulse.operators.joins import salted_join
from forgepulse.operators.pairs import symmetrize_pairs
from forgepulse.sources.storage import materialize, release

MAX_ITERATIONS = 500

# Update only a fraction of nodes per iteration, as synchronous updates can oscillate forever.
_MOVE_FRACTION = 0.75
# Scale weights to integers so that sums, and therefore labels, do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def find_communities(
    edges: DataFrame, max_iterations: int = MAX_ITERATIONS, seed: int = 0
) -> DataFrame:
    """Return ``node, community`` for the undirected edges ``(a, b, weight)``.

    Each node starts in its own community and repeatedly moves to the neighbouring community with
    the highest modularity gain: the edge weight to it, minus the weight expected by chance given
    its volume (Barber and Clark, 2009). Without that correction, a few hubs would collapse the
    graph into one community. The algorithm converges when no move increases modularity, and raises
    ``RuntimeError`` if it has not converged within ``max_iterations``.
    """
    scaled_edges = edges.select(
        "a", "b", F.ceil(F.col("weight") * _WEIGHT_SCALE).alias("weight")
    )
    adjacency = materialize(symmetrize_pairs(scaled_edges, "node", "neighbour"))
    nodes = materialize(
        adjacency.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    # Zero-weight self-loops make each node's current community one of its candidates.
    self_loops = nodes.withColumns({"neighbour": F.col("node"), "weight": F.lit(0)})
    adjacency = materialize(adjacency.join(nodes, "node").unionByName(self_loops))

    labels = nodes.withColumn("community", F.col("node"))
    best, current = F.col("best"), F.col("current")
    for iteration in range(max_iterations):
        should_move = RandomColumns(F.col("node"), seed).chance(
            f"move.{iteration}", _MOVE_FRACTION
        )
        next_community = F.when(should_move, best).otherwise(current)
        updated_labels = materialize(
            _find_best_communities(adjacency, labels, total_strength).withColumn(
                "community", next_community
            )
        )
        release(labels)
        labels = updated_labels
        if labels.filter(best != current).isEmpty():
            release(adjacency, nodes)
            return labels.select("node", "community")
    raise RuntimeError(
        f"communities were still changing after {max_iterations} iterations"
    )


def _find_best_communities(
    adjacency: DataFrame, labels: DataFrame, total_strength: int
) -> DataFrame:
    """Return each node's ``current`` community and its ``best`` candidate by modularity gain."""
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbours = labels.select(F.col("node").alias("neighbour"), "community")
    is_self_loop = F.col("node") == F.col("neighbour")
    candidates = (
        adjacency.join(salted_join(neighbours, volumes, ["community"]), "neighbour")
        .groupBy("node", "strength", "community", "volume")
        .agg(F.sum("weight").alias("tie"), F.bool_or(is_self_loop).alias("is_own"))
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("strength")
    ).otherwise(0)
    gain = F.col("tie") - F.col("strength") / total_strength * volume_without_node
    # Favour the current community by one unit so that ties and rounding cannot prevent convergence.
    gain += F.col("is_own").cast("int")
    return candidates.groupBy("node", "strength").agg(
        F.max_by("community", "is_own").alias("current"),
        max_by_weight(F.col("community"), gain).alias("best"),
    )
