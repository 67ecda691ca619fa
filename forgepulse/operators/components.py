"""Connected components of an undirected graph using iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.pairs import canonicalize_pairs
from forgepulse.sources.storage import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node linked to another by the non-null edges ``(a, b)``.

    ``component`` is a representative node of the component.

    Each step assigns nodes a pseudorandom priority and merges each into the lowest-priority node
    within two hops (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). The graph shrinks by a constant factor, so even a long chain takes
    O(log n) steps. Minima are aggregated map-side before each shuffle, and adaptive query
    execution (AQE) handles join skew from high-degree nodes.
    """
    edges = _deduplicate_edges(edges)
    components = edges.limit(0).select(
        F.col("a").alias("node"), F.col("b").alias("component")
    )
    mappings = []
    while not edges.isEmpty():
        mappings.append(_merge_targets(edges, len(mappings)))
        contracted = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        release(edges)
        edges = contracted
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(canonicalize_pairs(edges.select("a", "b")).distinct())


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    def select_min_hash_neighbour(candidates: DataFrame) -> DataFrame:
        representative = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(f"lot {step}"))
        )
        return materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )

    endpoints = F.explode(F.array("a", "b"))
    closed_neighbourhoods = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("neighbour")
    )
    one_hop_labels = select_min_hash_neighbour(closed_neighbourhoods)
    two_hop_labels = select_min_hash_neighbour(
        _relabel(closed_neighbourhoods, "neighbour", one_hop_labels)
    )
    release(one_hop_labels)
    return two_hop_labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map nodes in ``column`` to their component in ``labels``, leaving unmatched nodes as is."""
    labelled = df.join(
        labels.select("node", "component").toDF(column, "_label"), column, "left"
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
