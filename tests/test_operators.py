"""Test generic operators against brute-force results, with low thresholds to cover every path."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby
from math import comb

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import joins, overlap
from forgepulse.operators.communities import find_communities
from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import (
    find_hot_keys,
    deduplicate_by_key,
    salted_join,
    split_by_keys,
)
from forgepulse.operators.overlap import nearest_items, overlapping_pairs
from forgepulse.operators.pagerank import pagerank
from forgepulse.operators.ranking import with_global_row_numbers
from forgepulse.operators.runs import value_runs
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcasts and partition coalescing to mimic plans on large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def to_node_sets(assignments):
    groups = defaultdict(set)
    for node, label in assignments:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, shuffled_joins, how
):
    keys = ["hot"] * 400 + ["cold", "unmatched", None]
    df = make_df(spark, list(enumerate(keys)), "id int, key string")
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, v int"
    )
    joined_df = salted_join(
        df, lookup_df, ["key"], how, find_hot_keys(df, ["key"], hot_rows=10)
    )
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 400


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    rows = [(number,) for number in [*range(2000), None]]
    keys = rows[::10]
    splits = split_by_keys(
        make_df(spark, rows, "key int"), make_df(spark, keys * 2, "key int")
    )
    candidates, unmatched = (Counter(map(tuple, df.collect())) for df in splits)
    assert candidates + unmatched == Counter(rows)
    assert set(keys) <= set(candidates) and len(candidates) < 1.1 * len(keys)


@pytest.mark.parametrize("words", [1, 8, joins.MAX_BROADCAST_ROWS])
def test_deduplicate_by_key_is_exact_for_any_broadcast_limit(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", words)
    unique_rows = [(f"text {n}", n, n % 3 or None) for n in range(600)] + [
        ("no key", None, None)
    ]
    df = make_df(spark, unique_rows + unique_rows[::4] * 2, "text string, a int, b int")
    assert_rows(deduplicate_by_key(df, ["a", "b"]), unique_rows)


def test_global_row_numbers_are_consecutive_across_partitions(spark, shuffled_joins):
    numbered_df = with_global_row_numbers(spark.range(200), [F.desc("id")])
    assert_rows(numbered_df, [(value, 200 - value) for value in range(200)])


@pytest.mark.parametrize("hot_rows", [5, 1000])
def test_value_runs_merge_across_hot_key_slices(spark, hot_rows):
    rng = random.Random(0)
    start = datetime(1969, 12, 25)
    times = [start + timedelta(hours=6 * step) for step in range(90)]
    rows = [
        (rng.choice("aaab"), rng.choice(times), str(i), rng.choice("xxxy"))
        for i in range(200)
    ]
    rows.append(("c", start, "0", "x"))
    expected = []
    for key, timeline in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][3], run[0][1], end, len(run)))
    schema = "key string, time timestamp, id string, value string"
    assert_rows(
        value_runs(make_df(spark, rows + rows[:20], schema), hot_rows=hot_rows),
        expected,
    )


def skewed_memberships(seed):
    """Generate (item, group) pairs with a few very large groups and many small ones."""
    rng = random.Random(seed)
    probabilities = [0.95, 0.8, 0.5, 0.3, 0.2] + [0.03] * 40
    return [
        (f"i{item}", f"g{group}")
        for item in range(120)
        for group, probability in enumerate(probabilities)
        if rng.random() < probability
    ]


def brute_force_overlaps(memberships):
    groups = defaultdict(set)
    for item, group in memberships:
        groups[item].add(group)
    for a, b in combinations(sorted(groups), 2):
        shared_count = len(groups[a] & groups[b])
        if shared_count >= 2:
            yield a, b, shared_count, shared_count / len(groups[a] | groups[b])


@pytest.mark.parametrize("large_group", [1, 15])
def test_overlapping_pairs_are_exact_despite_large_groups(spark, large_group):
    rows = skewed_memberships(large_group)
    memberships_df = make_df(spark, rows + rows[:9], "item string, group string")
    assert_rows(
        overlapping_pairs(memberships_df, large_group), brute_force_overlaps(rows)
    )


def varied_memberships(n_groups, density):
    """Generate (item, group) pairs for large groups that each sample the items independently."""
    rng = random.Random(n_groups)
    return [
        (f"i{i}", f"g{g}")
        for i in range(300)
        for g in range(n_groups)
        if rng.random() < density
    ]


@pytest.mark.parametrize(
    ("rows", "large_group", "n", "share_of_plain_pairing"),
    [
        (skewed_memberships(1), 1, 1, 0.1),
        (skewed_memberships(15), 15, 3, 0.2),
        (varied_memberships(60, 0.3), 20, 10, 0.1),
        (varied_memberships(200, 0.05), 12, 2, 1.0),
    ],
    ids=["all groups large", "a few large", "varied and dense", "varied and many"],
)
def test_nearest_items_are_exact_and_cheaper_than_self_join(
    spark, monkeypatch, rows, large_group, n, share_of_plain_pairing
):
    neighbours = defaultdict(list)
    for a, b, shared_count, similarity in brute_force_overlaps(rows):
        neighbours[a].append((b, shared_count, similarity))
        neighbours[b].append((a, shared_count, similarity))
    expected = [
        (item, rank, *neighbour)
        for item, candidates in neighbours.items()
        for rank, neighbour in enumerate(
            sorted(candidates, key=lambda x: (-x[2], x[0]))[:n], 1
        )
    ]
    find_candidates = overlap._contenders
    candidate_dfs = []

    def find_candidates_spy(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(overlap, "_contenders", find_candidates_spy)
    memberships_df = make_df(spark, rows + rows[:9], "item string, group string")
    assert_rows(nearest_items(memberships_df, n, large_group), expected)
    sizes = [
        size
        for size in Counter(group for _, group in rows).values()
        if size > large_group
    ]
    assert candidate_dfs[0].count() <= share_of_plain_pairing * sum(
        comb(size, 2) for size in sizes
    )


def test_large_groups_avoid_pair_explosion(spark):
    """A self-join on these groups would produce billions of rows."""
    items_df = spark.range(100_000).select(F.col("id").cast("string").alias("item"))
    one_shared_group_df = items_df.withColumn(
        "group", F.explode(F.array(F.lit("all"), "item"))
    )
    assert overlapping_pairs(one_shared_group_df).isEmpty()
    two_shared_groups_df = items_df.withColumn(
        "group", F.explode(F.lit(["all", "all again"]))
    )
    nearest_df = nearest_items(two_shared_groups_df, 1)
    assert (
        nearest_df.filter("similarity = 1 and other in ('0', '1')").count() == 100_000
    )


def test_pagerank_matches_power_iteration_when_hub_is_split(spark, shuffled_joins):
    edges = [("hub", f"n{i}") for i in range(12)] + [
        ("n0", "hub"),
        ("n1", "n0"),
        ("", "n1"),
    ]
    nodes = {node for edge in edges for node in edge}
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    ranks_df = pagerank(
        make_df(spark, edges * 2, "source string, target string"), 7, hot_rows=4
    )
    assert_rows(
        ranks_df,
        [(node, in_degree[node], out_degree[node], ranks[node]) for node in nodes],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"c{i:04d}" for i in range(600)]
    star = [f"s{i}" for i in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "s7") for leaf in star),
        ("", "p"),
        ("p", ""),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, ("loop", "loop")], "a string, b string")
    )
    assert to_node_sets(collect_rows(components_df)) == {
        frozenset(chain),
        frozenset(star),
        frozenset({"", "p"}),
    }


def test_communities_are_returned_only_after_convergence(spark):
    rng = random.Random(0)
    pairs = [pair for pair in combinations(range(80), 2) if rng.random() < 0.05]
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    edges_df = make_df(spark, edges, "a int, b int, weight double")
    with pytest.raises(RuntimeError, match="still changing"):
        find_communities(edges_df, max_iterations=1)

    community = dict(collect_rows(find_communities(edges_df)))
    weights_by_node = defaultdict(Counter)
    volume = Counter()
    for a, b, weight in edges:
        for node, neighbour in ((a, b), (b, a)):
            weights_by_node[node][community[neighbour]] += weight
            volume[community[node]] += weight
    for node, weights in weights_by_node.items():
        other_volume = volume - Counter({community[node]: weights.total()})
        gains = {
            c: weights[c] - weights.total() * other_volume[c] / volume.total()
            for c in volume
        }
        assert max(gains[c] for c in weights) <= gains[community[node]] + 1e-6


def test_communities_are_not_merged_by_hub_node(spark):
    cliques = [[f"{name}{i}" for i in range(6)] for name in "abc"]
    clique_edges = [
        (a, b, 1.0) for clique in cliques for a, b in combinations(clique, 2)
    ]
    hub_edges = [("hub", node, 0.5) for clique in cliques for node in clique]
    df = find_communities(
        make_df(spark, clique_edges + hub_edges, "a string, b string, weight double")
    )
    assignments = collect_rows(df.filter("node != 'hub'").select("node", "community"))
    assert to_node_sets(assignments) == set(map(frozenset, cliques))
