from collections import Counter, defaultdict

import numpy as np
import pytest

from forgepulse.llm.sharding import assign_shards, read_shard, write_slots
from forgepulse.llm.slot_maps import SlotMapStore
from tests.comparison import assert_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents


def group_by_shard(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.position for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_balanced_by_bytes_despite_duplicate_texts(spark, tmp_path):
    docs_df = documents(
        spark, [(n, "é" * (n % 700) if n % 3 else "copy" * 99) for n in range(3000)]
    )
    result = assign_shards(docs_df, str(tmp_path), 16)
    sizes = [sum(row.size for row in rows) for rows in group_by_shard(result).values()]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)
    assert_rows(
        assign_shards(docs_df.repartition(3), str(tmp_path), 16), result.collect()
    )


@pytest.mark.parametrize(
    "hot_row",
    [
        lambda n: (7, "copy" * 99),
        lambda n: (None, "copy" * 99),
        lambda n: (7, f"{n} " * 80),
    ],
    ids=["one row", "one text without an id", "one id"],
)
def test_skewed_key_is_distributed_across_slots(spark, tmp_path, hot_row):
    rows = [(n + 10, "é" * (n % 700)) if n % 3 else hot_row(n) for n in range(3000)]
    result = assign_shards(documents(spark, rows), str(tmp_path), 16)
    shards = group_by_shard(result).values()
    sizes = [sum(row.size for row in shard) for shard in shards]
    assigned_rows = [row for shard in shards for row in shard]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)
    assert max(Counter(row.virtual_slot for row in assigned_rows).values()) < 10
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert_rows(
        assign_shards(documents(spark, rows).repartition(3), str(tmp_path), 16),
        assigned_rows,
    )


def test_rebalance_moves_few_slots_and_retains_all_versions(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    slot_sizes = np.random.default_rng(0).integers(500, 1500, 4096)
    initial = store.rebalance(slot_sizes, 16)
    scaled_up = store.rebalance(slot_sizes, 17)
    target_shards = [
        new for old, new in zip(initial.shards, scaled_up.shards) if old != new
    ]
    assert set(target_shards) == {16} and len(target_shards) <= 4096 / 17

    (tmp_path / "version-3").mkdir()
    assert store.latest() == scaled_up
    slot_sizes[scaled_up.slots_of(0)] *= 2
    scaled_down = store.rebalance(slot_sizes, 15)
    shard_sizes = np.bincount(scaled_down.shards, slot_sizes)
    assert len(shard_sizes) == 15 and np.ptp(shard_sizes) <= 0.01 * shard_sizes.mean()
    assert [store.read(version) for version in (1, 2, 4)] == [
        initial,
        scaled_up,
        scaled_down,
    ]
    with pytest.raises(ValueError):
        store.rebalance(slot_sizes[:100], 15)


def test_stored_slots_can_be_read_with_any_slot_map_version(spark, tmp_path):
    docs_df = documents(spark, [(n, "x" * n) for n in range(60)])
    path = str(tmp_path / "slots")
    write_slots(docs_df, path, slots=12)
    for num_shards in (2, 3):
        assigned_df = assign_shards(
            docs_df, str(tmp_path / "map"), num_shards, slots=12
        )
        shard_df = read_shard(
            spark, path, SlotMapStore(spark, str(tmp_path / "map")).latest(), 1
        )
        assert_rows(
            shard_df.select("doc_id"),
            assigned_df.filter("shard = 1").select("doc_id").collect(),
        )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "ab"), (4, "x" * 3_000_000)]
    result = assign_shards(documents(spark, rows), str(tmp_path), 2)
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (4, 3_000_001)]
    assert_rows(result.select("doc_id", "size"), expected)
    assert sorted(map(len, group_by_shard(result).values())) == [1, 5]
    assert_extra_columns_preserved(result, replaced=["position"])
