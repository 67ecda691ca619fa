from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forgepulse.sources import journal, keyed_table
from forgepulse.sources.keyed_table import KeyedTable
from tests.builders import get_file_mtimes, make_df
from tests.comparison import assert_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], partitions=4, max_layers=3
    )


def upsert(table, rows, **progress):
    table.upsert(make_df(table.spark, rows, SCHEMA), **progress)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, table):
    assert_rows(table.read(), [])
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3), (None, 2)],
        [("a", 4), ("a", 5), ("c", 1)],
        [],
        [("a", 6), (None, 3)],
        [("a", 7), ("a", 8), (None, 4)],
    ]
    expected, keys_df = [], make_df(spark, [("a",), ("a",), ("absent",)], "key string")
    for rows in batches:
        upsert(table, rows)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(table.read(), expected)
        assert_rows(table.rows_for(keys_df), [row for row in expected if row[0] == "a"])
    unused = table.unused_folders()
    assert len(unused) >= 4
    assert not any(
        folder in path for folder in unused for path in table.read().inputFiles()
    )


def test_compaction_rewrites_base_layer_only_for_large_upserts(spark, table):
    base_df = spark.range(40_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    table.replace(base_df)
    base_files = set(table.read().inputFiles())
    for i in range(40):
        upsert(table, [(f"new {i}", 1)])
    files = set(table.read().inputFiles())
    assert base_files < files and len(files) <= table.partitions * table.max_layers
    assert len(table.rows_for(base_df.limit(1)).inputFiles()) <= table.max_layers

    for _ in range(table.max_layers):
        table.upsert(base_df.withColumn("value", F.lit(2)))
    assert base_files.isdisjoint(table.read().inputFiles())
    assert_rows(table.read().groupBy("value").count(), [(1, 40), (2, 40_000)])


def test_large_upsert_replaces_all_rows_for_key_without_broadcast(
    table, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed_table, "_LARGE_CHANGES_BYTES", 0)
    unchanged_rows = [(str(i), 0) for i in range(100)]
    changes = [("a", 3), ("a", 4), (None, 2), ("new", 1)]
    upsert(table, [*unchanged_rows, ("a", 1), ("a", 2), (None, 1)])
    upsert(table, changes)
    assert_rows(table.read(), unchanged_rows + changes)


def test_journal_is_listed_only_if_version_hint_is_missing(table, monkeypatch):
    hint_path = Path(table.path, "journal", "latest")
    upsert(table, [("a", 1)], files=["first"])
    with monkeypatch.context() as patch:
        patch.delattr(journal, "list_names")
        upsert(table, [("a", 2)], batch=2)
        journal.write_text(table.spark, str(hint_path), "1")
        assert table.progress() == {"files": ["first"], "batch": 2}
    hint_path.unlink()
    assert_rows(table.read(), [("a", 2)])


def test_upsert_preserves_existing_files_and_reader_snapshots(table):
    upsert(table, [("a", 1)])
    snapshot_df = table.read()
    mtimes = get_file_mtimes(table.path)
    upsert(table, [("a", 2)])
    assert mtimes.items() <= get_file_mtimes(table.path).items()
    assert_rows(snapshot_df, [("a", 1)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    upsert(table, [("a", 1)], day=1)
    bad_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(9)
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).select(F.lit("a").alias("key"), bad_col.alias("value")),
            day=2,
        )
    assert_rows(table.read(), [("a", 1)])
    assert table.progress() == {"day": 1}
    upsert(table, [("a", 2)], day=2)
    assert_rows(table.read(), [("a", 2)])
