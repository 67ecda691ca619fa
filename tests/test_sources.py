import json
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forgepulse.events.cleaning import cleaning_report, flatten_events
from forgepulse.sources import storage
from forgepulse.sources.event_log import read_events, write_events
from forgepulse.sources.results import read_result, write_result
from forgepulse.sources.tables import read_table
from tests.builders import (
    archive_rows,
    event,
    make_df,
    write_archives,
    write_json_lines,
)
from tests.comparison import assert_rows, collect_rows

SCHEMA = "name string, n bigint"


def test_event_log_round_trip(spark, awkward_data, tmp_path):
    events_df = read_table(spark, awkward_data, "repo_events")
    write_events(events_df, str(tmp_path / "log"))
    assert_rows(read_events(spark, str(tmp_path / "log")), collect_rows(events_df))


def test_malformed_log_line_counts_as_removed(spark, tmp_path):
    # The second line is deliberately truncated.
    log_path = write_json_lines(
        tmp_path / "log.json", [event(stars="n/a"), '{"id":"2","re', ""]
    )
    assert_rows(
        cleaning_report(flatten_events(read_events(spark, log_path))), [(2, 1, 1, 50.0)]
    )


@pytest.fixture
def archive_folder(tmp_path):
    files = {
        "2026-01-01-2": [event("a", stars=1), event("a", stars=2)],
        "2026-01-01-9": [event("b", stars=1), " ", "not json"],
        "2026-01-01-10": [event("b", stars=3)],
        "2026-01-01-23": [event("c")],
    }
    (tmp_path / "notes.txt").write_text("not an archive")
    return write_archives(tmp_path, archive_rows(files))


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_write_result_overwrites_only_the_named_result(spark, tmp_path, file_format):
    folder = str(tmp_path / "new" / "results")
    rows = [('é\n"🧶"', 2**62), ("", None), (None, None)]
    for name, content in (
        ("one", [("old", 1)]),
        ("other", [("kept", 1)]),
        ("one", rows),
    ):
        write_result(make_df(spark, content, SCHEMA), folder, name, file_format)
    assert_rows(read_result(spark, folder, "one", SCHEMA, file_format), rows)
    assert_rows(read_result(spark, folder, "other", SCHEMA, file_format), [("kept", 1)])


def test_failed_write_leaves_previous_result_readable(spark, tmp_path):
    write_result(make_df(spark, [("old", 1)], SCHEMA), str(tmp_path), "one")
    bad_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(9).alias("n")
    with pytest.raises(PySparkException):
        write_result(spark.range(8).select(bad_col), str(tmp_path), "one")
    assert_rows(read_result(spark, str(tmp_path), "one", SCHEMA), [("old", 1)])


def test_only_scratch_tables_are_released(spark, small_data):
    scratch_df = storage.materialize(spark.range(3))
    source_df = read_table(spark, small_data, "type_weights")
    files = [scratch_df.inputFiles()[0], source_df.inputFiles()[0]]
    storage.release(scratch_df, source_df)
    assert [storage.exists(spark, path) for path in files] == [False, True]


def test_json_results_include_null_fields(spark, tmp_path):
    write_result(make_df(spark, [("a", None)], SCHEMA), str(tmp_path), "one")
    json_text = "".join(path.read_text() for path in (tmp_path / "one").glob("part-*"))
    assert json.loads(json_text) == {"name": "a", "n": None}


def test_read_result_supports_json_array_and_json_lines_files(spark, tmp_path):
    records = [{"name": "[a", "n": 1}, {"name": "b", "n": None}]
    (tmp_path / "array.json").write_text("\n " + json.dumps(records, indent=2))
    (tmp_path / "empty.json").write_text("[]")
    write_json_lines(tmp_path / "lines.json", records)
    for name in ("array", "lines"):
        assert_rows(
            read_result(spark, str(tmp_path), name, SCHEMA), [("[a", 1), ("b", None)]
        )
    assert_rows(read_result(spark, str(tmp_path), "empty", SCHEMA), [])


def test_missing_result_returns_empty_dataframe(spark, tmp_path):
    result_df = read_result(spark, str(tmp_path / "nowhere"), "one", SCHEMA)
    assert (
        result_df.dtypes == [("name", "string"), ("n", "bigint")]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/a", "*"])
def test_write_result_rejects_unsafe_path_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_result(spark.range(1), str(tmp_path), name)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(mock_spark, "table")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3))
    root = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(root.removeprefix("file:") in path for path in df.inputFiles())
    assert_rows(df, [(0,), (1,), (2,)])
