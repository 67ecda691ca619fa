"""End-to-end tests for the file output and idempotency of the batch jobs.

All events and malformed lines are synthetic test data.
"""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import aggregate_event_counts
from forgepulse.definitions import load_sql
from forgepulse.events.cleaning import (
    cleaning_counts,
    flatten_events,
    mark_clean_events,
)
from forgepulse.plans import (
    archive_ingest,
    event_lake,
    event_log_merge,
    trend_report,
)
from forgepulse.plans.dashboard_refresh import build_views, refresh_dashboard
from forgepulse.sources.event_log import write_events
from forgepulse.sources.results import read_result
from forgepulse.sources.tables import read_table
from tests.builders import (
    archive_rows,
    event,
    events_in_year,
    make_raw_events_df,
    write_archives,
    write_json_lines,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.metrics import rows_read


@pytest.fixture(scope="module")
def report_folder(spark, awkward_data, tmp_path_factory):
    """Write the report for the edge-case log, overwriting partial output from an interrupted run."""
    base_dir = tmp_path_factory.mktemp("report")
    write_events(read_table(spark, awkward_data, "repo_events"), str(base_dir / "log"))
    write_json_lines(
        base_dir / "results" / "top_repos" / "part-stale.json", [{"repo_name": "stale"}]
    )
    trend_report.run_trend_report(
        spark, str(base_dir / "log"), str(base_dir / "results")
    )
    return str(base_dir / "results")


def test_stored_results_match_reference_sql(spark, awkward_data, report_folder):
    for name, stored_df in trend_report.read_report(spark, report_folder).items():
        assert_matches_sql(stored_df, awkward_data, load_sql(name))


def test_stored_results_are_mutually_consistent(spark, report_folder):
    totals = {
        row[0]: row[2]
        for row in collect_rows(trend_report.describe_report(spark, report_folder))
    }
    assert totals["ecosystem_health"] == totals["cleaning_report"] > 0
    report = trend_report.read_report(spark, report_folder)
    health_df = report["ecosystem_health"].select(
        "total_repos", "total_stars", "avg_stars_per_repo"
    )
    stars_df = report["star_distribution"].select(
        "repo_count", "total_stars", "avg_stars"
    )
    assert_rows(health_df, collect_rows(stars_df))


def test_dashboard_refresh_reflects_stored_results(
    spark, awkward_data, report_folder, tmp_path
):
    refresh_dashboard(spark, report_folder, str(tmp_path))
    for name, view in build_views(
        trend_report.read_report(spark, report_folder)
    ).items():
        stored_df = read_result(spark, str(tmp_path), name, view.schema.toDDL())
        assert_matches_sql(stored_df, awkward_data, load_sql(name))

    summary_df = refresh_dashboard(spark, str(tmp_path / "no-results"), str(tmp_path))
    assert_rows(
        summary_df.filter("row_count > 0 or leader is not null"),
        [("overview_stats", 1, None)],
    )
    assert_rows(spark.read.json(str(tmp_path / "overview_stats")), [(0, 0, 0)])


def test_archive_report_counts_malformed_lines_as_removed(spark, tmp_path):
    files = {"2026-01-01-0": [event(stars="n/a"), event(language=None), "", "not json"]}
    archive_dir = write_archives(tmp_path / "in", archive_rows(files))
    results_dir = str(tmp_path / "out")
    trend_report.run_archive_report(spark, archive_dir, results_dir)
    assert_rows(
        trend_report.ranking_with_coverage(spark, results_dir),
        [(2020, "Go", 1, 1, 3, 1)],
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        trend_report.RESULTS
    )


def test_report_scans_log_once_and_projected_copy_four_times(spark, tmp_path):
    num_events = 500
    log_path = tmp_path / "log.json"
    results_dir = str(tmp_path / "results")
    write_json_lines(log_path, events_in_year(2020, num_events))
    input_counts = rows_read(
        spark, lambda: trend_report.run_trend_report(spark, str(log_path), results_dir)
    )
    assert [count for count in input_counts if count >= num_events] == [num_events] * 5


def test_aggregates_include_null_users_and_duplicates_but_exclude_invalid_events(
    spark, tmp_path
):
    valid_events = events_in_year(2020, 3, login=None) + events_in_year(2021, 2)
    invalid_events = events_in_year(1999, 4, login="old") + [
        event(name=None),
        event(language=None, login=None),
    ]
    trend_report.publish_report(
        make_raw_events_df(spark, valid_events + invalid_events), str(tmp_path)
    )
    report = trend_report.read_report(spark, str(tmp_path))
    assert_rows(report["cleaning_report"], [(11, 5, 6, 54.5)])
    assert_rows(report["language_popularity"], [(2020, "Go", 3, 1), (2021, "Go", 2, 1)])
    assert_rows(report["yoy_growth"], [(2021, "Go", 2, 3, -33.33, -1)])
    assert_rows(
        report["user_profiles"].select("username", "total_events"),
        [(None, 3), ("ann", 2)],
    )

    empty_df = mark_clean_events(flatten_events(make_raw_events_df(spark, [])))
    assert_rows(cleaning_counts(aggregate_event_counts(empty_df)), [(0, 0, 0, 0.0)])


def test_ingests_each_file_exactly_once_when_batch_is_replayed(spark, tmp_path):
    table_path = str(tmp_path / "table")

    def write_and_ingest(files):
        landing_dir = write_archives(tmp_path / "landing", archive_rows(files))
        archive_ingest.ingest_archive(
            spark, landing_dir, table_path, str(tmp_path / "progress")
        )

    write_and_ingest({})
    assert_rows(archive_ingest.describe_ingest(spark, table_path), [])
    write_and_ingest({"2026-01-01-5": [event("a"), event("a"), " ", "not json"]})
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for name in ("0", ".0.crc"):
        (tmp_path / "progress" / "commits" / name).unlink()
    write_and_ingest({"2025-12-31-23": [event(None, stars=1.5)], "2026-01-01-9": [""]})
    write_and_ingest({})

    events_df = archive_ingest.read_ingested_events(spark, table_path)
    assert_rows(
        events_df.select("id", "repo.stars"), [("a", 1), ("a", 1), (None, None)]
    )
    malformed_df = archive_ingest.read_malformed_lines(spark, table_path)
    assert_rows(malformed_df, [("2026-01-01-5.json.gz", "not json")])
    assert_rows(
        archive_ingest.describe_ingest(spark, table_path),
        [("2026-01-01-5.json.gz", 2, 1, 1), ("2025-12-31-23.json.gz", 1, 0, 0)],
    )


def test_lake_and_quarantine_preserve_all_input_rows(spark, awkward_data, tmp_path):
    lake_dir = str(tmp_path)
    events_df = read_table(spark, awkward_data, "repo_events")
    event_lake.load_event_lake(
        make_raw_events_df(spark, events_in_year(2019) + events_in_year(1999)), lake_dir
    )
    event_lake.load_event_lake(events_df, lake_dir)
    with pytest.raises(PySparkException):
        event_lake.load_event_lake(
            events_df.withColumn("id", F.raise_error("x").cast("string")), lake_dir
        )
    lake_df = event_lake.read_lake(spark, lake_dir)
    quarantine_df = event_lake.read_quarantine(spark, lake_dir)
    assert_rows(
        lake_df.select(*events_df.columns).union(
            quarantine_df.select(*events_df.columns)
        ),
        collect_rows(events_df),
    )
    assert quarantine_df.select("reason").distinct().count() == 5

    (partition_dir,) = tmp_path.glob("events/zone=lake/*/event_year=2020")
    assert (
        spark.read.parquet(str(partition_dir)).count()
        == lake_df.filter("event_year = 2020").count()
        > 0
    )


HOURS = ("2026-01-01-1", "2026-01-01-10", "2026-01-02-0")
SCHEDULES = pytest.mark.parametrize(
    "schedule", [[(0, 1, 2), ()], [(0,), (1,), (2,)], [(1, 2), (0,)]], ids=str
)


def shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_event_table_initialization_shuffles_full_rows_only_once(spark, tmp_path):
    num_events, num_digests = 4000, 16
    ids_df = spark.range(num_events + 50).select(
        (F.col("id") % num_events).cast("string").alias("id")
    )
    payload = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"/{n}")), 512) for n in range(num_digests))
    )
    events_df = ids_df.crossJoin(
        make_raw_events_df(spark, [event()]).drop("id")
    ).withColumn("type", payload)
    table = event_log_merge.event_table(spark, str(tmp_path))
    existing_files = shuffle_files(spark)
    event_log_merge.initialize_event_table(events_df, table)
    shuffle_bytes = sum(
        path.stat().st_size for path in shuffle_files(spark) - existing_files
    )
    assert shuffle_bytes < 1.5 * num_events * num_digests * 128
    stored_df = table.read().select(events_df.columns)
    assert stored_df.count() == num_events and events_df.subtract(stored_df).isEmpty()
