"""Test that streaming results are independent of micro-batch boundaries and restarts.

All events, including the malformed lines, are synthetic test data.
"""

import pyarrow.parquet as pq
import pytest

from forgepulse.definitions import load_sql
from forgepulse.sources.event_log import stream_events
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.tables import read_table, stream_table
from forgepulse.streaming import hourly_activity, log_jobs, trending_topics
from forgepulse.streaming.fork_conversion import FORK_TO_PULL_REQUEST
from forgepulse.streaming.sessions import ACTOR_SESSIONS
from tests.awkward import make_edge_case_tables
from tests.builders import event, get_file_mtimes, write_json_lines
from tests.comparison import assert_rows, collect_rows, run_sql

LOG_JOBS = {
    "stream_language_popularity": (
        log_jobs.start_language_popularity,
        log_jobs.read_language_popularity,
    ),
    "stream_clean_events": (log_jobs.start_clean_events, log_jobs.read_clean_events),
    "stream_repo_snapshots": (
        log_jobs.start_repo_snapshots,
        log_jobs.read_repo_snapshots,
    ),
}
LIVE_JOBS = {
    "stream_hourly_activity": (
        hourly_activity.start_hourly_activity,
        hourly_activity.read_hourly_activity,
    ),
    "stream_trending_topics": (
        trending_topics.start_trending_topics,
        trending_topics.read_trending_topics,
    ),
    "stream_actor_sessions": (ACTOR_SESSIONS.start, ACTOR_SESSIONS.read),
    "stream_fork_to_pull_request": (
        FORK_TO_PULL_REQUEST.start,
        FORK_TO_PULL_REQUEST.read,
    ),
}


def delete_last_commit(job_dir):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    for commits_dir in job_dir.glob("checkpoint*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def assert_stored_matches_sql(stored_df, name, data_dir):
    expected = run_sql(data_dir, load_sql(name))
    assert_rows(stored_df.select(*expected.column_names), collect_rows(expected))


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_jobs_resume_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, name
):
    start, read = LOG_JOBS[name]
    records = make_edge_case_tables()["repo_events"]
    job_dir = tmp_path / "job"
    for batch_index in range(3):
        write_json_lines(
            tmp_path / "landing" / f"{batch_index}.json", records[batch_index::3]
        )
        start(
            stream_events(spark, str(tmp_path / "landing")), str(job_dir)
        ).awaitTermination()
        if batch_index == 1:
            delete_last_commit(job_dir)
    assert_stored_matches_sql(read(spark, str(job_dir)), name, awkward_data)


def test_multi_file_table_streams_in_micro_batches(spark, awkward_data, tmp_path):
    source_df = read_table(spark, awkward_data, "repo_events")
    source_df.repartition(3).write.parquet(str(tmp_path / "repo_events.parquet"))
    events_df = stream_table(spark, str(tmp_path), "repo_events", files_per_batch=2)
    query = log_jobs.start_language_popularity(events_df, str(tmp_path / "job"))
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    ranking_df = log_jobs.read_language_popularity(spark, str(tmp_path / "job"))
    assert_stored_matches_sql(ranking_df, "stream_language_popularity", awkward_data)


def test_long_running_stream_compacts_output_table(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "1")
    n_batches = KeyedTable.max_layers + 2
    for i in range(n_batches):
        snapshot = event(str(i), stars=i, at=f"2020-01-01T00:00:{i:02d}Z")
        write_json_lines(tmp_path / "landing" / f"{i}.json", [snapshot])
    events_df = stream_events(spark, str(tmp_path / "landing"), files_per_batch=1)
    log_jobs.start_repo_snapshots(events_df, str(tmp_path / "job")).awaitTermination()
    stored_df = log_jobs.read_repo_snapshots(spark, str(tmp_path / "job"))
    assert_rows(stored_df.select("stars"), [(n_batches - 1,)])
    assert len({path.rsplit("/", 1)[0] for path in stored_df.inputFiles()}) == 2


def at(time, kind="PushEvent", day=1):
    return event(kind=kind, at=f"2026-01-0{day}T{time}Z")


def test_deduplication_reads_only_month_partitions_in_batch(spark, tmp_path):
    def ingest_batch(filename, records):
        write_json_lines(tmp_path / "landing" / filename, records)
        events_df = stream_events(spark, str(tmp_path / "landing"))
        log_jobs.start_clean_events(events_df, str(tmp_path / "job")).awaitTermination()

    ingest_batch("a.json", [event("old", at="2019-01-01"), *[event("copied")] * 500])
    for path in get_file_mtimes(tmp_path / "job" / "events" / "month=2019-01"):
        path.write_text("deliberately not Parquet")
    ingest_batch("b.json", [event("copied"), event("new")])
    stored_df = log_jobs.read_clean_events(spark, str(tmp_path / "job"))
    recent_df = stored_df.sparkSession.read.parquet(
        *(f for f in stored_df.inputFiles() if "=2020" in f)
    )
    assert_rows(recent_df.select("event_id"), [("copied",), ("new",)])
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_starting_stream_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    write_json_lines(tmp_path / "landing" / "a.json", [event()])
    events_df = stream_events(spark, str(tmp_path / "landing"))
    log_jobs.start_repo_snapshots(events_df, str(tmp_path / "job")).awaitTermination()
    assert dict(spark.conf.getAll) == original_conf
