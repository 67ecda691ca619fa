"""End-to-end tests that chain CLI commands as a user would."""

import json

import pytest

from forgepulse.cli import main
from forgepulse.plans import archive_ingest, event_lake, event_log_merge, repo_metrics
from forgepulse.plans.ranking_refresh import read_ranking
from forgepulse.streaming import log_jobs
from forgepulse.streaming.sessions import ACTOR_SESSIONS
from tests.builders import archive_rows, event, write_archives, write_json_lines
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def records(output_dir):
    lines = (
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_builds_dashboard_from_synthetic_log(run, tmp_path):
    run("synthesize @/log --rows 500")
    run("report @/log @/results")
    run("dashboard @/results @/views --year 2020")
    (overview,) = records(tmp_path / "views" / "overview_stats")
    assert overview["events_processed"] == 500
    assert {row["year"] for row in records(tmp_path / "views" / "language_share")} == {
        2020
    }


def test_updates_tables_from_archives(spark, run, tmp_path, capsys):
    write_json_lines(tmp_path / "log.json", [event("1")])
    files = {
        f"2026-01-0{d}-7": [event(f"n{d}", at=f"2026-01-0{d}T07:00:00Z")]
        for d in (1, 2)
    }
    write_archives(tmp_path / "archives", archive_rows(files))

    run("ingest @/archives @/ingested @/progress --files-per-batch 1")
    assert (
        archive_ingest.read_ingested_events(spark, f"{tmp_path}/ingested").count() == 2
    )
    run("lake @/log.json @/lake")
    assert event_lake.read_lake(spark, f"{tmp_path}/lake").count() == 1
    run("lake @/log.json @/lake --years 2021 2030")
    assert event_lake.read_lake(spark, f"{tmp_path}/lake").count() == 0
    run("merge @/log.json @/archives @/merged --first-hour 2026-01-02T00")
    merged_df = event_log_merge.event_table(spark, f"{tmp_path}/merged").read()
    assert_rows(merged_df.select("id"), [("1",), ("n2",)])
    run("metrics @/log.json @/archives @/metrics")
    metrics_df = repo_metrics.metrics_table(spark, f"{tmp_path}/metrics").read()
    assert_rows(metrics_df.select("total_events"), [(3,)])
    run("store-ranking @/log.json @/ranking")
    run("refresh-ranking @/archives @/ranking")
    assert "Years rewritten: 2026" in capsys.readouterr().out
    run("stream actor-sessions @/archives @/sessions")
    assert ACTOR_SESSIONS.read(spark, f"{tmp_path}/sessions").count() == 2


def test_batch_and_streaming_jobs_accept_custom_year_range(spark, run, tmp_path):
    events = [event("1", at="2030-01-01T00:00:00Z"), event("2")]
    write_json_lines(tmp_path / "log" / "a.json", events)
    write_archives(
        tmp_path / "in", archive_rows({"2030-01-01-0": [event("3", at="2030-01-01")]})
    )
    readers_by_job = {
        "language-popularity": log_jobs.read_language_popularity,
        "clean-events": log_jobs.read_clean_events,
        "repo-snapshots": log_jobs.read_repo_snapshots,
    }
    for job, read_output in readers_by_job.items():
        run(f"stream {job} @/log @/{job} --years 2027 2030")
        (row,) = collect_rows(read_output(spark, f"{tmp_path}/{job}"))
        assert "2030" in str(row)
    for command in (
        "metrics @/log @/in @/m",
        "store-ranking @/log @/r",
        "refresh-ranking @/in @/r",
    ):
        run(f"{command} --years 2027 2030")
    metrics_df = repo_metrics.metrics_table(spark, f"{tmp_path}/m").read()
    assert_rows(metrics_df.select("years", "total_events"), [([2030], 2)])
    assert_rows(read_ranking(spark, f"{tmp_path}/r"), [(2030, "Go", 2, 1, True)])


def test_builds_profiles_for_selected_and_merged_accounts(run, tmp_path):
    write_json_lines(
        tmp_path / "saved" / "users" / "a.json", [{"login": "ann"}, {"login": "bob"}]
    )
    run("accounts @/saved @/results --user bob")
    (profile,) = records(tmp_path / "results" / "account_profiles")
    assert profile["username"] == "bob"

    lookup = {"lookup_id": 1, "requested_at": "2026-01-01T00:00:00", "user_status": 200}
    write_json_lines(
        tmp_path / "replies.json", [lookup | {"user_body": '{"login":"cy"}'}]
    )
    run("merge-lookups @/saved @/replies.json @/store")
    run("accounts @/store @/results --merged")
    assert len(records(tmp_path / "results" / "account_profiles")) == 3


def test_named_query_writes_results(run, small_data, tmp_path):
    run(f"query cleaning_report {small_data} --results @")
    assert len(records(tmp_path / "cleaning_report")) == 1
