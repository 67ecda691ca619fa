"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from forgepulse.analyses.cube import activity_cube
from forgepulse.analyses.rollups import repository_metrics, yearly_language_counts
from forgepulse.catalog import discover_queries
from forgepulse.events.queries import clean_events
from forgepulse.plans.trend_report import ANALYSES
from forgepulse.sources.storage import persisted
from forgepulse.synthetic.generator import synthesize_events
from forgepulse.synthetic.weights import read_profile

QUERIES = discover_queries()
SINGLE_PLAN_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("events", "analyses", "dashboard", "accounts")
]
# The JVM interprets methods above this size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_no_python_udfs_or_cross_joins(spark, small_data, explain, name):
    plan = explain(QUERIES[name](spark, small_data))
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, explain):
    plan = explain(QUERIES["language_popularity"](spark, small_data))
    assert (
        "ReadSchema: struct<repo:struct<name:string,language:string>,created_at:string>"
        in plan
    )
    assert "GreaterThanOrEqual(created_at,2015)" in plan


@pytest.mark.parametrize("name", ["top_repos", "activity_index", "user_profiles"])
def test_top_n_queries_avoid_global_sort(spark, small_data, explain, name):
    plan = explain(QUERIES[name](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["topic_trends", "star_gain_leaders", "account_top_repos", "account_activity"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, explain, name):
    plan = explain(QUERIES[name](spark, small_data), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["overview_stats", "topic_growth", "language_timeline"]
)
def test_event_log_is_scanned_once(spark, small_data, explain, name):
    result_df = QUERIES[name](spark, small_data)
    result_df.collect()
    final_plan, _ = explain(result_df, "simple").split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_cube_partition_count_scales_with_input_size(spark, explain):
    def count_member_partitions(row_count):
        events_df = spark.range(row_count).selectExpr(
            "2020 AS event_year",
            "'Go' AS language",
            "'PushEvent' AS event_type",
            "string(id) AS username",
            "string(id) AS repo_name",
            "1 AS commits",
        )
        plan = explain(activity_cube(events_df))
        return int(
            re.search(r"hashpartitioning\(is_user#\d+, member#\d+, (\d+)\)", plan)[1]
        )

    row_count = 300_000 * spark.sparkContext.defaultParallelism
    assert count_member_partitions(10 * row_count) == 10 * count_member_partitions(
        row_count
    )


def test_archive_lines_are_parsed_once(spark, small_data, explain):
    plan = explain(QUERIES["archive_coverage"](spark, small_data))
    assert plan.count("from_json(StructField(documents") == 1


def test_six_report_analyses_reuse_cached_rollups(spark, small_data, explain):
    events_df = clean_events(spark, small_data)
    with persisted(repository_metrics(events_df)), persisted(
        yearly_language_counts(events_df)
    ):
        plans = {
            name: explain(analysis.compute(events_df))
            for name, analysis in ANALYSES.items()
        }
    uncached = {name for name, plan in plans.items() if "InMemoryTableScan" not in plan}
    assert uncached == {"topic_trends", "user_profiles"}


def test_generator_codegen_stays_below_jit_limit(spark, configure, small_data, explain):
    configure("spark.sql.adaptive.enabled", "false")
    code = explain(
        synthesize_events(spark, 10, profile=read_profile(spark, small_data)), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT_BYTES
