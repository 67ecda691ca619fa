"""Test estimates against exact results, on data large enough to fill the sketches."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from forgepulse.analyses import queries
from forgepulse.definitions import load_sql
from forgepulse.synthetic.generator import synthesize_events
from forgepulse.synthetic.weights import read_profile
from tests.comparison import collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_data(spark, awkward_data, tmp_path_factory):
    """Write an event log with tens of thousands of users and repositories per language and year."""
    folder = tmp_path_factory.mktemp("crowded")
    events_df = synthesize_events(
        spark, 150_000, profile=read_profile(spark, awkward_data)
    )
    # Add a login whose frequency is just above the heavy-hitter threshold.
    login = F.when(F.col("id").cast("int") % 170 == 0, "busy").otherwise(
        F.col("actor.login")
    )
    events_df = events_df.withColumn("actor", F.col("actor").withField("login", login))
    events_df.write.parquet(str(folder / "repo_events.parquet"))
    return str(folder)


@pytest.fixture(params=["awkward_data", "crowded_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_results(data_dir, sql, key_length):
    query = f"WITH events AS ({load_sql('analysed_events')}) {sql}"
    return index_by_key(run_sql(data_dir, query), key_length)


def index_by_key(result, key_length):
    return {row[:key_length]: row[key_length:] for row in collect_rows(result)}


def assert_close_counts(estimates, exact):
    assert estimates.keys() == exact.keys()
    for key, exact_counts in exact.items():
        for estimate, exact_count in zip(estimates[key], exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2), key


def test_language_reach(spark, data_dir):
    sql = """
        SELECT language, year, count(*), count(DISTINCT username), count(DISTINCT repo_name)
        FROM events GROUP BY GROUPING SETS ((language, year), (language))
    """
    exact = compute_exact_results(data_dir, sql, 2)
    estimates = index_by_key(queries.approx_language_reach(spark, data_dir), 2)
    assert_close_counts(estimates, exact)
    assert all(estimates[key][0] == exact[key][0] for key in exact)


def test_rolling_contributors(spark, data_dir):
    sql = """
        SELECT language, month, len(users),
               list_unique(flatten(list(users) OVER (
                   PARTITION BY language ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING
               )))
        FROM (
            SELECT language, date_trunc('month', event_date)::DATE AS month,
                   list(DISTINCT username) AS users
            FROM events WHERE username IS NOT NULL GROUP BY ALL
        )
    """
    estimates = index_by_key(queries.approx_rolling_contributors(spark, data_dir), 2)
    assert_close_counts(estimates, compute_exact_results(data_dir, sql, 2))
    assert min(min(counts) for counts in estimates.values()) >= 1


def test_star_quantiles(spark, data_dir):
    sql = """
        SELECT year, language, list(stars ORDER BY stars)
        FROM (SELECT year, language, repo_name, max(stars) AS stars FROM events GROUP BY ALL)
        WHERE stars IS NOT NULL GROUP BY ALL
    """
    exact = compute_exact_results(data_dir, sql, 2)
    estimates = index_by_key(queries.approx_star_quantiles(spark, data_dir), 2)
    assert estimates.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *quantiles = estimates[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 1 + count / 1000
            assert (
                min_rank <= max_rank
                and min_rank - tol <= math.ceil(q * count) <= max_rank + tol
            )


def test_heavy_hitters(spark, data_dir):
    sql = """
        SELECT year, kind, item, count(*), (sum(count(*)) OVER (PARTITION BY year, kind))::BIGINT
        FROM (
            SELECT year, 'actor' AS kind, username AS item FROM events
            UNION ALL SELECT year, 'repo', repo_name FROM events
            UNION ALL SELECT year, 'topic', nullif(lower(topic), '')
            FROM (SELECT year, unnest(topics) AS topic FROM events)
        )
        WHERE item IS NOT NULL GROUP BY year, kind, item
    """
    exact = compute_exact_results(data_dir, sql, 3)
    estimates = index_by_key(queries.approx_heavy_hitters(spark, data_dir), 3)
    assert {
        key for key, (n, total) in exact.items() if n >= 0.005 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        exact_count, exact_total = exact[key]
        assert total == exact_total and exact_count >= 0.004 * total
        assert abs(estimate - exact_count) <= 0.001 * total
