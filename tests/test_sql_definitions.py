"""Test that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from forgepulse.catalog import discover_queries
from forgepulse.definitions import has_sql, load_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
ORDERED_QUERIES = {
    "activity_index",
    "ecosystem_health",
    "language_popularity",
    "language_totals",
    "star_distribution",
    "top_repos",
    "top_repos_by_name",
    "topic_totals",
    "topic_trends",
    "user_profiles",
    "weighted_repo_health",
    "yoy_growth",
}


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        data_dir,
        load_sql(name),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, name, medium_data):
    assert_query_matches_sql(spark, name, medium_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, configure, name, awkward_data
):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    assert_query_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, name, empty_data):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_data)
    else:
        assert QUERIES[name](spark, empty_data).count() == 0


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql("no_such_query")
