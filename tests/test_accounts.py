from datetime import datetime

import pytest

from forgepulse import schemas
from forgepulse.accounts import profiles
from forgepulse.accounts.lookups import account_lookup_outcomes
from forgepulse.accounts.reconciliation import account_inventory
from forgepulse.sources.account_records import read_accounts
from tests.builders import make_df, write_json_lines
from tests.comparison import assert_rows


@pytest.fixture
def records(spark, tmp_path):
    """Return one account with 101 repositories and one with none, without an events directory."""
    go_repos = [
        {
            "username": "ann",
            "full_name": f"ann/{i}",
            "language": "Go",
            "stargazers_count": 2,
        }
        for i in range(100)
    ]
    least_starred = {
        "username": "ann",
        "full_name": "ann/z",
        "language": "C",
        "stargazers_count": 1,
    }
    write_json_lines(
        tmp_path / "users" / "a.json", [{"login": "ann", "bio": ""}, {"login": "bob"}]
    )
    write_json_lines(
        tmp_path / "repos" / "a.json", [least_starred, *go_repos, go_repos[0]]
    )
    return read_accounts(spark, str(tmp_path))


def test_missing_directory_reads_as_empty_table(records):
    assert records.events.columns == ["username", "id", "type", "created_at"]
    assert_rows(
        account_inventory(*records),
        [
            ("ann", True, None, "", 102, 0, 203, 0, None),
            ("bob", True, None, None, 0, 0, 0, 0, None),
        ],
    )


@pytest.mark.parametrize(("cap", "stars", "languages"), [(100, 200, 1), (None, 201, 2)])
def test_summary_uses_first_page_of_repos_unless_limit_is_disabled(
    records, cap, stars, languages
):
    summary_df = profiles.account_summary(records.repos, records.events, cap)
    assert_rows(summary_df, [("ann", stars, 0, "Go", "N/A", languages)])


def test_profiles_filter_by_username_and_fill_nulls(records):
    profiles_df = profiles.account_profiles(*records, usernames=["bob", "nobody"])
    assert_rows(
        profiles_df,
        [("bob", *[""] * 5, 0, 0, 0, "", 0, 0, "N/A", "N/A", 0, [], [], [])],
    )


def test_top_repos_truncates_description_by_code_point_and_limits_topics(spark):
    repo_row = (
        "ann",
        "ann/x",
        None,
        None,
        3,
        "🧶" * 101,
        [None, "", "c", "d", "e", "f"],
    )
    top_repos_df = profiles.account_top_repos(
        make_df(spark, [repo_row], schemas.TABLES["account_repos"])
    )
    assert_rows(
        top_repos_df,
        [("ann", 1, "ann/x", "N/A", 0, 3, "🧶" * 100, [None, "", "c", "d", "e"])],
    )


def test_each_lookup_returns_summary_or_error_status(spark):
    # Synthetic API responses, some deliberately malformed.
    repos_json = (
        '[{"language":"Z","stargazers_count":2},{"language":"A","full_name":"n"}]'
    )
    responses = [
        (200, "{}", 200, repos_json, 503, "try later"),
        (404, "not found", None, None, None, None),
        (403, "slow down", None, None, None, None),
        (200, '{"login":"ann"}', 200, repos_json[:-1], 200, "[]"),
        (200, '{"login":"ann"}', 200, "[]", None, None),
    ]
    rows = [
        (i, "\tAnn ", datetime(2026, 1, 1), *response)
        for i, response in enumerate(responses)
    ]
    expected_errors = [
        (i, status, *[None] * 7) for i, status in enumerate((404, 429, 500, 500), 1)
    ]
    assert_rows(
        account_lookup_outcomes(make_df(spark, rows, schemas.LOOKUP_REPLY)),
        [(0, 200, "Ann", 2, 0, 2, "Z", "N/A", ["", "n"]), *expected_errors],
    )
