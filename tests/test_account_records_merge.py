"""Account merge tests. All accounts and API responses, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from forgepulse import schemas
from forgepulse.accounts.profiles import account_profiles
from forgepulse.plans import account_records_merge as merge
from forgepulse.sources.account_records import read_account_tables
from tests.builders import make_df, write_tables
from tests.comparison import assert_rows


def make_reply(lookup_id, day, user, repos=(), events=(), repos_status=200):
    bodies = user, repos, events
    user, repos, events = (
        body if isinstance(body, str) else json.dumps(body) for body in bodies
    )
    return (
        lookup_id,
        "typed",
        datetime(2026, 1, day),
        200,
        user,
        repos_status,
        repos,
        200,
        events,
    )


def repo(name, stars):
    return {"full_name": name, "stargazers_count": stars}


REPLIES = [
    make_reply(
        9,
        1,
        {"login": "ann", "followers": 1},
        [repo("ann/x", 1)],
        [{"id": "e2", "type": "A"}],
    ),
    make_reply(
        2, 2, {"login": "ann", "followers": 2}, [repo("ann/x", 2), repo("ann/x", 3), {}]
    ),
    make_reply(
        3,
        2,
        {"login": "ann", "followers": "n/a"},
        '[{"full_name":"ann/x"',
        [{"id": "e3"}],
    ),
    make_reply(
        4, 3, {"login": "bob"}, [repo("bob/x", 1)], [{"id": "e4"}, 5], repos_status=500
    ),
    make_reply(5, 4, {"name": "no login"}, [repo("ann/x", 9)]),
]


@pytest.mark.parametrize(
    "runs", [[REPLIES], [REPLIES[2:], REPLIES[:3]]], ids=["once", "reversed"]
)
def test_upserts_latest_valid_response_and_preserves_records_on_failure(
    spark, tmp_path, runs
):
    existing_records = {
        "account_users": [
            {"login": "ann", "followers": 7},
            {"login": "cy", "followers": 8},
        ],
        "account_repos": [
            ("old", "ann/x", "Go", 5),
            *[("ann", "ann/kept", "C", 6)] * 2,
        ],
    }
    accounts = read_account_tables(spark, write_tables(tmp_path, existing_records))
    store_dir = str(tmp_path / "store")
    for responses in runs:
        merge.initialize_record_tables(accounts, store_dir)
        merge.merge_lookups(make_df(spark, responses, schemas.LOOKUP_REPLY), store_dir)
    assert_rows(
        merge.list_records(spark, store_dir),
        [
            ("user", "ann", "ann", 3, None, None, None, None),
            ("user", "bob", "bob", 4, None, None, None, None),
            ("user", "cy", "cy", None, 8, None, None, None),
            ("repo", "ann/x", "ann", 2, None, None, 3, None),
            ("repo", "ann/kept", "ann", None, None, "C", 6, None),
            ("event", "e2", "ann", 9, None, None, None, "A"),
            ("event", "e3", "ann", 3, None, None, None, None),
        ],
    )
    profiles_df = account_profiles(*merge.read_records(spark, store_dir))
    assert_rows(
        profiles_df.select("username", "total_stars"),
        [("ann", 9), ("bob", 0), ("cy", 0)],
    )
