"""Tests for the analyses, using an event log small enough to verify by hand."""

import pytest

from forgepulse.analyses import (
    contributors,
    ecosystem,
    languages,
    repositories,
    stars,
    topics,
)
from forgepulse.events import cleaning
from tests.builders import (
    make_clean_events_df,
    event,
    events_in_year,
    make_raw_events_df,
)
from tests.comparison import assert_rows

LOG = [
    event(
        "1",
        "PushEvent",
        "ann",
        "a/x",
        "Python",
        10,
        1,
        ["ML", "api"],
        "2015-01-01T00:30:00Z",
    ),
    event(
        "2", "WatchEvent", "ann", "a/x", "Python", 20, 0, ["ml"], "2016-06-01T00:00:00Z"
    ),
    event("3", "PushEvent", "bob", "a/x", "Python", 15, 4, [], "2016-07-01T00:00:00Z"),
    event(
        "4",
        "PushEvent",
        "bob",
        "b/y",
        "Go",
        5,
        1,
        ["api", "", None],
        "2015-03-01T00:00:00Z",
    ),
    event("5", "ForkEvent", "bob", "b/y", "Go", 7, 2, None, "2018-03-01T00:00:00Z"),
    event("6", None, "cy", "a/x", "Go", 1, 0, ["Cli", "cli"], "2018-04-01T00:00:00Z"),
    event("7", "PushEvent", None, "c/z", "Rust", 0, 0, None, "2026-12-31T23:59:59Z"),
    event(
        "8", "ForkEvent", "ann", "d/w", "Python", 2, 0, ["api"], "2016-08-01T00:00:00Z"
    ),
    event("9", language=None),
    event("10", name=None),
    event("11", at=None),
    event("12", at="2014-12-31T23:59:59Z"),
    event("13", at="2027-01-01T00:00:00Z"),
    event("14", at="junk"),
]

EXPECTED = {
    languages.language_popularity: [
        (2015, "Go", 1, 1),
        (2015, "Python", 1, 1),
        (2016, "Python", 3, 1),
        (2018, "Go", 2, 1),
        (2026, "Rust", 1, 1),
    ],
    repositories.top_repos: [
        ("a/x", "Python", 20, 4, 3),
        ("b/y", "Go", 7, 2, 2),
        ("d/w", "Python", 2, 0, 1),
        ("a/x", "Go", 1, 0, 1),
        ("c/z", "Rust", 0, 0, 1),
    ],
    topics.topic_trends: [
        (2015, "api", 2, 1),
        (2015, "ml", 1, 2),
        (2016, "api", 1, 1),
        (2016, "ml", 1, 1),
        (2018, "cli", 2, 1),
    ],
    languages.yoy_growth: [
        (2016, "Python", 3, 1, 200.0, 2),
        (2018, "Go", 2, 1, 100.0, 1),
    ],
    stars.star_distribution: [
        ("Python", 2, 11.0, 2, 20, 22, 12.73),
        ("Go", 2, 4.0, 1, 7, 8, 4.24),
        ("Rust", 1, 0.0, 0, 0, 0, None),
    ],
    repositories.activity_index: [
        ("a/x", "Python", 3, 2, 2, 20, 12),
        ("b/y", "Go", 2, 2, 2, 7, 8),
        ("c/z", "Rust", 1, 1, 1, 0, 1),
        ("d/w", "Python", 1, 1, 1, 2, 1),
        ("a/x", "Go", 1, 0, 1, 1, 0),
    ],
    ecosystem.ecosystem_health: [
        ("Python", 2, 22, 4, 1.5, 4, 11.0, 2.0, 92.0),
        ("Go", 2, 8, 2, 2.5, 3, 4.0, 1.0, 72.27),
        ("Rust", 1, 0, 0, None, 1, 0.0, 0.0, 15.0),
    ],
    contributors.user_profiles: [
        ("ann", 3, 2, 1, 2, 20, "Python", "ForkEvent"),
        ("bob", 3, 2, 2, 3, 15, "Go", "PushEvent"),
        ("cy", 1, 1, 1, 1, 1, "Go", "Unknown"),
        (None, 1, 1, 1, 1, 0, "Rust", "PushEvent"),
    ],
}


@pytest.mark.parametrize("analysis", EXPECTED)
def test_results_match_with_ansi_disabled_and_non_utc_time_zone(
    spark, configure, analysis
):
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_rows(
        analysis(make_clean_events_df(spark, LOG)), EXPECTED[analysis], ordered=True
    )


def test_cleaning_report_counts_removed_rows(spark):
    flattened_df = cleaning.flatten_events(make_raw_events_df(spark, LOG))
    assert_rows(cleaning.cleaning_report(flattened_df), [(14, 8, 6, 42.9)])


def test_cleaning_is_idempotent(spark):
    assert_rows(
        cleaning.cleaning_report(make_clean_events_df(spark, LOG)), [(8, 8, 0, 0.0)]
    )


def test_year_range_is_configurable(spark):
    events_df = cleaning.clean_events(
        cleaning.flatten_events(make_raw_events_df(spark, LOG)), 2026, 2030
    )
    assert_rows(events_df.select("event_id", "event_year"), [("7", 2026), ("13", 2027)])


def test_ranking_includes_ties_at_max_rank(spark):
    event_counts = {"A": 3, "B": 2, "C": 2, "D": 1}
    events = [
        e
        for name, count in event_counts.items()
        for e in events_in_year(2020, count, language=name)
    ]
    ranking_df = languages.language_popularity(
        make_clean_events_df(spark, events), max_rank=2
    )
    assert_rows(ranking_df.select("language", "rank"), [("A", 1), ("B", 2), ("C", 2)])


def test_growth_rounds_half_away_from_zero(spark):
    # 23 / 160 is exactly 14.375%, but dividing first gives a slightly lower floating-point value.
    events = [
        *events_in_year(2020, 160, language="Up"),
        *events_in_year(2021, 183, language="Up"),
        *events_in_year(2020, 160, language="Down"),
        *events_in_year(2021, 137, language="Down"),
    ]
    growth_df = languages.yoy_growth(make_clean_events_df(spark, events)).select(
        "language", "growth_rate"
    )
    assert_rows(growth_df, [("Up", 14.38), ("Down", -14.38)])


def test_first_year_growth_rate_can_be_null(spark):
    growth_df = languages.yoy_growth_all_years(
        make_clean_events_df(spark, events_in_year(2020)), first_year_rate=None
    )
    assert_rows(growth_df, [(2020, "Go", 1, None, None, None)])


def test_health_ignores_metrics_with_nonpositive_max_and_rounds_half_to_even(spark):
    events = events_in_year(2020, 32, language="A", stars=0) + events_in_year(
        2020, 1, language="B", stars=-1
    )
    health_df = ecosystem.ecosystem_health(make_clean_events_df(spark, events))
    assert_rows(
        health_df.select("language", "health_score"), [("A", 40.0), ("B", 20.62)]
    )


def test_user_profiles_returns_top_n_by_event_count(spark):
    events = (
        events_in_year(2020, 3, login=None)
        + events_in_year(2020, 2, login="b")
        + events_in_year(2020, 2, login="a")
    )
    profiles_df = contributors.user_profiles(make_clean_events_df(spark, events), n=2)
    assert_rows(
        profiles_df.select("username", "total_events"),
        [(None, 3), ("a", 2)],
        ordered=True,
    )


def test_core_contributors_account_for_more_than_half_of_events(spark):
    event_counts = {"a": 2, "b": 2, "c": 2, "d": 1, "e": 1}
    events = [
        e
        for login, count in event_counts.items()
        for e in events_in_year(2020, count, login=login)
    ]
    result = repositories.repo_contributor_concentration(
        make_clean_events_df(spark, events)
    )
    assert_rows(result, [("ann/x", 8, 5, "a", 25.0, 3)])


def test_top_one_percent_cutoff_can_split_tied_repositories(spark):
    events = [event(name=f"r{i}", stars=10 if i < 3 else 0) for i in range(101)]
    result = stars.star_concentration(make_clean_events_df(spark, events))
    assert_rows(result, [("Go", 101, 30, 98 / 101, 200 / 3, [101, 0, 0, 0, 0, 0])])
