"""Query tests on small inputs with hand-computed results, covering ties, nulls, gaps and limits."""

from datetime import date, datetime

import pytest

from forgepulse.catalog import discover_queries
from tests.builders import archive_rows, event, events_in_year, write_tables
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that writes events and other tables to a temp dir and runs a named query."""

    def run_query(name, events=(), **tables):
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), {"repo_events": events, **tables}
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


def test_totals_group_by_raw_string_values(run):
    events = [
        *events_in_year(2015, 2, topics=["ai", "ai", None]),
        *events_in_year(2026, topics=["AI", "", None, "ai"]),
        *events_in_year(2020, 2, language="go", topics=None),
        *events_in_year(2020, language=""),
        *events_in_year(2014, 9, topics=["too early"]),
    ]
    assert_rows(
        run("language_totals", events), [("Go", 3), ("go", 2), ("", 1)], ordered=True
    )
    assert_rows(run("topic_totals", events), [("ai", 5), (None, 3), ("AI", 1), ("", 1)])


def test_repo_rankings_break_ties_by_name_and_apply_limit(run):
    events = [event(name=f"n{i:03}", stars=None, forks=None) for i in range(120)]
    events += [event(name="b", stars=7, forks=1), event(name="b", stars=2, forks=9)]
    events += [event(name="b", language="C", stars=7), event(name="a", stars=7)]
    expected_by_name = [("a", 7), ("b", 7), *((f"n{i:03}", None) for i in range(98))]
    assert_rows(run("top_repos_by_name", events), expected_by_name, ordered=True)
    expected_leaderboard = [
        (1, "a", "Go", 7, 0, 1),
        (2, "b", "C", 7, 0, 1),
        (3, "b", "Go", 7, 9, 2),
    ]
    expected_leaderboard += [
        (4 + i, f"n{i:03}", "Go", None, None, 1) for i in range(47)
    ]
    assert_rows(run("repo_leaderboard", events), expected_leaderboard)


def test_activity_score_is_product_of_event_type_and_year_counts(run):
    events = [event(name=f"n{i:02}", kind=None) for i in range(60)]
    events += events_in_year(2020, 11, name="busy")
    events += events_in_year(2020, 2, name="varied") + events_in_year(
        2022, name="varied", kind="ForkEvent"
    )
    expected = [(1, "varied", "Go", 3, 2, 2, 12), (2, "busy", "Go", 11, 1, 1, 11)]
    expected += [(3 + i, f"n{i:02}", "Go", 1, 0, 1, 0) for i in range(48)]
    assert_rows(run("activity_leaderboard", events), expected)


def test_event_metrics_include_duplicates_and_skip_nulls(run):
    events = [event("a", stars=0, forks=10, open_issues=20)] * 4 + [event("b", stars=5)]
    events += [
        event("c", language="C", stars=1, forks=None),
        event("d", language="D", stars=None),
    ]
    expected_stats = [("Go", 1.0, 2.0, 5), ("C", 1.0, 0.0, 1), ("D", None, None, None)]
    assert_rows(run("event_star_stats", events), expected_stats)
    scores = run("weighted_repo_health", events).select("health_score")
    assert_rows(scores, [(9.0,)] * 4 + [(2.0,), (None,), (None,)], ordered=True)


def test_topic_share_is_relative_to_top_n_in_latest_year_with_mentions(run):
    events = events_in_year(
        2021, topics=["Z", "z", "z", "z", "Z", "", None, *"abcdefghijklm"]
    )
    events += events_in_year(2020, 9, topics=["old"]) + events_in_year(
        2022, topics=[""]
    )
    tied_rows = [
        (2021, rank, topic, 1, 6.25) for rank, topic in enumerate("abcdefghijk", 2)
    ]
    assert_rows(run("topic_share", events), [(2021, 1, "z", 5, 31.25), *tied_rows])


def test_star_leaders_round_half_up_and_sort_nulls_last(run):
    events = [event(name=f"r{i}", language="C", stars=int(i == 0)) for i in range(8)]
    events += [event(name="a", stars=stars) for stars in (3, 200_000)] + [
        event(stars=50_000)
    ]
    events += [event(language=f"A{i:02}", stars=None) for i in range(20)]
    null_rows = [(3 + i, f"A{i:02}", None, None) for i in range(13)]
    expected_means = [(1, "Go", 125_000.0, 50_000), (2, "C", 0.13, 0)]
    assert_rows(run("avg_star_leaders", events), expected_means + null_rows)
    expected_totals = [(1, "Go", 250_000, 0.3), (2, "C", 1, 0.0)]
    assert_rows(run("total_star_leaders", events), expected_totals + null_rows)


def test_health_score_adds_up_to_twenty_points_per_nonzero_metric(run):
    # No language has forks. Each other language has half of Go's repositories, a quarter of its
    # stars, a third of its events and null topics, so it scores 10 + 5 + 6.67.
    events = events_in_year(2020, 2, stars=3, topics=["t"]) + events_in_year(
        2020, name="b", topics=["t"]
    )
    events += [event(language=f"L{i:02}", topics=None) for i in range(20)]
    tied_rows = [(2 + i, f"L{i:02}", 21.67) for i in range(14)]
    assert_rows(run("health_leaders", events), [(1, "Go", 80.0), *tied_rows])


def test_yearly_health_compares_ranks_with_previous_calendar_year(run):
    events = events_in_year(2020, stars=4) + events_in_year(2020, language="C")
    events += (
        events_in_year(2021) + events_in_year(2021, language="C") + events_in_year(2023)
    )
    assert_rows(
        run("ecosystem_health_by_year", events),
        [
            (2020, "Go", 60.0, 1, None),
            (2020, "C", 45.0, 2, None),
            (2021, "Go", 60.0, 1, 1),
            (2021, "C", 60.0, 1, 2),
            (2023, "Go", 60.0, 1, None),
        ],
    )


def test_year_to_date_cutoff_is_one_day_earlier_in_leap_years(run):
    days = ["2019-04-29"] * 3 + ["2019-04-30", "2020-04-28", "2020-04-29", "2026-01-01"]
    assert_rows(
        run("year_to_date_growth", [event(at=day) for day in days]),
        [
            (2019, "Go", 3, 0, None, 3),
            (2020, "Go", 1, 3, -66.67, -2),
            (2021, "Go", 0, 1, -100.0, -1),
            (2026, "Go", 1, 0, None, 1),
        ],
    )


def test_monthly_trend_zero_fills_gaps_and_uses_twelve_month_rolling_window(run):
    events = [event(at="2020-01-31")] * 3
    events += [event(at=day, language="C") for day in ("2020-01-01", "2021-01-01")]
    trend = run("language_monthly_trend", events)
    gap_rows = [
        (date(2020, month, 1), "Go", 0, None, 3 / month) for month in range(2, 13)
    ]
    boundary_rows = [
        (date(2020, 1, 1), "Go", 3, 75.0, 3.0),
        (date(2021, 1, 1), "Go", 0, 0.0, 0.0),
    ]
    assert_rows(trend.filter("language = 'Go'"), gap_rows + boundary_rows)


def test_star_gains_span_missing_years_and_languages_and_can_be_negative(run):
    events = events_in_year(2016, name="a", stars=5) + events_in_year(
        2018, name="a", stars=None
    )
    events += events_in_year(2020, name="a", stars=9, language="C") + events_in_year(
        2020, name="a", stars=6
    )
    events += events_in_year(2019, name="b", stars=90) + events_in_year(
        2020, name="b", stars=80
    )
    events += events_in_year(2020, name="new", stars=999)
    expected = [(2020, 1, "a", 9, 2016, 5, 4), (2020, 2, "b", 80, 2019, 90, -10)]
    assert_rows(run("star_gain_leaders", events), expected)


def test_topic_growth_requires_consecutive_years(run):
    events = events_in_year(2020, topics=["gone", "gone", "same", "up"])
    events += events_in_year(2021, topics=["same", "UP", "up", "new"]) + events_in_year(
        2023, topics=["late"]
    )
    assert_rows(
        run("topic_growth", events),
        [
            (2021, "rising", 1, "new", 1, 0, 1),
            (2021, "rising", 2, "up", 2, 1, 1),
            (2021, "falling", 1, "gone", 0, 2, -2),
        ],
    )


def test_affinity_counts_repositories_with_and_without_topics(run):
    events = [event(name="a", topics=["web", "once"])] * 3 + [
        event(name="b", topics=["WEB"])
    ]
    events += [
        event(name="c"),
        event(name="d", topics=None),
        event(language="C", topics=["web"]),
    ]
    assert_rows(
        run("language_topic_affinity", events),
        [("Go", "web", 2, 50.0, (2 / 4) / (3 / 5))],
    )


def test_retention_counts_contributors_returning_after_inactive_year(run):
    events = (
        events_in_year(2024, 2)
        + events_in_year(2024, login="ci[bot]")
        + events_in_year(2024, login=None)
    )
    events += events_in_year(2026) + events_in_year(2026, language="C")
    assert_rows(
        run("contributor_retention", events),
        [
            ("Go", 2024, 2024, 2, 2, 100.0),
            ("Go", 2024, 2025, 2, 0, 0.0),
            ("Go", 2024, 2026, 2, 1, 50.0),
            ("C", 2026, 2026, 1, 1, 100.0),
        ],
    )


def test_migration_tracks_primary_language_across_consecutive_years(run):
    events = [
        event(login=login) for login in ("ann", "bob", "cy", "gap")
    ] + events_in_year(2022, login="gap")
    events += (
        events_in_year(2021)
        + events_in_year(2021, language="C")
        + events_in_year(2021, login="cy")
    )
    events += events_in_year(2021, 2, login="bob") + events_in_year(
        2021, login="bob", language="C"
    )
    expected = [(2021, "Go", "C", 1, 100 / 3), (2021, "Go", "Go", 2, 200 / 3)]
    assert_rows(run("language_migration", events), expected)


def test_cube_distinguishes_null_event_type_from_subtotal(run):
    events = events_in_year(2020, 2, commits=3) + events_in_year(
        2020, kind=None, login=None, name="b", commits=None
    )
    expected = []
    groups = [(0, 2020, "Go"), (2, 2020, None), (4, None, "Go"), (6, None, None)]
    for grouping_id, year, language in groups:
        expected.append((grouping_id, year, language, "PushEvent", 2, 1, 1, 6))
        expected.append((grouping_id, year, language, None, 1, 0, 1, 0))
        expected.append((grouping_id + 1, year, language, None, 3, 1, 2, 6))
    assert_rows(run("activity_cube", events), expected)


def test_completeness_distinguishes_null_from_empty_across_all_years(run):
    events = events_in_year(1999, login=" ", stars=0, topics=[None]) + events_in_year(
        1999, language=""
    )
    events += [{"id": "bare"}]
    complete_fields = ["type", "actor.login", "repo.name", "created_at"]
    complete_fields += ["repo.stars", "repo.forks", "repo.open_issues"]
    partial_fields = ["repo.language", "repo.topics"]
    expected = [(1999, field, 2, 0, 0, 100.0) for field in complete_fields]
    expected += [(1999, field, 2, 0, 1, 50.0) for field in partial_fields]
    expected += [
        (None, field, 1, 1, 0, 0.0) for field in complete_fields + partial_fields
    ]
    assert_rows(run("event_field_completeness", events), expected)


def test_coverage_classifies_lines_and_reports_missing_hours(run):
    files = {
        "2026-01-01-9": [event("a", stars="n/a"), event(None), " ", "[]"],
        "2026-01-01-11": [event("a", language=None), event(None)],
    }
    assert_rows(
        run("archive_coverage", archive_lines=archive_rows(files)),
        [
            (datetime(2026, 1, 1, 9), True, 4, 1, 1, 2, 0, 0),
            (datetime(2026, 1, 1, 10), False, 0, 0, 0, 0, 0, 0),
            (datetime(2026, 1, 1, 11), True, 2, 0, 0, 1, 1, 1),
        ],
    )


def test_account_page_limit_applies_before_counting_languages_and_types(run):
    languages = ["Go", "C", "Go", "C", "D", *[None, ""] * 47, "Last", "Cut"]
    repos = [
        ("ann", f"r{i:03}", lang, None if i == 99 else 0)
        for i, lang in enumerate(languages)
    ]
    result = run(
        "account_languages", account_repos=[*repos, repos[0], ("bob", "b", "", 1)]
    )
    expected_counts = [("C", 2), ("Go", 2), ("D", 1), ("Last", 1)]
    assert_rows(
        result, [("ann", rank, *row) for rank, row in enumerate(expected_counts, 1)]
    )

    events = [("ann", f"x{i}", None if i % 2 else "", "2026-02") for i in range(99)]
    events += [("ann", "10", "Last", "2026-01"), ("ann", "9", "Cut", "2026-01")]
    result = run(
        "account_activity",
        account_events=[*events, events[0], ("ann", "1", "Cut", None)],
    )
    assert_rows(result, [("ann", 1, "", 99), ("ann", 2, "Last", 1)])


def test_reconciliation_compares_owned_repo_and_event_languages(run):
    repos = [("ann", "ann/x", "Go")] * 2 + [("ann", "ann/y", "C"), ("ann", "ann/z", "")]
    events = [
        event(),
        *[event(name="other/x", language="")] * 2,
        event(login="unknown"),
    ]
    assert_rows(
        run(
            "profile_reconciliation",
            events,
            account_users=[("ann",), ("bob",)],
            account_repos=repos,
        ),
        [("ann", 3, "C", 3, 1, "Go", False), ("bob", 0, None, 0, 0, None, None)],
    )


def test_lookup_fails_when_json_response_has_trailing_data(run):
    # The first two bodies are deliberately corrupted.
    bodies = ['{}],"x":[1', '{}],"complete":true} junk', '{"x":[{}]}']
    responses = [
        (lookup_id, "ann", datetime(2026, 1, 1), 200, body, 200, "[{}]", 200, "[]")
        for lookup_id, body in enumerate(bodies)
    ]
    outcomes = run("account_lookup_outcomes", lookup_replies=responses)
    assert_rows(outcomes.select("lookup_id", "status"), [(0, 500), (1, 500), (2, 200)])


def test_interpolation_treats_missing_weights_as_zero_and_clamps_outside_range(run):
    weights = run(
        "interpolate_weights", language_weights=[(2016, "Go", 4.0), (2020, "C", 8.0)]
    )
    expected = [(year, "Go", 4.0) for year in (2015, 2016)]
    expected += [(2017, "Go", 3.0), (2018, "Go", 2.0), (2019, "Go", 1.0)]
    expected += [(2017, "C", 2.0), (2018, "C", 4.0), (2019, "C", 6.0)]
    assert_rows(weights, expected + [(year, "C", 8.0) for year in range(2020, 2027)])


def test_forecast_zero_fills_missing_years_and_clamps_at_zero(run):
    # With 22 events five years from the midpoint, the mean is 2 and the slope is +/- 22 * 5 / 110.
    events = (
        events_in_year(2025, 22)
        + events_in_year(2015, 22, language="C")
        + events_in_year(2026, 9, language="New")
    )
    rising = [("Go", year, 1.0, year - 2018.0) for year in range(2026, 2031)]
    falling = [("C", year, -1.0, 0.0) for year in range(2026, 2031)]
    assert_rows(run("language_trend_forecast", events), rising + falling)
