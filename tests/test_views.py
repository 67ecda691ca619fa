from forgepulse.dashboard import views
from forgepulse.plans.trend_report import RESULTS
from tests.builders import make_df
from tests.comparison import assert_rows

POPULARITY = [
    (2015, "Old", 3, 1),
    (2015, "Steady", 1, 2),
    (2017, "New", 90, 1),
    (2017, "Steady", 10, 2),
]


def result(spark, name, rows):
    return make_df(spark, rows, RESULTS[name].schema)


def test_timeline_selects_earliest_top_languages_and_zero_fills_gaps(spark):
    timeline = views.language_timeline(
        result(spark, "language_popularity", POPULARITY), n=2
    )
    assert_rows(
        timeline,
        [
            (1, "Old", 2015, 3),
            (1, "Old", 2017, 0),
            (2, "Steady", 2015, 1),
            (2, "Steady", 2017, 10),
        ],
    )


def test_language_share_is_relative_to_top_n_in_selected_year(spark):
    popularity = result(spark, "language_popularity", POPULARITY)
    assert_rows(views.language_share(popularity, n=1), [(2017, 1, "New", 90, 100.0)])
    assert_rows(
        views.language_share(popularity, year=2015),
        [(2015, 1, "Old", 3, 75.0), (2015, 2, "Steady", 1, 25.0)],
    )
    assert_rows(views.language_share(popularity, year=2016), [])


def test_growth_leaders_default_to_last_full_year_and_fall_back_to_latest(spark):
    rows = [
        (year, "Go", 5, 5, rate, 0)
        for year, rate in ((2024, 1.0), (2026, -1.0), (2025, 0.0))
    ]
    with_2025 = result(spark, "yoy_growth", rows)
    without_2025 = result(spark, "yoy_growth", rows[:2])
    assert_rows(views.growth_leaders(with_2025), [(2025, 1, "Go", 5, 0.0, True)])
    assert_rows(views.growth_leaders(without_2025), [(2026, 1, "Go", 5, -1.0, False)])
    assert_rows(
        views.growth_leaders(with_2025, year=2024), [(2024, 1, "Go", 5, 1.0, True)]
    )


def test_radar_scales_metrics_to_pool_maximum(spark):
    health_rows = [
        ("First", 1, 10, 0, 0.29, 4, None, None, 90.0),
        ("Second", 2, None, 0, 0.8, 2, None, None, 80.0),
        ("Outside", 100, 100, 100, 9.0, 100, None, None, 10.0),
    ]
    radar = views.ecosystem_radar(
        result(spark, "ecosystem_health", health_rows), n=1, pool=2
    )
    assert_rows(radar, [(1, "First", 50.0, 100.0, None, 100.0, 36.3)])
