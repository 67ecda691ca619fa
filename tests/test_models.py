"""Test the models for holdout-year accuracy, edge-case handling and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.definitions import load_sql
from forgepulse.events.cleaning import flatten_events
from forgepulse.events.queries import clean_events
from forgepulse.models import queries
from forgepulse.models.churn import contributor_churn
from forgepulse.models.language_forecasts import language_monthly_forecast
from forgepulse.models.language_inference import repo_language_inference
from forgepulse.models.recommendations import repo_recommendations
from forgepulse.models.segments import developer_segments
from forgepulse.models.star_forecast import repo_star_forecast
from tests.builders import (
    make_clean_events_df,
    event,
    events_in_year,
    make_raw_events_df,
)
from tests.comparison import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, large_data):
    """Return whether to check accuracy. The random edge-case data allows only structural checks."""
    return data_dir == large_data


@pytest.fixture
def events(data_dir):
    return run_sql(data_dir, load_sql("analysed_events")).to_pandas()


def test_monthly_forecast_beats_seasonal_naive_baseline(
    spark, data_dir, events, has_signal
):
    result = queries.language_monthly_forecast(spark, data_dir).toPandas()
    counts = events.groupby(
        ["language", events.event_date.map(lambda d: d.replace(day=1))]
    ).size()
    assert len(result) == 12 * events[events.year < 2025].language.nunique()
    for row in result.itertuples():
        assert row.actual_events == counts.get((row.language, row.month), 0)
        assert row.baseline_events == counts.get(
            (row.language, row.month.replace(year=2024)), 0
        )
    assert result.predicted_events.between(0, 1e9).all()
    if has_signal:
        errors = result[["predicted_events", "baseline_events"]].sub(
            result.actual_events, axis=0
        )
        assert (
            errors.predicted_events.abs().sum()
            <= 0.9 * errors.baseline_events.abs().sum()
        )


def test_star_forecast_beats_naive_baseline(spark, data_dir, events, has_signal):
    result = (
        queries.repo_star_forecast(spark, data_dir).toPandas().set_index("repo_name")
    )
    max_stars = events[events.stars >= 0].groupby(["year", "repo_name"]).stars.max()
    assert result.current_stars.to_dict() == max_stars[2024].to_dict()
    assert result.actual_stars.astype(float).equals(
        max_stars[2025].reindex(result.index).astype(float)
    )
    assert result.predicted_stars.between(0, 1e30).all()
    if has_signal:
        log_stars = np.log1p(result.dropna())
        errors = log_stars.sub(log_stars.actual_stars, axis=0).abs().mean()
        assert errors.predicted_stars <= 0.8 * errors.current_stars


def test_churn_meets_auc_and_calibration_thresholds(
    spark, data_dir, events, has_signal
):
    result = queries.contributor_churn(spark, data_dir).toPandas().set_index("username")
    recent_counts = events[events.year == 2024].username.value_counts()
    assert result.recent_events.to_dict() == recent_counts.to_dict()
    assert (
        result.churned != result.index.isin(events[events.year == 2025].username)
    ).all()
    assert result.churn_probability.between(0, 1).all()
    if has_signal:
        n_churned = result.churned.sum()
        n_retained = (~result.churned).sum()
        rank_sum = result.churn_probability.rank()[result.churned].sum()
        assert (rank_sum - n_churned * (n_churned + 1) / 2) / (
            n_churned * n_retained
        ) >= 0.66
        assert abs(result.churn_probability.mean() - result.churned.mean()) <= 0.1


def test_segments_have_low_inertia_and_exact_distances(
    spark, data_dir, events, has_signal
):
    result = (
        queries.developer_segments(spark, data_dir).toPandas().set_index("username")
    )
    counts = events.groupby(["username", "event_type"]).size().unstack(fill_value=0)
    assert result.total_events.to_dict() == counts.sum(axis=1).to_dict()
    shares = counts.div(counts.sum(axis=1), axis=0).loc[result.index]
    centroids = shares.groupby(result.segment).mean()
    assert set(centroids.index) <= set(range(6))
    assigned_dist = np.linalg.norm(
        shares.values - centroids.loc[result.segment].values, axis=1
    )
    assert np.allclose(result.distance, assigned_dist, atol=1e-9)
    if has_signal:
        nearest_dist = np.linalg.norm(
            shares.values[:, None] - centroids.values, axis=2
        ).min(axis=1)
        assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
        assert (assigned_dist**2).sum() <= 0.55 * (
            (shares - shares.mean()).values ** 2
        ).sum()


def test_segments_are_separated_by_rare_event_types_among_many(spark):
    records = [
        event(login=f"{group}-{user}", kind=event_type)
        for group in range(6)
        for user in range(10)
        for event_type in [
            *(f"common {n}" for n in range(64)),
            *[f"own {group}"] * (60 + user),
        ]
    ]
    segments_df = developer_segments(make_clean_events_df(spark, records))
    labels_df = segments_df.select(F.substring("username", 1, 1), "segment")
    assert sorted(segment for _, segment in collect_rows(labels_df.distinct())) == list(
        range(6)
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, events, has_signal
):
    result = queries.repo_recommendations(spark, data_dir).toPandas()
    human_events = events[~events.username.fillna("[bot]").str.endswith("[bot]")]
    train_events = human_events[human_events.year < 2025]
    seen = train_events.groupby("username").repo_name.agg(set)
    holdout_repos = (
        human_events[human_events.year == 2025].groupby("username").repo_name.agg(set)
    )
    user_counts = train_events.groupby("repo_name").username.nunique()
    popular = list(user_counts.sort_values(ascending=False, kind="stable").index)
    assert set(result.username) == set(train_events[train_events.year == 2024].username)
    assert set(result.repo_name) <= set(popular)

    popularity_hits = 0
    for user, rows in result.groupby("username"):
        baseline = [
            name for name in popular[: len(seen[user]) + 10] if name not in seen[user]
        ][:10]
        assert sorted(rows.position) == list(range(1, len(baseline) + 1))
        assert rows.repo_name.is_unique and seen[user].isdisjoint(rows.repo_name)
        assert (rows.hit == rows.repo_name.isin(holdout_repos.get(user, set()))).all()
        popularity_hits += len(holdout_repos.get(user, set()).intersection(baseline))
    if has_signal:
        assert result.hit.sum() > 1.5 * popularity_hits


def test_recommends_all_remaining_candidates_when_few_are_unseen(spark):
    records = [
        e for i in range(30) for e in events_in_year(2024, login="keen", name=f"a/{i}")
    ]
    records += events_in_year(2015, login="gone", name="b/old") + events_in_year(
        2025, login="keen", name="b/old"
    )
    records += events_in_year(
        2024, login="ci[bot]", name="c/bots-only"
    ) + events_in_year(2025, name="d/too-new")
    assert_rows(
        repo_recommendations(make_clean_events_df(spark, records)),
        [("keen", 1, "b/old", True)],
    )


def test_recommends_owners_next_repo_when_top_ten_are_seen(spark):
    interactions = [
        (login, f"owner/{n}") for login in ("fan", "other") for n in range(10)
    ]
    interactions += [(login, f"rest{n}/x") for login in ("a", "b") for n in range(200)]
    interactions += [("other", "owner/eleventh")]
    records = [
        e
        for login, name in interactions
        for e in events_in_year(2024, login=login, name=name)
    ]
    top_df = repo_recommendations(make_clean_events_df(spark, records)).where(
        "username = 'fan' and position = 1"
    )
    assert_rows(top_df.select("repo_name"), [("owner/eleventh",)])


def test_models_train_on_sparse_historical_data(spark):
    records = events_in_year(2015, 9, stars=9) + events_in_year(
        2015, login="once", name="once"
    )
    records += [
        e for year in range(2016, 2025) for e in events_in_year(year, 9, stars=None)
    ]
    records += events_in_year(2016, stars=19) + events_in_year(
        2024, login="new", name="new", stars=4
    )
    events_df = make_clean_events_df(spark, records)
    assert_rows(
        repo_star_forecast(events_df).select("repo_name", "predicted_stars"),
        [("new", 9.0)],
    )
    churn_probs = dict(
        collect_rows(
            contributor_churn(events_df).select("username", "churn_probability")
        )
    )
    assert churn_probs["new"] > churn_probs["ann"]


def test_language_inference_beats_majority_class_baseline(spark, large_data):
    result = queries.repo_language_inference(spark, large_data).toPandas()
    assert result.repo_name.is_unique and result.predicted_language.notna().all()
    labelled = result.dropna()
    majority_share = labelled.known_language.value_counts(normalize=True).max()
    assert (
        labelled.known_language == labelled.predicted_language
    ).mean() >= majority_share + 0.25


def test_language_inference_trains_only_on_labelled_repos_before_cutoff(spark):
    unlabelled = events_in_year(
        2020, name="blank", language="", topics=["BORROW", None]
    )
    all_records = [
        *events_in_year(2020, name="old/1", language="Go", topics=["cloud"]),
        *events_in_year(2020, name="old/2", language="Go", topics=["cloud"]),
        *events_in_year(2023, name="old/3", language="Rust", topics=["borrow"]),
        *events_in_year(2024, 2, name="new", language="Zig", topics=["unheard-of"]),
        *events_in_year(2024, 3, name="new", language=None),
        *events_in_year(2024, name="untagged", topics=[""]),
        *unlabelled,
    ]
    for records, expected in (
        (all_records, [("blank", None, "Rust"), ("new", "Zig", "Go")]),
        (unlabelled, [("blank", None, None)]),
    ):
        assert_rows(
            repo_language_inference(flatten_events(make_raw_events_df(spark, records))),
            expected,
        )


def test_models_handle_zero_variance_features(spark):
    records = [
        record
        for i in range(30)
        for year in (2022, 2023, 2024)
        for record in events_in_year(year, login=f"u{i}", name=f"r{i}", stars=5)
    ]
    events_df = make_clean_events_df(spark, records)
    assert_rows(
        repo_star_forecast(events_df).select("predicted_stars").distinct(), [(5.0,)]
    )
    assert contributor_churn(events_df).agg(F.max("churn_probability")).first()[0] < 0.1
    assert_rows(
        developer_segments(events_df).select("segment", "distance").distinct(),
        [(0, 0.0)],
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (language_monthly_forecast, "actual_events"),
        (repo_star_forecast, "actual_stars"),
        (contributor_churn, "churned"),
        (repo_recommendations, "hit"),
    ],
)
def test_holdout_year_does_not_leak_into_predictions(
    spark, medium_data, model, outcome
):
    events_df = clean_events(spark, medium_data)
    expected_df = model(events_df.where(F.col("event_year") < 2025)).drop(outcome)
    assert_rows(model(events_df).drop(outcome), collect_rows(expected_df))
