"""Tests that random sampling matches its weights and is deterministic for a given seed and key."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.definitions import load_sql
from forgepulse.events.cleaning import cleaning_report, flatten_events
from forgepulse.operators.sampling import assign_weighted
from forgepulse.sources.storage import empty_table
from forgepulse.synthetic import queries
from forgepulse.synthetic.generator import STAR_TIERS, synthesize_events
from forgepulse.synthetic.topics import assign_topics
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows, run_sql

VOCABULARY = [
    ("generic", "", ["g"]),
    ("language", "Go", ["a", "b"]),
    ("language", "Empty", []),
    ("year", "2020", ["y"]),
]


def assert_frequencies(observed, expected):
    """Assert that each count is within five standard deviations (plus 5) of its expected value."""
    observed = Counter(observed)
    assert observed.keys() <= expected.keys()
    for key, mean in expected.items():
        assert abs(observed[key] - mean) <= 5 * math.sqrt(mean) + 5, key


def expected_shares(data_dir, weights_table, key, partition_by="0"):
    sql = f"SELECT {key}, weight / sum(weight) OVER (PARTITION BY {partition_by}) FROM {weights_table}"
    rows = collect_rows(run_sql(data_dir, sql))
    return {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_weighted_samples_are_proportional_and_independent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ids, years, types, languages = zip(
        *collect_rows(queries.assign_weighted(spark, data_dir))
    )
    event_years_sql = (
        f"SELECT DISTINCT id, year(event_date) FROM ({load_sql('dated_events')})"
    )
    assert_rows(run_sql(data_dir, event_years_sql), zip(ids, years))

    type_shares = expected_shares(data_dir, "type_weights", "type")
    language_shares = expected_shares(
        data_dir, "language_weights", "year, language", "year"
    )
    known_years = {year for year, _ in language_shares}
    language_shares |= {(year, None): 1.0 for year in set(years) - known_years}
    assert_frequencies(
        types, {event_type: p * len(ids) for event_type, p in type_shares.items()}
    )
    assert_frequencies(
        zip(years, languages),
        {key: p * years.count(key[0]) for key, p in language_shares.items()},
    )
    language_counts = Counter(languages)
    assert_frequencies(
        zip(types, languages),
        {
            (t, lang): p * n
            for t, p in type_shares.items()
            for lang, n in language_counts.items()
        },
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    weights = make_df(
        spark, [("a", 1.0), ("b", 2.0), ("never", 0.0)], "pick string, weight double"
    )
    df = spark.range(300)
    samples = collect_rows(assign_weighted(df, weights, "id"))
    assert {value for _, value in samples} == {"a", "b"}
    assert_rows(
        assign_weighted(df.repartition(5), weights.orderBy(F.desc("pick")), "id"),
        samples,
    )
    assert sorted(collect_rows(assign_weighted(df, weights, "id", seed=1))) != sorted(
        samples
    )


@pytest.mark.parametrize(
    ("language", "year", "chances"),
    [
        ("Go", 2020, {"a": 0.25, "b": 0.25, "y": 0.3, "g": 0.2}),
        ("Empty", 1999, {"g": 1.0}),
    ],
)
def test_assigned_topics_match_vocabulary_distribution(spark, language, year, chances):
    n = 50_000
    df = spark.range(n).withColumns({"language": F.lit(language), "year": F.lit(year)})
    vocabulary = make_df(spark, VOCABULARY, schemas.TABLES["topic_vocabulary"])
    topic_lists = [row[-1] for row in collect_rows(assign_topics(df, vocabulary, "id"))]
    assert all(len(set(topics)) == len(topics) for topics in topic_lists)

    draw_count_probs = [(k, 0.25 / 2) for k in (1, 2)] + [
        (k, 0.25 / 3) for k in (2, 3, 4)
    ]
    draw_count_probs += [(k, 0.2 / 4) for k in (4, 5, 6, 7)]
    expected = {
        t: n * sum(p * (1 - (1 - c) ** k) for k, p in draw_count_probs)
        for t, c in chances.items()
    }
    observed = [topic for topics in topic_lists for topic in topics or [None]]
    assert_frequencies(observed, expected | {None: 0.3 * n})


def test_assign_topics_accepts_fixed_draw_count(spark):
    df = spark.range(50).withColumns({"language": F.lit("Go"), "year": F.lit(2020)})
    vocabulary = make_df(spark, VOCABULARY, schemas.TABLES["topic_vocabulary"])
    for count in (0, 1):
        topics_df = assign_topics(df, vocabulary, "id", draw_count=count)
        assert_rows(topics_df.select(F.array_size("topics")).distinct(), [(count,)])


def test_assign_topics_returns_one_row_per_clean_event_id(spark, awkward_data):
    result = queries.assign_topics(spark, awkward_data)
    ids_sql = (
        f"SELECT DISTINCT event_id, language, year FROM ({load_sql('analysed_events')})"
    )
    assert_rows(
        result.dropna().drop("topics"), collect_rows(run_sql(awkward_data, ids_sql))
    )


def test_synthetic_events_match_profile_distributions(spark, medium_data):
    pdf = queries.synthesize_events(spark, medium_data).toArrow().to_pandas()
    ((n,),) = collect_rows(run_sql(medium_data, "SELECT count(*) FROM repo_events"))
    assert sorted(map(int, pdf.event_id)) == list(range(1, n + 1)) and pdf.notna().all(
        axis=None
    )

    times = pd.to_datetime(pdf.created_at, format="%Y-%m-%dT%H:%M:%SZ").dt
    days_by_year = dict(
        collect_rows(run_sql(medium_data, "SELECT year, days FROM year_weights"))
    )
    assert (times.dayofyear <= times.year.map(days_by_year)).all()
    assert_frequencies(times.hour, dict.fromkeys(range(24), n / 24))

    year_shares = expected_shares(medium_data, "year_weights", "year")
    interpolated_sql = f"({load_sql('interpolate_weights')})"
    language_shares = expected_shares(
        medium_data, interpolated_sql, "year, language", "year"
    )
    type_shares = expected_shares(medium_data, "type_weights", "type")
    assert_frequencies(times.year, {year: n * p for year, p in year_shares.items()})
    assert_frequencies(
        zip(times.year, pdf.language),
        {key: n * p * year_shares[key[0]] for key, p in language_shares.items()},
    )
    assert_frequencies(
        pdf.event_type, {event_type: n * p for event_type, p in type_shares.items()}
    )
    assert_frequencies(
        (
            next(low for _, low, high in STAR_TIERS if low <= stars <= high)
            for stars in pdf.stars
        ),
        {low: n * weight for weight, low, _ in STAR_TIERS},
    )

    assert (pdf.repo_name.str.split("/").str[0] == pdf.username).all()
    assert pdf.open_issues.between(0, (pdf.stars // 10).clip(lower=1)).all()
    fork_ratios = (pdf.forks / pdf.stars)[pdf.stars > 1000]
    assert pdf.forks.min() == 0
    assert (fork_ratios.mean(), fork_ratios.std()) == pytest.approx(
        (0.225, 0.112), abs=0.015
    )


def test_default_profile_events_are_valid_and_independent_of_time_zone_and_size(
    spark, configure
):
    events = synthesize_events(spark, 2000, seed=3)
    assert events.dtypes == empty_table(spark, schemas.EVENT).dtypes
    assert_rows(cleaning_report(flatten_events(events)), [(2000, 2000, 0, 0.0)])
    expected = collect_rows(events)
    configure("spark.sql.session.timeZone", "America/New_York")
    larger_df = synthesize_events(spark, 5000, seed=3)
    assert_rows(larger_df.where(F.col("id").cast("int") <= 2000), expected)
