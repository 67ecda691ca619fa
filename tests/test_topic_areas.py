import random

from forgepulse.network import topics
from tests.builders import make_clean_events_df, event, make_df, events_in_year
from tests.comparison import assert_rows, collect_rows


def test_detects_planted_communities_despite_noise(spark):
    rng = random.Random(0)
    area_topics = {
        area: [f"{area}-{i}" for i in range(6)] for area in ("db", "ml", "web")
    }
    all_topics = [topic for members in area_topics.values() for topic in members]
    events = [
        event(name="odd", topics=["Lonely", "", None]),
        event(name="bare", topics=None),
        event(name="niche", topics=["rare", "ml-1", "ml-2", "db-1"]),
    ]
    for i in range(300):
        area = rng.choice(list(area_topics))
        repo_topics = [
            area.upper(),
            *rng.sample(area_topics[area], 3),
            rng.choice(all_topics),
        ]
        events += [event(name=f"r{i}", topics=repo_topics)] * 2

    communities = topics.topic_communities(make_clean_events_df(spark, events))
    sizes = {"db": 7, "ml": 8, "web": 7}
    core_rows = [
        (topic, area, sizes[area], True)
        for area in sizes
        for topic in (area, *area_topics[area])
    ]
    long_tail_rows = [("rare", "ml", 8, False), ("lonely", "lonely", 1, False)]
    assert_rows(communities.drop("repo_count"), core_rows + long_tail_rows)
    repo_counts = dict(collect_rows(communities.select("topic", "repo_count")))
    assert sum(repo_counts[area] for area in area_topics) == 300


def test_areas_are_ranked_by_total_topic_mentions(spark):
    events = events_in_year(2020, 2, topics=["SQL", "css"]) + events_in_year(
        2020, topics=["db"]
    )
    areas = make_df(
        spark,
        [("sql", "db"), ("db", "db"), ("css", "web")],
        "topic string, area string",
    )
    trends = topics.topic_area_trends(make_clean_events_df(spark, events), areas)
    assert_rows(trends, [(2020, "db", 3, "sql", 1), (2020, "web", 2, "css", 2)])
