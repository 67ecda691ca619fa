"""Generate synthetic events in the full nested schema to test the analyses at any scale.

Every value is a function of the seed and the event number, so tasks generate their partitions
independently, without a shuffle, and the same seed produces the same log on any cluster.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.dates import DAY_SECONDS
from forgepulse.functions.draws import RandomColumns
from forgepulse.operators.sampling import assign_weighted
from forgepulse.sources.event_log import write_events
from forgepulse.synthetic.defaults import default_profile
from forgepulse.synthetic.topics import assign_topics
from forgepulse.synthetic.weights import Profile, interpolate_weights

NUM_LOGINS = 50_000
EVENTS_PER_TASK = 500_000

# Long-tailed distribution of star counts: (weight, min, max).
STAR_TIERS = (
    (0.600, 0, 10),
    (0.200, 11, 100),
    (0.120, 101, 1_000),
    (0.050, 1_001, 10_000),
    (0.025, 10_001, 50_000),
    (0.005, 50_001, 200_000),
)
# Forks per star: a uniform ratio in this range, plus Gaussian noise with this standard deviation.
FORK_RATIO = (0.05, 0.40)
FORK_NOISE = 0.05
FLAG_PROBABILITIES = {"is_fork": 0.25, "has_wiki": 0.40, "has_issues": 0.85}
LICENSE_PROBABILITY = 5 / 7

# Possible values of the log's license and action fields.
LICENSES = ["MIT", "Apache-2.0", "GPL-3.0", "BSD-3-Clause", "ISC"]
ACTIONS = ["created", "started", "published", "opened", "closed"]
# Word lists for synthetic repository names.
ADJECTIVES = [
    "amber",
    "brisk",
    "calm",
    "deft",
    "eager",
    "frugal",
    "gentle",
    "hardy",
    "keen",
]
NOUNS = [
    "anvil",
    "beacon",
    "compass",
    "dynamo",
    "easel",
    "ferry",
    "gimbal",
    "harbor",
    "ingot",
]


def synthesize_events(
    spark: SparkSession, n_rows: int, seed: int = 0, profile: Profile | None = None
) -> DataFrame:
    """Generate ``n_rows`` nested events with years, languages, types and topics per ``profile``."""
    profile = profile or default_profile(spark)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / EVENTS_PER_TASK)
    )
    language_weights = interpolate_weights(
        profile.language_weights, profile.year_weights
    )

    df = spark.range(1, n_rows + 1, numPartitions=num_partitions).toDF("number")
    df = assign_weighted(df, profile.year_weights, "number", seed=seed)
    df = assign_weighted(df, language_weights, "number", by=["year"], seed=seed)
    df = assign_weighted(df, profile.type_weights, "number", seed=seed)
    # Sample these before the topic joins: a single projection generates code too large for the JIT.
    rng = RandomColumns(F.col("number"), seed)
    df = df.withColumns(
        {
            "login": _concat_text("user", rng.integer("login", 1, NUM_LOGINS)),
            "adjective": rng.item("adjective", F.lit(ADJECTIVES)),
            "noun": rng.item("noun", F.lit(NOUNS)),
            "stars": rng.tiered("stars", STAR_TIERS),
            "created_at": _generate_created_at(rng),
        }
    )
    return assign_topics(df, profile.topic_vocabulary, "number", seed).select(
        F.col("number").cast("string").alias("id"),
        "type",
        _generate_actor(rng).alias("actor"),
        _generate_repo(rng).alias("repo"),
        _generate_payload(rng).alias("payload"),
        F.lit(True).alias("public"),
        "created_at",
    )


def write_synthetic_log(
    spark: SparkSession,
    n_rows: int,
    folder: str,
    seed: int = 0,
    profile: Profile | None = None,
) -> None:
    """Write ``n_rows`` synthetic events to a new ``folder`` as JSON lines, ready for the report."""
    write_events(synthesize_events(spark, n_rows, seed, profile), folder)


def _generate_actor(rng: RandomColumns) -> Column:
    actor_id = rng.integer("actor.id", 100_000, 9_999_999)
    avatar_url = _concat_text("https://avatars.example.com/u/", actor_id)
    return F.struct(actor_id.alias("id"), "login", avatar_url.alias("avatar_url"))


def _generate_repo(rng: RandomColumns) -> Column:
    name = _concat_text(F.col("login"), "/", _generate_project_name(rng))
    stars = F.col("stars")
    low, high = FORK_RATIO
    fork_ratio = (
        low
        + (high - low) * rng.uniform("forks")
        + FORK_NOISE * rng.normal("forks.noise")
    )
    growth_kb = F.floor(F.log1p(stars) * rng.integer("size.growth", 10, 100))
    primary_topic = F.coalesce(F.get("topics", 0), F.lit("general use"))
    license_name = rng.item("license", F.lit(LICENSES))
    return F.struct(
        rng.integer("repo.id", 1_000_000, 99_999_999).alias("id"),
        name.alias("name"),
        _concat_text("https://api.example.com/repos/", name).alias("url"),
        _concat_text(F.col("language"), " code for ", primary_topic).alias(
            "description"
        ),
        "language",
        stars,
        F.greatest(F.floor(stars * fork_ratio), F.lit(0)).alias("forks"),
        (rng.integer("size.base", 10, 500) + growth_kb).alias("size_kb"),
        "topics",
        *(
            rng.chance(flag, prob).alias(flag)
            for flag, prob in FLAG_PROBABILITIES.items()
        ),
        rng.integer("issues", 0, F.greatest(F.floor(stars / 10), F.lit(1))).alias(
            "open_issues"
        ),
        F.when(rng.chance("licensed", LICENSE_PROBABILITY), license_name).alias(
            "license"
        ),
    )


def _generate_project_name(rng: RandomColumns) -> Column:
    adjective = F.col("adjective")
    noun = F.col("noun")
    patterns = [
        (0.3, _concat_text(adjective, "-", noun)),
        (0.3, _concat_text(adjective, noun, rng.integer("name.number", 1, 99))),
        (0.2, _concat_text(noun, ".", adjective)),
        (0.2, _concat_text(noun, "-", rng.integer("name.number", 100, 999))),
    ]
    return rng.weighted("name.pattern", patterns)


def _generate_payload(rng: RandomColumns) -> Column:
    def sample_commit_count(name: str, max_count: int) -> Column:
        is_push = F.col("type") == "PushEvent"
        return (
            F.when(is_push, rng.integer(f"payload.{name}", 1, max_count))
            .otherwise(0)
            .alias(name)
        )

    action = rng.item("action", F.lit(ACTIONS))
    return F.struct(
        action.alias("action"),
        sample_commit_count("size", 20),
        sample_commit_count("distinct_size", 10),
    )


def _generate_created_at(rng: RandomColumns) -> Column:
    """Sample a second uniformly from the year's covered days, using timestamp_ntz to avoid DST."""
    year_start = F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp_ntz")
    elapsed = F.make_dt_interval(
        secs=rng.integer("time", 0, F.col("days") * DAY_SECONDS - 1)
    )
    return _concat_text(
        F.replace((year_start + elapsed).cast("string"), F.lit(" "), F.lit("T")), "Z"
    )


def _concat_text(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))
