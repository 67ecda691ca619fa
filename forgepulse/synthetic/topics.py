"""Sample random topic lists based on an event's language and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.draws import RandomColumns
from forgepulse.functions.measures import sum_or_zero
from forgepulse.operators.joins import MAX_BROADCAST_ROWS

# Distribution of the number of topics sampled per event: (weight, min, max).
DRAW_COUNTS = ((0.30, 0, 0), (0.25, 1, 2), (0.25, 2, 4), (0.20, 4, 7))
# Probability of sampling from each vocabulary scope.
SCOPE_WEIGHTS = {"language": 0.5, "year": 0.3, "generic": 0.2}


def assign_topics(
    df: DataFrame,
    vocabulary: DataFrame,
    key_col: str,
    seed: int = 0,
    draw_count: int | None = None,
) -> DataFrame:
    """Add a ``topics`` column to a DataFrame with ``language`` and ``year`` columns.

    Sampling is deterministic given the row's ``key_col`` value and the ``seed``. A language or year
    without topics falls back to the generic list, and each row's topics are deduplicated.
    ``draw_count`` sets a fixed number of samples instead of a random one.
    """
    topic_lists = vocabulary.filter(F.array_size("topics") > 0)
    can_broadcast = (
        topic_lists.select(sum_or_zero(F.array_size("topics"))).first()[0]
        <= MAX_BROADCAST_ROWS
    )
    generic_topics = (
        topic_lists.filter(F.col("scope") == "generic").select("topics").scalar()
    )

    enriched = df
    for scope in ("language", "year"):
        lookup = (
            topic_lists.filter(F.col("scope") == scope)
            .select("key", "topics")
            .toDF("_key", f"_{scope}")
        )
        join_condition = F.col(scope).cast("string") == F.col("_key")
        enriched = enriched.join(
            F.broadcast(lookup) if can_broadcast else lookup, join_condition, "left"
        ).drop("_key")
    enriched = enriched.withColumn("_generic", generic_topics)

    def sample_topic(row_key: Column, index: Column) -> Column:
        rng = RandomColumns(F.xxhash64(row_key, index), seed)
        scopes = [
            (w, F.coalesce(f"_{scope}", "_generic"))
            for scope, w in SCOPE_WEIGHTS.items()
        ]
        return rng.item("topic", rng.weighted("topic.scope", scopes))

    random_count = (
        RandomColumns(F.col(key_col), seed)
        .tiered("topic.count", DRAW_COUNTS)
        .cast("int")
    )
    repeated_keys = F.array_repeat(
        key_col, random_count if draw_count is None else draw_count
    )
    topics = F.array_distinct(F.transform(repeated_keys, sample_topic))
    return enriched.select(*df.columns, topics.alias("topics"))
