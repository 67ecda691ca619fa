"""Topic-based language inference, used to impute missing repository languages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.analyses.rollups import explode_topics
from forgepulse.events.cleaning import LAST_FULL_YEAR, event_date, is_dated_within
from forgepulse.functions.measures import max_by_weight
from forgepulse.functions.text import null_if_empty
from forgepulse.operators.joins import salted_join
from forgepulse.sources.storage import materialize

# Pseudocount of unlabelled repositories added to each topic to shrink its votes.
VOTE_PRIOR_REPOS = 2


def repo_language_inference(
    flat_df: DataFrame, train_before: int = LAST_FULL_YEAR - 1
) -> DataFrame:
    """Predict the language of each repository name outside the training set from its topics.

    Expects flattened events, since cleaning drops rows without a language. Trains on the names that
    have a language and were seen before the year ``train_before``. Each topic votes for a language
    with the square of that language's share among its repositories, so one discriminative topic
    outweighs several generic ones. Names with no known topic fall back to the most common language.
    """
    events = flat_df.filter(F.col("repo_name").isNotNull() & is_dated_within())
    repo_topics = explode_topics(events, "repo_name").distinct()
    examples = materialize(
        repo_topics.join(_repo_language_labels(events, train_before), "repo_name")
    )
    training = examples.filter("is_training").withColumnRenamed(
        "known_language", "language"
    )

    most_common = (
        training.groupBy("language")
        .agg(F.count_distinct("repo_name").alias("repos"))
        .select(max_by_weight(F.col("language"), F.col("repos")))
    )
    share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("topic")) + VOTE_PRIOR_REPOS
    )
    votes = training.groupBy("topic", "language").count().withColumn("vote", share**2)
    return (
        salted_join(examples.filter(~F.col("is_training")), votes, ["topic"], "left")
        .groupBy("repo_name", "known_language", "language")
        .agg(F.sum(F.col("vote").cast("decimal(8, 7)")).alias("score"))
        .groupBy("repo_name", "known_language")
        .agg(
            max_by_weight(F.col("language"), F.col("score")).alias("predicted_language")
        )
        .withColumn(
            "predicted_language", F.coalesce("predicted_language", most_common.scalar())
        )
    )


def _repo_language_labels(events: DataFrame, train_before: int) -> DataFrame:
    known_language = max_by_weight(null_if_empty(F.col("language")), F.col("events"))
    is_training = known_language.isNotNull() & (
        F.year(F.min("first_seen")) < train_before
    )
    return (
        events.groupBy("repo_name", "language")
        .agg(F.count("*").alias("events"), F.min(event_date()).alias("first_seen"))
        .groupBy("repo_name")
        .agg(known_language.alias("known_language"), is_training.alias("is_training"))
    )
