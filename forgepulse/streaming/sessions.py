"""Sessionize streamed events by user.

Two events in the same half-hour slot always belong to the same session. Events are therefore
pre-aggregated per slot, and only the slots are sorted: at most 48 a day, even for the busiest bot.

A bot's session may never end, so slots older than the watermark are compacted into one running
aggregate row, and their repositories move to a separate table that is never pruned. A batch's write
volume then depends on its own events, not on the age of the sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import DAY_SECONDS, add_seconds, time_bucket
from forgepulse.operators.joins import salted_join
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import child_path
from forgepulse.streaming.settling import WatermarkJob, BatchContext

# An inactivity gap longer than this starts a new session.
MAX_GAP_SECONDS = 30 * 60

_SESSION_REPO_KEY = ["username", "started_at", "repo_name"]


def _activity_per_slot(events: DataFrame) -> DataFrame:
    slot = time_bucket(F.col("event_time"), MAX_GAP_SECONDS)
    return (
        events.filter(F.col("username").isNotNull())
        .groupBy("username", slot.alias("slot"), "repo_name", "archive_hour")
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "PushEvent").alias("pushes"),
            F.lit(0).cast("bigint").alias("repos"),
        )
    )


def _assign_sessions(activity: DataFrame, step: BatchContext) -> DataFrame:
    """Assign each row to a session and null out repositories already counted by compaction."""
    user_window = Window.partitionBy("username").orderBy("slot")
    session_window = Window.partitionBy("username", "started_at")
    deadline = add_seconds(F.lag("slot_end").over(user_window), MAX_GAP_SECONDS)
    is_session_start = deadline.isNull() | (F.col("slot_start") > deadline)
    slots = (
        activity.groupBy("username", "slot")
        .agg(F.min("first_at").alias("slot_start"), F.max("last_at").alias("slot_end"))
        .withColumn("started_at", F.when(is_session_start, F.col("slot_start")))
        .withColumn("started_at", F.max("started_at").over(user_window))
        .withColumn("ended_at", F.max("slot_end").over(session_window))
        .withColumn(
            "is_open", add_seconds(F.col("ended_at"), MAX_GAP_SECONDS) >= step.horizon
        )
    )
    sessionized = salted_join(
        activity, slots.drop("slot_start", "slot_end"), ["username", "slot"]
    )

    # A failed attempt at this batch may have stored repositories not yet in a running aggregate.
    stored = _compacted_repos_table(activity.sparkSession, step).rows_for(sessionized)
    joined = sessionized.join(
        stored.filter(F.col("batch") < step.batch), _SESSION_REPO_KEY, "left"
    )
    return joined.withColumn(
        "repo_name", F.when(F.col("batch").isNull(), F.col("repo_name"))
    )


def _aggregate_activity(activity: DataFrame, *extra_group_cols: str) -> DataFrame:
    return activity.groupBy("username", "started_at", *extra_group_cols).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("pushes").alias("pushes"),
        (F.sum("repos") + F.count_distinct("repo_name")).alias("repos"),
        F.min("slot").alias("slot"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    return _aggregate_activity(activity, "ended_at", "is_open").drop(
        "slot", "first_at", "last_at"
    )


def _compact_old_slots(activity: DataFrame, step: BatchContext) -> DataFrame:
    is_old = F.col("slot") < time_bucket(step.horizon, MAX_GAP_SECONDS)
    old_slots = activity.filter(is_old)
    repos = old_slots.select(
        *_SESSION_REPO_KEY, F.lit(step.batch).cast("bigint").alias("batch")
    )
    _compacted_repos_table(activity.sparkSession, step).upsert(
        repos.dropna().distinct()
    )
    return activity.filter(~is_old).unionByName(
        _aggregate_activity(old_slots), allowMissingColumns=True
    )


def _compacted_repos_table(spark: SparkSession, step: BatchContext) -> KeyedTable:
    schema = "username string, started_at timestamp, repo_name string, batch bigint"
    partition_expr = f"unix_seconds(started_at) div {DAY_SECONDS}"
    return KeyedTable(
        spark,
        child_path(step.folder, "folded_repos"),
        schema,
        _SESSION_REPO_KEY,
        partition_expr,
    )


ACTOR_SESSIONS = WatermarkJob(
    evidence=_activity_per_slot,
    assess=_assign_sessions,
    report=_aggregate_sessions,
    condense=_compact_old_slots,
    result_schema="""
        username string, started_at timestamp, ended_at timestamp,
        event_count bigint, pushes bigint, repos bigint
    """,
)
