"""Match streamed forks to a pull request by the same user on the same repository within a day.

Joining forks to pull requests would produce every fork/request pair for a high-volume user.
Instead, a window over both event types, partitioned by user, repository and day, finds each fork's
next pull request. Timestamps have second precision and rows are deduplicated, which bounds the size
of each window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.dates import DAY_SECONDS, add_seconds, time_bucket
from forgepulse.streaming.settling import WatermarkJob, BatchContext

MAX_WAIT_SECONDS = DAY_SECONDS


def _select_forks_and_pull_requests(events: DataFrame) -> DataFrame:
    is_fork = F.col("event_type") == "ForkEvent"
    return (
        events.filter(is_fork | (F.col("event_type") == "PullRequestEvent"))
        .dropna(subset=["username", "repo_name"])
        .select(
            "username",
            "repo_name",
            "event_time",
            is_fork.alias("is_fork"),
            "archive_hour",
        )
        .distinct()
    )


def _match_forks(moments: DataFrame, step: BatchContext) -> DataFrame:
    event_time = F.col("event_time")
    is_fork = F.col("is_fork")
    event_day = time_bucket(event_time, MAX_WAIT_SECONDS)
    # A pull request can also match the previous day's forks, so replicate it into that partition.
    days = F.when(is_fork, F.array(event_day)).otherwise(
        F.array(event_day, event_day - 1)
    )
    lookahead_window = Window.partitionBy("username", "repo_name", "day").orderBy(
        event_time.desc()
    )
    next_request_at = F.min(F.when(~is_fork, event_time)).over(lookahead_window)
    deadline = add_seconds(event_time, MAX_WAIT_SECONDS)
    return (
        moments.withColumn("day", F.explode(days))
        .withColumn(
            "pull_request_at", F.when(next_request_at <= deadline, next_request_at)
        )
        .filter(F.col("day") == event_day)
        .distinct()
        # A pull request matches itself, so it stays open while an earlier fork can still arrive.
        .withColumn("is_open", F.coalesce("pull_request_at", deadline) >= step.horizon)
    )


def _list_forks(moments: DataFrame) -> DataFrame:
    forks = moments.filter("is_fork").withColumnRenamed("event_time", "forked_at")
    return forks.select(
        "username", "repo_name", "forked_at", "pull_request_at", "is_open"
    )


FORK_TO_PULL_REQUEST = WatermarkJob(
    evidence=_select_forks_and_pull_requests,
    assess=_match_forks,
    report=_list_forks,
    result_schema="""
        username string, repo_name string, forked_at timestamp, pull_request_at timestamp
    """,
)
