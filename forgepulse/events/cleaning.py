"""Flattening and cleaning: the first steps of every analysis.

An event is *clean* if it has a repository name, a language and a valid date within the covered
years. No other validation is applied: duplicates, empty names and null actors are retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.dates import parse_date_prefix
from forgepulse.functions.measures import count_events, percent

# The period covered by the log, used as the default year range for every job.
FIRST_YEAR = 2015
LAST_YEAR = 2026
LAST_FULL_YEAR = 2025
DAYS_IN_LAST_YEAR = 119

FLAT_FIELDS = {
    "event_id": "id",
    "event_type": "type",
    "username": "actor.login",
    "repo_name": "repo.name",
    "language": "repo.language",
    "stars": "repo.stars",
    "forks": "repo.forks",
    "open_issues": "repo.open_issues",
    "topics": "repo.topics",
    "created_at": "created_at",
}


def flatten_events(raw_events: DataFrame, **extra_fields: str) -> DataFrame:
    """Flatten the nested fields used by the analyses into columns, leaving values unchanged.

    Pass additional fields as ``column="path.to.field"``.
    """
    fields = {**FLAT_FIELDS, **extra_fields}
    return raw_events.select(
        *(F.col(path).alias(name) for name, path in fields.items())
    )


def event_date() -> Column:
    """Return the event date as written in ``created_at``, or null if it is missing or invalid."""
    return parse_date_prefix(F.col("created_at"))


def event_month() -> Column:
    """Truncate the event date to the first day of its month."""
    return F.trunc(event_date(), "month")


def is_dated_within(min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR) -> Column:
    """Return whether an event has a valid date in the given inclusive year range."""
    # String comparison lets Parquet skip row groups from other years. "." sorts right after "-".
    in_year_range = F.col("created_at").between(f"{min_year:04d}", f"{max_year:04d}.")
    return in_year_range & event_date().isNotNull()


def is_clean(min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR) -> Column:
    """Return whether a flattened event is clean. The result is never null."""
    has_required_fields = F.col("repo_name").isNotNull() & F.col("language").isNotNull()
    return has_required_fields & is_dated_within(min_year, max_year)


def clean_events(
    flat_events: DataFrame, min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR
) -> DataFrame:
    """Filter to clean events and add an ``event_year`` column."""
    return flat_events.filter(is_clean(min_year, max_year)).withColumn(
        "event_year", _parse_event_year()
    )


def mark_clean_events(
    flat_events: DataFrame, min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR
) -> DataFrame:
    """Add an ``event_year`` column that is non-null only for clean events, keeping all rows."""
    return flat_events.withColumn(
        "event_year", F.when(is_clean(min_year, max_year), _parse_event_year())
    )


def cleaning_report(
    flat_events: DataFrame, min_year: int = FIRST_YEAR, max_year: int = LAST_YEAR
) -> DataFrame:
    """Return a single-row summary of how many events cleaning retains and drops."""
    return cleaning_counts(mark_clean_events(flat_events, min_year, max_year))


def cleaning_counts(marked: DataFrame) -> DataFrame:
    """Compute the cleaning report from the output of :func:`mark_clean_events`."""
    total_count = count_events(marked)
    clean_count = count_events(marked, having="event_year")
    return marked.agg(
        total_count.alias("total_records"),
        clean_count.alias("clean_records"),
        (total_count - clean_count).alias("removed_records"),
        F.round(
            percent(total_count - clean_count, F.greatest(total_count, F.lit(1))), 1
        ).alias("removed_pct"),
    )


def _parse_event_year() -> Column:
    return F.substring("created_at", 1, 4).try_cast("int")
