"""Data quality audits for missing, malformed and duplicate raw data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.events.cleaning import event_date, flatten_events, is_clean
from forgepulse.functions.dates import HOUR_SECONDS, archive_hour, time_bucket
from forgepulse.functions.measures import percent
from forgepulse.functions.text import is_blank
from forgepulse.schemas import ANALYSED_EVENT
from forgepulse.sources.archives import parse_lines

TEXT_FIELDS = ("type", "actor.login", "repo.name", "repo.language", "created_at")
NUMBER_FIELDS = ("repo.stars", "repo.forks", "repo.open_issues")
LIST_FIELDS = ("repo.topics",)


def event_field_completeness(raw_events: DataFrame) -> DataFrame:
    """Count null and empty values in the raw log per year and analysed field.

    Rows without a valid date are grouped under a null year. All fields are counted in one
    aggregation and then unpivoted, which avoids exploding the events.
    """
    field_stats = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(F.col(field).isNull()).alias("null_count"),
            F.count_if(_is_empty(field)).alias("empty_count"),
        )
        for field in (*TEXT_FIELDS, *NUMBER_FIELDS, *LIST_FIELDS)
    ]
    filled_count = F.col("row_count") - F.col("null_count") - F.col("empty_count")
    return (
        raw_events.groupBy(F.year(event_date()).alias("year"))
        .agg(F.count("*").alias("row_count"), F.array(*field_stats).alias("fields"))
        .select("year", "row_count", F.inline("fields"))
        .select("year", "field", "row_count", "null_count", "empty_count")
        .withColumn("filled_pct", percent(filled_count, F.col("row_count")))
    )


def archive_coverage(lines: DataFrame) -> DataFrame:
    """Audit hourly archive coverage from the first file to the last, including missing hours.

    Each line is classified as blank, malformed, a clean event or an event that cleaning would drop.
    ``repeated_events`` counts duplicates: events whose id was already seen in any file.
    """
    classified = _classify_lines(lines)
    line_classes = ("blank_lines", "malformed_lines", "clean_events", "unusable_events")
    counts_by_id = classified.groupBy("file_name", "event_id").agg(
        F.count("*").alias("lines"),
        *(F.count_if(line_class).alias(line_class) for line_class in line_classes),
        F.min("line_id").alias("first_line"),
    )
    # After aggregation, each id has at most one row per file, however many duplicates it had.
    is_first = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy("event_id")
    )
    duplicate_count = F.when(F.col("event_id").isNull(), 0).otherwise(
        F.col("lines") - is_first.cast("int")
    )
    count_cols = ("lines", *line_classes, "repeated_events")
    hourly_counts = (
        counts_by_id.withColumn("repeated_events", duplicate_count)
        .groupBy(
            time_bucket(archive_hour(F.col("file_name")), HOUR_SECONDS).alias("hour")
        )
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return _fill_missing_hours(hourly_counts, count_cols)


def _is_empty(field: str) -> Column:
    if field in TEXT_FIELDS:
        return F.col(field) == ""
    if field in LIST_FIELDS:
        return F.array_size(field) == 0
    return F.lit(False)


def _classify_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, ANALYSED_EVENT).select(
        "event.*",
        "line_id",
        "file_name",
        is_blank(F.col("line_text")).alias("is_blank"),
        F.col("event").isNotNull().alias("is_object"),
    )
    passthrough_cols = ("line_id", "file_name", "is_blank", "is_object")
    return flatten_events(
        parsed, **{name: name for name in passthrough_cols}
    ).withColumns(
        {
            "blank_lines": F.col("is_blank"),
            "malformed_lines": ~F.col("is_blank") & ~F.col("is_object"),
            "clean_events": is_clean(),
            "unusable_events": F.col("is_object") & ~is_clean(),
        }
    )


def _fill_missing_hours(
    hourly_counts: DataFrame, count_cols: tuple[str, ...]
) -> DataFrame:
    """Add zero-count rows for missing hours. The unpartitioned window has only one row per hour."""
    hour = F.col("hour")
    gap_end = F.coalesce(F.lead(hour).over(Window.orderBy(hour)) - 1, hour)
    is_present = F.col("covered") == hour
    return (
        hourly_counts.withColumn("gap_end", gap_end)
        .withColumn("covered", F.explode(F.sequence(hour, "gap_end")))
        .select(
            F.timestamp_seconds(F.col("covered") * HOUR_SECONDS).alias("archive_hour"),
            is_present.alias("present"),
            *(
                F.when(is_present, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )
