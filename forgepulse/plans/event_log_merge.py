"""Incrementally merge archives into an event table with one current row per id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.joins import deduplicate_by_key, split_by_keys
from forgepulse.sources.archives import Archives, latest_deliveries
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import materialize, persisted, release

# Ids are sequential, so most ids in an archive share a prefix.
_ID_PREFIX_EXPR = "left(id, length(id) - 7)"


def event_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of nested events keyed by id, with their source ``line_id``, if any.

    ``action`` records whether an id appears only in the log (kept), only in archives (inserted) or
    in both (replaced).
    """
    schema = f"{schemas.EVENT}, line_id bigint, action string"
    return KeyedTable(spark, path, schema, ["id"], _ID_PREFIX_EXPR)


def initialize_event_table(raw_events: DataFrame, table: KeyedTable) -> None:
    """Load the deduplicated log into the table, unless it is already initialized.

    Rows with the same id are assumed to be exact duplicates.
    """
    if not table.progress():
        table.replace(
            deduplicate_by_key(raw_events, ["id"]).withColumn("action", F.lit("kept")),
            files=[],
        )


def merge_archives(archives: Archives, table: KeyedTable) -> None:
    """Upsert unprocessed archives, replacing each stored event in full with its latest delivery.

    The merge is atomic and idempotent. An earlier delivery never overwrites a later one, so the
    result does not depend on how archives are batched, ordered or replayed.
    """
    processed_files = table.progress().get("files", [])
    if not (new_files := archives.other_than(processed_files)):
        return
    changes = materialize(latest_deliveries(archives.lines(new_files)))
    # Cache the ids: the lookup scans them three times, for partition pruning, a count and the join.
    with persisted(changes.select("id")) as ids:
        existing = table.rows_for(ids).selectExpr(
            "id", "line_id AS stored_line_id", "action"
        )
        existing = materialize(existing)
    candidates, inserts = split_by_keys(changes, existing.select("id"))
    joined = candidates.join(existing, "id", "left").unionByName(
        inserts, allowMissingColumns=True
    )
    upserts = joined.filter("coalesce(line_id > stored_line_id, true)")
    action = F.when(F.col("action") != "inserted", "replaced").otherwise("inserted")
    table.upsert(
        upserts.withColumn("action", action).drop("stored_line_id"),
        files=processed_files + new_files,
    )
    release(changes, existing)
