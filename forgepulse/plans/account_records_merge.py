"""Incremental upserts of account records from raw account lookup responses.

Each of the three tables tracks a record's source lookup, and only a later lookup can overwrite it.
Lookups can therefore be split across runs, reordered or replayed, and a run that fails between
tables can be completed by rerunning it. Records are never deleted.
"""

from functools import partial, reduce
from http import HTTPStatus
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.strict_json import parse_document
from forgepulse.session import run_concurrently
from forgepulse.operators.joins import deduplicate_by_key
from forgepulse.sources.account_records import AccountRecords
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.storage import child_path, materialize

_VERSION_COLUMNS = ("requested_at", "lookup_id")


class _RecordType(NamedTuple):
    name: str
    key: str
    schema: str


_USERS = _RecordType("user", "login", schemas.ACCOUNT_USER)
_REPOS = _RecordType("repo", "full_name", schemas.LISTED_REPO)
_EVENTS = _RecordType("event", "id", schemas.LISTED_EVENT)
_RECORD_TYPES = (_USERS, _REPOS, _EVENTS)


def initialize_record_tables(accounts: AccountRecords, folder: str) -> None:
    """Run the one-time initial load from saved records. Rows sharing a key must be identical."""

    def initialize_table(record_type: _RecordType, records: DataFrame) -> None:
        table = _record_table(records.sparkSession, folder, record_type)
        if not table.progress():
            table.replace(deduplicate_by_key(records, [record_type.key]), started=True)

    jobs = (partial(initialize_table, *args) for args in zip(_RECORD_TYPES, accounts))
    run_concurrently(accounts.users.sparkSession, jobs)


def merge_lookups(responses: DataFrame, folder: str) -> None:
    """Upsert records from successful responses whose body is valid JSON of the expected schema.

    Lookups without a valid user are skipped. Repo and event listings are independent, so a failure
    in one does not block the other. If a record has several versions, the one from the latest
    lookup is kept, with ties broken by the last position in the listing.
    """
    spark = responses.sparkSession
    parsed = responses.withColumn("user", _body("user", f"struct<{_USERS.schema}>"))
    valid_lookups = parsed.withColumn("username", F.col("user.login")).dropna(
        subset="username"
    )

    def with_listing(record_type: _RecordType) -> DataFrame:
        if record_type is _USERS:
            return valid_lookups.withColumn("listing", F.array("user"))
        return valid_lookups.withColumn(
            "listing",
            _body(f"{record_type.name}s", f"array<struct<{record_type.schema}>>"),
        )

    jobs = (
        partial(
            _upsert,
            with_listing(record_type),
            _record_table(spark, folder, record_type),
        )
        for record_type in _RECORD_TYPES
    )
    run_concurrently(spark, jobs)


def read_records(spark: SparkSession, folder: str) -> AccountRecords:
    """Read the current records in the schema that the account analyses expect."""
    users, repos, events = (
        _record_table(spark, folder, record_type).read().drop(*_VERSION_COLUMNS)
        for record_type in _RECORD_TYPES
    )
    return AccountRecords(users.drop("username"), repos, events)


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's type, key, main fields and source ``lookup_id``, if any."""

    def select_records(record_type: _RecordType, *fields: str) -> DataFrame:
        records = _record_table(spark, folder, record_type).read()
        return records.selectExpr(
            f"'{record_type.name}' AS kind", f"{record_type.key} AS record_key", *fields
        )

    record_dfs = (
        select_records(_USERS, "login AS username", "lookup_id", "followers"),
        select_records(_REPOS, "username", "lookup_id", "language", "stargazers_count"),
        select_records(_EVENTS, "username", "lookup_id", "type AS event_type"),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), record_dfs
    )


def _body(endpoint: str, data_type: str) -> Column:
    succeeded = F.col(f"{endpoint}_status") == HTTPStatus.OK.value
    return parse_document(F.when(succeeded, F.col(f"{endpoint}_body")), data_type)


def _upsert(lookups: DataFrame, table: KeyedTable) -> None:
    (key,) = table.key
    valid_lookups = lookups.filter(
        F.forall("listing", lambda record: record.isNotNull())
    )
    versions = valid_lookups.select(
        "username", *_VERSION_COLUMNS, F.posexplode("listing").alias("place", "record")
    )
    latest_version = F.max_by(
        F.struct("username", "record.*", *_VERSION_COLUMNS),
        F.struct(*_VERSION_COLUMNS, "place"),
    )
    by_key = versions.filter(F.col("record")[key].isNotNull()).groupBy(
        F.col("record")[key]
    )
    latest_records = materialize(
        by_key.agg(latest_version.alias("winner")).select("winner.*")
    )

    # Records from the initial load have null version columns, which sort before any other version.
    stored_versions = table.rows_for(latest_records).select(
        key, F.struct(*_VERSION_COLUMNS).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (
        F.struct(*_VERSION_COLUMNS) > F.col("stored")
    )
    table.upsert(
        latest_records.join(stored_versions, key, "left")
        .filter(is_newer)
        .drop("stored")
    )


def _record_table(
    spark: SparkSession, folder: str, record_type: _RecordType
) -> KeyedTable:
    schema = f"username string, {record_type.schema}, requested_at timestamp_ntz, lookup_id bigint"
    return KeyedTable(
        spark, child_path(folder, f"{record_type.name}s"), schema, [record_type.key]
    )
