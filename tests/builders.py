"""Helpers for building small test inputs. All names and texts in the tests are synthetic."""

import gzip
import json
import os
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.events.cleaning import clean_events, flatten_events


def event(
    event_id="1",
    kind="PushEvent",
    login="ann",
    name="ann/x",
    language="Go",
    stars=1,
    forks=0,
    topics=(),
    at="2020-06-01T00:00:00Z",
    open_issues=0,
    commits=0,
):
    """Build a nested event record with the fields that the analyses read."""
    repo = {
        "name": name,
        "language": language,
        "stars": stars,
        "forks": forks,
        "topics": None if topics is None else list(topics),
        "open_issues": open_issues,
    }
    return {
        "id": event_id,
        "type": kind,
        "actor": {"login": login},
        "repo": repo,
        "payload": {"size": commits},
        "created_at": at,
    }


def events_in_year(year, count=1, **fields):
    """Return ``count`` copies of an event dated June 1 of ``year``."""
    return [event(at=f"{year}-06-01T00:00:00Z", **fields)] * count


def arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def make_raw_events_df(spark, events):
    return make_df(spark, events, schemas.EVENT)


def make_clean_events_df(spark, events):
    return clean_events(flatten_events(make_raw_events_df(spark, events)))


def archive_rows(files):
    """Build sequentially numbered archive line rows from ``{file stem: [event or text, ...]}``."""
    lines = [
        (f"{stem}.json.gz", line if isinstance(line, str) else json.dumps(line))
        for stem, content in files.items()
        for line in content
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_archive_lines_df(spark, files):
    return make_df(spark, archive_rows(files), schemas.ARCHIVE_LINE)


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def write_archives(landing_dir, rows):
    """Write archive line rows as gzip files, with modification times increasing by one second."""
    landing_dir.mkdir(exist_ok=True)
    for file_name, lines in groupby(rows, key=lambda row: row[1]):
        path = landing_dir / file_name
        path.write_bytes(
            gzip.compress("".join(f"{text}\n" for _, _, text in lines).encode())
        )
        mtime = 1_700_000_000 + len(list(landing_dir.iterdir()))
        os.utime(path, (mtime, mtime))
    return str(landing_dir)


def write_json_lines(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time, to detect what a job rewrote."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
