"""Helpers for building small synthetic corpora with the edge cases every operator must handle."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.tables import TABLE_SCHEMAS

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "count",
    "start",
    "window",
    "part",
    "spans",
    "position",
    "a.b",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def documents(spark, rows):
    """Build a ``doc_id, text`` DataFrame with extra columns that operators must ignore and preserve."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result, replaced=()):
    extra_cols = [
        F.col(f"`{name}`") for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert result.select(extra_cols).distinct().collect() == [
        ("extra",) * len(extra_cols)
    ]
    assert len(set(result.columns)) == len(result.columns)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def make_prose(seed, num_sentences, words_per_sentence=8):
    return " ".join(
        " ".join(words(f"{seed}:{i}", words_per_sentence)).capitalize() + "."
        for i in range(num_sentences)
    )


def write_folder(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
