"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.specs import load_specs

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "1234 -- !!",
    "It's  we'll\r\n\r\n  they're here   now \x1c\x85 \0 ",
    "Ünïcödé İstanbul ǅ é 日本語のテキスト 😀😀 <|endoftext|>",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = [
    "row",
    "count",
    "score",
    "digest",
    "spans",
    "start",
    "rank",
    "n_lines",
    "_salt",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with doc_id, text and any additional columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **column_types})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with sequential ids from 0, plus columns that test for name collisions."""
    return with_conflicting_columns(make_documents_df(spark, enumerate(texts)))


def make_dirty_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Like `documents`, plus a duplicate row, an empty text for the last id and a null-id row."""
    dirty_rows = [(0, texts[0]), (len(texts) - 1, ""), (None, texts[-1])]
    return with_conflicting_columns(
        make_documents_df(spark, [*dirty_rows, *enumerate(texts)])
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("mine")))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def column(rows_by_id: dict, name: str) -> list:
    """Extract one column from a `collect_by_id` result whose ids are sequential from 0."""
    return [rows_by_id[doc_id][name] for doc_id in range(len(rows_by_id))]


def run_spec_in_duckdb(name: str, data_dir: str) -> pa.Table:
    """Run a reference query in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(load_specs()[name]).to_arrow_table()
