"""Helpers for building small input tables."""

import datetime
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quartermill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.utf8()),
}


def quarter(year: int, quarter_no: int = 1) -> datetime.date:
    """Give a quarter's first day; numbers beyond 4 run on into later years."""
    return datetime.date(year + (quarter_no - 1) // 4, (quarter_no - 1) % 4 * 3 + 1, 1)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[t] for c, t in columns.items()})
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_labour_report(
    report_id: int,
    province: str,
    quarter_start: datetime.date,
    rate: float | None,
    **overrides,
) -> dict:
    """Build a ``labour_reports`` row, by default for territory 1 and received 120 days after quarter start."""
    start = datetime.datetime.combine(quarter_start, datetime.time())
    return {
        "report_id": report_id,
        "territory_id": 1,
        "province": province,
        "quarter_start": quarter_start,
        "unemployment_rate": rate,
        "received_at": start + datetime.timedelta(days=120),
    } | overrides


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
