"""Helpers for comparing Spark and DuckDB results on the same input tables."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quartermill.sources.tables import SCHEMAS

_NORMALIZED_TYPES = {pa.large_utf8(): pa.utf8(), pa.string_view(): pa.utf8()}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    if "geometry" in table.column_names:
        normalized_json = [
            text and json.dumps(json.loads(text))
            for text in table["geometry"].to_pylist()
        ]
        index = table.column_names.index("geometry")
        table = table.set_column(
            index, "geometry", pa.array(normalized_json, pa.utf8())
        )
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        _sort_rows(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    actual_schema, expected_schema = (
        [
            (field.name, _NORMALIZED_TYPES.get(field.type, field.type))
            for field in table.schema
        ]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, data_type in actual_schema:
        actual_column = actual[name]
        expected_column = expected[name]
        assert actual_column.is_null().equals(
            expected_column.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(data_type):
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_column, expected_column, err_msg=name)
