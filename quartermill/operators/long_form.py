"""Unpivot tables with different schemas to long format: one row per source row and column."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def cells(df: DataFrame, columns: Iterable[str], name_col: str) -> Column:
    """Return an expression that unpivots ``columns`` into ``name_col``, ``value`` and ``label``.

    Numeric columns populate ``value``. All others populate ``label``, with dates in ISO format.
    Nulls still produce a row.
    """
    schema, entries = df.schema, []
    for column in columns:
        is_numeric = isinstance(schema[column].dataType, NumericType)
        value, label = (
            (f"`{column}`", "NULL") if is_numeric else ("NULL", f"`{column}`")
        )
        entries.append(f"'{column}', double({value}), string({label})")
    return F.expr(f"stack({len(entries)}, {', '.join(entries)})").alias(
        name_col, "value", "label"
    )


def axis(name: str, candidates: Iterable[str], keys: Iterable[str]) -> Column:
    """Return the first candidate column found in ``keys`` as a string, or null if there is none."""
    column = next(
        (F.col(candidate) for candidate in candidates if candidate in keys), F.lit(None)
    )
    return column.cast("string").alias(name)
