"""Aggregate expressions with map-side combining, so a skewed key does not overload one task."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest(version_col: str, columns: Iterable[str]) -> list[Column]:
    """Select ``version_col`` and ``columns`` from each group's latest row, preserving nulls.

    The latest row has the highest version, and rows with the same version must be identical. Each
    column is aggregated separately, because a struct would force a sort aggregate instead of a
    hash aggregate.
    """
    return [
        F.max(version_col).alias(version_col),
        *(F.max_by(c, version_col).alias(c) for c in columns),
    ]


def pivot_columns(
    key: Column | str,
    pivot_values: Iterable[str] | Mapping[object, str],
    value: str,
    agg_func: Callable[[Column], Column] = F.max,
) -> list[Column]:
    """Pivot ``value`` on ``key``, returning one column for each of ``pivot_values``.

    Pass a mapping to set the output column names. This needs one shuffle where ``DataFrame.pivot``
    needs two, and can be combined with other aggregates.
    """
    aliases = (
        pivot_values
        if isinstance(pivot_values, Mapping)
        else {v: v for v in pivot_values}
    )
    key, value = F.col(key) if isinstance(key, str) else key, F.col(value)
    return [
        agg_func(F.when(key == v, value)).alias(name) for v, name in aliases.items()
    ]


def means(columns: Iterable[str]) -> list[Column]:
    """Average each column, keeping its original name."""
    return [F.avg(column).alias(column) for column in columns]


def collect_map(
    key: Column | str, value: Column | str, where: Column | None = None
) -> Column:
    """Collect a group's distinct key-value pairs into a map. Key cardinality must be bounded."""
    entry = F.struct(key, value)
    return F.map_from_entries(
        F.collect_set(entry if where is None else F.when(where, entry))
    )
