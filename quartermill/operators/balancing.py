"""Iterative proportional fitting (Deming and Stephan, 1940) of many matrices at once.

Each iteration (sweep) scales every column to its target and then every row to its target. The
balanced cell is therefore ``value * column factor * row factor``. A row's factor can be derived
from the row itself and the column factors, so only column factors are carried between iterations.

A matrix may have any number of rows, but its column labels must have bounded cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.aggregates import collect_map
from quartermill.functions.numbers import array_sum
from quartermill.operators.bundles import OVERFLOW_COL, Bundling
from quartermill.operators.skew import (
    route_by_group_size,
    join_summary,
    estimate_task_count,
)
from quartermill.storage import stage

# Maximum number of cells plus row targets for a matrix to be balanced in a single task.
MAX_LOCAL_CELLS = 100_000

# Maximum number of frequent columns packed into array slots, which avoids shuffling their names.
MAX_BUNDLED_COLUMNS = 32


def _scaling_factor(target: Column, total: Column) -> Column:
    """Return ``target / total``, or 1 if the target is null or not positive."""
    return F.when(target > 0, target / total).otherwise(1.0)


def _choose_column_bundling(cells: DataFrame) -> Bundling:
    """Build a bundling from the most frequent ``column`` values."""
    counts = cells.select("column").dropna().groupBy("column").count()
    top_columns = counts.orderBy(F.desc("count"), "column").take(MAX_BUNDLED_COLUMNS)
    return Bundling("column", [column for column, _ in top_columns])


def _assemble_matrix_rows(
    partial_rows: DataFrame, matrix: list[str], bundling: Bundling
) -> DataFrame:
    """Aggregate each matrix row's bundles and ``target`` into one record with a ``cells`` map."""
    column_names = F.array(F.col(OVERFLOW_COL), *map(F.lit, bundling.usual))
    slots = F.zip_with(
        column_names, "value", lambda name, value: F.struct(name, value.alias("value"))
    )
    non_null_slots = F.filter(slots, lambda slot: slot["value"].isNotNull())
    return (
        partial_rows.groupBy(*matrix, "row")
        .agg(
            F.map_from_entries(F.flatten(F.collect_list(non_null_slots))).alias(
                "cells"
            ),
            F.max("target").alias("target"),
        )
        .filter(F.size("cells") > 0)
    )


def _balance_dense(
    rows: DataFrame, column_targets: DataFrame, matrix: list[str], sweeps: int
) -> DataFrame:
    """Aggregate each matrix into dense arrays and run all iterations in a single expression."""

    def to_dense_row(row: Column) -> Column:
        values = F.transform(
            "columns", lambda c: F.coalesce(row["cells"][c], F.lit(0.0))
        )
        return F.struct(row["row"], row["target"], values.alias("values"))

    def compute_row_factor(row: Column, factors: Column) -> Column:
        scaled = F.zip_with(
            row["values"], factors, lambda value, factor: value * factor
        )
        return _scaling_factor(row["target"], array_sum(scaled))

    def with_row_factors(factors: Column | None) -> Column:
        return F.transform(
            "rows",
            lambda row: row.withField(
                "factor",
                F.lit(1.0) if factors is None else compute_row_factor(row, factors),
            ),
        )

    def compute_column_factors(scaled_rows: Column) -> Column:
        totals = F.aggregate(
            scaled_rows,
            F.array_repeat(F.lit(0.0), F.size("columns")),
            lambda acc, row: F.zip_with(
                acc, row["values"], lambda s, v: s + v * row["factor"]
            ),
        )
        return F.zip_with("targets", totals, _scaling_factor)

    final_factors = F.aggregate(
        F.array_repeat(F.lit(0), sweeps - 1),
        compute_column_factors(with_row_factors(None)),
        lambda factors, _: compute_column_factors(with_row_factors(factors)),
    )
    targets = column_targets.groupBy(matrix).agg(
        collect_map("column", "target").alias("targets")
    )
    column_names = F.flatten(F.transform("rows", lambda row: F.map_keys(row["cells"])))
    return (
        rows.groupBy(matrix)
        .agg(F.collect_list(F.struct("row", "target", "cells")).alias("rows"))
        .join(targets, matrix, "left")
        .withColumn("columns", F.array_distinct(column_names))
        .withColumns(
            {
                "rows": F.transform("rows", to_dense_row),
                "targets": F.transform("columns", lambda name: F.col("targets")[name]),
            }
        )
        .withColumn("factors", final_factors)
        .select(
            *matrix, "columns", "factors", F.inline(with_row_factors(F.col("factors")))
        )
        .select(
            *matrix,
            "row",
            "factor",
            F.inline(F.arrays_zip("columns", "values", "factors")),
        )
        .filter(F.col("values") > 0)
        .select(
            *matrix,
            "row",
            F.col("columns").alias("column"),
            F.col("values").alias("value"),
            (F.col("values") * F.col("factors") * F.col("factor")).alias("balanced"),
        )
    )


def _balance_distributed(
    rows: DataFrame, column_targets: DataFrame, matrix: list[str], sweeps: int
) -> DataFrame:
    """Balance across tasks; each iteration scans the rows once and shuffles only column totals."""
    rows = stage(rows, "rows")
    cell = F.explode("cells").alias("column", "value")
    scaled_cells = F.transform_values(
        "cells", lambda name, value: value * F.col("factors")[name]
    )
    scaled_rows = rows.withColumn("factor", F.lit(1.0))
    for _ in range(sweeps):
        factors = (
            scaled_rows.select(*matrix, "factor", cell)
            .groupBy(*matrix, "column")
            .agg(F.sum(F.col("value") * F.col("factor")).alias("total"))
            .join(column_targets, [*matrix, "column"], "left")
            .groupBy(matrix)
            .agg(
                collect_map(
                    "column", _scaling_factor(F.col("target"), F.col("total"))
                ).alias("factors")
            )
        )
        scaled_rows = join_summary(
            rows, stage(factors, "factors"), matrix, salt_by="row"
        ).withColumn(
            "factor",
            _scaling_factor(F.col("target"), array_sum(F.map_values(scaled_cells))),
        )
    balanced = F.col("value") * F.col("factors")[F.col("column")] * F.col("factor")
    return scaled_rows.select("*", cell).select(
        *matrix, "row", "column", "value", balanced.alias("balanced")
    )


def balance_matrices(
    cells: DataFrame,
    row_targets: DataFrame,
    column_targets: DataFrame,
    matrix: list[str],
    sweeps: int = 10,
) -> DataFrame:
    """Scale each matrix towards its targets and return every cell with its ``balanced`` value.

    Besides the ``matrix`` keys, ``cells`` has ``row``, ``column`` and a positive ``value``;
    duplicates are counted once. The target tables have one ``target`` per ``row`` and per
    ``column``. Rows are scaled last, so they match their targets exactly.
    """
    if sweeps < 1:
        raise ValueError(f"balancing takes at least one sweep, not {sweeps}")

    bundling = _choose_column_bundling(cells)
    num_partitions = estimate_task_count(cells)
    row_key = [*matrix, "row"]
    row_targets = stage(row_targets.select(*row_key, "target").dropna(), "targets")

    def build_matrix_rows(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        bundles = bundling.pack(df.filter(F.isnotnull("value")), row_key, "value")
        targets = df.select(*row_key, "target").filter(F.isnotnull("target"))
        partial_rows = bundles.unionByName(targets, allowMissingColumns=True)
        return _assemble_matrix_rows(
            partial_rows.repartition(num_partitions, *partition_keys), matrix, bundling
        )

    def balance_small(df: DataFrame) -> DataFrame:
        targets = column_targets.repartition(num_partitions, *matrix)
        return _balance_dense(build_matrix_rows(df, matrix), targets, matrix, sweeps)

    def balance_large(df: DataFrame) -> DataFrame:
        targets = column_targets.join(df.select(matrix).distinct(), matrix, "left_semi")
        rows = build_matrix_rows(df, row_key)
        return _balance_distributed(rows, stage(targets, "targets"), matrix, sweeps)

    entries = cells.unionByName(row_targets, allowMissingColumns=True)
    return route_by_group_size(
        entries, matrix, MAX_LOCAL_CELLS, balance_small, balance_large
    )
