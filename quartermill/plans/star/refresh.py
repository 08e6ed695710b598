"""Refresh the dashboard model with write-audit-publish: only validated versions are published."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.concurrency import run_concurrently
from quartermill.model import PROVINCE_KEY
from quartermill.plans.star.dimensions import date_dimension, province_dimension
from quartermill.plans.star.facts import settle_facts
from quartermill.sources.reports import Reports
from quartermill.storage import glob, scratch_folder, stage, write_parquet

DATABASE = "labour_market"

# A refresh into a scratch folder must not point the production tables at temporary files.
TRIAL_DATABASE = "labour_market_trial"

DIMENSION_KEYS = {"dim_date": ["date"], "dim_province": PROVINCE_KEY}
DIMENSION_SCHEMAS = {
    "dim_date": (
        "date date, year int, quarter int, quarter_label string, quarter_sort int, "
        "is_future boolean"
    ),
    "dim_province": (
        "territory_id bigint, province string, province_no int, is_official boolean, "
        "has_labour boolean, has_industry boolean, has_gdp boolean"
    ),
}

# The fact tables whose key counts can replace each input table when building the dimensions.
_FACTS_BY_SOURCE = {
    "labour_reports": ["fact_labour_status"],
    "industry_reports": ["fact_industry_employment"],
    "age_reports": ["fact_youth_national"],
    "indicator_reports": [
        "fact_gender_unemployment",
        "fact_neet_by_province",
        "fact_national_sector_totals",
    ],
    "gdp_reports": ["fact_provincial_gdp"],
}

type Store = Callable[[str, DataFrame], DataFrame]


class IntegrityError(RuntimeError):
    """The stored star schema violates dimension key uniqueness or referential integrity."""


class Model(NamedTuple):
    """A validated version of the star schema: its folder, tables by name and audit table."""

    folder: str
    tables: dict[str, DataFrame]
    audit: DataFrame


def count_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, ``first_date`` and ``last_date`` per province in one scan of each table.

    Rows flagged ``per_date`` come from a second grouping set, by date. This keeps the aggregation
    state per key small; collecting each province's dates would make every task sort all its input.
    """

    def count_table_keys(name: str, df: DataFrame) -> DataFrame:
        key = PROVINCE_KEY if "province" in df.columns else []
        if "date" not in df.columns:
            df = df.withColumn("date", F.lit(None).cast("date"))
        return df.groupingSets([key, ["date"]], *key, "date").agg(
            F.lit(name).alias("table_name"),
            (F.grouping("date") == 0).alias("per_date"),
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    count_dfs = (count_table_keys(name, df) for name, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )


def _key_problems(key_counts: DataFrame, dimension: str) -> list[str]:
    """Return error messages for a dimension's duplicate and missing keys, using one aggregation."""
    key = DIMENSION_KEYS[dimension]
    dim_row_count = F.col("listed")
    duplicate_count, missing_count = (
        key_counts.dropna("all", subset=key)
        .groupBy(key)
        .agg(
            F.sum(F.when(F.col("table_name") == dimension, F.col("n_rows"))).alias(
                "listed"
            )
        )
        .agg(F.count_if(dim_row_count > 1), F.count_if(dim_row_count.isNull()))
        .first()
    )
    violation_counts = {
        f"{dimension} repeats {duplicate_count} keys": duplicate_count,
        f"{dimension} lacks {missing_count} keys that facts use": missing_count,
    }
    return [message for message, count in violation_counts.items() if count]


def check_integrity(key_counts: DataFrame) -> None:
    """Raise `IntegrityError` if `count_keys` output shows duplicate or missing dimension keys."""
    spark = key_counts.sparkSession
    results = run_concurrently(
        spark, lambda dimension: _key_problems(key_counts, dimension), DIMENSION_KEYS
    )
    errors = [error for dimension_errors in results for error in dimension_errors]
    if errors:
        raise IntegrityError("; ".join(errors))


def _build_audit(key_counts: DataFrame, table_names: list[str]) -> DataFrame:
    zero_counts = key_counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table_names)).alias("table_name"), F.lit(0).alias("n_rows")
    )
    return (
        key_counts.filter(~F.col("per_date"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("n_rows").alias("row_count"),
            F.min("first_date").alias("first_quarter"),
            F.max("last_date").alias("last_quarter"),
        )
    )


def _last_version(spark: SparkSession, output_dir: str, marker: str = "") -> int:
    paths = glob(spark, f"{output_dir}/model-{'[0-9]' * 6}{marker}")
    return max((int(path.removesuffix(marker)[-6:]) for path in paths), default=0)


def current_model_folder(spark: SparkSession, output_dir: str) -> str | None:
    """Return the folder of the latest validated version, or None if there is none."""
    version = _last_version(spark, output_dir, "/audit/_SUCCESS")
    return f"{output_dir}/model-{version:06d}" if version else None


def store_model(
    spark: SparkSession,
    write_facts: Callable[[Store], dict[str, DataFrame]],
    inputs: Mapping[str, DataFrame],
    output_dir: str,
) -> Model:
    """Write and validate a new version in ``output_dir``, then commit it by writing its audit.

    ``write_facts`` writes the fact tables. The dimensions cover the fact keys and the keys in
    ``inputs``, which holds ``provinces`` and any report tables with keys absent from the facts.
    """
    folder = f"{output_dir}/model-{_last_version(spark, output_dir) + 1:06d}"

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{folder}/{name}")

    facts = write_facts(write_table)
    key_counts = stage(count_keys(facts), "key-counts")

    def get_keys(table: str) -> DataFrame:
        if table in inputs:
            return inputs[table]
        source_counts = key_counts.filter(
            F.col("table_name").isin(_FACTS_BY_SOURCE[table]) & ~F.col("per_date")
        )
        return source_counts.withColumn(
            "quarter_start", F.explode(F.array("first_date", "last_date"))
        )

    def write_dimension(name: str) -> tuple[str, DataFrame]:
        df = (
            date_dimension(get_keys)
            if name == "dim_date"
            else province_dimension(get_keys)
        )
        return name, write_table(
            name, df.to(StructType.fromDDL(DIMENSION_SCHEMAS[name]))
        )

    dimensions = dict(run_concurrently(spark, write_dimension, DIMENSION_SCHEMAS))
    all_counts = key_counts.unionByName(count_keys(dimensions))
    check_integrity(all_counts)
    tables = facts | dimensions
    return Model(
        folder, tables, write_table("audit", _build_audit(all_counts, list(tables)))
    )


def _publish(spark: SparkSession, model: Model, database: str) -> None:
    """Point catalog tables at the model's folders, in place unless their schema has changed."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    existing_tables = [
        name for name in model.tables if spark.catalog.tableExists(f"{database}.{name}")
    ]
    for name in existing_tables:
        # Only an external table can be relocated or dropped without affecting its data files.
        if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and is not an external table")
    for name, df in model.tables.items():
        table = f"{database}.{name}"
        folder = f"{model.folder}/{name}"
        if name in existing_tables and spark.table(table).dtypes == df.dtypes:
            statement = "ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder"
            spark.sql(statement, {"table": table, "folder": folder})
            spark.catalog.refreshTable(table)
        else:
            if name in existing_tables:
                spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
            spark.catalog.createTable(
                table, path=folder, source="parquet", schema=df.schema
            )


def star_schema_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the dashboard's ten tables, validate them and register them in ``database``.

    The catalog points at the previous version until the new one passes validation, so an
    interrupted or failed refresh is safe to rerun. Returns the audit table, with each stored
    table's row count and range of quarters.
    """
    database = database or (DATABASE if output_dir else TRIAL_DATABASE)
    reports = Reports(spark, data_dir)
    extra_key_tables = ["provinces", "age_reports", "indicator_reports", "gdp_reports"]
    model = store_model(
        spark,
        partial(settle_facts, reports),
        {name: reports.table(name) for name in extra_key_tables},
        output_dir or scratch_folder(spark, "star"),
    )
    _publish(spark, model, database)
    return model.audit
