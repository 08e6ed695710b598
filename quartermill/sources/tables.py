"""Input tables and their schemas. Each is stored in a data directory as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quartermill.model import AGE_METRICS, LABOUR_METRICS


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    "workbook_files": (
        "file_id bigint, territory_id bigint, release_id bigint, kind string, file_name string, "
        "received_at timestamp_ntz, file_bytes binary"
    ),
    "sheet_cells": (
        "territory_id bigint, release_id bigint, sheet string, row_no int, col_no int, "
        "cell_text string"
    ),
    "sheet_layouts": (
        "sheet string, row_no int, axis string, header_row int, first_col int, last_col int, "
        "province_no int, category string, metric string"
    ),
    "provinces": "territory_id bigint, province_no int, province string",
    "province_aliases": "territory_id bigint, alias_name string, province string",
    "boundary_files": "file_id bigint, territory_id bigint, file_name string, file_text string",
    "csv_files": (
        "file_id bigint, territory_id bigint, file_name string, received_at timestamp_ntz, "
        "file_text string"
    ),
    "labour_reports": (
        "report_id bigint, territory_id bigint, province string, quarter_start date, "
        f"{double_columns_ddl(LABOUR_METRICS)}, received_at timestamp_ntz"
    ),
    "industry_reports": (
        "territory_id bigint, sector string, province string, quarter_start date, employed double"
    ),
    "age_reports": (
        f"territory_id bigint, age_group string, quarter_start date, {double_columns_ddl(AGE_METRICS)}"
    ),
    "indicator_reports": (
        "territory_id bigint, metric string, category string, quarter_start date, amount double"
    ),
    "gdp_reports": (
        "territory_id bigint, province string, gdp_year int, metric string, amount double"
    ),
    "dashboard_selections": (
        "selection_id bigint, years array<int>, sectors array<string>, scenario string"
    ),
    "selection_areas": "selection_id bigint, territory_id bigint, province string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table, including duplicates and revisions."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
