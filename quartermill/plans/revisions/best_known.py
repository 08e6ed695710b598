"""Convert workbook releases to typed report tables for downstream reports and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.functions.aggregates import newest, pivot_columns
from quartermill.model import (
    AGE_METRICS,
    LABOUR_METRICS,
    PROVINCE_QUARTER_KEY,
    RELEASE_KEY,
    TERRITORY_KEY,
    TERRITORY_QUARTER_KEY,
)
from quartermill.operators.crosstab import CrossTabs
from quartermill.sources import layout
from quartermill.sources.archive import read_archive
from quartermill.sources.tables import SCHEMAS, read_table

_SUBJECT_KEY = ["category", "metric", "period_start"]
_INDICATOR_SHEETS = [layout.GENDER_SHEET, layout.SECTOR_SHEET, layout.NEET_SHEET]


def get_latest_figures(crosstabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Return each figure from the latest release that covers its period, even if it is blank."""
    figure_key = ["sheet", "province", *_SUBJECT_KEY]
    return (
        crosstabs.named(provinces, keep_totals=True)
        .current()
        .readings(layout.printed_number)
        # Average the values when a year appears twice in the same release.
        .groupBy(*RELEASE_KEY, *figure_key)
        .agg(F.avg("value").alias("value"))
        .groupBy(*TERRITORY_KEY, *figure_key)
        .agg(*newest("release_id", ["value"]))
    )


def best_known_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sheets of a territory's archived releases into a long-format table of latest figures."""
    return get_latest_figures(
        read_archive(spark, data_dir), read_table(spark, data_dir, "provinces")
    )


def to_report_tables(figures: DataFrame) -> dict[str, DataFrame]:
    """Reshape the output of `get_latest_figures` into the five ``*_reports`` tables, keyed by name.

    Each labour row becomes a separate report. ``report_id`` is a hash of its key and
    ``received_at`` is the start of the next quarter, so the output is deterministic.
    """

    def filter_sheets(*sheets: str) -> DataFrame:
        filtered = figures.filter(F.col("sheet").isin(*sheets))
        return filtered.withColumnRenamed("period_start", "quarter_start")

    metadata_cols = {
        "report_id": F.xxhash64(*PROVINCE_QUARTER_KEY),
        "received_at": F.add_months("quarter_start", 3).cast("timestamp_ntz"),
    }
    tables = {
        "labour_reports": filter_sheets(layout.LABOUR_SHEET)
        .filter(F.isnotnull("province"))
        .groupBy(PROVINCE_QUARTER_KEY)
        .agg(*pivot_columns("metric", LABOUR_METRICS, "value"))
        .withColumns(metadata_cols),
        "age_reports": filter_sheets(layout.AGE_SHEET)
        .groupBy(*TERRITORY_QUARTER_KEY, F.col("category").alias("age_group"))
        .agg(*pivot_columns("metric", AGE_METRICS, "value")),
        "industry_reports": filter_sheets(layout.INDUSTRY_SHEET).withColumnsRenamed(
            {"category": "sector", "value": "employed"}
        ),
        "indicator_reports": filter_sheets(*_INDICATOR_SHEETS).withColumns(
            {"category": F.coalesce("province", "category"), "amount": F.col("value")}
        ),
        "gdp_reports": filter_sheets(layout.GDP_SHEET).withColumns(
            {"gdp_year": F.year("quarter_start"), "amount": F.col("value")}
        ),
    }
    return {
        name: df.to(StructType.fromDDL(SCHEMAS[name])) for name, df in tables.items()
    }
