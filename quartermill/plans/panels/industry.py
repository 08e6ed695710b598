"""Panels derived from employment by sector and province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import percent
from quartermill.model import PROVINCE_KEY, SERIES_QUARTER_KEY, TERRITORY_QUARTER_KEY
from quartermill.operators.balancing import balance_matrices
from quartermill.operators.bundles import OVERFLOW_COL
from quartermill.operators.panel import (
    QUARTERS_PER_YEAR,
    lag_quarters,
    with_sector_metrics,
)
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.sources.reports import SECTOR_BUNDLING, Reports, has_employment


@visual
def same_period_last_year(facts: Facts) -> DataFrame:
    """Compute the year-over-year employment change for each series and quarter.

    The prior-year quarter may precede the selected date range. The change is null if that quarter
    is missing, and growth is also null if the base is zero.
    """
    bundles = facts.over_all_time().industry_bundles()
    prior_year = lag_quarters(
        "employed", QUARTERS_PER_YEAR, [*PROVINCE_KEY, OVERFLOW_COL]
    )
    lagged = bundles.withColumn("employed_last_year", prior_year).filter(
        facts.is_shown()
    )
    change = F.col("employed") - F.col("employed_last_year")
    return SECTOR_BUNDLING.unpack(lagged, "employed", "employed_last_year").select(
        *SERIES_QUARTER_KEY,
        "employed",
        "employed_last_year",
        change.alias("change"),
        percent(change, F.col("employed_last_year")).alias("growth_pct"),
    )


def province_sector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's year-over-year growth, quarterly share and latest rank per province."""
    employment = Reports(spark, data_dir).industry(has_employment(), by_province=True)
    panel = employment.select(*PROVINCE_KEY, "sector", "quarter_start", "employed")
    return with_sector_metrics(panel, PROVINCE_KEY, "employed", "quarter_start")


def sector_matrix_balancing(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Scale each quarter's province-by-sector matrix towards the published totals.

    The sector and province totals come from different reports than the matrix, so dashboard
    pages are inconsistent without balancing. The result matches the province totals exactly.
    """
    reports = Reports(spark, data_dir)
    matrix_key = TERRITORY_QUARTER_KEY
    row = F.col("province").alias("row")
    column = F.col("sector").alias("column")
    employed = F.col("employed")
    positive_employment = reports.industry_deliveries().filter(employed > 0)
    balanced = balance_matrices(
        cells=positive_employment.select(
            *matrix_key, row, column, employed.alias("value")
        ),
        row_targets=reports.labour().select(*matrix_key, row, employed.alias("target")),
        column_targets=reports.sector_totals().select(
            *matrix_key, column, F.col("employed_thousands").alias("target")
        ),
        matrix=matrix_key,
        sweeps=sweeps,
    )
    return balanced.withColumnsRenamed(
        {"row": "province", "column": "sector", "value": "employed"}
    )
