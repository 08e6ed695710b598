"""Labour-market measures shared by workbook facts and report facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.periods import calendar_columns
from quartermill.operators.panel import QUARTERS_PER_YEAR, lag_rows


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, quarter and quarter label columns derived from ``date``."""
    return df.withColumns(calendar_columns("date"))


def with_rate_changes(labour_df: DataFrame, series_key: list[str]) -> DataFrame:
    """Add percentage-point changes in the unemployment rate at lags of one and four rows."""
    rate_col = "unemployment_rate"
    return labour_df.withColumns(
        {
            f"{rate_col}_qoq": F.col(rate_col)
            - lag_rows(rate_col, 1, series_key, "date"),
            f"{rate_col}_yoy": F.col(rate_col)
            - lag_rows(rate_col, QUARTERS_PER_YEAR, series_key, "date"),
        }
    )


def with_gdp_per_worker(annual_df: DataFrame) -> DataFrame:
    """Add real GDP per employed person; input GDP is in millions and employment in thousands."""
    gdp_per_thousand = F.try_divide(
        F.col("constant_price_rand") * 1_000_000, F.col("employed")
    )
    return annual_df.withColumn("gdp_per_employed_person", gdp_per_thousand / 1_000)
