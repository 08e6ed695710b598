"""Build the date and province dimensions, and slice multiple fact tables by date and province."""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.periods import (
    add_quarters,
    calendar_columns,
    quarter_index,
    quarter_label,
    quarter_sort,
)
from quartermill.model import PROVINCE_KEY, PROVINCE_QUARTER_KEY
from quartermill.operators.forecast import TWO_YEAR_HORIZON
from quartermill.operators.selection import Selection
from quartermill.sources.reports import Reports

_QUARTERLY_TABLES = [
    "labour_reports",
    "industry_reports",
    "age_reports",
    "indicator_reports",
]

# Source table for each province dimension flag. A flag is true if the province is in its table.
_PROVINCE_FLAGS = {
    "is_official": "provinces",
    "has_labour": "labour_reports",
    "has_industry": "industry_reports",
    "has_gdp": "gdp_reports",
}

# The default slice: the 2020 economic shock and the following two years.
SHOCK_YEARS = Selection(first_year=2020, last_year=2022, official_only=True)

# Returns an input table by name, or a smaller DataFrame with the same provinces and date range.
type KeySource = Callable[[str], DataFrame]


def dim_date(
    spark: SparkSession, data_dir: str, horizon: int = TWO_YEAR_HORIZON
) -> DataFrame:
    """List every quarter from the first report to the end of the forecast, with a sort key."""
    return date_dimension(Reports(spark, data_dir).table, horizon)


def date_dimension(get_keys: KeySource, horizon: int = TWO_YEAR_HORIZON) -> DataFrame:
    """Build `dim_date` from the keys of the input tables."""
    date_dfs = (get_keys(name).select("quarter_start") for name in _QUARTERLY_TABLES)
    offsets = F.sequence(
        F.lit(0), quarter_index("last") - quarter_index("first") + horizon
    )
    return (
        reduce(DataFrame.union, date_dfs)
        .agg(
            F.min("quarter_start").alias("first"), F.max("quarter_start").alias("last")
        )
        .withColumn("step", F.explode(offsets))
        .withColumn("date", add_quarters("first", F.col("step")))
        .withColumns(calendar_columns("date"))
        .withColumns(
            {
                "quarter_sort": quarter_sort("date"),
                "is_future": F.col("date") > F.col("last"),
            }
        )
        .drop("first", "last", "step")
    )


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every official or reported province name, with flags for the tables it appears in."""
    return province_dimension(Reports(spark, data_dir).table)


def province_dimension(get_keys: KeySource) -> DataFrame:
    """Build `dim_province` from the keys of the input tables."""

    def select_flagged_keys(flag: str) -> DataFrame:
        df = get_keys(_PROVINCE_FLAGS[flag])
        province_no = (
            F.col("province_no") if flag == "is_official" else F.lit(None).cast("int")
        )
        flags = (F.lit(name == flag).alias(name) for name in _PROVINCE_FLAGS)
        return df.select(*PROVINCE_KEY, province_no.alias("province_no"), *flags)

    return (
        reduce(DataFrame.unionByName, map(select_flagged_keys, _PROVINCE_FLAGS))
        .groupBy(PROVINCE_KEY)
        .agg(*(F.max(name).alias(name) for name in ["province_no", *_PROVINCE_FLAGS]))
    )


def star_slice(
    spark: SparkSession, data_dir: str, selection: Selection = SHOCK_YEARS
) -> DataFrame:
    """Filter the labour, industry and NEET facts and combine them by province and quarter.

    The facts are unioned and aggregated rather than joined, so that join fan-out cannot inflate
    a measure. Province names are used as submitted, without normalisation.
    """
    # Join the official province list once, after aggregating, rather than to each fact table.
    reports = Reports(spark, data_dir, replace(selection, official_only=False))
    rates = reports.labour().select(*PROVINCE_QUARTER_KEY, "unemployment_rate")
    neet = (
        reports.table("indicator_reports")
        .filter(F.col("metric") == "neet_thousands")
        .withColumnsRenamed({"category": "province", "amount": "neet_thousands"})
    )
    return Reports(spark, data_dir, selection).selected(
        rates.unionByName(reports.industry(), allowMissingColumns=True)
        .unionByName(reports.selected(neet), allowMissingColumns=True)
        .groupBy(PROVINCE_QUARTER_KEY)
        .agg(
            quarter_label("quarter_start").alias("quarter_label"),
            F.max("unemployment_rate").alias("unemployment_rate"),
            F.sum("employed").alias("sector_employed"),
            F.max("neet_thousands").alias("neet_thousands"),
        )
    )
