"""Sector page visuals: trends, growth, the province-by-sector matrix and related analyses."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.aggregates import means, newest, pivot_columns
from quartermill.functions.numbers import growth_pct, percent, round_to
from quartermill.model import (
    PROVINCE_QUARTER_KEY,
    SECTOR_KEY,
    SECTOR_QUARTER_KEY,
    SECTORS,
    SERIES_KEY,
    TERRITORY_KEY,
    TERRITORY_QUARTER_KEY,
)
from quartermill.operators.panel import (
    QUARTERS_PER_YEAR,
    lag_periods,
    lag_rows,
    share_within,
)
from quartermill.operators.skew import join_summary
from quartermill.plans.dashboard.overview import latest_employment
from quartermill.plans.dashboard.provinces import RANK_DECIMALS
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.sources.reports import SECTOR_BUNDLING, has_employment
from quartermill.storage import checkpoint_df

BASE_YEAR = 2012


@visual
def sector_trend(facts: Facts) -> DataFrame:
    """Return employment by territory, sector and quarter, with each sector's share of the total."""
    bundles = facts.industry_bundles()
    totals = SECTOR_BUNDLING.aggregate(
        bundles,
        TERRITORY_QUARTER_KEY,
        "employed",
        TERRITORY_KEY,
        provinces=F.count,
        employed=F.sum,
    )
    share = share_within("employed", TERRITORY_QUARTER_KEY)
    return totals.select(
        *SECTOR_QUARTER_KEY, "provinces", "employed", share.alias("share_pct")
    )


@visual
def sector_growth_ranking(facts: Facts) -> DataFrame:
    """Rank each territory's sectors by their year-on-year growth in its latest quarter."""
    value_col = "employed_thousands"
    # Read the full history because the prior-year value may precede the selected date range.
    history = facts.over_all_time().sector_totals()
    prior_year_value = lag_rows(value_col, QUARTERS_PER_YEAR, SECTOR_KEY)
    growth = history.withColumn(
        "growth_pct", growth_pct(F.col(value_col), prior_year_value)
    )
    # Aggregation leaves one row per territory and sector, so the window partitions are small.
    territory_window = Window.partitionBy(*TERRITORY_KEY)
    rank_window = territory_window.orderBy(
        round_to(F.col("growth_pct"), RANK_DECIMALS).desc()
    )
    return (
        growth.filter(facts.is_shown())
        .groupBy(SECTOR_KEY)
        .agg(*newest("quarter_start", [value_col, "growth_pct"]))
        .withColumn("latest", F.max("quarter_start").over(territory_window))
        .filter(F.col("quarter_start") == F.col("latest"))
        .withColumn(
            "growth_rank", F.when(F.isnotnull("growth_pct"), F.rank().over(rank_window))
        )
        .drop("latest")
    )


@visual
def province_sector_matrix(facts: Facts) -> DataFrame:
    """Pivot the latest employment by sector; the total includes sectors without a pivot column."""
    sector_cols = {sector: sector.lower().replace(" ", "_") for sector in SECTORS}
    return (
        latest_employment(facts)
        .groupBy(PROVINCE_QUARTER_KEY)
        .agg(
            *pivot_columns("sector", sector_cols, "employed"),
            F.sum("employed").alias("total"),
        )
    )


@visual
def employment_slicer_totals(facts: Facts) -> DataFrame:
    """Precompute yearly employment for every combination of the province and sector slicers.

    Quarters are first pivoted into one row per series and year. This deduplicates the data and
    cuts the row count by a factor of four before it is expanded into the four grouping sets.
    """
    col_by_quarter = {
        quarter: f"q{quarter}" for quarter in range(1, QUARTERS_PER_YEAR + 1)
    }
    quarter_cols = list(col_by_quarter.values())
    year_key = [*TERRITORY_KEY, "year"]
    all_provinces = F.grouping("province") == 1
    all_sectors = F.grouping("sector") == 1
    grouping_level = (
        F.when(all_provinces & all_sectors, "territory")
        .when(all_provinces, "sector")
        .when(all_sectors, "province")
        .otherwise("province_sector")
    )
    grouping_sets = [
        [*year_key, "province", "sector"],
        [*year_key, "province"],
        [*year_key, "sector"],
        year_key,
    ]
    quarter_count = sum(F.isnotnull(c).cast("bigint") for c in quarter_cols)
    return (
        facts.industry_deliveries()
        .filter(has_employment())
        .withColumns(
            {"year": F.year("quarter_start"), "quarter": F.quarter("quarter_start")}
        )
        .groupBy(*SERIES_KEY, "year")
        .agg(*pivot_columns("quarter", col_by_quarter, "employed"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grouping_level.alias("level"), *(F.sum(c).alias(c) for c in quarter_cols))
        .select(
            *year_key,
            "level",
            F.coalesce("province", F.lit("All")).alias("province"),
            F.coalesce("sector", F.lit("All")).alias("sector"),
            quarter_count.alias("quarters"),
            (
                sum(F.coalesce(c, F.lit(0.0)) for c in quarter_cols) / quarter_count
            ).alias("mean_employed"),
            F.coalesce(*reversed(quarter_cols)).alias("closing_employed"),
        )
    )


@visual
def sector_change_since(facts: Facts, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute each series' change since a base year and each sector's direction across provinces.

    The change ends at the last selected quarter. The base year may precede the selected date range.
    """
    quarter = F.col("quarter_start")
    change = F.col("change")
    changes = checkpoint_df(
        facts.over_all_time()
        .industry_deliveries()
        .filter(has_employment() & (quarter >= datetime.date(base_year, 1, 1)))
        .filter(facts.is_shown() | (quarter <= datetime.date(base_year, 12, 31)))
        .groupBy(SERIES_KEY)
        .agg(
            F.min(quarter).alias("base_quarter"),
            F.max(quarter).alias("last_quarter"),
            F.min_by("employed", quarter).alias("base_employed"),
            F.max_by("employed", quarter).alias("last_employed"),
        )
        .filter(
            (F.year("base_quarter") == base_year) & (F.year("last_quarter") > base_year)
        )
        .withColumn("change", F.col("last_employed") - F.col("base_employed"))
        .withColumn("change_pct", percent(change, F.col("base_employed")))
    )
    patterns = changes.groupBy(SECTOR_KEY).agg(
        F.when(F.max(change) < 0, "all_down")
        .when(F.min(change) > 0, "all_up")
        .otherwise("mixed")
        .alias("sector_pattern")
    )
    return join_summary(changes, patterns, SECTOR_KEY, salt_by="province")


@visual
def sector_growth_consistency(facts: Facts) -> DataFrame:
    """Count each sector's years of growth and decline, and flag sectors that grew every year.

    A full year is included if any of its quarters is selected. The prior year used for comparison
    may fall outside the selection.
    """
    value_col = "employed_thousands"
    yearly = (
        facts.over_all_time()
        .sector_totals()
        .groupBy(*SECTOR_KEY, F.year("quarter_start").alias("year"))
        .agg(*means([value_col]), F.bool_or(facts.is_shown()).alias("is_shown"))
    )
    prior_year_value = lag_periods(value_col, 1, SECTOR_KEY, F.col("year"))
    change = F.col("change")
    return (
        yearly.withColumn("change", round_to(F.col(value_col) - prior_year_value, 6))
        .filter(change.isNotNull() & F.col("is_shown"))
        .groupBy(SECTOR_KEY)
        .agg(
            F.count("*").alias("years_compared"),
            F.count_if(change > 0).alias("years_up"),
            F.count_if(change < 0).alias("years_down"),
            F.bool_and(change > 0).alias("always_growing"),
        )
    )
