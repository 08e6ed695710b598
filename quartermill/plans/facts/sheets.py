"""How each fact follows from a release's sheets, wherever the cells come from.

Releases never mix: every fact carries ``territory_id`` and ``release_id``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.concurrency import run_concurrently
from quartermill.functions.aggregates import pivot_columns
from quartermill.functions.text import to_number, to_spaced_number
from quartermill.model import (
    AGE_METRICS,
    ANNUAL_METRICS,
    GDP_METRICS,
    LABOUR_METRICS,
    RELEASE_KEY,
    YOUTH_AGE_GROUPS,
    YOUTH_COUNTS,
)
from quartermill.operators.crosstab import WHOLE_TERRITORY, CrossTabs, Parser
from quartermill.operators.forecast import (
    TWO_YEAR_HORIZON,
    project_scenarios,
    summarise_trends,
)
from quartermill.operators.panel import annual_means, with_sector_metrics, youth_cohort
from quartermill.operators.trend import fit_lines, training_points
from quartermill.plans.facts.measures import (
    with_calendar,
    with_gdp_per_worker,
    with_rate_changes,
)
from quartermill.sources import layout
from quartermill.storage import stage

RELEASE_PROVINCE_KEY = [*RELEASE_KEY, "province"]
_RELEASE_POSITION_KEY = [*RELEASE_KEY, "province_no"]


def _read_valid_values(
    tabs: CrossTabs, sheet: str, parse: Parser = to_number
) -> DataFrame:
    """Give a sheet's readings without the blank, suppressed and unreadable ones."""
    readings = (
        tabs.sheets(sheet).readings(parse).withColumnRenamed("period_start", "date")
    )
    return readings.filter(F.isnotnull("value"))


def province_blocks(tabs: CrossTabs, metrics: list[str] = LABOUR_METRICS) -> DataFrame:
    """Give labour metrics per release, ``province_no`` and quarter, without the territory total."""
    blocks = tabs.sheets(layout.LABOUR_SHEET).rows(
        F.col("province_no") != WHOLE_TERRITORY
    )
    return blocks.records(metrics).drop("category")


def labour_status(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Give each province's quarterly labour status with its rate changes."""
    blocks = province_blocks(tabs.named(provinces))
    return with_calendar(with_rate_changes(blocks, _RELEASE_POSITION_KEY))


def age_groups(tabs: CrossTabs, metrics: list[str] = AGE_METRICS) -> DataFrame:
    """Give the territory's quarterly labour status per age group, as printed."""
    records = tabs.sheets(layout.AGE_SHEET).records(metrics)
    return records.select(
        *RELEASE_KEY, F.col("category").alias("age_group"), "date", *metrics
    )


def youth_national(tabs: CrossTabs) -> DataFrame:
    """Give the territory's quarterly labour status of ages 15 to 34."""
    young = tabs.rows(F.col("category").isin(YOUTH_AGE_GROUPS))
    return youth_cohort(age_groups(young, YOUTH_COUNTS), [*RELEASE_KEY, "date"])


def industry_employment(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Give the full grid of sectors, provinces and quarters; missing figures stay as nulls."""
    grid = tabs.sheets(layout.INDUSTRY_SHEET).named(provinces).readings()
    return grid.withColumnsRenamed(
        {"category": "sector", "period_start": "date", "value": "employed"}
    )


def provincial_gdp(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Give the four GDP sections side by side; a year that is printed twice is averaged."""
    return (
        _read_valid_values(tabs.named(provinces), layout.GDP_SHEET)
        .groupBy(*_RELEASE_POSITION_KEY, "province", F.year("date").alias("year"))
        .agg(*pivot_columns("metric", GDP_METRICS, "value", F.avg))
    )


def _join_annual_gdp(quarterly: DataFrame, gdp: DataFrame) -> DataFrame:
    labour = annual_means(quarterly, _RELEASE_POSITION_KEY, ANNUAL_METRICS, "date")
    return with_gdp_per_worker(labour.join(gdp, [*_RELEASE_POSITION_KEY, "year"]))


def unemployment_gdp_annual(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Give yearly labour means beside GDP, for the years that both cover."""
    return _join_annual_gdp(
        province_blocks(tabs, ANNUAL_METRICS), provincial_gdp(tabs, provinces)
    )


def gender_unemployment(tabs: CrossTabs) -> DataFrame:
    """Give women's and men's quarterly unemployment rates, where they are printed."""
    rates = _read_valid_values(tabs, layout.GENDER_SHEET, to_spaced_number)
    return with_calendar(rates).withColumnsRenamed(
        {"category": "gender", "value": "unemployment_rate"}
    )


def neet_by_province(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Give young people not in employment, education or training, where they are printed."""
    levels = _read_valid_values(
        tabs.named(provinces), layout.NEET_SHEET, to_spaced_number
    )
    return with_calendar(levels.withColumnRenamed("value", "neet_thousands"))


def national_sector_totals(tabs: CrossTabs) -> DataFrame:
    """Give territory-wide employment per sector with its growth, share and latest rank."""
    totals = _read_valid_values(tabs, layout.SECTOR_SHEET).withColumnsRenamed(
        {"category": "sector", "value": "employed_thousands"}
    )
    return with_calendar(
        with_sector_metrics(totals, RELEASE_KEY, "employed_thousands", "date")
    )


def _fit_trends(labour: DataFrame) -> DataFrame:
    points = training_points(labour, RELEASE_PROVINCE_KEY, "unemployment_rate", "date")
    return fit_lines(points, RELEASE_PROVINCE_KEY)


def rate_trends(tabs: CrossTabs, provinces: DataFrame) -> DataFrame:
    """Fit the unemployment trend of every province as each release prints it."""
    return _fit_trends(province_blocks(tabs.named(provinces), ["unemployment_rate"]))


def plan_fact_steps(
    tabs: CrossTabs,
    provinces: DataFrame,
    horizon: int = TWO_YEAR_HORIZON,
    keep: Callable[[DataFrame, str], DataFrame] = stage,
) -> list[Callable[[], dict[str, DataFrame]]]:
    """Give independent steps that together build all ten facts by name.

    The cells should be stored by sheet, so that each step reads only its own. Every sheet is read
    once; ``keep`` holds what those of labour and GDP give for five facts. Projections reach
    ``horizon`` quarters ahead.
    """

    def staged(fact: Callable[[CrossTabs, DataFrame], DataFrame]) -> DataFrame:
        return keep(fact(tabs, provinces), fact.__name__)

    def from_labour_and_gdp() -> dict[str, DataFrame]:
        labour, gdp = run_concurrently(
            provinces.sparkSession, staged, [labour_status, provincial_gdp]
        )
        trends = _fit_trends(labour)
        return {
            "fact_labour_status": labour,
            "fact_provincial_gdp": gdp,
            "fact_unemployment_gdp_annual": _join_annual_gdp(labour, gdp),
            "fact_projections": project_scenarios(
                trends, RELEASE_PROVINCE_KEY, horizon
            ),
            "fact_trend_summary": summarise_trends(trends, RELEASE_PROVINCE_KEY),
        }

    return [
        from_labour_and_gdp,
        lambda: {"fact_youth_national": youth_national(tabs)},
        lambda: {"fact_industry_employment": industry_employment(tabs, provinces)},
        lambda: {"fact_gender_unemployment": gender_unemployment(tabs)},
        lambda: {"fact_neet_by_province": neet_by_province(tabs, provinces)},
        lambda: {"fact_national_sector_totals": national_sector_totals(tabs)},
    ]
