"""Fact tables materialized once, from reports or a stored model, and shared across visuals."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import call
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.concurrency import run_concurrently
from quartermill.model import PROVINCE_KEY, PROVINCE_QUARTER_KEY, SECTOR_KEY
from quartermill.operators.bundles import OVERFLOW_COL
from quartermill.operators.forecast import project_scenarios, summarise_trends
from quartermill.operators.names import filter_official
from quartermill.operators.panel import QUARTERS_PER_YEAR
from quartermill.operators.saved_selections import SavedSelections, YearTest
from quartermill.operators.selection import SELECT_ALL, VISIBLE_COL
from quartermill.plans.dashboard.sectors import BASE_YEAR
from quartermill.plans.outlook.trends import rate_models
from quartermill.sources.reports import (
    SECTOR_BUNDLING,
    Reports,
    bundle_industry,
    official_neet,
)
from quartermill.storage import stage

# The only labour and GDP metrics used by the visuals.
_LABOUR_FIGURES = ["labour_force", "employed", "unemployed", "unemployment_rate"]
_GDP_FIGURES = ["constant_price_rand"]

_SORT_COLUMNS = [
    *PROVINCE_KEY,
    "sector",
    "gender",
    OVERFLOW_COL,
    "quarter_start",
    "gdp_year",
]


def _stage_sorted(fact: DataFrame, name: str) -> DataFrame:
    """Stage a fact sorted by series within partitions to improve file and shuffle compression."""
    return stage(
        fact.sortWithinPartitions([c for c in _SORT_COLUMNS if c in fact.columns]), name
    )


def _stage_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    facts = run_concurrently(
        spark, lambda name: _stage_sorted(tables[name], name), tables
    )
    staged = dict(zip(tables, facts))
    return staged | {
        "industry": SECTOR_BUNDLING.unpack(staged["industry_bundles"], "employed")
    }


def _totals_per_view(totals: DataFrame, selections: SavedSelections) -> DataFrame:
    """Return sector totals per view, with a lookback of one year and four rows per visible row."""
    sector_window = Window.partitionBy(*SECTOR_KEY).orderBy("quarter_start")
    lead_dates = (
        F.lead("quarter_start", n + 1).over(sector_window)
        for n in range(QUARTERS_PER_YEAR)
    )

    def is_in_lookback(is_visible: YearTest, year: Column) -> Column:
        return is_visible(year + 1) | F.exists("_later_years", is_visible)

    with_lead_years = totals.withColumn(
        "_later_years", F.array(*map(F.year, lead_dates))
    )
    return selections.per_view(with_lead_years, needed=is_in_lookback).drop(
        "_later_years"
    )


@dataclass(frozen=True)
class SettledFacts:
    """`Facts` over tables prefiltered by all slicers except date, which only sets `VISIBLE_COL`."""

    tables: Mapping[str, DataFrame]
    trend_summary: DataFrame
    provinces: DataFrame
    by_date: bool = True

    @classmethod
    def of_reports(cls, reports: Reports) -> Self:
        """Stage the selected reports, deduplicated to the latest revision, and their trends."""
        history = reports.over_all_time()

        def stage_labour_and_trends() -> tuple[dict[str, DataFrame], DataFrame]:
            current = history.labour().select(*PROVINCE_QUARTER_KEY, *_LABOUR_FIGURES)
            labour = _stage_sorted(current, "labour")
            models = stage(rate_models(labour), "trends")
            projected = history.selected(project_scenarios(models, PROVINCE_KEY))
            projected = projected.withColumnRenamed("date", "quarter_start")
            return {"labour": labour, "projections": projected}, summarise_trends(
                models, PROVINCE_KEY
            )

        def stage_other_facts() -> dict[str, DataFrame]:
            source_tables = {
                "industry_bundles": history.industry_bundles(),
                "youth": history.youth(),
                "gender_rates": history.gender_rates(),
                "sector_totals": history.sector_totals(),
                "neet": history.neet(),
                "gdp": history.gdp(_GDP_FIGURES),
            }
            return _stage_tables(reports.spark, source_tables)

        (labour, summary), others = run_concurrently(
            reports.spark, call, [stage_labour_and_trends, stage_other_facts]
        )
        flag_visible = reports.selection.mark_shown
        tables = {name: flag_visible(df) for name, df in (labour | others).items()}
        return cls(tables, summary, reports.table("provinces"))

    @classmethod
    def of_model(cls, model_tables: Mapping[str, DataFrame]) -> Self:
        """Load facts, including GDP, from the tables of a stored star schema."""
        fact_names = {
            "labour": "fact_labour_status",
            "industry": "fact_industry_employment",
            "youth": "fact_youth_national",
            "gender_rates": "fact_gender_unemployment",
            "sector_totals": "fact_national_sector_totals",
            "neet": "fact_neet_by_province",
            "projections": "fact_projections",
        }
        tables = {
            name: model_tables[fact_name].withColumnRenamed("date", "quarter_start")
            for name, fact_name in fact_names.items()
        }
        provinces = model_tables["dim_province"].filter("is_official")
        tables["neet"] = official_neet(tables["neet"], provinces)
        tables["industry_bundles"] = bundle_industry(tables["industry"])
        tables["gdp"] = model_tables["fact_provincial_gdp"].withColumnRenamed(
            "year", "gdp_year"
        )
        flagged_tables = {
            name: SELECT_ALL.mark_shown(df) for name, df in tables.items()
        }
        return cls(flagged_tables, model_tables["fact_trend_summary"], provinces)

    def places(self) -> DataFrame:
        """Return distinct territory-province keys; province is null for territory-level facts."""
        table_names = self.tables.keys() - {"industry", "projections"}
        facts = (self.tables[name] for name in sorted(table_names))
        keys = (
            df.select(*(c for c in PROVINCE_KEY if c in df.columns)) for df in facts
        )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), keys
        ).distinct()

    def per_view(self, selections: SavedSelections) -> Self:
        """Join each fact to the saved selections' views once, for reuse across visuals.

        Large facts are pruned to each view's selected years plus the lookback its measures need.
        """

        def join_views(*names: str, **options) -> dict[str, DataFrame]:
            return {
                name: selections.per_view(self.tables[name], **options)
                for name in names
            }

        reused_tables = (
            join_views(
                "labour", "gdp", needed=lambda is_visible, year: is_visible(year + 1)
            )
            | join_views(
                "industry_bundles",
                bundling=SECTOR_BUNDLING,
                needed=lambda _, year: year == BASE_YEAR,
            )
            | join_views("youth", "gender_rates")
            | {
                "sector_totals": _totals_per_view(
                    self.tables["sector_totals"], selections
                )
            }
        )
        tables = _stage_tables(self.provinces.sparkSession, reused_tables) | join_views(
            "neet", "projections"
        )
        return replace(
            self, tables=tables, trend_summary=selections.per_view(self.trend_summary)
        )

    def over_all_time(self) -> Self:
        return replace(self, by_date=False)

    def is_shown(self) -> Column:
        return F.col(VISIBLE_COL)

    def official(self, rows: DataFrame) -> DataFrame:
        return filter_official(rows, self.provinces)

    def labour(self) -> DataFrame:
        return self._shown("labour")

    def rates(self) -> DataFrame:
        return self.labour().select(*PROVINCE_QUARTER_KEY, "unemployment_rate").dropna()

    def industry_deliveries(self) -> DataFrame:
        return self._shown("industry")

    def industry_bundles(self) -> DataFrame:
        return self._shown("industry_bundles")

    def youth(self) -> DataFrame:
        return self._shown("youth")

    def gender_rates(self) -> DataFrame:
        return self._shown("gender_rates")

    def sector_totals(self) -> DataFrame:
        return self._shown("sector_totals")

    def neet(self) -> DataFrame:
        return self._shown("neet")

    def projections(self) -> DataFrame:
        return self._shown("projections")

    def gdp(self, metrics: list[str]) -> DataFrame:
        gdp_df = self._shown("gdp").select(*PROVINCE_KEY, "gdp_year", *metrics)
        return gdp_df.dropna("all", subset=metrics)

    def _shown(self, name: str) -> DataFrame:
        return (
            self.tables[name].filter(VISIBLE_COL).drop(VISIBLE_COL)
            if self.by_date
            else self.tables[name]
        )
