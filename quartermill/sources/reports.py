"""Typed reports submitted by territories, deduplicated and resolved to their latest revision."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.aggregates import newest, pivot_columns
from quartermill.functions.text import trim
from quartermill.model import (
    GDP_METRICS,
    LABOUR_METRICS,
    PROVINCE_KEY,
    PROVINCE_QUARTER_KEY,
    SECTORS,
    SERIES_QUARTER_KEY,
    TERRITORY_QUARTER_KEY,
)
from quartermill.operators.bundles import Bundling
from quartermill.operators.names import filter_official, resolve_aliases
from quartermill.operators.panel import youth_cohort
from quartermill.operators.selection import SELECT_ALL, Selection
from quartermill.operators.skew import estimate_task_count
from quartermill.sources.tables import read_table
from quartermill.storage import stage

SECTOR_BUNDLING = Bundling("sector", SECTORS)


def bundle_industry(df: DataFrame) -> DataFrame:
    """Pack ``industry_reports`` rows into bundles per province and quarter, removing duplicates."""
    return SECTOR_BUNDLING.pack(df, PROVINCE_QUARTER_KEY, "employed")


def has_employment() -> Column:
    """Return whether an industry row's ``employed`` value is non-null, i.e. not withheld."""
    return F.isnotnull("employed")


def official_neet(
    raw_df: DataFrame, provinces: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return NEET levels per official province and quarter, averaged across name variants."""
    trimmed_df = raw_df.withColumn("province", trim("province"))
    resolved_df = (
        trimmed_df if aliases is None else resolve_aliases(trimmed_df, aliases)
    )
    official_df = filter_official(resolved_df, provinces)
    return official_df.groupBy(PROVINCE_QUARTER_KEY).agg(
        F.avg("neet_thousands").alias("neet_thousands")
    )


@dataclass(frozen=True)
class Reports:
    """Lazy views of a data directory, each with one row per key and filtered by ``selection``.

    Deduplication uses aggregates rather than windows, so partial aggregation collapses heavily
    duplicated rows before the shuffle. Unused columns are pruned from the scan.
    """

    spark: SparkSession
    data_dir: str
    selection: Selection = SELECT_ALL
    settled_labour: DataFrame | None = None

    def with_labour_settled(self) -> Self:
        """Materialise the latest labour reports once, for jobs that read them repeatedly."""
        latest_df = Reports(self.spark, self.data_dir).labour()
        return replace(self, settled_labour=stage(latest_df, "labour"))

    def over_all_time(self) -> Self:
        """Return a copy without the date filters."""
        return replace(self, selection=self.selection.over_all_time())

    def is_shown(self) -> Column:
        """Return whether a row's quarter passes the date filters."""
        return self.selection.shows(F.col("quarter_start"))

    def table(self, name: str) -> DataFrame:
        """Read a raw input table without filtering."""
        return read_table(self.spark, self.data_dir, name)

    def selected(self, fact_df: DataFrame) -> DataFrame:
        """Apply the selection to a fact table. Spark pushes key filters down to the scan."""
        fact_df = self.selection.filter(fact_df)
        if self.selection.official_only and "province" in fact_df.columns:
            return self.official(fact_df)
        return fact_df

    def official(self, df: DataFrame) -> DataFrame:
        """Filter to provinces on the official list."""
        return filter_official(df, self.table("provinces"))

    def labour(self) -> DataFrame:
        """Return the latest report per province and quarter; a revision replaces the whole row."""
        if self.settled_labour is not None:
            return self.selected(self.settled_labour)
        grouped = self.table("labour_reports").groupBy(PROVINCE_QUARTER_KEY)
        return self.selected(grouped.agg(*newest("report_id", LABOUR_METRICS)))

    def rates(self) -> DataFrame:
        """Return the latest unemployment rates, excluding quarters with a null (withheld) rate."""
        rates = self.labour().select(*PROVINCE_QUARTER_KEY, "unemployment_rate")
        return rates.filter(F.isnotnull("unemployment_rate"))

    def industry_deliveries(self) -> DataFrame:
        """Return industry rows *including* duplicates, for steps that tolerate them."""
        return self.selected(self.table("industry_reports"))

    def industry_bundles(self, condition: Column | None = None) -> DataFrame:
        """Return the industry rows matching ``condition``, bundled per province and quarter."""
        # Sector filters must run before bundling; the official list is best joined afterwards.
        df = self.selection.filter(self.table("industry_reports"))
        return self.selected(
            bundle_industry(df if condition is None else df.filter(condition))
        )

    def industry(
        self,
        condition: Column | None = None,
        by_province: bool = False,
        staged: bool = False,
    ) -> DataFrame:
        """Return employment by sector, province and quarter; withheld values are null.

        ``by_province`` repartitions by province before unpacking, so downstream windows and
        aggregations within a province need no shuffle. ``staged`` eagerly materialises the
        bundles, for jobs that read the result more than once.
        """
        bundles = self.industry_bundles(condition)
        if staged:
            bundles = stage(bundles, "industry")
        if by_province:
            bundles = bundles.repartition(
                estimate_task_count(self.industry_deliveries()), *PROVINCE_KEY
            )
        return SECTOR_BUNDLING.unpack(bundles, "employed").select(
            *SERIES_QUARTER_KEY, "employed"
        )

    def ages(self) -> DataFrame:
        """Return each territory's labour status by age group and quarter."""
        return self.selected(self.table("age_reports").distinct())

    def youth(self) -> DataFrame:
        """Return each territory's labour status for ages 15 to 34, with the rate as a fraction."""
        return youth_cohort(self.ages(), TERRITORY_QUARTER_KEY)

    def gender_rates(self) -> DataFrame:
        """Return each territory's unemployment rate by gender and quarter."""
        return self.selected(self._indicator("unemployment_rate", "gender"))

    def sector_totals(self) -> DataFrame:
        """Return the published territory-wide employment per sector and quarter."""
        return self.selected(self._indicator("employed_thousands", "sector"))

    def neet(self) -> DataFrame:
        """Return youth not in employment, education or training (NEET), by official province.

        Province aliases are resolved, and values for the same province and quarter are averaged.
        """
        raw_df = self._indicator("neet_thousands", "province")
        lookup_tables = self.table("provinces"), self.table("province_aliases")
        return self.selection.filter(official_neet(raw_df, *lookup_tables))

    def gdp(self, metrics: list[str] = GDP_METRICS) -> DataFrame:
        """Return GDP by province and ``gdp_year``, pivoted by metric; estimates are averaged."""
        return self.selected(
            self.table("gdp_reports")
            .filter(F.col("metric").isin(metrics) & F.isnotnull("amount"))
            .groupBy(*PROVINCE_KEY, "gdp_year")
            .agg(*pivot_columns("metric", metrics, "amount", F.avg))
        )

    def _indicator(self, metric: str, category_col: str) -> DataFrame:
        """Return one metric's distinct non-null rows, renaming ``category`` and ``amount``."""
        return (
            self.table("indicator_reports")
            .filter((F.col("metric") == metric) & F.isnotnull("amount"))
            .drop("metric")
            .withColumnsRenamed({"category": category_col, "amount": metric})
            .distinct()
        )
