"""Streaming summaries of labour reports, where a higher report id supersedes a lower one."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.aggregates import newest
from quartermill.model import PROVINCE_KEY, PROVINCE_QUARTER_KEY, TERRITORY_QUARTER_KEY
from quartermill.operators.forecast import (
    TWO_YEAR_HORIZON,
    projected_at,
    trend_direction,
)
from quartermill.operators.trend import TRAINING_START
from quartermill.plans.dashboard.overview import national_totals
from quartermill.plans.outlook.trends import rate_models
from quartermill.plans.revisions.labour import REPORT_KEY_DDL
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.tables import SCHEMAS, double_columns_ddl
from quartermill.streaming.live_table import RecomputedSummary


class _LabourSummary(RecomputedSummary):
    metrics: list[str]
    bucket_by: list[str]

    def updates(self) -> DataFrame:
        reports = self._arrivals(SCHEMAS["labour_reports"])
        return reports.select(*PROVINCE_QUARTER_KEY, "report_id", *self.metrics)

    @cached_property
    def figures(self) -> KeyedTable:
        return self._table(
            "figures",
            schema=f"{REPORT_KEY_DDL}, {double_columns_ddl(self.metrics)}",
            key=[
                *self.group,
                *(
                    column
                    for column in PROVINCE_QUARTER_KEY
                    if column not in self.group
                ),
            ],
            merge=newest("report_id", self.metrics),
            bucket_by=self.bucket_by,
        )


class LiveNationalTrend(_LabourSummary):
    """Each territory's quarterly unemployment rate, as a ratio of sums over its provinces."""

    metrics = ["unemployed", "labour_force", "unemployment_rate"]
    group = ["quarter_start", "territory_id"]
    bucket_by = ["quarter_start"]
    result_key = TERRITORY_QUARTER_KEY
    result_schema = (
        "territory_id bigint, quarter_start date, provinces bigint, unemployed double, "
        "labour_force double, unemployment_rate double"
    )

    def summarise(self, df: DataFrame) -> DataFrame:
        return national_totals(df).withColumnRenamed("pooled_rate", "unemployment_rate")


class LiveProvinceTrends(_LabourSummary):
    """Trend and two-year forecast for each province that currently has enough recent rates."""

    metrics = ["unemployment_rate"]
    group = bucket_by = PROVINCE_KEY
    result_key = PROVINCE_KEY
    result_schema = (
        "territory_id bigint, province string, data_points_used int, last_quarter date, "
        "slope_per_quarter_pp double, projected_rate_2yrs double"
    )

    def updates(self) -> DataFrame:
        return super().updates().filter(F.col("quarter_start") >= TRAINING_START)

    def summarise(self, df: DataFrame) -> DataFrame:
        trends = rate_models(df).withColumns(
            {
                "data_points_used": F.col("n"),
                "projected_rate_2yrs": projected_at(TWO_YEAR_HORIZON),
            }
        )
        # Emit nulls for provinces that cannot be fitted, so the upsert clears their stale trends.
        return df.select(PROVINCE_KEY).distinct().join(trends, PROVINCE_KEY, "left")

    def read(self) -> DataFrame:
        fitted_trends = super().read().filter(F.isnotnull("data_points_used"))
        return fitted_trends.withColumn("trend_direction", trend_direction())
