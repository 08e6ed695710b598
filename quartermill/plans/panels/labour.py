"""Panels derived from provincial labour and GDP reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.model import (
    ANNUAL_METRICS,
    GDP_METRICS,
    PROVINCE_KEY,
    PROVINCE_QUARTER_KEY,
)
from quartermill.operators.panel import annual_means, forward_fill, lag_quarters
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.plans.facts.measures import with_gdp_per_worker
from quartermill.sources.reports import Reports


@visual
def previous_quarter(facts: Facts) -> DataFrame:
    """Compute the quarter-over-quarter unemployment rate change; null if the prior quarter is missing."""
    return (
        facts.over_all_time()
        .labour()
        .withColumn("previous_rate", lag_quarters("unemployment_rate", 1, PROVINCE_KEY))
        .withColumn("change_pp", F.col("unemployment_rate") - F.col("previous_rate"))
        .filter(facts.is_shown())
        .select(
            *PROVINCE_QUARTER_KEY, "unemployment_rate", "previous_rate", "change_pp"
        )
    )


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each province's rates so that charts have a continuous quarterly axis."""
    return forward_fill(Reports(spark, data_dir).rates(), PROVINCE_KEY).select(
        *PROVINCE_QUARTER_KEY,
        "unemployment_rate",
        "source_quarter",
        (F.col("source_quarter") < F.col("quarter_start")).alias("is_filled"),
    )


@visual
def annual_rollup(facts: Facts) -> DataFrame:
    """Average the labour panel by calendar year. Headcounts are point-in-time and are never summed.

    Partial years are kept, with their quarter count in ``quarters``. Suppressed values are excluded
    from the means, so a metric with no values in a year is null.
    """
    return annual_means(facts.labour(), PROVINCE_KEY, ANNUAL_METRICS)


@visual
def gdp_metric_pivot(facts: Facts) -> DataFrame:
    """Pivot the GDP reports to one column per metric, averaging repeated estimates.

    Estimates are not deduplicated before averaging. Years with no values are omitted.
    """
    return facts.gdp(GDP_METRICS)


@visual
def annual_gdp_join(facts: Facts) -> DataFrame:
    """Join each province's annual labour means to its reported GDP and add GDP per worker.

    Only years present on both sides are kept. GDP per worker is null when employment is zero.
    """
    gdp = gdp_metric_pivot.of(facts).withColumnRenamed("gdp_year", "year")
    return with_gdp_per_worker(
        annual_rollup.of(facts).join(gdp, [*PROVINCE_KEY, "year"])
    )


def youth_cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reported age groups 15-24 and 25-34 into one series; its rate is a fraction."""
    return Reports(spark, data_dir).youth()
