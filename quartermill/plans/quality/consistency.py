"""Consistency checks for reported names and values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import percent, round_to
from quartermill.functions.text import trim
from quartermill.model import (
    ALL_PROVINCES,
    PROVINCE_QUARTER_KEY,
    SECTOR_QUARTER_KEY,
    TERRITORY_QUARTER_KEY,
)
from quartermill.operators.names import flag_official, resolve_aliases
from quartermill.sources.reports import SECTOR_BUNDLING, Reports, has_employment

# Absolute tolerance for identity checks, since published figures are rounded.
IDENTITY_TOLERANCE = 0.5

# Allowed difference between the provincial sum and a published total, as a fraction of the total.
TOTALS_TOLERANCE = 0.01

# Differences are rounded to this many places so that floating-point error cannot affect a check.
_DECIMAL_PLACES = 6


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize province names in the NEET reports, flagging totals and unknown names."""
    reports = Reports(spark, data_dir)
    raw_names = (
        reports.table("indicator_reports")
        .filter(F.col("metric") == "neet_thousands")
        .groupBy("territory_id", F.col("category").alias("raw_name"))
        .agg(F.count_distinct("quarter_start").alias("quarters"))
        .withColumn("province", trim("raw_name"))
    )
    status = (
        F.when(F.col("province") == ALL_PROVINCES, "total")
        .when(~F.col("is_official"), "unknown")
        .when(F.col("is_alias"), "alias")
        .otherwise("official")
    )
    resolved = resolve_aliases(raw_names, reports.table("province_aliases"))
    return flag_official(resolved, reports.table("provinces")).select(
        "territory_id", "raw_name", "province", status.alias("status"), "quarters"
    )


def _labour_identities() -> dict[str, Column]:
    """Map each checked column to its expected value, derived from the report's other columns."""
    employed = F.col("employed")
    unemployed = F.col("unemployed")
    labour_force = F.col("labour_force")
    population = F.col("working_age_population")
    return {
        "labour_force": employed + unemployed,
        "working_age_population": labour_force + F.col("outside_labour_force"),
        "unemployment_rate": percent(unemployed, labour_force),
        "participation_rate": percent(labour_force, population),
        "absorption_rate": percent(employed, population),
    }


def labour_identity_check(
    spark: SparkSession, data_dir: str, tolerance: float = IDENTITY_TOLERANCE
) -> DataFrame:
    """Return accounting identity violations in the current labour reports, by report and rule."""
    checks = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(rule).alias("reported"),
                expected.alias("expected"),
            )
            for rule, expected in _labour_identities().items()
        )
    )
    return (
        Reports(spark, data_dir)
        .labour()
        .select("report_id", *PROVINCE_QUARTER_KEY, F.inline(checks))
        .filter(
            round_to(F.abs(F.col("reported") - F.col("expected")), _DECIMAL_PLACES)
            > tolerance
        )
        .select("report_id", "rule", *PROVINCE_QUARTER_KEY, "reported", "expected")
    )


def sector_totals_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = TOTALS_TOLERANCE
) -> DataFrame:
    """Reconcile summed provincial employment against each published sector total."""
    reports = Reports(spark, data_dir)
    bundles = reports.industry_bundles(has_employment())
    sums = SECTOR_BUNDLING.aggregate(
        bundles, TERRITORY_QUARTER_KEY, "employed", provincial_sum=F.sum
    )
    totals = reports.sector_totals().withColumnRenamed(
        "employed_thousands", "published_total"
    )
    max_difference = tolerance * F.abs("published_total") + 10.0**-_DECIMAL_PLACES
    status = (
        F.when(F.isnull("published_total"), "no_total")
        .when(F.isnull("provincial_sum"), "no_provinces")
        .when(F.abs("difference") <= max_difference, "match")
        .otherwise("mismatch")
    )
    difference = round_to(
        F.col("provincial_sum") - F.col("published_total"), _DECIMAL_PLACES
    )
    return (
        sums.join(totals, SECTOR_QUARTER_KEY, "full")
        .withColumn("difference", difference)
        .withColumn("status", status)
    )
