"""The overview page: headline metrics for each territory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.numbers import percent
from quartermill.model import SECTOR_QUARTER_KEY, TERRITORY_KEY, TERRITORY_QUARTER_KEY
from quartermill.operators.panel import latest_snapshot, share_within
from quartermill.plans.dashboard.visuals import Facts, visual


def national_totals(labour: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a labour panel by territory and quarter, with the mean and pooled rates.

    The pooled rate uses only provinces that report both counts, so its numerator and denominator
    cover the same population. Any ``extra_aggs`` are computed in the same aggregation.
    """
    has_both_counts = F.isnotnull("unemployed") & F.isnotnull("labour_force")
    return (
        labour.groupBy(TERRITORY_QUARTER_KEY)
        .agg(
            F.count("*").alias("provinces"),
            F.avg("unemployment_rate").alias("mean_rate"),
            F.sum(F.when(has_both_counts, F.col("unemployed"))).alias("unemployed"),
            F.sum(F.when(has_both_counts, F.col("labour_force"))).alias("labour_force"),
            *extra_aggs,
        )
        .withColumn("pooled_rate", percent(F.col("unemployed"), F.col("labour_force")))
    )


@visual
def national_trend(facts: Facts) -> DataFrame:
    """Return each territory's quarterly rate, as a mean over provinces and as a ratio of sums."""
    totals = national_totals(facts.labour())
    return totals.drop("unemployed", "labour_force")


@visual
def kpi_cards(facts: Facts) -> DataFrame:
    """Return each territory's mean rate across quarters, and its latest rate and head counts."""
    latest_cols = ["latest_rate", "latest_employed", "latest_unemployed"]
    return (
        facts.labour()
        .groupBy(TERRITORY_QUARTER_KEY)
        .agg(
            F.sum("unemployment_rate").alias("rate_sum"),
            F.count("unemployment_rate").alias("rates"),
            F.avg("unemployment_rate").alias("latest_rate"),
            F.sum("employed").alias("latest_employed"),
            F.sum("unemployed").alias("latest_unemployed"),
        )
        .groupBy(TERRITORY_KEY)
        .agg(
            F.max("quarter_start").alias("latest_quarter"),
            F.try_divide(F.sum("rate_sum"), F.sum("rates")).alias("mean_rate"),
            *(F.max_by(name, "quarter_start").alias(name) for name in latest_cols),
        )
    )


def latest_employment(facts: Facts) -> DataFrame:
    """Return employment by province and sector for each territory's latest quarter with data."""
    deliveries = facts.industry_deliveries()
    return latest_snapshot(
        deliveries, TERRITORY_KEY, ["province", "sector"], "employed"
    )


@visual
def industry_composition(facts: Facts) -> DataFrame:
    """Return each sector's employment and share of the total in its territory's latest quarter."""
    return (
        latest_employment(facts)
        .groupBy(SECTOR_QUARTER_KEY)
        .agg(F.sum("employed").alias("employed"))
        .withColumn("share_pct", share_within("employed", TERRITORY_QUARTER_KEY))
    )
