"""Profiling of the reported data: date ranges, gaps, coverage and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.periods import quarter_index
from quartermill.model import PROVINCE_KEY, SERIES_KEY, TERRITORY_KEY
from quartermill.operators.skew import join_summary
from quartermill.operators.trend import MIN_POINTS, TRAINING_START
from quartermill.sources.reports import Reports, has_employment

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each province's series: date range, gaps, last rate, staleness and forecast eligibility."""
    reports = Reports(spark, data_dir)
    rate = F.col("unemployment_rate")
    quarter = F.col("quarter_start")
    profiles = (
        reports.labour()
        .groupBy(PROVINCE_KEY)
        .agg(
            F.min(quarter).alias("first_quarter"),
            F.max(quarter).alias("last_quarter"),
            F.count("*").alias("quarters"),
            F.count_if(rate.isNull()).alias("null_rates"),
            F.avg(rate).alias("mean_rate"),
            F.max_by(rate, F.when(rate.isNotNull(), quarter)).alias("last_rate"),
            F.count_if(rate.isNotNull() & (quarter >= TRAINING_START)).alias(
                "training_points"
            ),
        )
    )
    latest = (
        reports.table("labour_reports")
        .groupBy(TERRITORY_KEY)
        .agg(F.max(quarter).alias("latest"))
    )
    expected_quarters = (
        quarter_index("last_quarter") - quarter_index("first_quarter") + 1
    )
    return join_summary(profiles, latest, TERRITORY_KEY, salt_by="province").select(
        *PROVINCE_KEY,
        "first_quarter",
        "last_quarter",
        "quarters",
        (expected_quarters - F.col("quarters")).alias("missing_quarters"),
        "null_rates",
        "mean_rate",
        "last_rate",
        (F.col("last_quarter") < F.col("latest")).alias("is_stale"),
        (F.col("training_points") >= MIN_POINTS).alias("can_forecast"),
    )


def employment_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate employment percentiles across all provinces, by sector and year."""
    percentiles = F.percentile_approx(
        "employed", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        Reports(spark, data_dir)
        .industry(has_employment())
        .groupBy("sector", F.year("quarter_start").alias("year"))
        .agg(
            F.count("*").alias("observations"),
            F.min("employed").alias("min_employed"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("employed").alias("max_employed"),
        )
    )


def series_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many territories, provinces and series report employment, per year and overall.

    Only HyperLogLog sketches are shuffled. The ``all`` row is the union of the yearly sketches.
    """
    entity_keys = {
        "territories": TERRITORY_KEY,
        "provinces": PROVINCE_KEY,
        "series": SERIES_KEY,
    }
    return (
        Reports(spark, data_dir)
        .industry_deliveries()
        .filter(has_employment())
        .groupBy(F.year("quarter_start").alias("year"))
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(*key), SKETCH_BITS).alias(name)
                for name, key in entity_keys.items()
            )
        )
        .withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in entity_keys
            )
        )
    )
