"""The insights page: per-territory metrics for its five written findings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.aggregates import pivot_columns
from quartermill.functions.numbers import round_to
from quartermill.model import PROVINCE_KEY, TERRITORY_KEY
from quartermill.operators.forecast import summarise_trends, trend_direction
from quartermill.plans.dashboard import sectors, youth
from quartermill.plans.dashboard.provinces import RANK_DECIMALS
from quartermill.plans.outlook.trends import rate_models, with_significance
from quartermill.sources.reports import Reports

MAX_WORST_OUTLOOKS = 3

type Finding = tuple[DataFrame, list[Column]]


def _regional_finding(reports: Reports) -> Finding:
    province_rates = (
        reports.labour()
        .groupBy(PROVINCE_KEY)
        .agg(
            F.count("unemployment_rate").alias("n"),
            F.avg("unemployment_rate").alias("rate"),
        )
    )
    rate = F.col("rate")

    def min_province_by(score: Column) -> Column:
        sort_key = F.struct(round_to(score, RANK_DECIMALS), "province")
        return F.min(F.when(rate.isNotNull(), sort_key))["province"]

    return province_rates, [
        F.try_divide(F.sum(rate * F.col("n")), F.sum("n")).alias("mean_rate"),
        (F.max(rate) - F.min(rate)).alias("provincial_gap_pp"),
        min_province_by(-rate).alias("highest_province"),
        min_province_by(rate).alias("lowest_province"),
    ]


def _gap_findings(reports: Reports) -> list[Finding]:
    phase_cols = {
        "contraction": "gender_gap_in_contraction_pp",
        "growth": "gender_gap_in_growth_pp",
    }
    slope = F.max("slope_per_quarter_pp").alias("youth_gap_slope_pp")
    return [
        (youth.youth_gap.of(reports), [F.avg("gap_pp").alias("youth_gap_pp")]),
        (youth.youth_gap_trend.of(reports), [slope]),
        (youth.gender_gap.of(reports), [F.avg("gap_pp").alias("gender_gap_pp")]),
        (
            youth.gender_gap_in_contractions.of(reports),
            pivot_columns("phase", phase_cols, "mean_gap_pp"),
        ),
    ]


def _sector_findings(reports: Reports) -> list[Finding]:
    def concat_sectors(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("sector")))), "|"
        )

    shrinking = concat_sectors(F.col("sector_pattern") == "all_down").alias(
        "shrinking_everywhere"
    )
    growing = concat_sectors(F.col("always_growing")).alias("always_growing")
    return [
        (sectors.sector_change_since.of(reports), [shrinking]),
        (sectors.sector_growth_consistency.of(reports), [growing]),
    ]


def _outlook_findings(reports: Reports) -> list[Finding]:
    models = rate_models(reports.labour())
    counts = [
        F.count_if(trend_direction() == "Worsening").alias("provinces_worsening"),
        F.count_if(trend_direction() == "Improving").alias("provinces_improving"),
        F.count_if(F.col("verdict") == "rising").alias("significantly_rising"),
        F.count_if(F.col("verdict") == "falling").alias("significantly_falling"),
    ]
    # Spark also applies the row_number limit within each task, before the shuffle.
    rank_window = Window.partitionBy(*TERRITORY_KEY).orderBy(
        F.desc("projected_rate_2yrs"), "province"
    )
    worst_outlooks = (
        summarise_trends(models, PROVINCE_KEY)
        .filter(F.col("trend_direction") == "Worsening")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= MAX_WORST_OUTLOOKS)
    )
    ranked_provinces = F.sort_array(F.collect_list(F.struct("place", "province")))[
        "province"
    ]
    return [
        (with_significance(models), counts),
        (worst_outlooks, [F.array_join(ranked_provinces, "|").alias("worst_outlooks")]),
    ]


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each territory in one row: regional, youth and gender gaps, sectors and outlook.

    Every territory with a labour report or any finding has a row. Findings without data are null.
    Lists are ``|``-delimited. ``worst_outlooks`` lists the three worsening provinces with the
    highest projected rates. Ties are broken by name, ascending.
    """
    reports = Reports(spark, data_dir).with_labour_settled()
    findings = [
        _regional_finding(reports),
        *_gap_findings(reports),
        *_sector_findings(reports),
        *_outlook_findings(reports),
    ]
    summaries = (
        df.groupBy(TERRITORY_KEY).agg(*agg_exprs) for df, agg_exprs in findings
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined.columns
        if name not in TERRITORY_KEY
    )
    return combined.groupBy(TERRITORY_KEY).agg(*agg_exprs)
