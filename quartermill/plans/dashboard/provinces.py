"""The provincial page: map, ranking, scatter plot, time series and derived findings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import round_to
from quartermill.functions.periods import quarter_index, quarter_label, quarter_sort
from quartermill.model import (
    PROVINCE_KEY,
    PROVINCE_QUARTER_KEY,
    TERRITORY_KEY,
    TERRITORY_QUARTER_KEY,
)
from quartermill.operators.ordered import with_position, with_rank
from quartermill.operators.panel import annual_means
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.sources import geojson
from quartermill.sources.reports import Reports
from quartermill.storage import checkpoint_df

# Rates below LOW_RATE are classified as low, and rates above HIGH_RATE as high.
LOW_RATE = 22.0
HIGH_RATE = 38.0

# Round to this many decimals before ranking, so that floating-point error cannot break a tie.
RANK_DECIMALS = 9


@visual
def province_map_table(reports: Reports) -> DataFrame:
    """Join each province's mean rate to its boundary from the latest file that contains it."""
    rates = (
        reports.labour()
        .groupBy(PROVINCE_KEY)
        .agg(F.avg("unemployment_rate").alias("mean_rate"))
    )
    feature = F.struct("file_id", "feature_no", "geometry_type", "geometry")
    boundaries = (
        geojson.filter_features(geojson.split_features(reports.table("boundary_files")))
        .groupBy("territory_id", F.col("name").alias("province"))
        .agg(
            F.max_by(feature, F.struct("file_id", -F.col("feature_no"))).alias(
                "feature"
            )
        )
    )
    return rates.join(boundaries, PROVINCE_KEY, "left").select(
        *PROVINCE_KEY, "mean_rate", "feature.*"
    )


def ranked_in_territory(facts: Facts) -> DataFrame:
    """Return each province's mean rate and ``territory_rank``, with the highest rate first."""
    mean_rates = checkpoint_df(
        facts.rates()
        .groupBy(PROVINCE_KEY)
        .agg(
            F.count("*").alias("quarters"),
            F.avg("unemployment_rate").alias("mean_rate"),
        )
        .withColumn("score", round_to(F.col("mean_rate"), RANK_DECIMALS))
    )
    return with_rank(mean_rates, TERRITORY_KEY, "score", "territory_rank")


@visual
def province_ranking(facts: Facts) -> DataFrame:
    """Rank provinces by descending mean rate, both within their territory and overall."""
    return with_rank(ranked_in_territory(facts), [], "score", "overall_rank").select(
        *PROVINCE_KEY, "quarters", "mean_rate", "territory_rank", "overall_rank"
    )


@visual
def gdp_vs_unemployment(facts: Facts) -> DataFrame:
    """Return each province's mean real GDP and mean rate over the years that have both."""
    gdp = facts.gdp(["constant_price_rand"]).withColumnRenamed("gdp_year", "year")
    return (
        annual_means(facts.rates(), PROVINCE_KEY, ["unemployment_rate"])
        .join(gdp, [*PROVINCE_KEY, "year"])
        .groupBy(PROVINCE_KEY)
        .agg(
            F.count("*").alias("years"),
            F.avg("constant_price_rand").alias("mean_gdp"),
            F.avg("unemployment_rate").alias("mean_rate"),
        )
    )


@visual
def province_time_series(facts: Facts) -> DataFrame:
    """Return the official provinces' quarterly rates, with each row's ``position`` in the chart."""
    official_rates = checkpoint_df(
        facts.official(
            facts.labour().select(*PROVINCE_QUARTER_KEY, "unemployment_rate")
        )
    )
    return with_position(
        official_rates, TERRITORY_KEY, ["province", "quarter_start"]
    ).select(
        *PROVINCE_QUARTER_KEY,
        quarter_label("quarter_start").alias("quarter_label"),
        quarter_sort("quarter_start").alias("quarter_sort"),
        "unemployment_rate",
        "position",
    )


@visual
def provincial_spread(facts: Facts) -> DataFrame:
    """Compute the gap between each territory's highest and lowest provincial rate per quarter."""
    rate = F.col("unemployment_rate")
    return (
        facts.rates()
        .groupBy(TERRITORY_QUARTER_KEY)
        .agg(
            F.count("*").alias("provinces"),
            # Use min for both extremes so that ties are broken by province name, ascending.
            F.min(F.struct(-rate, "province"))["province"].alias("high_province"),
            F.max(rate).alias("high_rate"),
            F.min(F.struct(rate, "province"))["province"].alias("low_province"),
            F.min(rate).alias("low_rate"),
            (F.max(rate) - F.min(rate)).alias("gap_pp"),
        )
    )


@visual
def persistent_rate_bands(
    facts: Facts, low: float = LOW_RATE, high: float = HIGH_RATE
) -> DataFrame:
    """Classify each province as always low, always high or mixed, with its longest high streak."""
    rate = F.col("unemployment_rate")
    is_high = rate > high
    # Gaps and islands: the quarter index minus the running count of high quarters is constant
    # within a streak, so it serves as the streak ID. A missing or non-high quarter changes it.
    quarter_window = Window.partitionBy(*PROVINCE_KEY).orderBy("quarter_start")
    streak_id = quarter_index("quarter_start") - F.count_if(is_high).over(
        quarter_window
    )
    count_cols = ["quarters", "quarters_low", "quarters_high"]
    band = (
        F.when(F.col("quarters_low") == F.col("quarters"), "always_low")
        .when(F.col("quarters_high") == F.col("quarters"), "always_high")
        .otherwise("mixed")
    )
    return (
        facts.rates()
        .withColumn("stretch", streak_id)
        .groupBy(*PROVINCE_KEY, "stretch")
        .agg(
            F.count("*").alias("quarters"),
            F.count_if(rate < low).alias("quarters_low"),
            F.count_if(is_high).alias("quarters_high"),
            F.min(F.when(is_high, F.col("quarter_start"))).alias("start"),
        )
        .groupBy(PROVINCE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("quarters_high").alias("longest_high_spell"),
            F.min_by("start", F.struct(-F.col("quarters_high"), "start")).alias(
                "spell_start"
            ),
        )
        .select(
            *PROVINCE_KEY,
            *count_cols,
            band.alias("band"),
            "longest_high_spell",
            "spell_start",
        )
    )
