"""Youth page visuals: youth and gender unemployment gaps, and NEET levels."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.aggregates import pivot_columns
from quartermill.functions.numbers import round_to
from quartermill.model import PROVINCE_KEY, TERRITORY_KEY, TERRITORY_QUARTER_KEY
from quartermill.operators.panel import annual_means, lag_periods
from quartermill.operators.trend import fit_lines, training_points
from quartermill.plans.dashboard.overview import national_totals
from quartermill.plans.dashboard.visuals import Facts, visual

GAP_TREND_START = datetime.date(2012, 1, 1)


@visual
def youth_gap(facts: Facts) -> DataFrame:
    """Compare each territory's youth unemployment with its provinces' mean rate, in percent."""
    youth = facts.youth().select(
        *TERRITORY_QUARTER_KEY, (F.col("unemployment_rate") * 100).alias("youth_rate")
    )
    overall = national_totals(facts.labour()).select(
        *TERRITORY_QUARTER_KEY, F.col("mean_rate").alias("overall_rate")
    )
    gap = F.col("youth_rate") - F.col("overall_rate")
    return youth.join(overall, TERRITORY_QUARTER_KEY).withColumn("gap_pp", gap)


@visual
def youth_gap_trend(facts: Facts, since: datetime.date = GAP_TREND_START) -> DataFrame:
    """Fit a linear trend to each territory's youth gap; a negative slope means it is narrowing."""
    gaps = training_points(youth_gap.of(facts), TERRITORY_KEY, "gap_pp", since=since)
    return fit_lines(gaps, TERRITORY_KEY).select(
        *TERRITORY_KEY,
        F.col("n").cast("bigint").alias("quarters"),
        F.col("mean_value").alias("mean_gap_pp"),
        "slope_per_quarter_pp",
    )


@visual
def gender_gap(facts: Facts) -> DataFrame:
    """Pivot unemployment rates by gender; the gap is positive when the women's rate is higher."""
    return (
        facts.gender_rates()
        .filter(F.col("gender").isin("Women", "Men"))
        .groupBy(TERRITORY_QUARTER_KEY)
        .agg(
            *pivot_columns(
                "gender",
                {"Women": "women_rate", "Men": "men_rate"},
                "unemployment_rate",
            )
        )
        .withColumn("gap_pp", F.col("women_rate") - F.col("men_rate"))
    )


def _economic_phases(facts: Facts) -> DataFrame:
    """Classify each territory and year as ``contraction`` or ``growth`` by the change in real GDP.

    Only provinces with values in both years count, so late data is not mistaken for a contraction.
    """
    gdp_col = "constant_price_rand"
    return (
        facts.gdp([gdp_col])
        .withColumn(
            "change",
            F.col(gdp_col) - lag_periods(gdp_col, 1, PROVINCE_KEY, F.col("gdp_year")),
        )
        .filter(F.isnotnull("change"))
        .groupBy(*TERRITORY_KEY, F.col("gdp_year").alias("year"))
        .agg(
            F.when(round_to(F.sum("change"), 3) < 0, "contraction")
            .otherwise("growth")
            .alias("phase")
        )
    )


@visual
def gender_gap_in_contractions(facts: Facts) -> DataFrame:
    """Compare each territory's gender gap in years of contraction and in years of growth."""
    gaps = gender_gap.of(facts).filter(F.isnotnull("gap_pp"))
    phases = _economic_phases(facts.over_all_time())
    return (
        annual_means(gaps, TERRITORY_KEY, ["gap_pp"])
        .join(phases, [*TERRITORY_KEY, "year"])
        .groupBy(*TERRITORY_KEY, "phase")
        .agg(F.count("*").alias("years"), F.avg("gap_pp").alias("mean_gap_pp"))
    )


@visual
def neet_levels(facts: Facts) -> DataFrame:
    """Return mean and latest NEET (not in employment, education or training) counts by province."""
    return (
        facts.neet()
        .groupBy(PROVINCE_KEY)
        .agg(
            F.count("*").alias("quarters"),
            F.avg("neet_thousands").alias("mean_neet"),
            F.max("quarter_start").alias("latest_quarter"),
            F.max_by("neet_thousands", "quarter_start").alias("latest_neet"),
        )
    )
