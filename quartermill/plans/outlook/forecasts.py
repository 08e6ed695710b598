"""Forecasts from the current reports, and backtests of their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import clamp, percent
from quartermill.model import PROVINCE_KEY, SERIES_KEY, TERRITORY_KEY
from quartermill.operators.forecast import (
    BASELINE,
    NON_NEGATIVE_BOUNDS,
    SCENARIOS,
    TWO_YEAR_HORIZON,
    Scenario,
    project,
    project_scenarios,
    replay_forecasts,
    summarise_trends,
)
from quartermill.operators.ordered import with_position
from quartermill.operators.selection import SELECT_ALL, Selection
from quartermill.operators.trend import fit_lines, training_points
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.plans.facts.catalog import export_fact
from quartermill.plans.outlook.trends import rate_models, rate_points
from quartermill.sources.reports import Reports, has_employment
from quartermill.storage import checkpoint_df

# A constant series has a zero-width interval, so floating-point error must not count as a miss.
_BAND_TOLERANCE = 1e-9


def fact_projections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = TWO_YEAR_HORIZON,
) -> DataFrame:
    """Export each province's projected rate under three scenarios, with 95% prediction intervals."""
    projections = project_scenarios(
        rate_models(Reports(spark, data_dir).labour()), PROVINCE_KEY, horizon
    )
    return export_fact("fact_projections", projections, output_dir, TERRITORY_KEY)


def fact_trend_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each province's unemployment rate trend and two-year projection."""
    summary = summarise_trends(
        rate_models(Reports(spark, data_dir).labour()), PROVINCE_KEY
    )
    return export_fact("fact_trend_summary", summary, output_dir, TERRITORY_KEY)


@visual
def worsening_outlook(facts: Facts) -> DataFrame:
    """Rank each territory's worsening provinces by two-year projection, descending.

    Ties after rounding are broken by name. Trends are fitted to all history, ignoring date filters.
    """
    worsening = (
        summarise_trends(rate_models(facts.over_all_time().labour()), PROVINCE_KEY)
        .filter(F.col("trend_direction") == "Worsening")
        .select(
            *PROVINCE_KEY, "current_rate", "projected_rate_2yrs", "slope_per_quarter_pp"
        )
    )
    return with_position(
        checkpoint_df(worsening),
        TERRITORY_KEY,
        [F.desc("projected_rate_2yrs"), "province"],
    )


def _resolve_scenario(selection: Selection) -> Scenario:
    scenarios_by_name = {scenario.name: scenario for scenario in SCENARIOS}
    name, *extra_names = set(selection.scenarios or [BASELINE.name])
    if extra_names or name not in scenarios_by_name:
        raise ValueError(
            f"a timeline shows exactly one of the scenarios {', '.join(scenarios_by_name)}"
        )
    return scenarios_by_name[name]


def actual_and_forecast(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    horizon: int = TWO_YEAR_HORIZON,
) -> DataFrame:
    """Union each province's historical rates with its forecast and prediction intervals.

    The forecast starts in the quarter after the province's last rate and uses the selected scenario,
    defaulting to the baseline. A series too short to fit returns only its history. Date slicers
    filter the output but do not affect the fit.
    """
    reports = Reports(spark, data_dir, selection)
    scenario = _resolve_scenario(selection)
    rates = reports.over_all_time().rates()
    history = rates.select(
        *PROVINCE_KEY,
        F.col("quarter_start").alias("date"),
        F.col("unemployment_rate").alias("rate"),
        F.lit(False).alias("is_projection"),
    )
    forecast = project_scenarios(
        rate_models(rates), PROVINCE_KEY, horizon, [scenario]
    ).select(
        *PROVINCE_KEY,
        "date",
        F.col("projected_rate").alias("rate"),
        F.col("projected_rate_lower").alias("rate_lower"),
        F.col("projected_rate_upper").alias("rate_upper"),
        "is_projection",
    )
    timeline = forecast.unionByName(history, allowMissingColumns=True)
    return timeline.filter(selection.shows(F.col("date")))


def sector_employment_forecast(
    spark: SparkSession, data_dir: str, horizon: int = TWO_YEAR_HORIZON
) -> DataFrame:
    """Project employment by province and sector, with 95% prediction intervals."""
    employment = Reports(spark, data_dir).industry(has_employment(), by_province=True)
    points = training_points(employment, SERIES_KEY, "employed")
    projected = F.col("projected")
    margin = F.col("margin")
    return project(fit_lines(points, SERIES_KEY), horizon, NON_NEGATIVE_BOUNDS).select(
        *SERIES_KEY,
        "step",
        "date",
        projected,
        clamp(projected - margin, NON_NEGATIVE_BOUNDS).alias("projected_lower"),
        (projected + margin).alias("projected_upper"),
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = TWO_YEAR_HORIZON
) -> DataFrame:
    """Run a rolling-origin backtest and compute error metrics by territory and forecast step.

    ``naive_mae`` is the error of a no-change baseline, which a useful forecast should beat.
    """
    error = F.col("projected") - F.col("actual")
    return (
        replay_forecasts(
            rate_points(Reports(spark, data_dir).labour()), PROVINCE_KEY, horizon
        )
        .groupBy(*TERRITORY_KEY, "step")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("naive_mae"),
        )
    )


def forecast_band_coverage(
    spark: SparkSession, data_dir: str, horizon: int = TWO_YEAR_HORIZON
) -> DataFrame:
    """Compute the empirical coverage of the 95% prediction intervals, by territory and step.

    The intervals assume independent errors around a linear trend. Coverage well below 95% means they
    understate the uncertainty; ``above`` and ``below`` count the misses on each side.
    """
    error = F.col("actual") - F.col("projected")
    margin = F.col("margin") + _BAND_TOLERANCE
    return (
        replay_forecasts(
            rate_points(Reports(spark, data_dir).labour()), PROVINCE_KEY, horizon
        )
        .groupBy(*TERRITORY_KEY, "step")
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(error > margin).alias("above"),
            F.count_if(error < -margin).alias("below"),
            percent(F.count_if(F.abs(error) <= margin), F.count("*")).alias(
                "coverage_pct"
            ),
            F.avg("margin").alias("mean_margin"),
        )
    )
