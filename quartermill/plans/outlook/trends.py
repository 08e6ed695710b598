"""Trend models of provincial unemployment rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import clamp
from quartermill.functions.student_t import t_critical
from quartermill.model import PROVINCE_KEY
from quartermill.operators.forecast import PERCENTAGE_BOUNDS, TWO_YEAR_HORIZON
from quartermill.operators.trend import (
    DAYS_PER_QUARTER,
    fit_lines,
    fit_robust_lines,
    fit_seasonal_lines,
    training_points,
)
from quartermill.plans.dashboard.visuals import Facts, visual
from quartermill.sources.reports import Reports
from quartermill.storage import scratch_folder, write_parquet


def rate_points(labour: DataFrame) -> DataFrame:
    """Extract the unemployment rate training points from a labour panel."""
    return training_points(labour, PROVINCE_KEY, "unemployment_rate")


def rate_models(labour: DataFrame) -> DataFrame:
    """Return a model table with one linear trend per province that has enough recent rates."""
    return fit_lines(rate_points(labour), PROVINCE_KEY)


def trend_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each province's linear trend and write the models to ``output_dir/trend_models``.

    The stored table is all that `quartermill.operators.forecast` needs to forecast later.
    """
    models = rate_models(Reports(spark, data_dir).labour())
    output_dir = output_dir or scratch_folder(spark, "models")
    return write_parquet(models, f"{output_dir}/trend_models").drop(
        "mean_value", "last_value"
    )


def with_significance(models: DataFrame) -> DataFrame:
    """Return each model's slope, its 95% confidence interval and the direction as ``verdict``."""
    slope = F.col("slope_per_quarter_pp")
    slope_se = DAYS_PER_QUARTER * F.col("residual_se") / F.sqrt("sxx")
    margin = t_critical(F.col("n") - 2) * F.col("slope_se")
    direction = (
        F.when(F.col("slope_lower") > 0, "rising")
        .when(F.col("slope_upper") < 0, "falling")
        .otherwise("unclear")
    )
    return (
        models.select(*PROVINCE_KEY, "n", slope, slope_se.alias("slope_se"))
        .withColumns({"slope_lower": slope - margin, "slope_upper": slope + margin})
        .withColumn("verdict", direction)
    )


@visual
def trend_significance(facts: Facts) -> DataFrame:
    """Classify a trend as ``rising`` or ``falling`` only if its slope's 95% interval excludes zero."""
    return with_significance(rate_models(facts.over_all_time().labour()))


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each province's unemployment rate into trend and quarterly seasonality."""
    return fit_seasonal_lines(
        rate_points(Reports(spark, data_dir).labour()), PROVINCE_KEY
    )


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trends that are robust to outliers such as economic shocks and misplaced decimal points."""
    models = fit_robust_lines(
        rate_points(Reports(spark, data_dir).labour()), PROVINCE_KEY
    )
    robust_slope = F.col("robust.slope") * DAYS_PER_QUARTER
    projected_rate = F.col("robust.level") + robust_slope * TWO_YEAR_HORIZON
    return models.select(
        *PROVINCE_KEY,
        "n",
        (F.col("plain.slope") * DAYS_PER_QUARTER).alias("plain_slope_pp"),
        robust_slope.alias("robust_slope_pp"),
        clamp(projected_rate, PERCENTAGE_BOUNDS).alias("projected_rate_2yrs"),
    )
