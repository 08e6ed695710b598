"""Forecasts from the model table of `quartermill.operators.trend.fit_lines`."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.numbers import Bounds, clamp, round_to
from quartermill.functions.periods import add_quarters, calendar_columns, quarter_index
from quartermill.functions.student_t import t_critical
from quartermill.operators.trend import DAYS_PER_QUARTER, fit_running_lines

TWO_YEAR_HORIZON = 8

PERCENTAGE_BOUNDS: Bounds = (0.0, 100.0)
NON_NEGATIVE_BOUNDS: Bounds = (0.0, math.inf)

# Maximum absolute slope, in percentage points per quarter, for a trend to be classified as stable.
STABLE_SLOPE_PP = 0.3


class Scenario(NamedTuple):
    """Parameters of a forecast scenario.

    Each step adds ``drift`` times the absolute quarterly slope; ``width`` scales the prediction
    interval.
    """

    name: str
    drift: float
    width: float


BASELINE = Scenario("Baseline", 0.0, 1.0)
SCENARIOS = (
    BASELINE,
    Scenario("Optimistic", -0.2, 0.7),
    Scenario("Pessimistic", 0.3, 1.3),
)


def _x_at(step: Column | int) -> Column:
    return F.datediff("last_quarter", "first_quarter") + step * DAYS_PER_QUARTER


def projected_at(step: Column | int, bounds: Bounds = PERCENTAGE_BOUNDS) -> Column:
    """Extrapolate the trend ``step`` quarters past the last observation, clamped to ``bounds``."""
    return clamp(F.col("intercept") + F.col("slope_per_day") * _x_at(step), bounds)


def trend_direction() -> Column:
    """Classify unemployment as ``Improving``, ``Worsening`` or ``Stable`` by unrounded slope."""
    slope = F.col("slope_per_quarter_pp")
    return (
        F.when(slope < -STABLE_SLOPE_PP, "Improving")
        .when(slope > STABLE_SLOPE_PP, "Worsening")
        .otherwise("Stable")
    )


def _with_error_scale(models: DataFrame) -> DataFrame:
    """Add the step-independent factor of each model's margin of error."""
    return models.withColumn(
        "margin", t_critical(F.col("n") - 2) * F.col("residual_se")
    )


def _with_projection(steps: DataFrame, bounds: Bounds) -> DataFrame:
    step = F.col("step")
    leverage = 1 / F.col("n") + F.pow(_x_at(step) - F.col("mean_x"), 2) / F.col("sxx")
    return steps.withColumns(
        {
            "date": add_quarters("last_quarter", step),
            "projected": projected_at(step, bounds),
            "margin": F.col("margin") * F.sqrt(1 + leverage),
        }
    )


def project(
    models: DataFrame,
    horizon: int = TWO_YEAR_HORIZON,
    bounds: Bounds = PERCENTAGE_BOUNDS,
) -> DataFrame:
    """Return one row per model and ``step``, with its ``date``, ``projected`` value and ``margin``.

    The margin is half the 95% prediction interval: it covers a new observation, not just the line.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one quarter, not {horizon}")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return _with_projection(_with_error_scale(models).withColumn("step", steps), bounds)


def project_scenarios(
    models: DataFrame,
    series_keys: list[str],
    horizon: int = TWO_YEAR_HORIZON,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Project rates and intervals for each scenario, rounding only the output to two decimals."""
    scenario_structs = F.array(
        *(
            F.struct(
                *(
                    F.lit(value).alias(field)
                    for field, value in scenario._asdict().items()
                )
            )
            for scenario in scenarios
        )
    )
    drift = F.abs("slope_per_quarter_pp") * F.col("step") * F.col("_scenario.drift")
    rate = F.col("_rate")
    margin = F.col("_scenario.width") * F.col("margin")
    return (
        project(models, horizon)
        .withColumn("_scenario", F.explode(scenario_structs))
        .withColumn("_rate", clamp(F.col("projected") + drift, PERCENTAGE_BOUNDS))
        .select(
            *series_keys,
            "date",
            *(column.alias(name) for name, column in calendar_columns("date").items()),
            round_to(rate, 2).alias("projected_rate"),
            round_to(clamp(rate + margin, PERCENTAGE_BOUNDS), 2).alias(
                "projected_rate_upper"
            ),
            round_to(clamp(rate - margin, PERCENTAGE_BOUNDS), 2).alias(
                "projected_rate_lower"
            ),
            F.lit(True).alias("is_projection"),
            F.col("_scenario.name").alias("scenario"),
        )
    )


def summarise_trends(models: DataFrame, series_keys: list[str]) -> DataFrame:
    """Summarise each series' current rate and two-year forecast, rounded for display."""
    current = F.col("last_value")
    projected = projected_at(TWO_YEAR_HORIZON)
    return models.select(
        *series_keys,
        round_to(current, 1).alias("current_rate"),
        round_to(projected, 1).alias("projected_rate_2yrs"),
        round_to(projected - current, 1).alias("change_in_2yrs"),
        trend_direction().alias("trend_direction"),
        round_to(F.col("slope_per_quarter_pp"), 3).alias("slope_per_quarter_pp"),
        round_to(F.col("r_squared"), 3).alias("r_squared"),
        F.col("n").alias("data_points_used"),
    )


def replay_forecasts(
    points: DataFrame,
    series_keys: list[str],
    horizon: int = TWO_YEAR_HORIZON,
    bounds: Bounds = PERCENTAGE_BOUNDS,
) -> DataFrame:
    """Run a rolling-origin backtest, using only the data available at each origin.

    Returns the rows of `project` for each origin and step with a known outcome, plus ``actual``.
    Future points are looked up with a window over the series, which avoids a self-join.
    """
    series_window = Window.partitionBy(*series_keys).orderBy("date")
    next_points = F.array(
        *(F.lead("point", n).over(series_window) for n in range(1, horizon + 1))
    )
    with_future = points.withColumn("point", F.struct("date", "value")).withColumn(
        "future", next_points
    )
    steps = (
        _with_error_scale(fit_running_lines(with_future, series_keys, carry=["future"]))
        .withColumn("future", F.explode("future"))
        .withColumn(
            "step", quarter_index("future.date") - quarter_index("last_quarter")
        )
        .filter(F.col("step") <= horizon)
    )
    return (
        _with_projection(steps, bounds)
        .withColumn("actual", F.col("future.value"))
        .drop("future")
    )
