"""Fit a linear trend to every time series in a panel.

The input is a table of *points*: the series keys, a ``date`` and a non-null ``value``, with one row
per series and date. The regressor is the number of days since the series' first point.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartermill.functions.aggregates import pivot_columns

# Earlier years follow a different trend and would bias the fit.
TRAINING_START = datetime.date(2015, 1, 1)
MIN_POINTS = 8

# Slopes and forecast steps treat a quarter as a fixed number of days.
DAYS_PER_QUARTER = 91


def training_points(
    panel: DataFrame,
    series_cols: list[str],
    value_col: str,
    date_col: str = "quarter_start",
    since: datetime.date = TRAINING_START,
) -> DataFrame:
    """Select a panel's training points: the non-null values dated on or after ``since``."""
    points = panel.select(
        *series_cols, F.col(date_col).alias("date"), F.col(value_col).alias("value")
    )
    return points.filter((F.col("date") >= since) & F.isnotnull("value"))


def _moments(window: WindowSpec | None = None) -> list[Column]:
    """Return a group's or window's date range, means and centred sums of squares and products."""

    def over(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    day = F.unix_date("date")
    # Merging partial aggregates adds floating-point error; a constant series must keep slope 0.
    has_variance = (over(F.min("value")) < over(F.max("value"))).cast("double")
    return [
        over(F.count("*")).cast("int").alias("n"),
        over(F.min("date")).alias("first_quarter"),
        over(F.max("date")).alias("last_quarter"),
        over(F.max_by("value", "date")).alias("last_value"),
        over(F.avg(day)).alias("mean_day"),
        over(F.avg("value")).alias("mean_value"),
        over(F.regr_sxx("value", day)).alias("sxx"),
        (over(F.regr_sxy("value", day)) * has_variance + 0.0).alias("sxy"),
        (over(F.regr_syy("value", day)) * has_variance).alias("syy"),
    ]


def _slope() -> Column:
    return F.try_divide("sxy", "sxx")


def _residual_se(parameters: int) -> Column:
    squared_residuals = F.greatest(F.col("syy") - _slope() * F.col("sxy"), F.lit(0.0))
    dof = F.col("n") - parameters
    return F.when(dof > 0, F.sqrt(squared_residuals / dof))


def _lines(
    moments: DataFrame, passthrough_cols: list[str], min_points: int
) -> DataFrame:
    slope = _slope()
    mean_x = F.col("mean_day") - F.unix_date("first_quarter")
    r_squared = F.try_divide(slope * F.col("sxy"), F.col("syy"))
    return moments.filter(F.col("n") >= min_points).select(
        *passthrough_cols,
        "first_quarter",
        "last_quarter",
        "n",
        (F.col("mean_value") - slope * mean_x).alias("intercept"),
        slope.alias("slope_per_day"),
        (slope * DAYS_PER_QUARTER).alias("slope_per_quarter_pp"),
        mean_x.alias("mean_x"),
        "sxx",
        # R-squared is null for a constant series; ``least`` skips the null and returns 1.
        F.least(r_squared, F.lit(1.0)).alias("r_squared"),
        _residual_se(parameters=2).alias("residual_se"),
        "mean_value",
        "last_value",
    )


def fit_lines(
    points: DataFrame, series_cols: list[str], min_points: int = MIN_POINTS
) -> DataFrame:
    """Fit a least-squares line to each series with at least ``min_points``, in one aggregation.

    Returns the *model table*: one row per series with the statistics needed for forecasting. A
    constant series has slope 0, ``r_squared`` 1 and ``residual_se`` 0.
    """
    return _lines(points.groupBy(series_cols).agg(*_moments()), series_cols, min_points)


def fit_running_lines(
    points: DataFrame,
    series_cols: list[str],
    carry: Sequence[str] = (),
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Fit an expanding-window model at each point, passing through that point's ``carry`` columns.

    Running sums compute all the fits in one pass over the series.
    """
    date_window = Window.partitionBy(*series_cols).orderBy("date")
    expanding_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _lines(
        points.select(*series_cols, *carry, *_moments(expanding_window)),
        [*series_cols, *carry],
        min_points,
    )


def fit_seasonal_lines(
    points: DataFrame, series_cols: list[str], min_per_season: int = 2
) -> DataFrame:
    """Fit a linear trend plus four quarterly effects that sum to zero.

    The model is equivalent to four parallel lines, one per quarter of the year. Their common slope
    comes from pooling the within-season sums, which avoids a matrix inversion.
    """
    seasons = range(1, 5)
    pooled = (
        points.groupBy(*series_cols, F.quarter("date").alias("season"))
        .agg(*_moments())
        .groupBy(series_cols)
        .agg(
            F.count_if(F.col("n") >= min_per_season).alias("full_seasons"),
            F.unix_date(F.min("first_quarter")).alias("first_day"),
            *(F.sum(name).alias(name) for name in ("n", "sxx", "sxy", "syy")),
            *pivot_columns("season", {q: f"day_{q}" for q in seasons}, "mean_day"),
            *pivot_columns("season", {q: f"value_{q}" for q in seasons}, "mean_value"),
        )
        .filter(F.col("full_seasons") == len(seasons))
    )
    slope = _slope()
    intercepts = {
        q: F.col(f"value_{q}") - slope * (F.col(f"day_{q}") - F.col("first_day"))
        for q in seasons
    }
    level = sum(intercepts.values()) / len(seasons)
    return pooled.select(
        *series_cols,
        F.col("n").cast("int"),
        level.alias("level"),
        (slope * DAYS_PER_QUARTER).alias("slope_per_quarter_pp"),
        *((intercepts[q] - level).alias(f"effect_q{q}") for q in seasons),
        _residual_se(parameters=5).alias("residual_se"),
    )


def _weighted_line(points: Column, weight_fn: Callable[[Column], Column]) -> Column:
    """Fit ``struct(level, slope)`` to an array of ``struct(x, y)`` by weighted least squares."""
    fields = ("w", "wx", "wy", "wxx", "wxy")

    def accumulate(sums: Column, point: Column) -> Column:
        w, x, y = point["w"], point["x"], point["y"]
        terms = zip(fields, (w, w * x, w * y, w * x * x, w * x * y), strict=True)
        return F.struct(*((sums[name] + term).alias(name) for name, term in terms))

    def solve(sums: Column) -> Column:
        w, wx, wy, wxx, wxy = (sums[name] for name in fields)
        slope = F.try_divide(w * wxy - wx * wy, w * wxx - wx * wx)
        return F.struct(((wy - slope * wx) / w).alias("level"), slope.alias("slope"))

    weighted = F.transform(points, lambda point: point.withField("w", weight_fn(point)))
    zeros = F.struct(*(F.lit(0.0).alias(name) for name in fields))
    return F.aggregate(weighted, zeros, accumulate, solve)


def fit_robust_lines(
    points: DataFrame,
    series_cols: list[str],
    huber_delta: float = 2.0,
    iterations: int = 10,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Fit Huber regressions, weighting points beyond ``huber_delta`` inversely to their residual.

    Each series is bounded by the calendar, so it is collected into one array and iteratively
    reweighted without further shuffles. ``plain`` and ``robust`` are the initial and final fits,
    each with its ``slope`` per day and its ``level`` at the series' last date.
    """
    collected = points.groupBy(series_cols).agg(
        F.count("*").cast("int").alias("n"),
        F.max("date").alias("last_quarter"),
        F.collect_list(F.struct("date", "value")).alias("points"),
    )
    xy_points = F.transform(
        "points",
        lambda point: F.struct(
            F.datediff(point["date"], "last_quarter").cast("double").alias("x"),
            point["value"].alias("y"),
        ),
    )

    def refit(line: Column, _: Column) -> Column:
        def huber_weight(point: Column) -> Column:
            residual = point["y"] - line["level"] - line["slope"] * point["x"]
            return huber_delta / F.greatest(F.abs(residual), F.lit(huber_delta))

        return _weighted_line(F.col("points"), huber_weight)

    return (
        collected.filter(F.col("n") >= min_points)
        .withColumn("points", xy_points)
        .withColumn("plain", _weighted_line(F.col("points"), lambda _: F.lit(1.0)))
        .withColumn(
            "robust", F.aggregate(F.array_repeat(F.lit(0), iterations), "plain", refit)
        )
        .select(*series_cols, "n", "last_quarter", "plain", "robust")
    )
