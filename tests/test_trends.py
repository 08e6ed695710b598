"""Tests for trend fits and forecasts against NumPy least squares and hand-calculated values."""

import numpy as np
import pytest

from quartermill.operators import forecast, trend
from tests.support.tables import make_dataframe, quarter, values

KEY = ["name"]
DATES = [quarter(2015, n) for n in range(1, 31) if n not in (4, 11, 12)]
X = np.array([(date - DATES[0]).days for date in DATES], dtype=float)
SEASONS = np.array([date.month // 3 for date in DATES])
Y = 20 + 0.004 * X + SEASONS * 0.7 + np.random.default_rng(1).normal(0, 1, len(X))


def points(spark, **series):
    rows = [
        (name, date, float(value))
        for name, observations in series.items()
        for date, value in zip(DATES, observations, strict=False)
    ]
    return make_dataframe(
        spark, "name string, date date, value double", rows
    ).repartition(3)


def fit_trend_lines(spark, **series):
    return trend.fit_lines(points(spark, **series), KEY)


def test_linear_fit_matches_least_squares(spark):
    model = fit_trend_lines(spark, a=Y).first()
    (slope, intercept), (sse,), *_ = np.polyfit(X, Y, 1, full=True)
    assert (model.slope_per_day, model.intercept) == pytest.approx((slope, intercept))
    assert model.residual_se == pytest.approx(np.sqrt(sse / (len(X) - 2)))
    assert model.r_squared == pytest.approx(np.corrcoef(X, Y)[0, 1] ** 2)


def test_linear_fit_requires_at_least_eight_points(spark):
    assert values(fit_trend_lines(spark, seven=Y[:7], eight=Y[:8]), "name") == [
        ("eight",)
    ]


def test_constant_series_has_exactly_zero_slope_and_margin(spark):
    models_df = fit_trend_lines(spark, a=[0.1] * 27, b=[33.3] * 11)
    assert set(values(models_df, "slope_per_day", "r_squared", "residual_se")) == {
        (0.0, 1.0, 0.0)
    }
    assert set(values(forecast.project(models_df), "margin")) == {(0.0,)}


def test_seasonal_fit_matches_regression_on_contrasts(spark):
    contrasts = np.eye(4)[SEASONS][:, :3] - (SEASONS == 3)[:, None]
    (intercept, slope, *effects), (sse,), *_ = np.linalg.lstsq(
        np.c_[np.ones_like(X), X, contrasts], Y
    )
    (fit,) = values(trend.fit_seasonal_lines(points(spark, a=Y, one_autumn=Y[:9]), KEY))
    expected = [
        len(X),
        intercept,
        slope * 91,
        *effects,
        -sum(effects),
        np.sqrt(sse / (len(X) - 5)),
    ]
    assert fit[1:] == pytest.approx(expected)


def test_robust_fit_matches_reweighted_least_squares_and_resists_outlier(spark):
    y_with_outlier = np.r_[Y[:-1], Y[-1] * 10]
    coefficients = np.polyfit(X, y_with_outlier, 1)
    for _ in range(10):
        weights = 2 / np.maximum(abs(y_with_outlier - np.polyval(coefficients, X)), 2)
        coefficients = np.polyfit(X, y_with_outlier, 1, w=np.sqrt(weights))
    fit = trend.fit_robust_lines(points(spark, a=y_with_outlier), KEY).first()
    assert tuple(fit.robust) == pytest.approx(
        (np.polyval(coefficients, X[-1]), coefficients[0])
    )
    assert abs(fit.robust.slope - 0.004) < abs(fit.plain.slope - 0.004) / 20


def test_forecast_margin_matches_prediction_interval(spark):
    x, y = X[:8], Y[:8]
    design = np.c_[np.ones(8), x]
    coefficients, (sse,), *_ = np.linalg.lstsq(design, y)
    x_future = np.array([1, x[-1] + 3 * 91])
    prediction_se = np.sqrt(
        sse / 6 * (1 + x_future @ np.linalg.inv(design.T @ design) @ x_future)
    )
    row = forecast.project(fit_trend_lines(spark, a=y)).filter("step = 3").first()
    assert row.date == quarter(2017, 4)
    assert (row.projected, row.margin) == pytest.approx(
        (x_future @ coefficients, 2.4469118511 * prediction_se)
    )


def test_scenario_drift_is_applied_to_clamped_baseline(spark):
    projected_df = forecast.project_scenarios(
        fit_trend_lines(spark, a=X / 91 * 4), KEY, horizon=2
    )
    assert values(projected_df, "scenario", "projected_rate") == [
        ("Baseline", 100.0),
        ("Baseline", 100.0),
        ("Optimistic", 98.4),
        ("Optimistic", 99.2),
        ("Pessimistic", 100.0),
        ("Pessimistic", 100.0),
    ]


def test_prediction_intervals_contain_rate_and_scale_by_scenario(spark):
    last_step_df = forecast.project_scenarios(fit_trend_lines(spark, a=Y), KEY).filter(
        "date = '2024-04-01'"
    )
    rows = {row.scenario: row for row in last_step_df.collect()}
    widths = {
        scenario: r.projected_rate_upper - r.projected_rate_lower
        for scenario, r in rows.items()
    }
    assert widths["Optimistic"] == pytest.approx(0.7 * widths["Baseline"], abs=0.02)
    assert widths["Pessimistic"] == pytest.approx(1.3 * widths["Baseline"], abs=0.02)
    for row in rows.values():
        assert row.projected_rate_lower < row.projected_rate < row.projected_rate_upper


def test_trend_direction_is_stable_unless_slope_exceeds_threshold(spark):
    slopes_df = make_dataframe(
        spark, "slope_per_quarter_pp double", zip([-0.31, -0.3, 0.3, 0.3004])
    )
    directions = values(slopes_df.withColumn("direction", forecast.trend_direction()))
    assert [direction for _, direction in directions] == [
        "Improving",
        "Stable",
        "Stable",
        "Worsening",
    ]


def test_zero_horizon_raises_value_error(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast.project(fit_trend_lines(spark, a=Y), horizon=0)
