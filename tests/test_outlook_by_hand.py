"""Test forecast reports against a series whose linear fit can be computed by hand.

The eight quarters of 2021 and 2022 start at `DAY_OFFSETS`, with mean 318.5 and Sxx 349,262. The
`RESIDUALS` sum to zero, both unweighted and weighted by day offset, so they leave the linear fit
unchanged and give a sum of squared errors of 4. With t = 2.4469, the margin of error is 2.5331 on
day 729 (forecast step 1) and 4.1268 on day 1,366 (step 8).
"""

import pytest

from quartermill.functions.periods import QUARTER_NAMES
from quartermill.operators.selection import Selection
from quartermill.registry import REPORTS
from quartermill.sources.layout import LABOUR_SHEET, standard_layout
from tests.support.tables import make_labour_report, quarter, values, write_tables

DATES = [quarter(2021, number) for number in range(1, 9)]
DAY_OFFSETS = [0, 90, 181, 273, 365, 455, 546, 638]
RESIDUALS = [1, -1, 0, 0, -1, 1, 0, 0]
RISING_RATES = [
    10 + day / 100 + residual for day, residual in zip(DAY_OFFSETS, RESIDUALS)
]


def labour(series, extra_rows=()):
    """Build sequentially numbered reports from (territory, province) series, then extra rows."""
    rows = [
        (*key, *point) for key, rates in series.items() for point in zip(DATES, rates)
    ]
    return [
        make_labour_report(report_id, province, date, rate, territory_id=territory)
        for report_id, (territory, province, date, rate) in enumerate(
            [*rows, *extra_rows]
        )
    ]


@pytest.fixture(scope="module")
def timelines(tmp_path_factory):
    series = {
        (1, "long"): [*RISING_RATES[:7], 99.0],
        (1, "short"): [*RISING_RATES[:7], None],
    }
    extra_rows = [
        (1, "long", DATES[7], RISING_RATES[7]),
        (1, "long", quarter(2023), None),
        *((1, province, quarter(2014, 4), 50.123) for province in ("long", "short")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("timelines"), labour_reports=labour(series, extra_rows)
    )


def collect_timeline(spark, data, province, **slicers):
    df = REPORTS["actual_and_forecast"](spark, data, Selection(**slicers))
    return values(df.filter(df.province == province).drop("territory_id", "province"))


def test_forecast_follows_last_non_null_rate_without_gap_or_overlap(spark, timelines):
    rows = collect_timeline(spark, timelines, "long")
    assert [row[0] for row in rows] == [
        quarter(2014, 4),
        *(quarter(2021, n) for n in range(1, 17)),
    ]
    assert rows[0] == (quarter(2014, 4), 50.123, None, None, False)
    assert rows[8] == (quarter(2022, 4), 16.38, None, None, False)
    assert rows[9] == (quarter(2023, 1), 17.29, 14.76, 19.82, True)
    assert rows[16] == (quarter(2024, 4), 23.66, 19.53, 27.79, True)


def test_seven_recent_rates_return_history_without_forecast(spark, timelines):
    history = [(quarter(2014, 4), 50.123), *zip(DATES[:7], RISING_RATES)]
    assert collect_timeline(spark, timelines, "short") == [
        (*point, None, None, False) for point in history
    ]


def test_slicers_select_scenario_and_filter_timeline_without_affecting_fit(
    spark, timelines
):
    slicers = {"first_year": 2022, "last_year": 2023, "quarters": [1]}
    assert collect_timeline(
        spark, timelines, "long", scenarios=["Pessimistic"], **slicers
    ) == [
        (quarter(2022), 12.65, None, None, False),
        (quarter(2023), 17.56, 14.27, 20.86, True),
    ]
    for scenarios in (["Baseline", "Optimistic"], ["baseline"]):
        with pytest.raises(ValueError, match="exactly one"):
            collect_timeline(spark, timelines, "long", scenarios=scenarios)


def test_worsening_outlook_applies_slope_threshold_and_breaks_ties_by_name(
    spark, tmp_path
):
    def make_linear_series(slope_per_quarter, projected_rate):
        return [
            projected_rate + slope_per_quarter * (day - 1366) / 91
            for day in DAY_OFFSETS
        ]

    series = {
        (1, "just below"): make_linear_series(0.2999, 90),
        (1, "falling"): make_linear_series(-1, 60),
        (1, "just above"): make_linear_series(0.3001, 20),
        (1, "b"): make_linear_series(1, 40.04),
        (1, "a"): make_linear_series(0.5, 40),
        (1, "Z"): make_linear_series(2, 39.96),
        (1, "too short"): make_linear_series(1, 70)[:7],
        (2, "a"): make_linear_series(2, 110),
    }
    data = write_tables(tmp_path, labour_reports=labour(series))
    assert values(REPORTS["worsening_outlook"](spark, data)) == [
        (1, "Z", 24.0, 40.0, 2.0, 1),
        (1, "a", 36.0, 40.0, 0.5, 2),
        (1, "b", 32.0, 40.0, 1.0, 3),
        (1, "just above", 17.6, 20.0, 0.3, 4),
        (2, "a", 94.0, 100.0, 2.0, 1),
    ]
    selection = Selection(last_year=2021, provinces=["b", "just above"])
    filtered_df = REPORTS["worsening_outlook"](spark, data, selection)
    assert values(filtered_df, "province", "position") == [("b", 1), ("just above", 2)]


def test_employment_forecast_can_exceed_100_but_is_clamped_at_zero(spark, tmp_path):
    series = {
        "Mining": [level + 100 for level in RISING_RATES],
        "Unlisted": [19 - level for level in RISING_RATES],
        "Trade": [None, *RISING_RATES[1:]],
    }
    rows = [
        (1, sector, "a", *point)
        for sector in series
        for point in zip(DATES, series[sector])
    ]
    data = write_tables(tmp_path, industry_reports=rows + rows[:3])
    forecast_df = REPORTS["sector_employment_forecast"](spark, data).drop(
        "territory_id", "province"
    )
    assert forecast_df.count() == 16
    assert {
        row[:3]: row[3:] for row in values(forecast_df.filter("step IN (1, 8)"))
    } == {
        ("Mining", 1, quarter(2023)): pytest.approx(
            (117.29, 114.7569, 119.8231), abs=1e-4
        ),
        ("Mining", 8, quarter(2024, 4)): pytest.approx(
            (123.66, 119.5332, 127.7868), abs=1e-4
        ),
        ("Unlisted", 1, quarter(2023)): pytest.approx((1.71, 0, 4.2431), abs=1e-4),
        ("Unlisted", 8, quarter(2024, 4)): pytest.approx((0, 0, 4.1268), abs=1e-4),
    }


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory):
    """Write three releases of the second province's unemployment rate (sheet row 80)."""
    rates_by_release = {
        1: RISING_RATES,
        2: [40 - rate for rate in RISING_RATES],
        3: [*RISING_RATES[:7], "-"],
    }
    labels = [f"{QUARTER_NAMES[n % 4]} {2021 + n // 4}" for n in range(8)]
    return write_tables(
        tmp_path_factory.mktemp("releases"),
        sheet_layouts=standard_layout(spark).toArrow().to_pylist(),
        provinces=[(1, 1, "blank"), (1, 2, "a")],
        sheet_cells=[
            (1, release_id, LABOUR_SHEET, row_no, col_no, str(value))
            for release_id, rates in rates_by_release.items()
            for row_no, row_values in ((2, labels), (80, rates))
            for col_no, value in enumerate(row_values, 2)
        ],
    )


def test_projections_are_computed_per_release(spark, releases):
    projections_df = REPORTS["release_projections"](spark, releases)
    assert projections_df.count() == 2 * 8 * 3
    band_cols = "projected_rate", "projected_rate_lower", "projected_rate_upper"
    assert values(
        projections_df.filter("quarter_label = 'Q4 2024'"),
        "release_id",
        "scenario",
        *band_cols,
    ) == [
        (1, "Baseline", 23.66, 19.53, 27.79),
        (1, "Optimistic", 22.2, 19.32, 25.09),
        (1, "Pessimistic", 25.84, 20.48, 31.21),
        (2, "Baseline", 16.34, 12.21, 20.47),
        (2, "Optimistic", 14.88, 12.0, 17.77),
        (2, "Pessimistic", 18.52, 13.16, 23.89),
    ]


def test_trend_summary_is_computed_per_release(spark, releases):
    assert values(REPORTS["release_trend_summary"](spark, releases)) == [
        (1, 1, "a", 16.4, 23.7, 7.3, "Worsening", 0.91, 0.897, 8),
        (1, 2, "a", 23.6, 16.3, -7.3, "Improving", -0.91, 0.897, 8),
    ]
