"""Test reports against hand-computed values: ties, gaps, zero divisors and exact thresholds."""

import numpy as np
import pytest

from quartermill.registry import REPORTS
from tests.support.tables import make_labour_report, quarter, values, write_tables

Q1, Q2, Q3 = (quarter(2020, number) for number in (1, 2, 3))
ABSENT = object()


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner that collects territory 1's rows, without ``territory_id``."""

    def run_report(name, **tables):
        df = REPORTS[name](spark, write_tables(tmp_path, **tables))
        return values(df.filter("territory_id = 1").drop("territory_id"))

    return run_report


def rates(year=2020, **series):
    """Build labour reports for consecutive quarters per province, skipping `ABSENT` entries."""
    return [
        make_labour_report(100 * index + n, province, quarter(year, n), rate)
        for index, (province, province_rates) in enumerate(series.items())
        for n, rate in enumerate(province_rates, start=1)
        if rate is not ABSENT
    ]


def gender_rates(territory_id, date, women_rate, men_rate):
    by_gender = {"Women": women_rate, "Men": men_rate}
    return [
        (territory_id, "unemployment_rate", gender, date, rate)
        for gender, rate in by_gender.items()
    ]


def cells(release_id, sheet_name, grid):
    return [
        (1, release_id, sheet_name, *position, text) for position, text in grid.items()
    ]


def test_provincial_spread(report):
    reports = rates(b=[9.0, 4.0, None], a=[9.0, None, None], Z=[2.0], c=[2.0])
    assert report("provincial_spread", labour_reports=reports) == [
        (Q1, 4, "a", 9.0, "Z", 2.0, 7.0),
        (Q2, 1, "b", 4.0, "b", 4.0, 0.0),
    ]


def test_persistent_rate_bands(report):
    reports = rates(
        edges=[22.0, 38.0],
        high=[38.1, ABSENT, 40.0, 40.0, None, 50.0, 50.0],
        low=[21.9, None],
        silent=[None],
    )
    assert report("persistent_rate_bands", labour_reports=reports) == [
        ("edges", 2, 0, 0, "mixed", 0, None),
        ("high", 5, 0, 5, "always_high", 2, Q3),
        ("low", 1, 1, 0, "always_low", 0, None),
    ]


def test_series_profile(report):
    padding = [ABSENT] * 3
    reports = rates(
        2014,
        eight=[*padding, ABSENT, *[1.0] * 8],
        seven=[*padding, 9.0, *[1.0] * 7, None],
    )
    reports += [
        make_labour_report(900 + n, "gappy", quarter(2015, n), None) for n in (1, 4)
    ]
    last_quarter = quarter(2016, 4)
    assert report("series_profile", labour_reports=reports) == [
        ("eight", quarter(2015), last_quarter, 8, 0, 0, 1.0, 1.0, False, True),
        ("gappy", quarter(2015), quarter(2015, 4), 2, 2, 2, None, None, True, False),
        ("seven", quarter(2014, 4), last_quarter, 9, 0, 1, 2.0, 1.0, False, False),
    ]


def test_labour_identity_check(report):
    reports = [
        make_labour_report(
            1, "edge", Q1, 10.5, employed=89.5, unemployed=10.0, labour_force=100.0
        ),
        make_labour_report(
            2, "over", Q1, 10.6, employed=89.0, unemployed=10.0, labour_force=100.0
        ),
        make_labour_report(3, "zero", Q1, 50.0, unemployed=1.0, labour_force=0.0),
        make_labour_report(4, "revised", Q1, 99.0, unemployed=1.0, labour_force=2.0),
        make_labour_report(5, "revised", Q1, None, unemployed=1.0, labour_force=2.0),
    ]
    assert report("labour_identity_check", labour_reports=reports * 2) == [
        (2, "labour_force", "over", Q1, 100.0, 99.0),
        (2, "unemployment_rate", "over", Q1, 10.6, 10.0),
    ]


def test_sector_totals_reconciliation(report):
    provincial = {
        "edge": [60.0, 41.0],
        "off": [101.01],
        "only": [5.0],
        "unsent": [None],
    }
    published = {"edge": 100.0, "off": 100.0, "only": None, "unsent": 7.0}
    industry_rows = [
        (1, s, str(p), Q1, x)
        for s, levels in provincial.items()
        for p, x in enumerate(levels)
    ]
    assert report(
        "sector_totals_reconciliation",
        industry_reports=industry_rows * 2,
        indicator_reports=[
            (1, "employed_thousands", s, Q1, x) for s, x in published.items()
        ]
        * 2,
    ) == [
        ("edge", Q1, 101.0, 100.0, 1.0, "match"),
        ("off", Q1, 101.01, 100.0, 1.01, "mismatch"),
        ("only", Q1, 5.0, None, None, "no_total"),
        ("unsent", Q1, None, 7.0, None, "no_provinces"),
    ]


def test_star_slice(report):
    last_quarter = quarter(2022, 4)
    industry_rows = [
        (1, "x", "a", Q1, 3.0),
        (1, "y", "a", Q1, 4.0),
        (1, "y", "a", Q2, None),
    ]
    assert report(
        "star_slice",
        provinces=[(1, 1, "a"), (2, 1, "b")],
        labour_reports=rates(2019, a=[ABSENT] * 3 + [1.0, 2.0], b=[ABSENT] * 4 + [3.0]),
        industry_reports=industry_rows * 2,
        indicator_reports=[
            (1, "neet_thousands", "a", date, 6.0)
            for date in (Q1, last_quarter, quarter(2023))
        ],
    ) == [
        ("a", Q1, "Q1 2020", 2.0, 7.0, 6.0),
        ("a", Q2, "Q2 2020", None, None, None),
        ("a", last_quarter, "Q4 2022", None, None, 6.0),
    ]


def test_gender_gap_in_contractions(report):
    gdp = {"a": [100.0, 99.0, 99.0, 98.9996], "late": [None, 500.0, None, 1.0]}
    gaps = {
        quarter(2019): 50.0,
        Q1: 2.0,
        Q2: 4.0,
        quarter(2021): 1.0,
        quarter(2022): 7.0,
    }
    assert report(
        "gender_gap_in_contractions",
        gdp_reports=[
            (1, province, year, "constant_price_rand", amount)
            for province, amounts in gdp.items()
            for year, amount in enumerate(amounts, start=2019)
        ],
        indicator_reports=[
            *(
                row
                for date, gap in gaps.items()
                for row in gender_rates(1, date, 10 + gap, 10.0)
            ),
            *gender_rates(1, Q3, 90.0, None),
        ],
    ) == [("contraction", 1, 3.0), ("growth", 2, 4.0)]


def test_employment_slicer_totals(report):
    rows = [
        ("x", "a", Q1, 1.0),
        ("x", "a", Q2, 3.0),
        ("x", "b", Q1, 10.0),
        ("y", "b", Q3, None),
    ]
    assert report(
        "employment_slicer_totals", industry_reports=[(1, *row) for row in rows * 2]
    ) == [
        (2020, "province", "a", "All", 2, 2.0, 3.0),
        (2020, "province", "b", "All", 1, 10.0, 10.0),
        (2020, "province_sector", "a", "x", 2, 2.0, 3.0),
        (2020, "province_sector", "b", "x", 1, 10.0, 10.0),
        (2020, "sector", "All", "x", 2, 7.0, 3.0),
        (2020, "territory", "All", "All", 2, 7.0, 3.0),
    ]


def test_sector_change_since(report):
    base_quarter = quarter(2012, 2)
    next_year_start = quarter(2013)
    series = {
        ("down", "a"): {
            quarter(2011, 4): 1.0,
            quarter(2012): None,
            base_quarter: 8.0,
            Q1: 6.0,
            Q2: None,
        },
        ("down", "no base"): {next_year_start: 1.0, Q1: 9.0},
        ("down", "no end"): {base_quarter: 1.0, quarter(2012, 4): 9.0},
        ("flat", "a"): {base_quarter: 0.0, next_year_start: 2.0},
        ("flat", "b"): {base_quarter: 5.0, Q1: 5.0},
    }
    rows = [
        (1, *key, *point) for key, points in series.items() for point in points.items()
    ]
    assert report("sector_change_since", industry_reports=rows) == [
        ("down", "a", base_quarter, Q1, 8.0, 6.0, -2.0, -25.0, "all_down"),
        ("flat", "a", base_quarter, next_year_start, 0.0, 2.0, 2.0, None, "mixed"),
        ("flat", "b", base_quarter, Q1, 5.0, 5.0, 0.0, 0.0, "mixed"),
    ]


def test_sector_growth_consistency(report):
    levels_by_sector = {
        "gap": [1.0, None, 3.0],
        "noise": [1.0, 1.0000004, 0.5],
        "up": [1.0, 2.0, None, 0.0],
    }
    rows = [
        (1, "employed_thousands", sector, quarter(year), level)
        for sector, levels in levels_by_sector.items()
        for year, level in enumerate(levels, start=2020)
    ]
    assert report("sector_growth_consistency", indicator_reports=rows) == [
        ("noise", 2, 0, 1, False),
        ("up", 1, 1, 0, True),
    ]


def test_forecast_backtest_and_band_coverage(report):
    flat = [10.0] * 8
    reports = rates(
        a=[*flat, 13.0], b=[*flat, 6.0], c=[*flat, ABSENT, 10.0], short=flat
    )
    assert report("forecast_backtest", labour_reports=reports) == [
        pytest.approx((1, 2, 0.5, 3.5, 12.5**0.5, 3.5)),
        pytest.approx((2, 1, 0, 0, 0, 0)),
    ]
    assert report("forecast_band_coverage", labour_reports=reports) == [
        (1, 2, 1, 1, 0.0, 0.0),
        (2, 1, 0, 0, 100.0, 0.0),
    ]


def test_trend_significance_uses_students_t(report):
    steps = np.arange(8)
    residuals = np.array([1, -1, -1, 1, 1, -1, -1, 1])
    slopes = {"clear": 0.45, "down": -0.45, "faint": 0.42}
    series = {
        name: (20 + slope * steps + residuals).tolist()
        for name, slope in slopes.items()
    }
    reports = rates(**series, flat=[5.0] * 8, few=[1.0] * 7)
    rows = report("trend_significance", labour_reports=reports)
    # The slope's standard error is about sqrt(8 / 6 / 42) = 0.178, so the margin of error is 0.436
    # with Student's t rather than 0.349 with the normal approximation.
    assert [(row[0], round(row[3], 2), row[-1]) for row in rows] == [
        ("clear", 0.18, "rising"),
        ("down", 0.18, "falling"),
        ("faint", 0.18, "unclear"),
        ("flat", 0, "unclear"),
    ]


def test_key_findings(spark, tmp_path):
    def make_linear_series(intercept, slope):
        return [intercept + slope * n for n in range(8)]

    series = {
        name: make_linear_series(start, 1)
        for name, start in zip("abcd", (10.0, 30.0, 30.0, 20.0))
    }
    data_dir = write_tables(
        tmp_path,
        labour_reports=[
            *rates(**series, e=make_linear_series(17.0, -1)),
            make_labour_report(999, "a", Q1, None, territory_id=3),
        ],
        age_reports=[
            {"territory_id": 1, "age_group": "25-34", "quarter_start": quarter(2020, n)}
            | {"labour_force": 10.0, "unemployed": 5.0}
            for n in range(1, 9)
        ],
        indicator_reports=[
            *gender_rates(2, Q1, 12.0, 9.0),
            *(
                (2, "employed_thousands", s, quarter(y), y)
                for s in "yx"
                for y in (2020, 2021)
            ),
        ],
        industry_reports=[(2, "z", "a", quarter(2012), 2.0), (2, "z", "a", Q1, 1.0)],
        gdp_reports=[
            (2, "a", 2019 + n, "constant_price_rand", 9.0 - n) for n in (0, 1)
        ],
    )
    rows = sorted(REPORTS["key_findings"](spark, data_dir).collect())
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {
            "territory_id": 1,
            "mean_rate": pytest.approx(23.5),
            "provincial_gap_pp": 20,
            "highest_province": "b",
            "lowest_province": "a",
            "youth_gap_pp": pytest.approx(26.5),
            "youth_gap_slope_pp": pytest.approx(-0.6, abs=0.005),
            "provinces_worsening": 4,
            "provinces_improving": 1,
            "significantly_rising": 4,
            "significantly_falling": 1,
            "worst_outlooks": "b|c|d",
        },
        {
            "territory_id": 2,
            "gender_gap_pp": 3,
            "gender_gap_in_contraction_pp": 3,
            "shrinking_everywhere": "z",
            "always_growing": "x|y",
        },
        {"territory_id": 3},
    ]


NEET_LAYOUT_TABLES = {
    "sheet_layouts": [
        ("Table7c", 4 + n, "quarter", 2, 2, 3, n, "All", "neet_thousands")
        for n in range(1, 5)
    ],
    "provinces": [
        (1, 1, "North"),
        (1, 2, "South"),
        (1, 3, "East"),
        (2, 4, "Elsewhere"),
    ],
    "province_aliases": [(1, "Nord", "North"), (2, "Sud", "South")],
}


def test_release_diff(report):
    old_grid = {
        (2, 2): "Jan-Mar 2020",
        (5, 2): "12.50",
        (6, 2): "1",
        (7, 2): "2",
        (8, 2): "3",
    }
    new_grid = {
        (2, 3): "Jan-Mar 2020",
        (5, 3): "12.5",
        (6, 3): "1.5",
        (7, 3): "-",
        (8, 3): "4",
    }
    new_grid |= {(2, 2): "Apr-Jun 2020", (5, 2): "7"}
    archive = cells(10, "Table7c", old_grid) + cells(30, "Table7c", new_grid)
    assert report("release_diff", sheet_cells=archive * 2, **NEET_LAYOUT_TABLES) == [
        (30, "Table7c", 5, Q2, 10, "added", None, 7.0),
        (30, "Table7c", 6, Q1, 10, "revised", 1.0, 1.5),
        (30, "Table7c", 7, Q1, 10, "removed", 2.0, None),
    ]


def test_layout_label_check(report):
    archive = [
        *cells(
            1,
            "Table7c",
            {(5, 1): "\xa0Nord ", (6, 1): "South", (7, 1): "East", (8, 1): "?"},
        ),
        *cells(2, "Table7c", {(5, 1): "North", (6, 1): "Sud", (7, 1): "east"}),
        *cells(3, "Table7c", {(5, 2): "North"}),
        *cells(4, "Notes", {(5, 1): "North"}),
    ]
    assert report(
        "layout_label_check", sheet_cells=archive * 2, **NEET_LAYOUT_TABLES
    ) == [
        (1, "Table7c", 3, 0, None),
        (2, "Table7c", 3, 2, 6),
        (3, "Table7c", 3, 3, 5),
    ]


def test_shifted_sheet_repair(report):
    def make_sheet(name, rows):
        grid = {
            (n, col): text
            for n, row in rows.items()
            for col, text in enumerate(row, start=1)
        }
        return cells(1, name, grid | {(2, 2): "Jan-Mar 2020"})

    sector_layouts = [
        ("Table3.2", row_no, "quarter", 2, 2, 3, 1, sector, "employed")
        for row_no, sector in ((4, "x"), (6, "y"))
    ]
    archive = make_sheet(
        "Table7c", {4: ["South", "1 000"], 8: ["South", "2"], 9: [" Nord", "3"]}
    )
    archive += make_sheet(
        "Table3.2", {3: ["North", "9"], 5: ["x"], 6: ["North", "1 000"], 7: ["y "]}
    )
    archive += make_sheet("Table3.2", {8: ["A note"], 9: ["North", "5"]})
    layout_tables = NEET_LAYOUT_TABLES | {
        "sheet_layouts": NEET_LAYOUT_TABLES["sheet_layouts"] + sector_layouts
    }
    assert report("shifted_sheet_repair", sheet_cells=archive * 2, **layout_tables) == [
        (1, "Table3.2", "x", "North", Q1, 6, 2, None),
        (1, "Table3.2", "y", "North", Q1, 9, 3, 5.0),
        (1, "Table7c", "All", "East", Q1, None, None, None),
        (1, "Table7c", "All", "North", Q1, 9, 4, 3.0),
        (1, "Table7c", "All", "South", Q1, 4, -2, 1000.0),
    ]
