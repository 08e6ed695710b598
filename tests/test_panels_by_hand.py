"""Tests for annual panels, matrices and dimensions against hand-calculated values."""

import pytest

from quartermill.operators.selection import Selection
from quartermill.registry import REPORTS
from tests.support.tables import make_labour_report, quarter, values, write_tables

REAL = "constant_price_rand"
NOMINAL = "current_price_rand"


@pytest.fixture(scope="module")
def years(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("years"),
        provinces=[(1, 1, "a"), (1, 2, "silent")],
        labour_reports=[
            make_labour_report(1, "a", quarter(2019), 5.0, employed=1.0),
            make_labour_report(
                2, "a", quarter(2020, 1), 99.0, employed=999.0, labour_force=999.0
            ),
            *[make_labour_report(3, "a", quarter(2020, 1), 10.0, employed=100.0)] * 2,
            make_labour_report(
                4, "a", quarter(2020, 2), 20.0, employed=200.0, labour_force=250.0
            ),
            make_labour_report(
                5, "a", quarter(2020, 4), None, employed=600.0, absorption_rate=40.0
            ),
            make_labour_report(6, "a", quarter(2021, 1), None),
            make_labour_report(7, "a", quarter(2021, 2), None),
            make_labour_report(
                8, "a", quarter(2022), 100.0, employed=0.0, working_age_population=7.0
            ),
            make_labour_report(9, "a", quarter(2020), 50.0, territory_id=2),
        ],
        gdp_reports=[
            (1, "a", 2019, REAL, None),
            (1, "a", 2019, "deflator", 1.0),
            *((1, "a", 2020, REAL, amount) for amount in (30.0, 30.0, 120.0, None)),
            *[(1, "a", 2020, NOMINAL, 70.0)] * 2,
            (1, "a", 2021, "current_price_pct", 12.0),
            (1, "a", 2022, REAL, 8.0),
            (1, "a", 2023, "constant_price_growth_pct", -1.5),
            (1, "abroad", 2020, REAL, None),
        ],
    )


def test_annual_rollup_averages_partial_years_and_keeps_all_null_years(spark, years):
    assert values(REPORTS["annual_rollup"](spark, years)) == [
        (1, "a", 2019, 1, 5.0, None, 1.0, None, None),
        (1, "a", 2020, 3, 15.0, 40.0, 300.0, 250.0, None),
        (1, "a", 2021, 2, None, None, None, None, None),
        (1, "a", 2022, 1, 100.0, None, 0.0, None, 7.0),
        (2, "a", 2020, 1, 50.0, None, None, None, None),
    ]


def test_gdp_pivot_averages_all_estimates_and_omits_empty_years(spark, years):
    assert values(REPORTS["gdp_metric_pivot"](spark, years)) == [
        (1, "a", 2020, None, 60.0, None, 70.0),
        (1, "a", 2021, None, None, 12.0, None),
        (1, "a", 2022, None, 8.0, None, None),
        (1, "a", 2023, -1.5, None, None, None),
    ]


def test_gdp_join_keeps_only_matching_years(spark, years):
    columns = "territory_id", "year", "employed", REAL, "gdp_per_employed_person"
    assert values(REPORTS["annual_gdp_join"](spark, years), *columns) == [
        (1, 2020, 300.0, 60.0, 200.0),
        (1, 2021, None, None, None),
        (1, 2022, 0.0, 8.0, None),
    ]
    first_half = Selection(last_year=2020, quarters=[1, 2])
    filtered_df = REPORTS["annual_gdp_join"](spark, years, first_half)
    assert values(filtered_df, *columns) == [(1, 2020, 150.0, 60.0, 400.0)]


def test_dim_date_flags_quarters_after_last_report_as_future(spark, years):
    assert values(REPORTS["dim_date"](spark, years), "date", "is_future") == [
        *((quarter(2019, quarter_num), False) for quarter_num in range(1, 14)),
        *((quarter(2022, quarter_num), True) for quarter_num in range(2, 10)),
    ]


def test_dim_province_sets_has_gdp_for_any_gdp_row(spark, years):
    assert values(
        REPORTS["dim_province"](spark, years), "territory_id", "province", "has_gdp"
    ) == [
        (1, "a", True),
        (1, "abroad", True),
        (1, "silent", False),
        (2, "a", False),
    ]


def test_overall_rank_spans_territories_and_leaves_gaps_after_ties(spark, tmp_path):
    rates = [
        (1, "a", 30.0),
        (1, "b", 10.0),
        (2, "a", 40.0),
        (2, "b", 30.0),
        (2, "c", None),
    ]
    reports = [
        make_labour_report(
            report_id, province, quarter(2020), rate, territory_id=territory_id
        )
        for report_id, (territory_id, province, rate) in enumerate(rates)
    ]
    ranking_df = REPORTS["province_ranking"](
        spark, write_tables(tmp_path, labour_reports=reports)
    )
    assert values(
        ranking_df, "territory_id", "province", "territory_rank", "overall_rank"
    ) == [
        (1, "a", 1, 2),
        (1, "b", 2, 4),
        (2, "a", 1, 1),
        (2, "b", 2, 2),
    ]


@pytest.fixture(scope="module")
def employment(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("employment"),
        industry_reports=[
            *[(1, "Mining", "a", quarter(2020), 40.0)] * 2,
            *[(1, "Mining", "a", quarter(2021), 50.0)] * 2,
            (1, "Mining", "a", quarter(2022), None),
            (1, "Trade", "a", quarter(2020), 0.0),
            (1, "Trade", "a", quarter(2021), 3.0),
            *(
                (1, "Finance", "a", quarter(2020, quarter_num), 1.0)
                for quarter_num in (0, 2, 3, 4, 5)
            ),
            (1, "Fishing", "a", quarter(2020), 8.0),
            (1, "Fishing", "a", quarter(2021), 6.0),
            (1, "Weaving", "a", quarter(2021), 20.0),
            (1, "Fishing", "b", quarter(2021), 5.0),
            (1, "Mining", "ended", quarter(2020, 4), 7.0),
            (2, "Mining", "a", quarter(2019), 9.0),
        ],
    )


def test_sector_matrix_uses_one_quarter_and_includes_unlisted_sectors_in_total(
    spark, employment
):
    matrix_df = REPORTS["province_sector_matrix"](spark, employment)
    columns = (
        "territory_id",
        "province",
        "quarter_start",
        "mining",
        "trade",
        "utilities",
        "total",
    )
    assert values(matrix_df, *columns) == [
        (1, "a", quarter(2021), 50.0, 3.0, None, 80.0),
        (1, "b", quarter(2021), None, None, None, 5.0),
        (2, "a", quarter(2019), 9.0, None, None, 9.0),
    ]


@pytest.mark.parametrize("selection", [Selection(), Selection(first_year=2021)])
def test_same_period_last_year_matches_on_series_and_calendar_quarter(
    spark, employment, selection
):
    result_df = REPORTS["same_period_last_year"](spark, employment, selection)
    assert result_df.count() == (7 if selection.first_year else 16)
    assert values(
        result_df.filter("year(quarter_start) > 2020").drop("territory_id")
    ) == [
        ("Finance", "a", quarter(2021), 1.0, None, None, None),
        ("Fishing", "a", quarter(2021), 6.0, 8.0, -2.0, -25.0),
        ("Fishing", "b", quarter(2021), 5.0, None, None, None),
        ("Mining", "a", quarter(2021), 50.0, 40.0, 10.0, 25.0),
        ("Mining", "a", quarter(2022), None, 50.0, None, None),
        ("Trade", "a", quarter(2021), 3.0, 0.0, 3.0, None),
        ("Weaving", "a", quarter(2021), 20.0, None, None, None),
    ]
    earlier_matches = values(
        result_df.filter("year(quarter_start) <= 2020").dropna(),
        "sector",
        "quarter_start",
    )
    assert earlier_matches == (
        [] if selection.first_year else [("Finance", quarter(2020, 4))]
    )
