"""Test merging overlapping releases into a single history, using synthetic workbooks."""

import csv
from pathlib import Path

import pytest

from quartermill.functions.periods import QUARTER_NAMES
from quartermill.plans.facts import sheets
from quartermill.plans.star.refresh import current_model_folder
from quartermill.sources.archive import read_archive
from quartermill.sources.layout import (
    FIRST_SECTOR_TOTAL_ROW,
    GDP_HEADINGS,
    GDP_SHEET,
    LABOUR_SHEET,
    SECTOR_SHEET,
    standard_layout,
)
from quartermill.sources.tables import SCHEMAS
from tests.support.bulletins import write_files
from tests.support.plans import get_explain_output
from tests.support.tables import make_dataframe, quarter, values
from tests.support.xlsx import build_workbook

NAME = 'Côte "d\'Or", & more'
EMPLOYED_ROW, RATE_ROW = 72, 80


def build_quarterly_sheet(quarter_numbers, rows):
    """Build a sheet with one column per quarter, where quarter 1 is Q1 2020."""
    labels = [
        f"{QUARTER_NAMES[(n - 1) % 4]} {2020 + (n - 1) // 4}" for n in quarter_numbers
    ]
    return {
        (row_no, col_no): str(value)
        for row_no, row_values in {2: labels, **rows}.items()
        for col_no, value in enumerate(row_values, 2)
        if value is not None
    }


def build_real_gdp_workbook(*columns):
    header_row = GDP_HEADINGS["constant_price_rand"]
    cells = {}
    for col_no, (year, amount) in enumerate(columns, 2):
        cells |= {
            (header_row, col_no): str(year),
            (header_row + 2, col_no): str(amount),
        }
    return build_workbook({GDP_SHEET: cells})


def labour(quarter_numbers, rates, employed, totals=()):
    labour_rows = {RATE_ROW: rates, EMPLOYED_ROW: [employed] * len(quarter_numbers)}
    grids = {LABOUR_SHEET: build_quarterly_sheet(quarter_numbers, labour_rows)}
    if totals:
        sector_rows = {
            FIRST_SECTOR_TOTAL_ROW + n: [total] * 9 for n, total in enumerate(totals)
        }
        grids[SECTOR_SHEET] = build_quarterly_sheet(quarter_numbers, sector_rows)
    return build_workbook(grids)


FILES = {
    "1_10_labour_9.xlsx": labour(
        [1, 2, 3, 4, 5, 6], [10, 11, 12, 13, 14, 15], 100, (40, 50)
    ),
    "1_10_gdp_2.xlsx": build_real_gdp_workbook(
        (2020, 30), (2021, 999), (2021, 999), (2021, 999)
    ),
    "1_11_labour_3.xlsx": labour([1], [99], 999),
    "1_11_labour_4.xlsx": labour(
        [5, 4, 5, 7, 8, 9], [99, None, 24, 26, 27, 28], 200, (60, 45)
    ),
    "1_11_labour_5.xlsx": b"PK cut off",
    "1_12_gdp_6.xlsx": build_real_gdp_workbook((2021, 60), (2021, 80)),
    "2_99_labour_7.xlsx": labour([1], [77], 1),
}


@pytest.fixture(scope="module")
def form(spark):
    provinces_df = make_dataframe(
        spark, SCHEMAS["provinces"], [(1, 2, NAME), (2, 2, "other")]
    )
    return {"layout": standard_layout(spark), "provinces": provinces_df}


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("books"), FILES)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    stale_files = {"fact_labour_status/left by a stopped run.csv": "stale"}
    return write_files(tmp_path_factory.mktemp("merged"), stale_files)


def test_releases_are_merged_before_repartitioning_by_territory(spark, sample_dir):
    merged = read_archive(spark, sample_dir).merged()
    plan_lines = get_explain_output(sheets.national_sector_totals(merged)).splitlines()
    territory_shuffle_idx, period_shuffle_idx, _ = (
        n for n, line in enumerate(plan_lines) if " Exchange " in line
    )
    assert "REPARTITION_BY_COL" in plan_lines[territory_shuffle_idx]
    assert "partial_max_by" in plan_lines[period_shuffle_idx + 1]
