"""Tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from quartermill.operators.selection import Selection
from quartermill.plans.facts import sheets
from quartermill.registry import REPORTS
from quartermill.session import session_settings
from quartermill.sources.archive import read_archive
from quartermill.sources.tables import read_table
from tests.support.plans import get_final_plan, get_explain_output


def shuffles(plan):
    """Count shuffle exchanges, excluding the one that aggregates the province list into maps."""
    return len(
        re.findall(
            r"\bExchange (?!.*\n.*partial_collect_set\(struct\(province_no)", plan
        )
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("layout_extract", 2),
        ("age_group_extract", 2),
        ("release_projections", 2),
        ("gdp_metric_pivot", 1),
        ("dim_province", 1),
        ("employment_slicer_totals", 2),
        ("same_period_last_year", 2),
        ("province_sector_metrics", 2),
        ("persistent_rate_bands", 2),
        ("sector_employment_forecast", 2),
        ("robust_trend_fit", 2),
        ("forecast_backtest", 3),
    ],
)
def test_reports_run_in_jvm_within_shuffle_limit(spark, sample_dir, name, most):
    plan = get_explain_output(REPORTS[name](spark, sample_dir))
    assert shuffles(plan) <= most
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_per_release_transforms_add_no_shuffle(spark, sample_dir):
    archive = read_archive(spark, sample_dir)
    provinces_df = read_table(spark, sample_dir, "provinces")
    assert (
        shuffles(get_explain_output(sheets.labour_status(archive, provinces_df))) == 2
    )
    assert shuffles(get_explain_output(sheets.national_sector_totals(archive))) == 2
    assert (
        shuffles(get_explain_output(sheets.provincial_gdp(archive, provinces_df))) == 2
    )


def test_sorting_range_partitioned_releases_adds_no_shuffle(spark, sample_dir):
    archive = read_archive(spark, sample_dir)
    provinces_df = read_table(spark, sample_dir, "provinces")
    sort_columns = ["territory_id", "release_id", "province", "date"]
    sorted_df = sheets.labour_status(archive.in_order(), provinces_df).orderBy(
        sort_columns
    )
    assert shuffles(get_explain_output(sorted_df)) == 2
    keys = [[row[column] for column in sort_columns] for row in sorted_df.collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "name",
    [
        "layout_extract",
        "release_projections",
        "cell_quality_profile",
        "layout_label_check",
    ],
)
def test_shuffle_partitions_by_salt_instead_of_province_no(spark, sample_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_explain_output(REPORTS[name](spark, sample_dir))
    assert re.search(r"hashpartitioning\(territory_id\S+ _salt", plan)
    assert not re.search(r"hashpartitioning\(territory_id\S+ province_no", plan)


def test_fact_extract_pushes_down_sheet_filter(spark, sample_dir):
    plan = get_explain_output(
        REPORTS["age_group_extract"](spark, sample_dir), "formatted"
    )
    assert re.search(
        r"sheet_cells.parquet]\nPushedFilters: .*EqualTo\(sheet,Table2.2\)", plan
    )


def test_trend_pushes_down_date_filter_and_prunes_columns(spark, sample_dir):
    plan = get_explain_output(
        REPORTS["trend_significance"](spark, sample_dir), "formatted"
    )
    assert "GreaterThanOrEqual(quarter_start,2015-01-01)" in plan
    assert "labour_force" not in plan


def test_slicer_filters_are_pushed_down(spark, sample_dir):
    selection = Selection(last_year=2020, sectors=["Mining", "Trade"])
    plan = get_explain_output(
        REPORTS["sector_trend"](spark, sample_dir, selection), "formatted"
    )
    assert "LessThanOrEqual(quarter_start,2020-12-31)" in plan
    assert "In(sector, [Mining,Trade])" in plan


@pytest.mark.parametrize(
    "name",
    ["canonicalize_names", "neet_levels", "star_slice", "series_profile", "youth_gap"],
)
def test_unbounded_tables_have_no_forced_broadcast(spark, sample_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_explain_output(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_latest_quarter_lookup_uses_single_scan(spark, sample_dir, threshold):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            get_final_plan(REPORTS["industry_composition"](spark, sample_dir)).count(
                "FileScan"
            )
            == 1
        )
