"""Tests for the star schema refresh and dashboard slicer filtering."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from quartermill.functions.periods import quarter_label
from quartermill.operators.selection import Selection
from quartermill.plans.dashboard import measures
from quartermill.plans.star import refresh
from quartermill.sources.reports import Reports
from tests.support.plans import get_explain_output
from tests.support.tables import (
    make_dataframe,
    make_labour_report,
    quarter,
    values,
    write_tables,
)


def test_refresh_replaces_catalog_tables(spark, tmp_path):
    for province in ("old", "new"):
        reports = [
            make_labour_report(n, province, quarter(2020, n), 5.0) for n in range(1, 9)
        ]
        data_dir = write_tables(tmp_path / province, labour_reports=reports)
        audit_df = refresh.star_schema_refresh(
            spark, data_dir, f"{tmp_path}/star", database="trial"
        )
        assert values(spark.table("trial.fact_trend_summary"), "province") == [
            (province,)
        ]
    row_counts = dict(values(audit_df, "table_name", "row_count"))
    assert sorted(table.name for table in spark.catalog.listTables("trial")) == list(
        row_counts
    )
    assert (
        row_counts["dim_date"],
        row_counts["fact_projections"],
        len(row_counts),
    ) == (16, 24, 10)


def test_failed_integrity_check_preserves_previous_tables(spark, tmp_path):
    def refresh_with_date(date):
        reports = [
            make_labour_report(1, "a", quarter(2020), 5.0),
            make_labour_report(2, "b", date, 5.0),
        ]
        data_dir = write_tables(tmp_path / "data", labour_reports=reports)
        refresh.star_schema_refresh(
            spark, data_dir, f"{tmp_path}/star", database="guarded"
        )

    refresh_with_date(quarter(2020, 2))
    with pytest.raises(refresh.IntegrityError, match="dim_date lacks 1"):
        refresh_with_date(quarter(2020, 3).replace(day=15))
    stored_df = spark.table("guarded.fact_labour_status")
    assert values(stored_df, "date") == [(quarter(2020),), (quarter(2020, 2),)]
    assert refresh.current_model_folder(spark, f"{tmp_path}/star").endswith(
        "model-000001"
    )


def test_refresh_reads_large_inputs_once(spark, tmp_path, monkeypatch):
    tables_read, original_read = [], Reports.table
    monkeypatch.setattr(
        Reports,
        "table",
        lambda self, name: tables_read.append(name) or original_read(self, name),
    )
    refresh.star_schema_refresh(spark, write_tables(tmp_path))
    assert (
        tables_read.count("industry_reports")
        == tables_read.count("labour_reports")
        == 1
    )


def test_refresh_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_date")
    with pytest.raises(ValueError, match="not an external table"):
        refresh.star_schema_refresh(spark, write_tables(tmp_path), database="taken")
    assert spark.table("taken.dim_date").count() == 3


def test_duplicate_and_missing_dimension_keys_are_reported(spark):
    province_schema = "territory_id bigint, province string"
    tables = {
        "dim_date": make_dataframe(spark, "date date", [(quarter(2020),)] * 2),
        "dim_province": make_dataframe(spark, province_schema, [(1, "a")]),
        "fact": make_dataframe(
            spark, f"{province_schema}, date date", [(2, "a", quarter(2020))]
        ),
    }
    with pytest.raises(
        refresh.IntegrityError, match="dim_date repeats 1.*dim_province lacks 1"
    ):
        refresh.check_integrity(refresh.count_keys(tables))


def test_count_keys_uses_single_scan_without_sort(spark):
    rows = [(1, "a", quarter(2020))]
    fact_df = make_dataframe(
        spark, "territory_id bigint, province string, date date", rows
    )
    plan = get_explain_output(refresh.count_keys({"fact": fact_df}))
    # ObjectHashAggregate falls back to sort-based aggregation once a task reaches 128 keys.
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan
    assert plan.count("Scan") == 1


def test_audit_counts_rows_with_null_province_or_quarter_once(spark, tmp_path):
    first_date = quarter(2019)
    last_date = quarter(2020)
    keys = [
        (1, "a", first_date),
        (1, "a", None),
        (1, None, last_date),
        (2, "b", None),
        (None, None, last_date),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        industry_reports=[(t, "Mining", p, date, None) for t, p, date in keys] * 2,
        indicator_reports=[
            (1, "unemployment_rate", "Men", date, 5.0) for date in (last_date, None)
        ],
    )
    audit_df = refresh.star_schema_refresh(
        spark, data_dir, f"{tmp_path}/star", database="odd"
    )
    assert [row for row in values(audit_df) if row[1:] != (0, None, None)] == [
        ("dim_date", 13, first_date, quarter(2022)),
        ("dim_province", 4, None, None),
        ("fact_gender_unemployment", 2, last_date, last_date),
        ("fact_industry_employment", 5, first_date, last_date),
    ]
    provinces = values(spark.table("odd.dim_province"), "territory_id", "province")
    assert provinces == [(None, None), (1, None), (1, "a"), (2, "b")]


def test_slicer_filters_only_related_fact_tables(spark, tmp_path):
    dates = [quarter(2019, n) for n in range(1, 13)]
    data_dir = write_tables(
        tmp_path,
        provinces=[(1, 1, "a"), (1, 2, "b")],
        labour_reports=[
            make_labour_report(
                base_rate * 100 + n, province, date, float(base_rate + n)
            )
            for province, base_rate in (("a", 10), ("b", 50), ("unlisted", 70))
            for n, date in enumerate(dates)
        ],
        industry_reports=[(1, *key, 4.0) for key in product("xy", "ab", dates)],
        indicator_reports=[
            (1, "unemployment_rate", "Women", date, 30.0) for date in dates
        ],
    )
    selection = Selection(
        first_year=2020,
        last_year=2020,
        quarters=[1],
        provinces=["a", "unlisted"],
        official_only=True,
        sectors=["x"],
    )
    measures_df = measures.dashboard_measures_under_selection(
        spark, data_dir, selection
    )
    actual = {
        (v, m): value
        for v, m, value in values(measures_df, "visual", "measure", "value")
    }
    assert actual["cards", "mean_rate"] == 14.0
    assert actual["treemap", "employed"] == 4.0
    # Period-over-period changes look back beyond the date filter, and trends use the full history.
    assert (
        actual["rate_line", "quarter_change_pp"],
        actual["rate_line", "year_change_pp"],
    ) == (1, 4)
    assert actual["trend_table", "current_rate"] == 21.0
    assert ("forecast_lines", "projected_rate") not in actual
    # Gender facts have no province or sector dimension.
    assert actual["gender_lines", "women_rate"] == 30.0


def test_gender_scenario_and_territory_slicers(spark, sample_dir):
    selection = Selection(territories=[1], genders=["Men"], scenarios=["Optimistic"])
    measures_df = measures.dashboard_measures_under_selection(
        spark, sample_dir, selection
    )
    measures_pdf = measures_df.where(F.isnotnull("value")).toPandas()
    assert set(measures_pdf["territory_id"]) == {1}
    assert set(measures_pdf["scenario"].dropna()) == {"Optimistic"}
    assert set(
        measures_pdf.loc[measures_pdf["visual"] == "gender_lines", "measure"]
    ) == {"men_rate"}
