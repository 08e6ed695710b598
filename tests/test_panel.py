"""Tests for panel operators against hand-calculated values."""

import pytest

from quartermill.operators import names, panel
from quartermill.operators.panel import youth_cohort
from quartermill.plans.facts.measures import with_gdp_per_worker
from quartermill.sources.tables import SCHEMAS
from tests.support.tables import make_dataframe, quarter, values

PANEL_SCHEMA = "scope int, sector string, quarter_start date, level double"


def test_lag_rows_skips_gaps_and_lag_quarters_returns_null(spark):
    df = make_dataframe(
        spark,
        PANEL_SCHEMA,
        [(1, "a", quarter(2020, 1), 10.0), (1, "a", quarter(2020, 3), 13.0)],
    )
    lagged_df = df.select(
        "level",
        panel.lag_rows("level", 1, ["sector"]).alias("by_row"),
        panel.lag_quarters("level", 1, ["sector"]).alias("by_calendar"),
    )
    assert values(lagged_df) == [(10.0, None, None), (13.0, 10.0, None)]


def test_tied_sectors_get_average_rank_rounded_down(spark):
    levels = dict(zip("abcdef", [9.0, 9.0, 9.0, 5.0, 5.0, 1.0], strict=True))
    rows = [(1, sector, quarter(2020, 2), level) for sector, level in levels.items()]
    rows += [(1, "f", quarter(2020, 1), 75.0), (1, "gone", quarter(2020, 1), 25.0)]
    sectors_df = make_dataframe(spark, PANEL_SCHEMA, rows)
    ranked_df = panel.with_sector_metrics(
        sectors_df, ["scope"], "level", "quarter_start"
    )
    ranks = [rank for _, rank in values(ranked_df, "sector", "rank_by_employment")]
    assert ranks == [2, 2, 2, 4, 4, 6, 6, None]
    assert values(ranked_df.filter("level > 10"), "sector_share_pct") == [
        (25.0,),
        (75.0,),
    ]


def test_latest_snapshot_uses_one_quarter_per_scope(spark):
    rows = [(1, "a", quarter(2020, 1), 1.0), (1, "b", quarter(2020, 1), 2.0)]
    rows += [(1, "b", quarter(2020, 2), 3.0)] * 2 + [(2, "a", quarter(2019, 1), 4.0)]
    latest_df = panel.latest_snapshot(
        make_dataframe(spark, PANEL_SCHEMA, rows), ["scope"], ["sector"], "level"
    )
    assert values(latest_df, "scope", "sector", "level") == [
        (1, "b", 3.0),
        (2, "a", 4.0),
    ]


def test_forward_fill_does_not_look_ahead_or_extend_series(spark):
    df = make_dataframe(
        spark,
        PANEL_SCHEMA,
        [(1, "a", quarter(2020, 3), 1.0), (1, "a", quarter(2021, 2), 2.0)],
    )
    filled = values(panel.forward_fill(df, ["sector"]), "quarter_start", "level")
    assert filled == [(quarter(2020, n), 1.0) for n in (3, 4, 5)] + [
        (quarter(2021, 2), 2.0)
    ]


def test_youth_rate_is_ratio_of_sums_as_fraction(spark):
    age_reports = [
        {
            "territory_id": 1,
            "age_group": "15-24",
            "unemployed": 50.0,
            "labour_force": 100.0,
        },
        {
            "territory_id": 1,
            "age_group": "25-34",
            "unemployed": 30.0,
            "labour_force": 300.0,
        },
        {
            "territory_id": 1,
            "age_group": "15-64",
            "unemployed": 99.0,
            "labour_force": 999.0,
        },
        {"territory_id": 2, "age_group": "15-24"},
    ]
    youth_df = youth_cohort(
        make_dataframe(spark, SCHEMAS["age_reports"], age_reports), ["territory_id"]
    )
    assert values(
        youth_df, "territory_id", "labour_force", "unemployment_rate", "age_group"
    ) == [
        (1, 400.0, 0.2, "15-34"),
        (2, 0.0, None, "15-34"),
    ]


def test_gdp_per_worker_converts_millions_and_thousands(spark):
    annual_df = make_dataframe(
        spark, "constant_price_rand double, employed double", [(6.0, 2.0), (6.0, 0.0)]
    )
    assert values(with_gdp_per_worker(annual_df), "gdp_per_employed_person") == [
        (None,),
        (3000.0,),
    ]


def test_alias_resolution_is_non_recursive_and_scoped_to_territory(spark):
    aliases_df = make_dataframe(
        spark, SCHEMAS["province_aliases"], [(1, "a", "b"), (1, "b", "c")]
    )
    df = make_dataframe(
        spark, "territory_id bigint, province string", [(1, "a"), (1, "A"), (2, "a")]
    )
    assert values(names.resolve_aliases(df, aliases_df)) == [
        (1, "A", False),
        (1, "b", True),
        (2, "a", False),
    ]


def test_keys_are_reconciled_as_multisets(spark):
    actual_df, expected_df = (
        make_dataframe(spark, "name string", zip(keys)) for keys in ("AABD", "ABC")
    )
    assert values(names.reconcile_keys(actual_df, expected_df, ["name"])) == [
        ("A", 2, 1, "extra"),
        ("C", 0, 1, "missing"),
        ("D", 1, 0, "extra"),
    ]
