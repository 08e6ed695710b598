"""Test every dashboard visual under saved selections against hand-computed values."""

import shutil
from itertools import product

import pytest

from quartermill.model import SECTORS
from quartermill.operators import saved_selections
from quartermill.operators.selection import Selection
from quartermill.plans.dashboard import measures, overview, sectors, settled
from quartermill.session import session_settings
from quartermill.sources.reports import Reports
from quartermill.sources.tables import SCHEMAS, table_path
from quartermill.storage import stage
from tests.support.compare import assert_same_rows
from tests.support.plans import get_explain_output, get_shuffle_row_counts
from tests.support.tables import make_labour_report, quarter, values, write_tables

# Quarter indexes start at 0 in Q1 2019, so 2020 covers 4 to 7.
DATES = list(enumerate(quarter(2019, n) for n in range(1, 13)))
KEY = [
    "selection_id",
    "visual",
    "territory_id",
    "province",
    "sector",
    "period",
    "scenario",
]

SELECTIONS = [
    (1, [2020, 2020, 1999], ["x", "X", None], None),
    (2, [2022], [], "Optimistic"),
    (3, None, None, None),
    (4, [2021, 2019], None, "baseline"),
    (5, [None], None, None),
    (6, [2019, 2021, 2021], ["y"], None),
]
SELECTED_AREAS = [
    *[(1, 1, "a")] * 2,
    (1, 2, "b"),
    (2, 1, "b"),
    (4, 1, "a"),
    (4, 1, None),
    (5, 1, "A"),
    (6, 1, None),
    (99, 1, None),
]


def generate_indicator_rows(quarter_index, date):
    yield 1, "unemployment_rate", "Women", date, 30.0
    yield 1, "unemployment_rate", "Men", date, 25.0
    yield 3, "unemployment_rate", "Men", date, 5.0
    yield 1, "neet_thousands", " old a ", date, float(quarter_index)
    yield 1, "employed_thousands", "x", date, [100.0, 110.0, 99.0][quarter_index // 4]
    yield 1, "employed_thousands", "y", date, [50.0, 75.0, 80.0][quarter_index // 4]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    counts = {"employed": 90.0, "unemployed": 10.0, "labour_force": 100.0}
    series = [
        (1, "a", 10.0, 1),
        (1, "b", 30.0, 0),
        (2, "a", 50.0, 0),
        (2, "b", 60.0, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("dashboard"),
        provinces=[(1, 1, "a"), (1, 2, "b")],
        province_aliases=[(1, "old a", "a")],
        labour_reports=[
            make_labour_report(
                report_id,
                province,
                date,
                intercept + slope * n,
                territory_id=territory,
                **counts,
            )
            for report_id, (
                (territory, province, intercept, slope),
                (n, date),
            ) in enumerate(product(series, DATES))
        ],
        age_reports=[
            {"territory_id": 1, "age_group": "15-24", "quarter_start": date}
            | {"labour_force": 100.0, "unemployed": 40.0}
            for _, date in DATES
        ],
        indicator_reports=[
            row for n, date in DATES for row in generate_indicator_rows(n, date)
        ],
        industry_reports=[
            (1, "x", "a", quarter(2012), 8.0),
            *((1, "x", "a", date, 4.0 + n) for n, date in DATES),
            *((1, "y", "a", date, 9.0) for _, date in DATES),
            *((1, "x", "b", date, 1.0) for _, date in DATES),
        ],
        gdp_reports=[
            (1, "a", 2019 + n, "constant_price_rand", 100.0 * (n + 1)) for n in (0, 1)
        ],
        dashboard_selections=SELECTIONS,
        selection_areas=SELECTED_AREAS,
    )


@pytest.fixture(scope="module")
def table(spark, data):
    df = measures.dashboard_measures_under_selection(spark, data)
    assert not any(data in path for path in df.inputFiles())
    return df.toPandas()


def shown(table, selection_id, visual, territory_id=1, **dimensions):
    filters = {
        "selection_id": selection_id,
        "visual": visual,
        "territory_id": territory_id,
        **dimensions,
    }
    matched_pdf = table[(table[list(filters)] == list(filters.values())).all(axis=1)]
    assert matched_pdf["measure"].is_unique
    return {row.measure: row.label or row.value for row in matched_pdf.itertuples()}


ONE_PROVINCE_IN_2020 = {
    "cards": (None, [15.5, 17, 90, 10]),
    "rate_line": ("Q1 2020", [14, 10, 1, 4]),
    "treemap": ("Q4 2020", [11, 100]),
    "map_and_ranking": (None, [15.5, 1]),
    "gdp_scatter": (None, [200, 15.5]),
    "rate_lines": ("Q2 2020", [15]),
    "youth_lines": ("Q1 2020", [40, 14, 26]),
    "gender_lines": ("Q1 2020", [30, 25, 5]),
    "neet_bars": (None, [5.5, 7]),
    "employment_lines": ("Q1 2020", [8, 100]),
    "growth_bars": ("Q4 2020", [10, 1]),
    "matrix": ("Q4 2020", [11]),
    "forecast_lines": (None, []),
    "trend_table": (None, [21, 29, 8, 0.996, 1, 12, "Worsening"]),
    "provincial_gap": ("Q1 2020", [0, "a", "a"]),
    "rate_bands": (None, [4, 0, 0, "always_low"]),
    "youth_gap": (None, []),
    "gender_gap_by_phase": ("growth", [1, 5]),
    "sector_change": (None, [3, 37.5, "all_up"]),
    "steady_growth": (None, [1, 0]),
}


@pytest.mark.parametrize("visual", measures.VISUALS, ids=lambda visual: visual.name)
def test_single_province_sector_and_year_selection(table, visual):
    period, expected = ONE_PROVINCE_IN_2020[visual.name]
    actual = shown(table, 1, visual.name, **({"period": period} if period else {}))
    assert actual == pytest.approx(
        dict(zip([*visual.measures, *visual.labels], expected))
    )


def test_provinces_are_filtered_per_territory(table):
    assert not table.duplicated([*KEY, "measure"]).any()
    assert shown(table, 1, "cards", territory_id=2)["mean_rate"] == 60
    territories = table.groupby("selection_id")["territory_id"].agg(set).to_dict()
    assert territories == {1: {1, 2}, 2: {1}, 3: {1, 2, 3}, 4: {1}, 6: {1}}


def test_future_year_and_scenario_return_only_matching_forecast(table):
    selection_pdf = table[table["selection_id"] == 2]
    assert set(selection_pdf["visual"]) == {"forecast_lines", "trend_table"}
    assert set(selection_pdf["scenario"].dropna()) == {"Optimistic"}
    assert set(shown(table, 2, "forecast_lines", period="Q4 2022").values()) == {30}


def test_no_slicers(table):
    assert shown(table, 3, "youth_gap") == pytest.approx(
        {"mean_gap_pp": 17.25, "slope_per_quarter_pp": -0.5}, abs=0.005
    )
    assert shown(table, 3, "treemap", sector="x") == {"employed": 16, "share_pct": 64}
    assert shown(table, 3, "map_and_ranking", province="a")["territory_rank"] == 2
    expected_gap = {"gap_pp": 20, "high_province": "b", "low_province": "a"}
    assert shown(table, 3, "provincial_gap", period="Q1 2019") == expected_gap


def test_overlapping_areas_and_non_consecutive_years(table):
    assert shown(table, 4, "cards")["latest_employed"] == 180
    assert shown(table, 4, "rate_line", period="Q1 2021")["quarter_change_pp"] == 0.5
    assert shown(table, 4, "rate_line", period="Q4 2020") == {}
    assert shown(table, 4, "steady_growth", sector="x") == {
        "years_up": 0,
        "years_down": 1,
    }
    assert shown(table, 4, "forecast_lines") == {}


def test_selections_share_views_when_relevant_slicers_match(table):
    assert shown(table, 6, "cards") == shown(table, 4, "cards")
    assert shown(table, 4, "treemap", sector="y") == {"employed": 9, "share_pct": 36}
    assert shown(table, 6, "treemap") == {"employed": 9, "share_pct": 100}


def test_large_fact_tables_are_joined_to_distinct_views_once(spark, data, monkeypatch):
    stage_calls = {}

    def spy_stage(df, label):
        stage_calls[label] = df, stage(df, label)
        return stage_calls[label][1]

    monkeypatch.setattr(settled, "stage", spy_stage)
    visual_input_files = set(
        measures.dashboard_measures_under_selection(spark, data).inputFiles()
    )
    for name, n_views in (("labour", 6), ("industry_bundles", 4)):
        joined_df, per_view_df = stage_calls[name]
        assert get_explain_output(joined_df).count("Join") == 1
        assert visual_input_files >= set(per_view_df.inputFiles())
        assert not any(
            f"/{name}-" in path
            for path in visual_input_files & set(joined_df.inputFiles())
        )
        assert per_view_df.select("territory_id").distinct().count() == n_views


def test_saved_selection_matches_equivalent_explicit_selection(
    spark, sample_dir, tmp_path
):
    data = write_tables(
        tmp_path,
        dashboard_selections=[
            (7, [*range(2020, 2028)], ["Trade", "Mining"], "Pessimistic")
        ],
    )
    for name in SCHEMAS.keys() - {"dashboard_selections", "selection_areas"}:
        shutil.copyfile(table_path(sample_dir, name), table_path(data, name))
    explicit_selection = Selection(
        2020, 2027, sectors=["Trade", "Mining"], scenarios=["Pessimistic"]
    )
    saved_df, expected_df = (
        measures.dashboard_measures_under_selection(spark, data, selection).drop(
            "selection_id"
        )
        for selection in (None, explicit_selection)
    )
    assert_same_rows(saved_df, expected_df)


def test_explicit_selection_reads_base_periods_outside_date_range(spark, data):
    selection_2020 = Selection(first_year=2020, last_year=2020, sectors=["x"])
    assert values(
        sectors.sector_change_since(spark, data, selection_2020), "change"
    ) == [(3,)]
    assert values(
        sectors.sector_growth_consistency(spark, data, selection_2020), "years_up"
    ) == [(1,)]
    cards_df = overview.kpi_cards(
        spark, data, Selection(areas=[(1, "b"), (2, None), (3, "a")])
    )
    assert values(cards_df, "territory_id", "mean_rate") == [(1, 30), (2, 55)]


def get_facts_per_view(spark, data):
    reports = Reports(spark, data)
    facts = settled.SettledFacts.of_reports(reports)
    selection_dfs = reports.table("dashboard_selections"), reports.table(
        "selection_areas"
    )
    return facts.per_view(
        saved_selections.SavedSelections.of(*selection_dfs, facts.places())
    )


def test_view_does_not_shuffle_individual_province_and_sector_rows(spark, tmp_path):
    rows = [
        (1, s, f"p{n}", date, 1.0)
        for s in SECTORS
        for n in range(9)
        for _, date in DATES
    ]
    data = write_tables(
        tmp_path, industry_reports=rows, dashboard_selections=[SELECTIONS[2]]
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_conf):
        trend_df = sectors.sector_trend.of(get_facts_per_view(spark, data))
        assert max(get_shuffle_row_counts(trend_df)) == len(DATES)
    assert values(trend_df, "employed", "share_pct") == [(9, 10)] * len(SECTORS) * len(
        DATES
    )


def test_view_prunes_sector_totals_outside_lookback_window(spark, tmp_path):
    years = [2001, 2003, 2005, 2008, 2012, 2016, 2020, 2021]
    data = write_tables(
        tmp_path,
        indicator_reports=[
            (1, "employed_thousands", "x", quarter(y), y - 2000.0) for y in years
        ],
        dashboard_selections=[(1, [2020], None, None)],
    )
    facts = get_facts_per_view(spark, data)
    retained_quarters = values(facts.over_all_time().sector_totals(), "quarter_start")
    assert retained_quarters == [(quarter(year),) for year in years[2:-1]]
    assert values(sectors.sector_growth_ranking.of(facts), "growth_pct") == [(300,)]


def test_skewed_territory_handling_does_not_change_results(spark, data, monkeypatch):
    expected_df = measures.dashboard_measures_under_selection(spark, data)
    monkeypatch.setattr(saved_selections, "MAX_TOGETHER", 0)
    monkeypatch.setattr(saved_selections, "MAX_CROWDED", 1)
    assert_same_rows(
        measures.dashboard_measures_under_selection(spark, data), expected_df
    )
