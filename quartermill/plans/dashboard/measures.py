"""All dashboard measures as one long-format table, for a single selection or all saved ones."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.concurrency import run_concurrently
from quartermill.functions.periods import quarter_label
from quartermill.model import TERRITORY_KEY
from quartermill.operators.long_form import axis, cells
from quartermill.operators.panel import QUARTERS_PER_YEAR, lag_quarters
from quartermill.operators.saved_selections import SavedSelections
from quartermill.operators.selection import SELECT_ALL, Selection
from quartermill.plans.dashboard import overview, provinces, sectors, youth
from quartermill.plans.dashboard.settled import SettledFacts
from quartermill.plans.dashboard.visuals import Facts
from quartermill.sources.reports import Reports
from quartermill.sources.tables import table_path
from quartermill.storage import glob, stage


class Visual(NamedTuple):
    """A chart or card, defined by its query and its measure and label columns."""

    name: str
    query: Callable[[SettledFacts], DataFrame]
    measures: list[str]
    labels: tuple[str, ...] = ()


def _rate_line(facts: Facts) -> DataFrame:
    """Return the selected provinces' rate with its quarter-on-quarter and year-on-year changes.

    The date filter is applied last because the lagged rates may fall outside the selected dates.
    """
    changes = {
        name: F.col("mean_rate") - lag_quarters("mean_rate", quarters, TERRITORY_KEY)
        for name, quarters in (
            ("quarter_change_pp", 1),
            ("year_change_pp", QUARTERS_PER_YEAR),
        )
    }
    is_visible = F.bool_or(facts.is_shown()).alias("is_shown")
    trend = overview.national_totals(facts.over_all_time().labour(), is_visible)
    return trend.withColumns(changes).filter("is_shown")


VISUALS = [
    # The overview page.
    Visual(
        "cards",
        overview.kpi_cards.of,
        ["mean_rate", "latest_rate", "latest_employed", "latest_unemployed"],
    ),
    Visual(
        "rate_line",
        _rate_line,
        ["mean_rate", "pooled_rate", "quarter_change_pp", "year_change_pp"],
    ),
    Visual("treemap", overview.industry_composition.of, ["employed", "share_pct"]),
    # The provincial page.
    Visual(
        "map_and_ranking",
        provinces.ranked_in_territory,
        ["mean_rate", "territory_rank"],
    ),
    Visual("gdp_scatter", provinces.gdp_vs_unemployment.of, ["mean_gdp", "mean_rate"]),
    Visual("rate_lines", SettledFacts.rates, ["unemployment_rate"]),
    # The youth page.
    Visual("youth_lines", youth.youth_gap.of, ["youth_rate", "overall_rate", "gap_pp"]),
    Visual("gender_lines", youth.gender_gap.of, ["women_rate", "men_rate", "gap_pp"]),
    Visual("neet_bars", youth.neet_levels.of, ["mean_neet", "latest_neet"]),
    # The sector page.
    Visual("employment_lines", sectors.sector_trend.of, ["employed", "share_pct"]),
    Visual(
        "growth_bars", sectors.sector_growth_ranking.of, ["growth_pct", "growth_rank"]
    ),
    Visual("matrix", overview.latest_employment, ["employed"]),
    # The projections page. Trends use all history: slicers filter forecasts, not training data.
    Visual(
        "forecast_lines",
        SettledFacts.projections,
        ["projected_rate", "projected_rate_lower", "projected_rate_upper"],
    ),
    Visual(
        "trend_table",
        lambda facts: facts.trend_summary,
        [
            "current_rate",
            "projected_rate_2yrs",
            "change_in_2yrs",
            "slope_per_quarter_pp",
            "r_squared",
            "data_points_used",
        ],
        ("trend_direction",),
    ),
    # The insights page.
    Visual(
        "provincial_gap",
        provinces.provincial_spread.of,
        ["gap_pp"],
        ("high_province", "low_province"),
    ),
    Visual(
        "rate_bands",
        provinces.persistent_rate_bands.of,
        ["quarters_low", "quarters_high", "longest_high_spell"],
        ("band",),
    ),
    Visual(
        "youth_gap", youth.youth_gap_trend.of, ["mean_gap_pp", "slope_per_quarter_pp"]
    ),
    Visual(
        "gender_gap_by_phase",
        youth.gender_gap_in_contractions.of,
        ["years", "mean_gap_pp"],
    ),
    Visual(
        "sector_change",
        sectors.sector_change_since.of,
        ["change", "change_pct"],
        ("sector_pattern",),
    ),
    Visual(
        "steady_growth",
        sectors.sector_growth_consistency.of,
        ["years_up", "years_down"],
    ),
]


def _to_long_format(visual: Visual, df: DataFrame) -> DataFrame:
    if "quarter_start" in df.columns:
        df = df.withColumn("period", quarter_label("quarter_start"))
    available_cols = df.columns
    return df.select(
        "selection_id",
        F.lit(visual.name).alias("visual"),
        *TERRITORY_KEY,
        axis("province", ["province"], available_cols),
        axis("sector", ["sector"], available_cols),
        axis("period", ["period", "phase"], available_cols),
        axis("scenario", ["scenario"], available_cols),
        cells(df, [*visual.measures, *visual.labels], "measure"),
    )


def _all_measures(
    spark: SparkSession,
    facts: SettledFacts,
    per_selection: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def evaluate(visual: Visual) -> DataFrame:
        return _to_long_format(visual, per_selection(visual.query(facts)))

    return reduce(DataFrame.union, run_concurrently(spark, evaluate, VISUALS))


def dashboard_measures_under_selection(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Evaluate all dashboard measures for the given selection, or else for every saved selection.

    Returns one row per ``selection_id``, ``visual``, territory, axis combination and ``measure``,
    holding a ``value`` or a ``label``. Unused axes are null, as is the ID of an explicitly passed
    selection. With neither a given selection nor a saved selections table, no filters are applied.

    Each fact is materialized and joined to the selections once, then reused across visuals.
    Cross-filtering by clicking a bar or a map area is equivalent to adding it to the selection.
    """
    reports = Reports(spark, data_dir, selection or SELECT_ALL)
    facts = SettledFacts.of_reports(reports)
    if selection or not glob(spark, table_path(data_dir, "dashboard_selections")):
        null_id = F.lit(None).cast("bigint")
        return _all_measures(
            spark, facts, lambda df: df.withColumn("selection_id", null_id)
        )
    saved_selections = SavedSelections.of(
        reports.table("dashboard_selections"),
        reports.table("selection_areas"),
        stage(facts.places(), "places"),
    )
    return _all_measures(
        spark, facts.per_view(saved_selections), saved_selections.per_selection
    )
