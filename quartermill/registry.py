"""Registry of reports by name: the ``(spark, data_dir)`` functions that the CLI can run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quartermill.plans.dashboard import (
    insights,
    measures,
    overview,
    provinces,
    sectors,
    youth,
)
from quartermill.plans.facts import archive, handoff
from quartermill.plans.outlook import forecasts, pooled_model, trends
from quartermill.plans.panels import industry, labour, peers
from quartermill.plans.quality import consistency, profiles, sheets
from quartermill.plans.revisions import best_known, merged_model, releases
from quartermill.plans.revisions import labour as labour_revisions
from quartermill.plans.star import dimensions, refresh

type Report = Callable[..., DataFrame]

GROUPS: dict[str, list[Report]] = {
    "Facts from the release archive": [
        archive.fact_labour_status,
        archive.fact_youth_national,
        archive.fact_industry_employment,
        archive.fact_provincial_gdp,
        archive.fact_unemployment_gdp_annual,
        archive.fact_gender_unemployment,
        archive.fact_neet_by_province,
        archive.fact_national_sector_totals,
        archive.release_projections,
        archive.release_trend_summary,
        archive.export_row_counts,
        archive.layout_extract,
        archive.age_group_extract,
    ],
    "Revisions": [
        labour_revisions.labour_revision_upsert,
        labour_revisions.labour_revision_history,
        releases.release_merge,
        releases.release_diff,
        best_known.best_known_figures,
        merged_model.best_known_facts,
        merged_model.best_known_dashboard,
    ],
    "Panels": [
        labour.previous_quarter,
        labour.panel_gap_fill,
        labour.annual_rollup,
        labour.gdp_metric_pivot,
        labour.annual_gdp_join,
        labour.youth_cohort_rollup,
        industry.same_period_last_year,
        industry.province_sector_metrics,
        industry.sector_matrix_balancing,
        peers.province_sector_clusters,
    ],
    "Star schema": [
        refresh.star_schema_refresh,
        dimensions.dim_date,
        dimensions.dim_province,
        dimensions.star_slice,
        handoff.fact_csv_export,
    ],
    "Dashboard": [
        overview.kpi_cards,
        overview.national_trend,
        overview.industry_composition,
        provinces.province_map_table,
        provinces.province_ranking,
        provinces.gdp_vs_unemployment,
        provinces.province_time_series,
        provinces.provincial_spread,
        provinces.persistent_rate_bands,
        youth.youth_gap,
        youth.youth_gap_trend,
        youth.gender_gap,
        youth.gender_gap_in_contractions,
        youth.neet_levels,
        sectors.sector_trend,
        sectors.sector_growth_ranking,
        sectors.province_sector_matrix,
        sectors.employment_slicer_totals,
        sectors.sector_change_since,
        sectors.sector_growth_consistency,
        insights.key_findings,
        measures.dashboard_measures_under_selection,
    ],
    "Trends and forecasts": [
        forecasts.fact_projections,
        forecasts.fact_trend_summary,
        forecasts.worsening_outlook,
        forecasts.actual_and_forecast,
        forecasts.sector_employment_forecast,
        forecasts.forecast_backtest,
        forecasts.forecast_band_coverage,
        trends.trend_fit,
        trends.trend_significance,
        trends.seasonal_trend_fit,
        trends.robust_trend_fit,
        pooled_model.pooled_rate_model,
    ],
}

REPORTS = {report.__name__: report for group in GROUPS.values() for report in group}
