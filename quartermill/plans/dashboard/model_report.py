"""Evaluate every dashboard report in full against a stored model, as one long-format table."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quartermill.concurrency import run_concurrently
from quartermill.model import TERRITORY_KEY
from quartermill.operators.long_form import axis, cells
from quartermill.plans.dashboard import overview, provinces, sectors, youth
from quartermill.plans.dashboard.settled import SettledFacts
from quartermill.plans.outlook import forecasts, trends
from quartermill.plans.panels import industry, labour
from quartermill.storage import write_parquet

_SCHEMA = (
    "visual string, territory_id bigint, province string, sector string, period string, "
    "scenario string, measure string, value double, label string"
)
_QUARTER = "quarter_start"


class Report(NamedTuple):
    """A query over the facts, and the columns that uniquely identify its rows in a territory."""

    query: Callable[[SettledFacts], DataFrame]
    key: tuple[str, ...]


def _report_entry(
    visual: Callable[..., DataFrame], *key_cols: str
) -> dict[str, Report]:
    return {visual.__name__: Report(visual.of, key_cols)}


# Reports that need several Spark jobs come first, so that they do not become stragglers.
REPORTS = {
    **_report_entry(provinces.province_ranking, "province"),
    **_report_entry(provinces.province_time_series, "province", _QUARTER),
    **_report_entry(forecasts.worsening_outlook, "province"),
    **_report_entry(sectors.sector_change_since, "sector", "province"),
    **_report_entry(overview.kpi_cards),
    **_report_entry(overview.national_trend, _QUARTER),
    **_report_entry(overview.industry_composition, "sector"),
    **_report_entry(provinces.gdp_vs_unemployment, "province"),
    **_report_entry(provinces.provincial_spread, _QUARTER),
    **_report_entry(provinces.persistent_rate_bands, "province"),
    **_report_entry(labour.previous_quarter, "province", _QUARTER),
    **_report_entry(industry.same_period_last_year, "sector", "province", _QUARTER),
    **_report_entry(sectors.sector_trend, "sector", _QUARTER),
    **_report_entry(sectors.sector_growth_ranking, "sector"),
    **_report_entry(sectors.province_sector_matrix, "province"),
    **_report_entry(sectors.sector_growth_consistency, "sector"),
    **_report_entry(trends.trend_significance, "province"),
    **_report_entry(youth.youth_gap, _QUARTER),
    **_report_entry(youth.youth_gap_trend),
    **_report_entry(youth.gender_gap, _QUARTER),
    **_report_entry(youth.gender_gap_in_contractions, "phase"),
    **_report_entry(youth.neet_levels, "province"),
    "fact_projections": Report(
        SettledFacts.projections, ("province", _QUARTER, "scenario")
    ),
    "fact_trend_summary": Report(lambda facts: facts.trend_summary, ("province",)),
}


def _to_long_format(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    measure_cols = [
        column for column in df.columns if column not in (*TERRITORY_KEY, *key_cols)
    ]
    return df.select(
        *TERRITORY_KEY,
        axis("province", ["province"], key_cols),
        axis("sector", ["sector"], key_cols),
        axis("period", [_QUARTER, "phase"], key_cols),
        axis("scenario", ["scenario"], key_cols),
        cells(df, measure_cols, "measure"),
    )


def store_measures(
    spark: SparkSession, model: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write one row per ``visual``, report row and ``measure`` (non-key column) to Parquet.

    The table is partitioned by visual, so a page reads only the partitions it needs. Visuals are
    computed concurrently, and each overwrites its own partition.
    """
    facts = SettledFacts.of_model(model)

    def write_partition(name: str) -> str:
        query, key_cols = REPORTS[name]
        write_parquet(
            _to_long_format(query(facts), key_cols),
            path := f"{output_dir}/visual={name}",
        )
        return path

    partition_paths = run_concurrently(spark, write_partition, REPORTS)
    measures = (
        spark.read.schema(_SCHEMA)
        .option("basePath", output_dir)
        .parquet(*partition_paths)
    )
    return measures.select("visual", *measures.drop("visual").columns)
