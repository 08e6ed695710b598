"""Merge each territory's releases into one history, as CSV tables or a dashboard model.

Each period comes from the latest release that contains it (`CrossTabs.merged`). The facts are then
built as for a single release, so changes, ranks, annual averages and forecasts span releases.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.model import TERRITORY_KEY
from quartermill.operators.crosstab import CrossTabs
from quartermill.operators.forecast import TWO_YEAR_HORIZON
from quartermill.operators.long_form import axis, cells
from quartermill.plans.dashboard.model_report import store_measures
from quartermill.plans.facts.catalog import (
    FACTS,
    Step,
    build_facts_concurrently,
    export_fact,
    fact_schema,
)
from quartermill.plans.facts.sheets import plan_fact_steps
from quartermill.plans.star.refresh import store_model
from quartermill.sinks.csv import export_csv
from quartermill.sources.archive import read_archive_by_sheet
from quartermill.sources.tables import read_table
from quartermill.storage import scratch_folder

# Subtracting equal values can leave a floating-point error of up to this size instead of zero.
_FLOAT_TOLERANCE = 1e-9


class Export(NamedTuple):
    """The ten exported tables, read back from their files, and each table's ``row_count``."""

    tables: dict[str, DataFrame]
    row_counts: DataFrame


def export_merged_facts(
    crosstabs: CrossTabs,
    provinces: DataFrame,
    output_dir: str,
    horizon: int = TWO_YEAR_HORIZON,
) -> Export:
    """Write the merged history to ``output_dir`` as ten CSV tables and their ``row_counts``.

    The tables have no release_id. Each overwrites its previous export; the counts are written last.
    """
    steps = plan_fact_steps(crosstabs.merged(), provinces, horizon)
    return export_history(provinces.sparkSession, steps, output_dir)


def export_history(
    spark: SparkSession, steps: Iterable[Step], output_dir: str
) -> Export:
    """Export the ten merged fact tables built by ``steps`` to CSV, then their ``row_counts``."""
    tables = build_facts_concurrently(
        spark, steps, partial(export_fact, output_dir=output_dir, scope=TERRITORY_KEY)
    )
    count_dfs = (
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in FACTS
    )
    row_counts = reduce(DataFrame.union, count_dfs).coalesce(1)
    return Export(tables, export_csv(row_counts, f"{output_dir}/row_counts"))


def stack_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot each table's non-key columns and union the results, for comparing two exports.

    ``category`` is a row's sector, gender or scenario, and ``period_start`` its quarter or year.
    """

    def unpivot_fact(name: str, df: DataFrame) -> DataFrame:
        key = FACTS[name].key
        periods = {
            "date": F.col("date"),
            "year": F.make_date("year", F.lit(1), F.lit(1)),
        }
        period = next(
            (periods[column] for column in key if column in periods), F.lit(None)
        )
        return df.select(
            F.lit(name).alias("table_name"),
            *TERRITORY_KEY,
            axis("province", ["province"], key),
            axis("category", ["sector", "gender", "scenario"], key),
            period.cast("date").alias("period_start"),
            cells(df, df.drop(*TERRITORY_KEY, *key).columns, "column_name"),
        )

    value = F.when(F.abs("value") <= _FLOAT_TOLERANCE, 0.0).otherwise(F.col("value"))
    return reduce(
        DataFrame.union, map(unpivot_fact, tables, tables.values())
    ).withColumn("value", value)


def build_merged_dashboard(
    crosstabs: CrossTabs, provinces: DataFrame, output_dir: str
) -> DataFrame:
    """Write the merged facts and dimensions as a new model version, then all its ``measures``."""
    spark = provinces.sparkSession

    def write_facts(
        store: Callable[[str, DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        def write_fact(name: str, df: DataFrame) -> DataFrame:
            return store(name, df.to(fact_schema(name, TERRITORY_KEY)))

        return build_facts_concurrently(
            spark, plan_fact_steps(crosstabs.merged(), provinces), write_fact
        )

    model = store_model(spark, write_facts, {"provinces": provinces}, output_dir)
    return store_measures(spark, model.tables, f"{output_dir}/measures")


def best_known_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each territory's archived releases and export the ten resulting fact tables to CSV."""
    crosstabs = read_archive_by_sheet(spark, data_dir)
    provinces = read_table(spark, data_dir, "provinces")
    export = export_merged_facts(
        crosstabs, provinces, output_dir or scratch_folder(spark, "merged")
    )
    return stack_facts(export.tables)


def best_known_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each territory's archived releases into a stored model and evaluate every visual."""
    crosstabs = read_archive_by_sheet(spark, data_dir)
    provinces = read_table(spark, data_dir, "provinces")
    return build_merged_dashboard(
        crosstabs, provinces, output_dir or scratch_folder(spark, "merged")
    )
