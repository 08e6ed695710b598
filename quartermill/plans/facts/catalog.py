"""Schemas of the ten fact tables, and helpers to write and read them as CSV."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.concurrency import run_concurrently
from quartermill.model import ANNUAL_METRICS, GDP_METRICS, LABOUR_METRICS, RELEASE_KEY
from quartermill.sinks.csv import export_csv, read_csv
from quartermill.sources.tables import double_columns_ddl
from quartermill.storage import scratch_folder


class Fact(NamedTuple):
    """A fact table's column DDL and key, both excluding scope IDs, and whether to sort on export."""

    columns: str
    key: tuple[str, ...]
    is_sorted: bool = False


_CALENDAR_DDL = "year int, quarter int, quarter_label string"

FACTS = {
    "fact_labour_status": Fact(
        f"province string, date date, {double_columns_ddl(LABOUR_METRICS)}, {_CALENDAR_DDL}, "
        "unemployment_rate_qoq double, unemployment_rate_yoy double",
        key=("province", "date"),
        is_sorted=True,
    ),
    "fact_youth_national": Fact(
        "date date, population double, labour_force double, employed double, unemployed double, "
        "unemployment_rate double, age_group string",
        key=("date",),
    ),
    "fact_industry_employment": Fact(
        "sector string, province string, date date, employed double",
        key=("sector", "province", "date"),
    ),
    "fact_provincial_gdp": Fact(
        f"province string, year int, {double_columns_ddl(GDP_METRICS)}",
        key=("province", "year"),
    ),
    "fact_unemployment_gdp_annual": Fact(
        f"province string, year int, {double_columns_ddl(ANNUAL_METRICS)}, {double_columns_ddl(GDP_METRICS)}, "
        "gdp_per_employed_person double",
        key=("province", "year"),
    ),
    "fact_gender_unemployment": Fact(
        f"date date, gender string, unemployment_rate double, {_CALENDAR_DDL}",
        key=("date", "gender"),
    ),
    "fact_neet_by_province": Fact(
        f"province string, date date, {_CALENDAR_DDL}, neet_thousands double",
        key=("province", "date"),
    ),
    "fact_national_sector_totals": Fact(
        f"sector string, date date, {_CALENDAR_DDL}, employed_thousands double, "
        "employed_yoy_growth double, sector_share_pct double, rank_by_employment int",
        key=("sector", "date"),
        is_sorted=True,
    ),
    "fact_projections": Fact(
        f"province string, date date, {_CALENDAR_DDL}, projected_rate double, "
        "projected_rate_upper double, projected_rate_lower double, is_projection boolean, "
        "scenario string",
        key=("province", "date", "scenario"),
    ),
    "fact_trend_summary": Fact(
        "province string, current_rate double, projected_rate_2yrs double, change_in_2yrs double, "
        "trend_direction string, slope_per_quarter_pp double, r_squared double, "
        "data_points_used int",
        key=("province",),
    ),
}

# Builds one or more fact tables and returns them keyed by name.
type Step = Callable[[], Mapping[str, DataFrame]]


def fact_schema(name: str, scope: list[str] = RELEASE_KEY) -> StructType:
    """Return a fact's schema: the ``scope`` IDs (release or territory), then its own columns."""
    scope_ddl = "".join(f"{column} bigint, " for column in scope)
    return StructType.fromDDL(scope_ddl + FACTS[name].columns)


def export_fact(
    name: str,
    rows: DataFrame,
    output_dir: str | None = None,
    scope: list[str] = RELEASE_KEY,
) -> DataFrame:
    """Write a fact to ``output_dir/name`` as CSV, overwriting existing output, and read it back."""
    output_dir = output_dir or scratch_folder(rows.sparkSession, "facts")
    sort_cols = [*scope, *FACTS[name].key] if FACTS[name].is_sorted else []
    return export_csv(
        rows.to(fact_schema(name, scope)), f"{output_dir}/{name}", sort_cols
    )


def read_fact(
    spark: SparkSession, output_dir: str, name: str, scope: list[str] = RELEASE_KEY
) -> DataFrame:
    """Read an exported fact table with its declared schema."""
    return read_csv(spark, f"{output_dir}/{name}", fact_schema(name, scope))


def build_facts_concurrently(
    spark: SparkSession,
    steps: Iterable[Step],
    write_fact: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build and write facts concurrently, returning the ``write_fact`` results by table name."""

    def run_step(step: Step) -> Iterable[tuple[str, DataFrame]]:
        facts = step()
        return zip(
            facts,
            run_concurrently(spark, lambda name: write_fact(name, facts[name]), facts),
        )

    return dict(chain.from_iterable(run_concurrently(spark, run_step, steps)))


def export_and_count(
    steps: Iterable[Step], releases: DataFrame, output_dir: str
) -> DataFrame:
    """Build and export facts concurrently, then count each release's rows in the exported files.

    Every release in ``releases`` gets a ``row_count`` for every ``table_name``, even if it is zero.
    """

    def export_and_tag(name: str, df: DataFrame) -> DataFrame:
        exported_df = export_fact(name, df, output_dir)
        return exported_df.select(
            *RELEASE_KEY, F.lit(name).alias("table_name"), F.lit(1).alias("rows")
        )

    exported_tables = build_facts_concurrently(
        releases.sparkSession, steps, export_and_tag
    )
    zero_counts = releases.select(
        *RELEASE_KEY,
        F.explode(F.lit(list(FACTS))).alias("table_name"),
        F.lit(0).alias("rows"),
    )
    return (
        reduce(DataFrame.unionByName, exported_tables.values(), zero_counts)
        .groupBy(*RELEASE_KEY, "table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
