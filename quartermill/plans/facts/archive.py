"""Fact tables and extracts built from the release archive in ``sheet_cells``.

Each ``fact_*`` job exports its table as CSV to ``output_dir/<name>``, overwriting existing output,
and returns a DataFrame that reads the exported files.
"""

from pyspark.sql import DataFrame, SparkSession

from quartermill.model import RELEASE_KEY
from quartermill.operators.forecast import (
    TWO_YEAR_HORIZON,
    project_scenarios,
    summarise_trends,
)
from quartermill.plans.facts import sheets
from quartermill.plans.facts.catalog import export_and_count, export_fact
from quartermill.sources.archive import read_archive, read_archive_by_sheet
from quartermill.sources.tables import read_table
from quartermill.storage import scratch_folder


def _provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provinces")


def layout_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all sheets of all releases as long-format observations, including blanks."""
    tabs = read_archive(spark, data_dir).named(
        _provinces(spark, data_dir), keep_totals=True
    )
    return tabs.readings().select(
        *RELEASE_KEY,
        "sheet",
        "row_no",
        "col_no",
        "province",
        "category",
        "metric",
        "period_start",
        "value",
    )


def age_group_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a quarterly panel by release and age group, including the 15-64 total as a group."""
    return sheets.age_groups(read_archive(spark, data_dir))


def fact_labour_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each province's quarterly labour status, with calendar columns and rate changes."""
    tabs = read_archive(spark, data_dir).in_order()
    df = sheets.labour_status(tabs, _provinces(spark, data_dir))
    return export_fact("fact_labour_status", df, output_dir)


def fact_youth_national(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export quarterly labour status for ages 15 to 34; the unemployment rate is a fraction."""
    df = sheets.youth_national(read_archive(spark, data_dir))
    return export_fact("fact_youth_national", df, output_dir)


def fact_industry_employment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export employment for every combination of sector, province and quarter."""
    tabs = read_archive(spark, data_dir).in_order()
    df = sheets.industry_employment(tabs, _provinces(spark, data_dir))
    return export_fact("fact_industry_employment", df, output_dir)


def fact_provincial_gdp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four GDP measures per province and year."""
    df = sheets.provincial_gdp(
        read_archive(spark, data_dir), _provinces(spark, data_dir)
    )
    return export_fact("fact_provincial_gdp", df, output_dir)


def fact_unemployment_gdp_annual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export annual labour averages joined to GDP, with GDP per worker."""
    tabs = read_archive(spark, data_dir)
    df = sheets.unemployment_gdp_annual(tabs, _provinces(spark, data_dir))
    return export_fact("fact_unemployment_gdp_annual", df, output_dir)


def fact_gender_unemployment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export unemployment rates by gender, excluding suppressed quarters."""
    df = sheets.gender_unemployment(read_archive(spark, data_dir))
    return export_fact("fact_gender_unemployment", df, output_dir)


def fact_neet_by_province(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export NEET (not in employment, education or training) counts for unsuppressed quarters."""
    df = sheets.neet_by_province(
        read_archive(spark, data_dir), _provinces(spark, data_dir)
    )
    return export_fact("fact_neet_by_province", df, output_dir)


def fact_national_sector_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export territory-wide employment per sector, with yearly growth, share and latest rank."""
    df = sheets.national_sector_totals(read_archive(spark, data_dir).in_order())
    return export_fact("fact_national_sector_totals", df, output_dir)


def release_projections(
    spark: SparkSession, data_dir: str, horizon: int = TWO_YEAR_HORIZON
) -> DataFrame:
    """Project provincial unemployment rates under three scenarios as of each archived release."""
    trends = sheets.rate_trends(
        read_archive(spark, data_dir), _provinces(spark, data_dir)
    )
    return project_scenarios(trends, sheets.RELEASE_PROVINCE_KEY, horizon)


def release_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise provincial unemployment rate trends as of each archived release."""
    trends = sheets.rate_trends(
        read_archive(spark, data_dir), _provinces(spark, data_dir)
    )
    return summarise_trends(trends, sheets.RELEASE_PROVINCE_KEY)


def export_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all ten fact tables from the archive and count the exported rows per release."""
    return export_and_count(
        sheets.plan_fact_steps(
            read_archive_by_sheet(spark, data_dir), _provinces(spark, data_dir)
        ),
        releases=read_table(spark, data_dir, "sheet_cells")
        .select(RELEASE_KEY)
        .distinct(),
        output_dir=output_dir or scratch_folder(spark, "facts"),
    )
