"""Checks on archived sheets. Values are read by position, so layout changes cause silent errors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.aggregates import collect_map
from quartermill.functions.text import CELL_CLASSES, cell_class, trim
from quartermill.model import PROVINCE_KEY, RELEASE_KEY, TERRITORY_KEY
from quartermill.operators.crosstab import CrossTabs
from quartermill.operators.skew import join_summary
from quartermill.sources.archive import read_archive
from quartermill.sources.layout import (
    GDP_SHEET,
    INDUSTRY_SHEET,
    NEET_SHEET,
    printed_number,
)
from quartermill.sources.tables import read_table
from quartermill.storage import stage

# Sheets whose data rows have a province name in the first column.
LABELLED_SHEETS = [INDUSTRY_SHEET, NEET_SHEET, GDP_SHEET]

_RELEASE_SHEET_KEY = [*RELEASE_KEY, "sheet"]


def period_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every header cell to its period, and show which columns the layout skips and why."""
    return (
        read_archive(spark, data_dir)
        .headers()
        .select(
            *_RELEASE_SHEET_KEY,
            F.col("header_row").alias("row_no"),
            "col_no",
            "cell_text",
            "period_start",
            "status",
        )
    )


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected data cells that are valid, blank, marked or invalid, per release and sheet."""
    cell_type = F.coalesce("value", F.lit("blank"))
    return (
        read_archive(spark, data_dir)
        .named(read_table(spark, data_dir, "provinces"), keep_totals=True)
        .readings(cell_class)
        .groupBy(_RELEASE_SHEET_KEY)
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(cell_type == name).alias(f"{name}_cells")
                for name in CELL_CLASSES
            ),
        )
    )


def _with_province_position(
    labels: DataFrame, provinces: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``named``: the position of the province whose official name or alias matches ``label``.

    The join is salted to avoid skew, since all releases of a territory share the same few labels.
    """
    aliases = aliases.withColumnRenamed("alias_name", "label")
    join_key = [*TERRITORY_KEY, "label"]
    official = provinces.withColumn("label", F.col("province")).join(
        aliases, join_key, "left_anti"
    )
    label_lookup = official.unionByName(aliases.join(provinces, PROVINCE_KEY))
    label_lookup = label_lookup.select(*join_key, F.col("province_no").alias("named"))
    return join_summary(
        labels, label_lookup, join_key, salt_by="release_id", how="left"
    )


def layout_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets whose rows have shifted, by comparing row labels with the expected provinces."""
    crosstabs = read_archive(spark, data_dir).sheets(*LABELLED_SHEETS)
    provinces = read_table(spark, data_dir, "provinces")
    labels = crosstabs.cells.groupBy(_RELEASE_SHEET_KEY).agg(
        collect_map("row_no", trim("cell_text"), where=F.col("col_no") == 1).alias(
            "labels"
        )
    )
    layout_rows = (
        crosstabs.with_names(labels, provinces)
        .join(
            crosstabs.form(
                lambda layout: layout.select("sheet", "row_no", "province_no")
            ),
            "sheet",
        )
        .withColumn("label", F.try_element_at("labels", "row_no"))
        .withColumn("is_listed", F.try_element_at("names", "province_no").isNotNull())
    )
    aliases = read_table(spark, data_dir, "province_aliases")
    is_mismatch = F.col("is_listed") & ~F.col("named").eqNullSafe(F.col("province_no"))
    return (
        _with_province_position(layout_rows, crosstabs.printed(provinces), aliases)
        .groupBy(_RELEASE_SHEET_KEY)
        .agg(
            F.count_if("is_listed").alias("rows_checked"),
            F.count_if(is_mismatch).alias("rows_wrong"),
            F.min(F.when(is_mismatch, F.col("row_no"))).alias("first_wrong_row"),
        )
    )


def _find_source_rows(
    crosstabs: CrossTabs, provinces: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Match each layout row to the nearest sheet row with the same province and category."""
    labels = (
        crosstabs.cells.filter(F.col("col_no") == 1)
        .withColumnRenamed("row_no", "source_row")
        .select(*_RELEASE_SHEET_KEY, "source_row", trim("cell_text").alias("label"))
        .distinct()
    )
    headings = crosstabs.sheets(INDUSTRY_SHEET).form(
        lambda layout: layout.select(
            F.col("category").alias("label"), "category"
        ).distinct()
    )
    sheet_window = Window.partitionBy(*_RELEASE_SHEET_KEY).orderBy("source_row")
    last_heading = F.last("category", True).over(
        sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = ["sheet", "category", "province_no"]
    distance = F.abs(F.col("source_row") - F.col("row_no"))
    return (
        _with_province_position(labels, crosstabs.printed(provinces), aliases)
        .join(headings, "label", "left")
        .filter(F.isnotnull("named") | F.isnotnull("category"))
        .withColumn(
            "category",
            F.when(F.col("sheet") == NEET_SHEET, "All").otherwise(last_heading),
        )
        .withColumnRenamed("named", "province_no")
        .join(
            crosstabs.form(lambda layout: layout.select(*join_key, "row_no")), join_key
        )
        .groupBy(*_RELEASE_SHEET_KEY, "row_no")
        .agg(
            F.min_by("source_row", F.struct(distance, "source_row")).alias("source_row")
        )
    )


def shifted_sheet_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sector and NEET values from sheets with shifted rows by matching row labels.

    Labelled rows are realigned to the layout and then parsed as usual. For duplicate labels, the
    nearest row is used, with ties broken by the lowest row number. Unmatched layout rows are
    kept, with a null ``source_row`` and ``value``.
    """
    crosstabs = read_archive(spark, data_dir).sheets(INDUSTRY_SHEET, NEET_SHEET)
    provinces = read_table(spark, data_dir, "provinces")
    aliases = read_table(spark, data_dir, "province_aliases")
    row_mapping = stage(_find_source_rows(crosstabs, provinces, aliases), "source-rows")

    header_row = F.col("header_row").alias("row_no")
    header_rows = crosstabs.form(lambda layout: layout.select("sheet", header_row))
    headers = crosstabs.cells.join(header_rows, ["sheet", "row_no"], "left_semi")
    source_cells = crosstabs.cells.withColumnRenamed("row_no", "source_row")
    realigned = source_cells.join(
        row_mapping, [*_RELEASE_SHEET_KEY, "source_row"]
    ).drop("source_row")
    return (
        replace(crosstabs, cells=headers.unionByName(realigned))
        .named(provinces, keep_totals=True)
        .readings(printed_number)
        .join(row_mapping, [*_RELEASE_SHEET_KEY, "row_no"], "left")
        .select(
            *_RELEASE_SHEET_KEY,
            "category",
            "province",
            F.col("period_start").alias("date"),
            "source_row",
            (F.col("source_row") - F.col("row_no")).alias("row_shift"),
            "value",
        )
    )
