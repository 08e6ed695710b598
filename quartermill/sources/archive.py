"""Readers for archived releases that have already been parsed into cells."""

from dataclasses import replace

from pyspark.sql import SparkSession

from quartermill.operators.crosstab import CrossTabs
from quartermill.sources.layout import SHEETS
from quartermill.sources.tables import read_table
from quartermill.storage import stage


def read_archive(spark: SparkSession, data_dir: str) -> CrossTabs:
    """Read ``sheet_cells`` together with its layout metadata."""
    return CrossTabs(
        cells=read_table(spark, data_dir, "sheet_cells"),
        layout=read_table(spark, data_dir, "sheet_layouts"),
    )


def read_archive_by_sheet(spark: SparkSession, data_dir: str) -> CrossTabs:
    """Stage the archive's cells partitioned by sheet, for jobs that read one sheet per step."""
    crosstabs = read_archive(spark, data_dir)
    return replace(
        crosstabs,
        cells=stage(crosstabs.sheets(*SHEETS).cells, "cells", partition_by=["sheet"]),
    )
