"""CSV export of industry employment, the largest reported fact table, for the dashboard."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quartermill.model import SERIES_KEY
from quartermill.sinks.csv import export_csv
from quartermill.sources.reports import Reports
from quartermill.storage import scratch_folder

log = logging.getLogger(__name__)


def fact_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reported industry employment as sorted CSV and read it back.

    Overwrites ``output_dir/industry_employment`` and logs the number of rows written.
    """
    output_path = f"{output_dir or scratch_folder(spark, 'export')}/industry_employment"
    # A global sort scans its input twice, first to sample the partition bounds. Stage the input to
    # avoid recomputing it, and observe the row count after the sort to avoid double counting.
    df = (
        Reports(spark, data_dir)
        .industry(staged=True)
        .withColumnRenamed("quarter_start", "date")
    )
    observation = Observation()
    sorted_df = df.orderBy(*SERIES_KEY, "date").observe(
        observation, F.count("*").alias("row_count")
    )
    exported_df = export_csv(sorted_df, output_path)
    log.info("wrote %d rows to %s", observation.get["row_count"], output_path)
    return exported_df
