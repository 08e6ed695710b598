"""Labour report revisions: current values and point-in-time history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.aggregates import newest
from quartermill.model import LABOUR_METRICS, PROVINCE_QUARTER_KEY
from quartermill.operators.batches import split_in_order
from quartermill.operators.ordered import Preceding, with_preceding
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.tables import double_columns_ddl, read_table
from quartermill.storage import scratch_folder, write_parquet

# DDL for a report's business key and version columns.
REPORT_KEY_DDL = (
    "territory_id bigint, province string, quarter_start date, report_id bigint"
)


def labour_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of current labour figures, which keeps the highest ``report_id`` per key."""
    return KeyedTable(
        spark,
        f"{store_dir}/current_labour",
        schema=f"{REPORT_KEY_DDL}, {double_columns_ddl(LABOUR_METRICS)}, received_at timestamp_ntz",
        key=PROVINCE_QUARTER_KEY,
        merge=newest("report_id", [*LABOUR_METRICS, "received_at"]),
    )


def labour_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the labour reports into the stored table in arrival order, and return the table.

    A revision replaces the whole row; late-arriving older versions and duplicates are ignored. The
    job is idempotent, so it can be rerun on the same ``output_dir`` after an interruption or with new data.
    """
    table = labour_table(spark, output_dir or scratch_folder(spark, "labour"))
    reports = read_table(spark, data_dir, "labour_reports")
    for batch in split_in_order(reports, "received_at", batches):
        table.upsert(batch)
    return table.read()


def revision_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the reports, with a validity interval for each version.

    A report is valid from its arrival until the first report with a higher id arrives for its key.
    Reports that are already superseded on arrival are excluded.
    """
    versions = reports.select(
        "report_id", *PROVINCE_QUARTER_KEY, "received_at", "unemployment_rate"
    ).distinct()
    report_id_desc = F.desc("report_id")
    return (
        with_preceding(
            versions,
            PROVINCE_QUARTER_KEY,
            valid_to=Preceding(F.min, F.col("received_at"), [report_id_desc]),
            replaced=Preceding(
                F.max,
                F.struct("report_id", "unemployment_rate"),
                ["received_at", report_id_desc],
            ),
        )
        .filter(F.isnull("valid_to") | (F.col("received_at") < F.col("valid_to")))
        .select(
            "report_id",
            *PROVINCE_QUARTER_KEY,
            F.col("received_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
            "unemployment_rate",
            (F.col("unemployment_rate") - F.col("replaced.unemployment_rate")).alias(
                "rate_revision"
            ),
        )
    )


def snapshot_as_of(history: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the rows of `revision_history` that were valid at ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.col("is_current") | (as_of_ts < F.col("valid_to")))
    )


def labour_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the revision history so that dashboards can be reproduced for any point in time."""
    history = revision_history(read_table(spark, data_dir, "labour_reports"))
    output_dir = output_dir or scratch_folder(spark, "history")
    return write_parquet(history, f"{output_dir}/labour_history")
