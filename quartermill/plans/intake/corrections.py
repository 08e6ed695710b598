"""Ingest CSV corrections and upsert them into the stored industry employment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.model import SERIES_QUARTER_KEY
from quartermill.operators.names import flag_official, resolve_aliases
from quartermill.operators.skew import estimate_task_count
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.corrections import (
    CORRECTION_SCHEMA,
    parse_corrections,
    read_lines,
)
from quartermill.sources.reports import SECTOR_BUNDLING, Reports
from quartermill.sources.tables import SCHEMAS, table_path
from quartermill.storage import size_in_bytes, stage, write_parquet

REJECTED_SCHEMA = (
    "file_id bigint, territory_id bigint, file_name string, line_no bigint, line string, "
    "reason string"
)

_INITIAL_FILE_ID = -(2**63)


def _split_valid_and_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and rejected by ``reason``, staging them so validation runs once."""
    validated_df = stage(validated_df, "corrections")
    rejected_df = validated_df.filter(F.isnotnull("reason")).to(
        StructType.fromDDL(REJECTED_SCHEMA)
    )
    return validated_df.filter(F.isnull("reason")), rejected_df


def scan_corrections(
    spark: SparkSession, correction_dir: str, output_dir: str
) -> DataFrame:
    """Return the valid lines from a directory of CSV files, as submitted.

    Rejected files and lines are written to ``output_dir/rejected_corrections`` with a reason.
    """
    valid_df, rejected_df = _split_valid_and_rejected(
        parse_corrections(read_lines(spark, correction_dir))
    )
    write_parquet(rejected_df.hint("rebalance"), f"{output_dir}/rejected_corrections")
    return valid_df.select("file_id", "territory_id", *CORRECTION_SCHEMA)


def quarantine_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of files and lines rejected across all runs of `apply_corrections`."""
    key_cols = StructType.fromDDL(REJECTED_SCHEMA).names
    return KeyedTable(spark, f"{store_dir}/quarantine", REJECTED_SCHEMA, key=key_cols)


def industry_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the stored industry employment table, where the highest ``file_id`` takes precedence."""
    precedence = F.coalesce("file_id", F.lit(_INITIAL_FILE_ID))
    return KeyedTable(
        spark,
        f"{store_dir}/industry_employment",
        schema=f"{SCHEMAS['industry_reports']}, file_id bigint, was_reported boolean",
        key=SERIES_QUARTER_KEY,
        merge=[
            F.max_by("employed", precedence).alias("employed"),
            F.max("file_id").alias("file_id"),
            F.bool_or("was_reported").alias("was_reported"),
        ],
    )


def _bootstrap_from_reports(table: KeyedTable, reports: Reports) -> None:
    lineage_cols = {"file_id": F.lit(None).cast("bigint"), "was_reported": F.lit(True)}
    table.upsert_packed(
        reports.industry_bundles(),
        lambda bundles: SECTOR_BUNDLING.unpack(bundles, "employed").withColumns(
            lineage_cols
        ),
        size=size_in_bytes(
            reports.spark, table_path(reports.data_dir, "industry_reports")
        ),
        tasks=estimate_task_count(reports.industry_deliveries()),
    )


def apply_corrections(
    spark: SparkSession, correction_dir: str, data_dir: str, store_dir: str
) -> DataFrame:
    """Upsert a directory of corrections into the stored industry table and return the full table.

    The first run bootstraps the table from ``industry_reports``. Aliases are resolved, and lines
    that match no official province are written to the `quarantine_table`. For each key, the last
    line of the latest file takes precedence, so reapplying a file is idempotent. ``action``
    indicates whether a row was ``kept`` as reported, ``updated`` or ``inserted``.
    """
    reports = Reports(spark, data_dir)
    table = industry_table(spark, store_dir)
    if not table.is_started():
        _bootstrap_from_reports(table, reports)

    parsed_df = parse_corrections(read_lines(spark, correction_dir))
    resolved_df = resolve_aliases(parsed_df, reports.table("province_aliases"))
    unofficial_reason = F.when(~F.col("is_official"), "the province is not official")
    validated_df = flag_official(resolved_df, reports.table("provinces")).withColumn(
        "reason", F.coalesce("reason", unofficial_reason)
    )
    valid_df, rejected_df = _split_valid_and_rejected(validated_df)
    quarantine_table(spark, store_dir).upsert(rejected_df)
    table.upsert(
        valid_df.withColumnRenamed("date", "quarter_start")
        .groupBy(*SERIES_QUARTER_KEY, "file_id")
        .agg(F.max_by("employed", "line_no").alias("employed"))
        .withColumn("was_reported", F.lit(False))
    )

    action = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.col("was_reported"), "updated")
        .otherwise("inserted")
    )
    return table.read().withColumn("action", action).drop("was_reported")
