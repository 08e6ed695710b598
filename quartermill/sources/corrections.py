"""Strict line-by-line parsing of CSV corrections to sector employment.

Spark's CSV reader repairs misplaced quotes, cannot reject a single file for a bad header and has
no line numbers. Corrections need strict quoting, per-file rejection and line numbers, so lines are
read as text and validated with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.text import to_number, trim
from quartermill.sources.folders import (
    EMPTY,
    MISNAMED,
    files_without_rows,
    is_upload_table,
    source_file,
    text_file_ids,
)
from quartermill.sources.tables import SCHEMAS
from quartermill.storage import checkpoint_df, stage

CORRECTION_SCHEMA = {
    "sector": "string",
    "province": "string",
    "date": "date",
    "employed": "double",
}
HEADER = ",".join(CORRECTION_SCHEMA)

# Placeholders that a submitter uses to withdraw a value.
WITHHELD_MARKERS = ["", "."]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_QUARTER_START_PATTERN = r"\A(?!0000)[0-9]{4}-(?:01|04|07|10)-01\z"
_FILE_COLUMNS = ["file_id", "territory_id", "file_name"]


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _file_rejection_reason(first_line: Column) -> Column:
    """Return the file-level rejection reason, or null. ``first_line`` is null for an empty file."""
    has_header = _strip_carriage_return(first_line).isin(
        HEADER, _BYTE_ORDER_MARK + HEADER
    )
    return (
        F.when(F.isnull("file_id") | F.isnull("territory_id"), MISNAMED)
        .when(first_line.isNull(), EMPTY)
        .when(~has_header, f"the header is not {HEADER}")
        .alias("file_problem")
    )


def split_upload_lines(files: DataFrame) -> DataFrame:
    """Explode ``csv_files``-style rows into numbered lines with any file-level rejection reason."""
    return (
        files.withColumn("lines", F.split(F.nullif("file_text", F.lit("")), "\n"))
        .select(*_FILE_COLUMNS, _file_rejection_reason(F.get("lines", 0)), "lines")
        .select(
            *_FILE_COLUMNS,
            "file_problem",
            F.posexplode_outer("lines").alias("line_no", "line"),
        )
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder into the `split_upload_lines` format, splitting large files across tasks.

    A task only sees the line order within its own block. A summary with one row per block
    provides the block's line offset and the validation result for the file's header.
    """
    scan = spark.read.schema("line string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    lines = stage(
        scan.select(
            source_file(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "line",
        ),
        "lines",
    )
    block_stats = checkpoint_df(
        lines.groupBy("file_name", "block").agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    line_offset = F.sum("lines").over(file_window) - F.col("lines")
    block_metadata = (
        block_stats.unionByName(
            files_without_rows(scan, block_stats), allowMissingColumns=True
        )
        .withColumns(text_file_ids())
        .withColumns(
            {"header": F.first("first_line").over(file_window), "before": line_offset}
        )
        .select(
            *_FILE_COLUMNS,
            "block",
            _file_rejection_reason(F.col("header")),
            "before",
            "first_serial",
        )
    )
    # Every line matches a block; the left join only prevents Spark from broadcasting the lines.
    return (
        lines.join(block_metadata, ["file_name", "block"], "left")
        .withColumn(
            "line_no", F.col("before") + F.col("serial") - F.col("first_serial") + 1
        )
        .unionByName(block_metadata.filter(F.isnull("block")), allowMissingColumns=True)
        .select(*_FILE_COLUMNS, "file_problem", "line_no", "line")
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a folder of CSV files or from the ``csv_files`` table."""
    if is_upload_table(location):
        return split_upload_lines(
            spark.read.schema(SCHEMAS["csv_files"]).parquet(location)
        )
    return read_folder_lines(spark, location)


def _field_text(index: int) -> Column:
    field = F.get("fields", index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return trim(F.when(field.startswith('"'), unquoted).otherwise(field))


def parse_corrections(lines: DataFrame) -> DataFrame:
    """Parse lines into `CORRECTION_SCHEMA` columns; ``reason`` is null unless a line is rejected.

    A rejected file produces a single row with a null ``line_no``.
    """
    is_data_line = (F.col("line_no") > 1) & (F.col("line") != "")
    is_first_row = F.isnull("line_no") | (F.col("line_no") == 1)
    is_valid_file = F.isnull("file_problem")

    parsed_fields = {
        "sector": F.col("sector"),
        "province": F.col("province"),
        "date": F.when(F.col("date").rlike(_QUARTER_START_PATTERN), F.col("date")),
        "employed": to_number(F.col("employed")),
    }
    line_rejection_reason = (
        F.when(
            ~F.col("line").rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "a quote is misplaced",
        )
        .when(
            F.size("fields") != len(CORRECTION_SCHEMA), "the number of fields is wrong"
        )
        .when(F.col("sector") == "", "the sector is empty")
        .when(F.col("province") == "", "the province is empty")
        .when(parsed_fields["date"].isNull(), "the date is not a quarter's first day")
        .when(
            parsed_fields["employed"].isNull()
            & ~F.col("employed").isin(WITHHELD_MARKERS),
            "employed is not a number",
        )
    )
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return (
        lines.withColumn("line", _strip_carriage_return(F.col("line")))
        .filter(F.when(is_valid_file, is_data_line).otherwise(is_first_row))
        .withColumn("fields", fields)
        .withColumns(
            {name: _field_text(index) for index, name in enumerate(CORRECTION_SCHEMA)}
        )
        .select(
            *_FILE_COLUMNS,
            F.when(is_valid_file, F.col("line_no")).alias("line_no"),
            "line",
            F.coalesce("file_problem", line_rejection_reason).alias("reason"),
            *(
                parsed_fields[name].cast(dtype).alias(name)
                for name, dtype in CORRECTION_SCHEMA.items()
            ),
        )
    )
