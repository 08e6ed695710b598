"""CSV exports that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: a header, UTF-8, and quotes doubled inside quoted fields. Dates are ISO by default.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with the given schema, failing on a header mismatch or malformed record."""
    return spark.read.schema(schema).csv(
        folder,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        # A sentinel that matches no value preserves "" as an empty string; empty fields stay null.
        nullValue="\N{NULL}",
        **_CSV_OPTIONS,
    )


def export_csv(rows: DataFrame, folder: str, order: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as CSV files and read them back lazily.

    With ``order``, the rows are globally sorted when the files are read in name order. Each task
    writes its own file, which avoids a single-node bottleneck.
    """
    (rows.orderBy(*order) if order else rows).write.csv(
        folder, mode="overwrite", **_CSV_OPTIONS
    )
    return read_csv(rows.sparkSession, folder, rows.schema)
