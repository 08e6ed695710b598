"""Shuffle helpers that keep partitions balanced when keys are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.session import session_settings
from quartermill.storage import scratch_folder

# Rows can be megabytes long, so row groups are kept small enough for any task to buffer.
_STAGING_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SALT = "_salt"

MAX_BROADCAST_ITEMS = 1_000_000


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    Later steps read the stored table, so losing an executor recomputes at most the current step.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    with session_settings(spark, _FREE_SHUFFLE_FILES):
        df.write.options(**_STAGING_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is within `MAX_BROADCAST_ITEMS`.

    Size is the row count, or the total number of elements in ``array_col`` if given. Broadcasting
    avoids shuffling the texts joined to the table. Above the limit, they are shuffled by doc_id.
    """
    count = (
        df.agg(F.sum(F.size(array_col)) if array_col else F.count("*")).first()[0] or 0
    )
    return F.broadcast(df) if count <= MAX_BROADCAST_ITEMS else df


def choose_num_partitions(df: DataFrame, total: int, per_partition: int) -> int:
    """Return the partition count for ``total`` units of work, with at least one per core."""
    return max(
        -(-total // per_partition), df.sparkSession.sparkContext.defaultParallelism
    )


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        _SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)).cast("int")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, salting the join key to spread hot keys across all partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. ``df`` is scanned twice and should be cheap to read.
    """
    salted = _add_salt(df, salt_cols)
    salted_lookup = salted.select(join_key, _SALT).distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregations: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a whole group to one task.

    Each aggregation is ``(F.sum, F.min or F.max, column)``. The final merge for a group reads only
    one partial aggregate per salt. ``df`` is scanned twice and should be cheap to read.
    """
    salted = _add_salt(df, salt_cols)
    partial_aggs = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(final_aggs, [*keys, _SALT]).drop(_SALT)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent (start, stop) rows into sorted ``spans``."""
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    return (
        spans.withColumn("opens", new_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy("doc_id", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )
