"""Suffix and longest common prefix (LCP) arrays over line ids, using only built-in Spark functions.

Prefix doubling (Manber and Myers 1990) ranks suffixes by successively longer prefixes: a suffix's
new key is its rank followed by the ranks at later offsets. Each sort is a range shuffle that breaks
ties by position, which avoids skew even if a third of all suffixes are equal. State is carried
across partition boundaries in a summary table with one row per partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.shuffles import materialise

POSITION_COLUMNS = ["doc_id", "line_no"]


def _sort_by_prefix(ranked: DataFrame, stride: int, width: int) -> DataFrame:
    """Sort suffixes by ``width`` ranks, ``stride`` lines apart; ``place`` records the order."""
    segment_window = Window.partitionBy("doc_id", "stretch").orderBy("line_no")
    ranks = (
        F.lead("rank", step * stride).over(segment_window) for step in range(width)
    )
    sort_cols = ["rank", "key", *POSITION_COLUMNS]
    return materialise(
        ranked.withColumn("key", F.array_compact(F.array(*ranks)))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        ),
        "line-suffixes",
    )


def _rerank(sorted_suffixes: DataFrame) -> DataFrame:
    """Rank each suffix by its key's minimum ``place``, which may be in an earlier partition."""
    last_key = F.max(F.struct("key", (-F.col("place")).alias("first"))).alias("last")
    boundary_keys = (
        sorted_suffixes.groupBy("task")
        .agg(last_key)
        .groupBy("last.key")
        .agg((-F.max("last.first")).alias("first_place"))
    )
    first_in_partition = F.min("place").over(Window.partitionBy("task", "key"))
    return (
        sorted_suffixes.join(F.broadcast(boundary_keys), "key", "left")
        .withColumn("rank", F.coalesce("first_place", first_in_partition))
        .drop("key", "task", "place", "first_place")
    )


def _with_previous(sorted_suffixes: DataFrame) -> DataFrame:
    """Add a ``previous`` column with each suffix's predecessor in the suffix array."""
    suffix = F.struct(*POSITION_COLUMNS, "rest", "key")
    boundary_suffixes = (
        sorted_suffixes.groupBy("task")
        .agg(F.max_by(suffix, "place").alias("last"))
        .select("task", F.lag("last").over(Window.orderBy("task")).alias("handed_on"))
    )
    previous_in_partition = F.lag(suffix).over(
        Window.partitionBy("task").orderBy("place")
    )
    return sorted_suffixes.join(F.broadcast(boundary_suffixes), "task").withColumn(
        "previous", F.coalesce(previous_in_partition, "handed_on")
    )


def _common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the common prefix length of two rank arrays, or 0 if either is null."""
    matches = F.array_append(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.coalesce(F.array_position(matches, False) - 1, F.lit(0))


def _with_lcp(sort_passes: list[tuple[int, DataFrame]]) -> DataFrame:
    """Compute each suffix's LCP with its predecessor, using the sort passes from coarse to fine."""
    *earlier_passes, (stride, sorted_suffixes) = sort_passes
    max_lcp = F.least("rest", "previous.rest")
    pairs = _with_previous(sorted_suffixes).withColumn(
        "lcp", F.least(max_lcp, stride * _common_prefix_length("key", "previous.key"))
    )
    for stride, sorted_suffixes in reversed(earlier_passes):
        keys = sorted_suffixes.select(*POSITION_COLUMNS, "key")
        for qualifier, key_col in (("", "own_key"), ("previous.", "other_key")):
            doc_id, line_no = (
                F.col(qualifier + col_name) for col_name in POSITION_COLUMNS
            )
            join_keys = {"at_doc": doc_id, "at_line": line_no + F.col("lcp")}
            pairs = pairs.withColumns(join_keys).join(
                keys.toDF(*join_keys, key_col), list(join_keys), "left"
            )
        extended_lcp = F.col("lcp") + stride * _common_prefix_length(
            "own_key", "other_key"
        )
        pairs = pairs.withColumn("lcp", F.least(max_lcp, extended_lcp)).drop(
            "own_key", "other_key"
        )
    return pairs


def suffix_array(lines: DataFrame, doublings_per_sort: int) -> DataFrame:
    """Build a suffix array from (doc_id, line_no, line_id) rows, passing other columns through.

    A suffix ends at the first gap in line_no. ``place`` increases monotonically in suffix order,
    within and across partitions (``task``). ``lcp`` is the number of leading lines shared with the
    previous suffix. One sort can do several doublings by comparing more ranks at once
    (Dementiev et al. 2008).
    """
    width = 2**doublings_per_sort
    doc_window = Window.partitionBy("doc_id").orderBy("line_no")
    last_line = F.max("line_no").over(Window.partitionBy("doc_id", "stretch"))
    ranked = materialise(
        lines.withColumnRenamed("line_id", "rank")
        .withColumn("stretch", F.col("line_no") - F.row_number().over(doc_window))
        .withColumn("rest", last_line - F.col("line_no") + 1),
        "line-stretches",
    )
    max_suffix_length = ranked.agg(F.max("rest")).first()[0] or 0
    stride = width
    sort_passes = [(1, _sort_by_prefix(ranked, 1, width))]
    while stride < max_suffix_length:
        sort_passes.append(
            (stride, _sort_by_prefix(_rerank(sort_passes[-1][1]), stride, width))
        )
        stride *= width
    passthrough_cols = [name for name in lines.columns if name != "line_id"]
    return materialise(
        _with_lcp(sort_passes).select(*passthrough_cols, "task", "place", "lcp"),
        "line-prefixes",
    )


def with_lcp_intervals(suffixes: DataFrame, depths: dict[str, int]) -> DataFrame:
    """Add an LCP interval id column for each depth.

    An interval groups adjacent suffixes that share at least that many leading lines. Its id is the
    ``place`` of its first suffix.
    """
    interval_starts = {
        name: F.when(F.col("lcp") < depth, F.col("place"))
        for name, depth in depths.items()
    }
    preceding_window = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    latest_starts = (F.max(name).over(preceding_window).alias(name) for name in depths)
    open_intervals = (
        suffixes.groupBy("task")
        .agg(*(F.max(start).alias(name) for name, start in interval_starts.items()))
        .select("task", F.struct(*latest_starts).alias("open"))
    )
    running_window = (
        Window.partitionBy("task")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_ids = {
        name: F.coalesce(F.max(start).over(running_window), f"open.{name}")
        for name, start in interval_starts.items()
    }
    return (
        suffixes.join(F.broadcast(open_intervals), "task")
        .withColumns(interval_ids)
        .drop("open")
    )
