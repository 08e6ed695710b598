"""Helpers for handling data skew: one territory may hold a third of all rows.

Plain window functions are reserved for groups bounded by the calendar or the sheet layout, such as
one province's quarters. Use these helpers for groups that grow with the data.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.operators.bloom import may_be_among
from quartermill.storage import checkpoint_df

# Maximum number of rows per group to sort in a single task.
MAX_GROUP_ROWS = 100_000

# Target number of unpacked rows per sort or aggregation task.
ROWS_PER_TASK = 500_000

# Maximum number of group keys to broadcast, checked against an actual count.
MAX_BROADCAST_GROUPS = 200_000

# The low four bits of a hash, giving 16 salt values.
_SALT_MASK = 0b1111

type Step = Callable[[DataFrame], DataFrame]


def estimate_task_count(rows: DataFrame) -> int:
    """Count rows that will be shuffled in packed form and return the task count for unpacking them.

    Adaptive query execution (AQE) sizes tasks by packed bytes, which gives each far too many rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: list[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a one-row-per-group summary back onto the group's rows, using a salted join.

    A summary produced by ``groupBy`` is already partitioned on the join key, and AQE does not split
    skewed partitions of such a join. Salting distributes each group by ``salt_by`` and forces a
    shuffle on both sides, which AQE can then split further.
    """
    salted = rows.withColumn("_salt", F.hash(salt_by).bitwiseAND(_SALT_MASK))
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_MASK)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def filter_groups(
    rows: DataFrame, group_keys: DataFrame, salt_by: str, summarise: Step | None = None
) -> DataFrame:
    """Filter rows to unique, checkpointed ``group_keys``: broadcast join if few, else salted join.

    If given, the per-group transform ``summarise`` is applied to the matching rows. Its output must
    include the key columns and ``salt_by``. With too many keys to broadcast, it runs on the rows
    that pass a Bloom filter, and only its output is shuffled for the join.
    """
    key_cols = group_keys.columns
    key_count = group_keys.count()
    if key_count <= MAX_BROADCAST_GROUPS:
        matched = rows.join(F.broadcast(group_keys), key_cols, "left_semi")
        return summarise(matched) if summarise else matched
    if summarise:
        # Cast the keys, because equal values of different types can hash differently.
        cast_keys = group_keys.select(
            *(F.col(c).cast(rows.schema[c].dataType) for c in key_cols)
        )
        rows = summarise(rows.filter(may_be_among(cast_keys, key_cols, key_count)))
    return join_summary(rows, group_keys, key_cols, salt_by)


def route_by_group_size(
    rows: DataFrame,
    group_cols: list[str],
    max_rows: int,
    default_step: Step,
    skewed_step: Step,
) -> DataFrame:
    """Apply ``default_step`` to groups of at most ``max_rows`` rows and ``skewed_step`` to the rest.

    Both steps must produce equivalent results. ``rows`` is read more than once, so checkpoint it
    first if it is expensive to compute. Group keys must not be null.
    """
    skewed_keys = checkpoint_df(
        rows.groupBy(group_cols)
        .count()
        .filter(F.col("count") > max_rows)
        .select(group_cols)
    )
    skewed_count = skewed_keys.count()
    if skewed_count == 0:
        return default_step(rows)
    if skewed_count <= MAX_BROADCAST_GROUPS:
        skewed_keys = F.broadcast(skewed_keys)
    return default_step(rows.join(skewed_keys, group_cols, "left_anti")).unionByName(
        skewed_step(rows.join(skewed_keys, group_cols, "left_semi"))
    )
