"""Transformations on quarterly time series.

A panel has one row per series and quarter. Series length is bounded by the number of quarters, so
each window partition stays small regardless of how many series there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.aggregates import means, newest
from quartermill.functions.numbers import growth_pct, percent
from quartermill.functions.periods import add_quarters, quarter_index
from quartermill.model import YOUTH_AGE_GROUPS, YOUTH_COHORT, YOUTH_COUNTS
from quartermill.operators.skew import join_summary

QUARTERS_PER_YEAR = 4


def lag_rows(
    value_col: str, offset: int, series_keys: list[str], date_col: str = "quarter_start"
) -> Column:
    """Return the value ``offset`` rows earlier in the series, ignoring gaps between dates."""
    return F.lag(value_col, offset).over(
        Window.partitionBy(*series_keys).orderBy(date_col)
    )


def lag_periods(
    value_col: str, offset: int, series_keys: list[str], period_index: Column
) -> Column:
    """Return the value exactly ``offset`` periods earlier, or null if that period has no row."""
    lag_window = (
        Window.partitionBy(*series_keys)
        .orderBy(period_index)
        .rangeBetween(-offset, -offset)
    )
    return F.first(value_col).over(lag_window)


def lag_quarters(value_col: str, offset: int, series_keys: list[str]) -> Column:
    """Return the value exactly ``offset`` calendar quarters before ``quarter_start``."""
    return lag_periods(value_col, offset, series_keys, quarter_index("quarter_start"))


def share_within(value_col: str, group_keys: list[str]) -> Column:
    """Return a value as a percentage of its group total. The group must be of bounded size."""
    return percent(
        F.col(value_col), F.sum(value_col).over(Window.partitionBy(*group_keys))
    )


def annual_means(
    panel: DataFrame,
    series_keys: list[str],
    metrics: list[str],
    date_col: str = "quarter_start",
) -> DataFrame:
    """Average metrics over each calendar ``year`` and count its ``quarters``."""
    return panel.groupBy(*series_keys, F.year(date_col).alias("year")).agg(
        F.count("*").alias("quarters"), *means(metrics)
    )


def latest_snapshot(
    panel: DataFrame, scope: list[str], member_keys: list[str], value_col: str
) -> DataFrame:
    """Return each scope's values at its latest ``quarter_start`` with a non-null value.

    The quarter is chosen per scope, not per member. Each series is reduced to its latest row
    before the shuffle, which also removes duplicates. The first of ``member_keys`` is used for
    salting, so it should have the highest cardinality.
    """
    non_null_rows = panel.filter(F.isnotnull(value_col))
    latest_rows = non_null_rows.groupBy(*scope, *member_keys).agg(
        *newest("quarter_start", [value_col])
    )
    # Reference the value to prevent column pruning, so both join sides share one scan and shuffle.
    quarter = F.when(F.isnotnull(value_col), F.col("quarter_start"))
    latest_quarters = latest_rows.groupBy(scope).agg(
        F.max(quarter).alias("quarter_start")
    )
    return join_summary(
        latest_rows, latest_quarters, [*scope, "quarter_start"], salt_by=member_keys[0]
    )


def forward_fill(panel: DataFrame, series_keys: list[str]) -> DataFrame:
    """Forward-fill missing quarters between a series' rows and add ``source_quarter``."""
    series_window = Window.partitionBy(*series_keys).orderBy("source_quarter")
    index = quarter_index("source_quarter")
    return (
        panel.withColumnRenamed("quarter_start", "source_quarter")
        .withColumn(
            "_gap", F.coalesce(F.lead(index).over(series_window) - index - 1, F.lit(0))
        )
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
        .withColumn("quarter_start", add_quarters("source_quarter", F.col("_step")))
        .drop("_gap", "_step")
    )


def with_sector_metrics(
    panel: DataFrame, scope: list[str], value_col: str, date_col: str
) -> DataFrame:
    """Add each sector's year-over-year growth, quarterly share and latest rank within a scope.

    Growth uses a four-row lag. The rank is computed at the scope's latest date and copied to all
    the sector's rows; tied sectors get their average rank, rounded down. A scope has one row per
    sector and quarter, which bounds the size of its window partition.
    """
    # Window functions with the same partitioning and ordering are computed in one pass.
    rank_window = Window.partitionBy(*scope, date_col).orderBy(F.desc(value_col))
    series_window = Window.partitionBy(*scope, "sector").orderBy(date_col)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    is_latest = F.col(date_col) == F.max(date_col).over(Window.partitionBy(*scope))
    min_plus_max_rank = F.rank().over(rank_window) + F.count("*").over(rank_window)
    return (
        panel.withColumn("_is_latest", is_latest)
        .withColumns(
            {
                "_rank": F.when(
                    F.col("_is_latest"), F.floor(min_plus_max_rank / 2).cast("int")
                ),
                "_total": F.sum(value_col).over(rank_window.rowsBetween(*full_frame)),
            }
        )
        .withColumns(
            {
                "employed_yoy_growth": growth_pct(
                    F.col(value_col),
                    F.lag(value_col, QUARTERS_PER_YEAR).over(series_window),
                ),
                "sector_share_pct": percent(F.col(value_col), F.col("_total")),
                "rank_by_employment": F.max("_rank").over(
                    series_window.rowsBetween(*full_frame)
                ),
            }
        )
        .drop("_is_latest", "_rank", "_total")
    )


def youth_cohort(age_groups: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate the two youngest age groups. The rate is a ratio of sums, as a *fraction*."""
    return (
        age_groups.filter(F.col("age_group").isin(YOUTH_AGE_GROUPS))
        .groupBy(keys)
        .agg(
            *(
                F.coalesce(F.sum(count_col), F.lit(0.0)).alias(count_col)
                for count_col in YOUTH_COUNTS
            )
        )
        .withColumns(
            {
                "unemployment_rate": F.try_divide("unemployed", "labour_force"),
                "age_group": F.lit(YOUTH_COHORT),
            }
        )
    )
