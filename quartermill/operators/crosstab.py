"""Unpivot cross-tab sheets into tidy rows, driven by a layout table.

A sheet has periods as columns and subjects as rows. The cells under one header are first
aggregated into a single row, which deduplicates them before the shuffle and is bounded in size by
the layout. These period columns are then joined to the layout, so a blank cell still yields a
reading.

A territory's province names are joined to its period columns as one small map before the columns
are expanded, so readings are never shuffled by territory.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.functions.aggregates import collect_map, newest, pivot_columns
from quartermill.functions.periods import period_from_label
from quartermill.functions.text import to_number
from quartermill.model import RELEASE_KEY, TERRITORY_KEY
from quartermill.operators.skew import join_summary, estimate_task_count

# A section is the part of a sheet that shares one header row.
SECTION_KEY = ["sheet", "header_row"]
_EXTENT_COLUMNS = ["axis", "first_col", "last_col"]

# The ``province_no`` of layout rows that cover a whole territory.
WHOLE_TERRITORY = 0

# A layout describes a printed form and usually has a few hundred rows. Above this limit it is
# shuffled instead of broadcast.
MAX_BROADCAST_LAYOUT_ROWS = 100_000

type Parser = Callable[[Column], Column]


def _in_range() -> Column:
    return F.col("col_no").between(F.col("first_col"), F.col("last_col"))


@cache
def _header_period() -> Column:
    """Parse a header cell's period. The expression is large, so it is cached across extracts."""
    is_header = F.col("row_no") == F.col("header_row")
    return F.when(is_header, period_from_label(F.col("cell_text"), F.col("axis")))


def _max_over_period(value: Column) -> Column:
    return F.max(value).over(
        Window.partitionBy(*RELEASE_KEY, *SECTION_KEY, "period_start")
    )


def _is_superseded_column(eligible_col_no: Column) -> Column:
    """Check whether a later column has the same quarter. Duplicate year columns are all kept."""
    return (F.col("axis") == "quarter") & (
        F.col("col_no") < _max_over_period(eligible_col_no)
    )


def _latest_per_position(period_columns: DataFrame) -> DataFrame:
    """Keep the latest column per period and position, treating the result as a single release.

    This bounds a territory's row count by the calendar and the layout, regardless of its number of
    releases. ``release_id`` is set to the territory id and ``printed_in`` holds the source release.
    """
    return (
        period_columns.groupBy(
            *TERRITORY_KEY, *SECTION_KEY, "axis", "period_start", "col_no"
        )
        .agg(*newest("release_id", ["values"]))
        .withColumns(
            {"printed_in": F.col("release_id"), "release_id": F.col("territory_id")}
        )
    )


def _latest_per_period(period_columns: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by territory, sheet and period, and keep each period's latest release."""
    period_key = [*TERRITORY_KEY, "sheet", "period_start"]
    release_window = Window.partitionBy(*period_key, "header_row").orderBy(
        F.desc("release_id")
    )
    ranked = period_columns.repartition(num_partitions, *period_key).withColumn(
        "age", F.rank().over(release_window)
    )
    return ranked.filter(F.col("age") == 1).drop("age")


@dataclass(frozen=True)
class CrossTabs:
    """Sheet cells from any number of releases, with the layout that locates their values.

    ``cells`` and ``layout`` follow the ``sheet_cells`` and ``sheet_layouts`` table schemas.
    """

    cells: DataFrame
    layout: DataFrame
    provinces: DataFrame | None = None
    keeps_totals: bool = False
    merges_releases: bool = False
    orders_releases: bool = False
    drops_superseded: bool = False
    # The province_no of each layout row, collected up to one row past the broadcast limit.
    _positions: list[int] | None = None

    def __post_init__(self) -> None:
        if self._positions is None:
            rows = self.layout.select("province_no").take(MAX_BROADCAST_LAYOUT_ROWS + 1)
            object.__setattr__(self, "_positions", [position for (position,) in rows])

    @property
    def has_small_layout(self) -> bool:
        """Whether the layout was counted as small enough to broadcast."""
        return len(self._positions) <= MAX_BROADCAST_LAYOUT_ROWS

    def sheets(self, *names: str) -> Self:
        """Filter to the given sheets; the predicate is pushed down to the cell scan."""
        sheet_filter = F.col("sheet").isin(*names)
        return replace(
            self,
            cells=self.cells.filter(sheet_filter),
            layout=self.layout.filter(sheet_filter),
        )

    def rows(self, condition: Column) -> Self:
        """Filter the layout rows by a condition; cells of excluded rows are never shuffled."""
        return replace(self, layout=self.layout.filter(condition))

    def named(self, provinces: DataFrame, keep_totals: bool = False) -> Self:
        """Add ``province`` to readings and records, dropping positions with no matching province.

        Territory totals are also dropped, unless ``keep_totals`` keeps them with a null province.
        """
        return replace(self, provinces=provinces, keeps_totals=keep_totals)

    def merged(self) -> Self:
        """Merge all releases of a territory when producing readings and records.

        Each period comes from the latest release that contains it, including blank cells. Periods
        omitted from later releases are retained.
        """
        return replace(self, merges_releases=True)

    def current(self) -> Self:
        """Read each period only from the latest release containing it, keeping that release's id.

        Partitions hold whole periods of a sheet and are sized for the expanded data. Grouping
        readings within a territory, sheet and period then needs no shuffle.
        """
        return replace(self, drops_superseded=True)

    def in_order(self) -> Self:
        """Range-partition by release across all shuffle partitions before expanding to readings.

        Sorting the readings by release then needs no shuffle. This also stops AQE from coalescing
        partitions based on the small size of the unexpanded period columns.
        """
        return replace(self, orders_releases=True)

    def form(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Transform the layout for a join; if it is small, use one partition and broadcast it."""
        if self.has_small_layout:
            return F.broadcast(transform(self.layout.coalesce(1)))
        return transform(self.layout)

    def printed(self, provinces: DataFrame) -> DataFrame:
        """Keep the provinces whose ``province_no`` appears in the layout."""
        candidates = provinces.filter(F.col("province_no") != WHOLE_TERRITORY)
        if self.has_small_layout:
            return candidates.filter(F.col("province_no").isin(set(self._positions)))
        return candidates.join(self.layout, "province_no", "left_semi")

    def with_names(self, df: DataFrame, provinces: DataFrame) -> DataFrame:
        """Add ``names`` to release rows: a map from layout positions to official province names."""
        names = collect_map("province_no", "province").alias("names")
        territory_names = self.printed(provinces).groupBy(TERRITORY_KEY).agg(names)
        return join_summary(
            df, territory_names, TERRITORY_KEY, salt_by="release_id", how="left"
        )

    def headers(self) -> DataFrame:
        """Return every header cell with its ``axis``, ``period_start`` and ``status``.

        The status is ``unparsed``, ``out_of_range``, ``repeated`` or ``used``.
        """
        sections = self.form(
            lambda layout: layout.select(*SECTION_KEY, *_EXTENT_COLUMNS).distinct()
        )
        status = (
            F.when(F.col("period_start").isNull(), "unparsed")
            .when(~_in_range(), "out_of_range")
            .when(
                _is_superseded_column(F.when(_in_range(), F.col("col_no"))), "repeated"
            )
            .otherwise("used")
        )
        return (
            self.cells.filter(F.col("col_no") > 1)
            .withColumnRenamed("row_no", "header_row")
            .join(sections, SECTION_KEY)
            .distinct()
            .withColumn(
                "period_start", period_from_label(F.col("cell_text"), F.col("axis"))
            )
            .withColumn("status", status)
            .drop("first_col", "last_col")
        )

    def readings(self, parse: Parser = to_number) -> DataFrame:
        """Return one row per release, layout row and period column.

        ``value`` is the cell text converted by ``parse``, or null if the cell is missing.
        """
        layout_rows = self.form(lambda layout: layout.drop(*_EXTENT_COLUMNS))
        return (
            self._look_up_names(
                self._period_columns(parse).join(layout_rows, SECTION_KEY)
            )
            .withColumn("value", F.try_element_at("values", "row_no"))
            .drop("values", "header_row")
        )

    def records(self, metrics: list[str]) -> DataFrame:
        """Return one row per release, layout block and ``date``, with a column per metric.

        A block is the layout rows of one section that share ``province_no`` and ``category``.
        """
        filtered = self.rows(F.col("metric").isin(metrics))
        block_key = [*SECTION_KEY, "province_no", "category"]
        pivot_exprs = pivot_columns("metric", metrics, "row_no")
        blocks = filtered.form(
            lambda layout: layout.groupBy(block_key).agg(*pivot_exprs)
        )
        return (
            self._look_up_names(
                filtered._period_columns(to_number).join(blocks, SECTION_KEY)
            )
            .withColumns(
                {metric: F.try_element_at("values", metric) for metric in metrics}
            )
            .withColumnRenamed("period_start", "date")
            .drop(*SECTION_KEY, "col_no", "values")
        )

    def _look_up_names(self, df: DataFrame) -> DataFrame:
        if self.provinces is None:
            return df
        keep_condition = F.isnotnull("province")
        if self.keeps_totals:
            keep_condition |= F.col("province_no") == WHOLE_TERRITORY
        with_province = df.withColumn(
            "province", F.try_element_at("names", "province_no")
        )
        return with_province.filter(keep_condition).drop("names")

    def _period_columns(self, parse: Parser) -> DataFrame:
        """Return one row per period column, with ``values`` mapping row numbers to parsed cells."""
        row_no = F.explode(F.array("header_row", "row_no")).alias("row_no")
        rows_to_read = self.form(
            lambda layout: layout.select(
                *SECTION_KEY, row_no, *_EXTENT_COLUMNS
            ).distinct()
        )
        period_columns = (
            self.cells.join(rows_to_read, ["sheet", "row_no"])
            .filter(_in_range())
            .withColumns(
                {"period_start": _header_period(), "value": parse(F.col("cell_text"))}
            )
            .groupBy(*RELEASE_KEY, *SECTION_KEY, "axis", "col_no")
            .agg(
                F.max("period_start").alias("period_start"),
                collect_map("row_no", "value").alias("values"),
            )
            .filter(F.col("period_start").isNotNull())
        )
        if self.merges_releases:
            period_columns = _latest_per_position(period_columns)
        if self.provinces is not None:
            period_columns = self.with_names(period_columns, self.provinces)
        # A release's size is now bounded by the layout. Co-locating its rows in one partition lets
        # every later window and aggregation within a release run without another shuffle.
        if self.orders_releases:
            num_partitions = int(
                period_columns.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            period_columns = period_columns.repartitionByRange(
                num_partitions, *RELEASE_KEY
            )
        elif self.drops_superseded:
            period_columns = _latest_per_period(
                period_columns, estimate_task_count(self.cells)
            )
        else:
            period_columns = period_columns.repartition(*RELEASE_KEY)
        if self.merges_releases:
            release = F.col("printed_in")
            period_columns = period_columns.withColumn(
                "is_newest", release == _max_over_period(release)
            )
            period_columns = period_columns.filter("is_newest").drop(
                "is_newest", "printed_in"
            )
        return (
            period_columns.withColumn(
                "replaced", _is_superseded_column(F.col("col_no"))
            )
            .filter(~F.col("replaced"))
            .drop("replaced", "axis")
        )
