"""The ten fact tables of each territory's merged history, updated as workbooks arrive.

Each workbook is decoded once, on arrival. A micro-batch rebuilds only the territories with new
uploads, and reads only the sheets that are the latest source for at least one period. That set is
bounded by the number of periods, not the number of releases. Superseded sheets are retained,
because a corrected upload may omit a period, which then falls back to an older release.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.aggregates import newest
from quartermill.model import RELEASE_KEY, TERRITORY_KEY
from quartermill.operators.crosstab import SECTION_KEY, CrossTabs
from quartermill.operators.forecast import TWO_YEAR_HORIZON
from quartermill.plans.facts.catalog import FACTS, build_facts_concurrently, fact_schema
from quartermill.plans.facts.sheets import plan_fact_steps
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.layout import SHEETS
from quartermill.sources.workbooks import kind_of_sheet, workbooks_in_hand
from quartermill.storage import cached
from quartermill.streaming.live_table import LiveSummary
from quartermill.streaming.workbooks import LiveWorkbooks

# Each territory's facts are hash-partitioned across this many stored rows to limit row size.
NUM_SLICES = 16

_UPLOAD_KEY = [*RELEASE_KEY, "file_id"]
_CELL_KEY = ["sheet", "row_no", "col_no"]
_UPLOAD_DDL = "territory_id bigint, release_id bigint, file_id bigint"
_CELL_DDL = "sheet string, row_no int, col_no int, cell_text string"


def _pack_into_slices(
    territories: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per territory and slice, even if empty, with an array column per fact table."""
    slices = territories.withColumn("slice", F.explode(F.lit(list(range(NUM_SLICES)))))
    for name, fact_df in facts.items():
        fact_structs = fact_df.to(fact_schema(name, TERRITORY_KEY)).select(
            *TERRITORY_KEY,
            F.pmod(F.hash(*FACTS[name].key), F.lit(NUM_SLICES)).alias("slice"),
            F.struct(*fact_schema(name, []).names).alias(name),
        )
        slices = slices.unionByName(fact_structs, allowMissingColumns=True)
    array_cols = (F.collect_list(name).alias(name) for name in facts)
    return slices.groupBy(*TERRITORY_KEY, "slice").agg(*array_cols)


@dataclass(frozen=True, kw_only=True)
class LiveMergedFacts(LiveWorkbooks, LiveSummary):
    """Streaming `build_merged_facts` over the landing directory, independent of arrival order.

    A single upsert replaces all of a territory's slices, so its ten fact tables update atomically
    and rows no longer present in any release are removed. Changes to the layout, province list or
    horizon take effect for a territory on its next readable upload.
    """

    horizon: int = TWO_YEAR_HORIZON

    result_key = [*TERRITORY_KEY, "slice"]
    result_schema = "territory_id bigint, slice int, " + ", ".join(
        f"{name} array<struct<{fact.columns}>>" for name, fact in FACTS.items()
    )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:

            def cache(rows: DataFrame, label: str = "") -> DataFrame:
                return stack.enter_context(cached(rows))

            affected_territories = (
                self._take_in(batch_df).select(TERRITORY_KEY).distinct()
            )
            cells = self._cells.read_matching(
                cache(self.sheets_in_force(affected_territories))
            )
            crosstabs = CrossTabs(cache(cells.drop("file_id")), self.layout).merged()
            steps = plan_fact_steps(crosstabs, self.provinces, self.horizon, cache)
            facts = build_facts_concurrently(self.spark, steps, lambda _, df: df)
            self._restate(_pack_into_slices(affected_territories, facts), batch_id)

    def tables(self) -> dict[str, DataFrame]:
        """Return the ten fact tables by name, all as of the same completed batch."""
        slices = self.read()
        return {name: slices.select(*TERRITORY_KEY, F.inline(name)) for name in FACTS}

    def sheets_in_force(self, territories: DataFrame) -> DataFrame:
        """Return the release, ``file_id`` and ``sheet`` of the territories' current source sheets."""
        headers = self._uploads.read_matching(territories).select(
            *_UPLOAD_KEY, F.inline("headers")
        )
        return (
            CrossTabs(headers, self.layout)
            .headers()
            .filter(F.col("status") == "used")
            .groupBy(*TERRITORY_KEY, *SECTION_KEY, "period_start")
            .agg(*newest("release_id", ["file_id"]))
            .select(*_UPLOAD_KEY, "sheet")
            .distinct()
        )

    def _take_in(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch's cells before the uploads that reference them, and return the uploads."""
        with workbooks_in_hand(batch_df, SHEETS) as workbooks:
            self._rejected.upsert(workbooks.rejected())
            crosstabs = CrossTabs(self._cells.upsert(workbooks.cells()), self.layout)
            row_no = F.col("header_row").alias("row_no")
            header_rows = crosstabs.form(lambda layout: layout.select("sheet", row_no))
            headers = (
                crosstabs.cells.join(header_rows, ["sheet", "row_no"], "left_semi")
                .groupBy(*_UPLOAD_KEY, kind_of_sheet(F.col("sheet")).alias("kind"))
                .agg(F.collect_list(F.struct(*_CELL_KEY, "cell_text")).alias("headers"))
            )
            latest_uploads = workbooks.current().join(
                headers, [*_UPLOAD_KEY, "kind"], "left"
            )
            return self._uploads.upsert(latest_uploads)

    @cached_property
    def _cells(self) -> KeyedTable:
        """The cells of all readable uploads, bucketed by upload to avoid territory skew."""
        return self._table(
            "cells",
            schema=f"{_UPLOAD_DDL}, {_CELL_DDL}",
            key=[*_UPLOAD_KEY, *_CELL_KEY],
            merge=[F.max("cell_text").alias("cell_text")],
            bucket_by=_UPLOAD_KEY,
        )

    @cached_property
    def _uploads(self) -> KeyedTable:
        """The latest readable upload of each release and kind, with its header cells."""
        return self._table(
            "uploads",
            schema=f"{_UPLOAD_DDL}, kind string, headers array<struct<{_CELL_DDL}>>",
            key=[*RELEASE_KEY, "kind"],
            merge=newest("file_id", ["headers"]),
        )
