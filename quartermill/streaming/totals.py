"""Streaming totals over immutable employment rows that may be delivered more than once."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.model import SECTOR_QUARTER_KEY
from quartermill.operators.bundles import BUNDLE_COLUMNS, OVERFLOW_COL
from quartermill.sinks.keyed_table import KeyedTable, Summary
from quartermill.sources.reports import SECTOR_BUNDLING, bundle_industry
from quartermill.sources.tables import SCHEMAS
from quartermill.streaming.live_table import RecomputedSummary


class LiveSectorTotals(RecomputedSummary):
    """Each territory's employment per sector and quarter, from ``industry_reports`` files.

    Deduplication needs state for every row ever seen. This is the largest feed, and a table of
    bundles is far smaller and faster than one state store entry per row.
    """

    group = ["quarter_start", "territory_id"]
    result_key = SECTOR_QUARTER_KEY
    result_schema = (
        "territory_id bigint, sector string, quarter_start date, provinces bigint, "
        "withheld bigint, employed double"
    )

    def updates(self) -> DataFrame:
        return self._arrivals(SCHEMAS["industry_reports"])

    def record(self, batch_df: DataFrame) -> DataFrame:
        return self.figures.upsert(bundle_industry(batch_df), is_unique=True)

    @cached_property
    def figures(self) -> KeyedTable:
        return self._table(
            "figures",
            schema=(
                "territory_id bigint, province string, quarter_start date, "
                f"{BUNDLE_COLUMNS}, employed array<double>"
            ),
            key=[*self.group, "province", OVERFLOW_COL],
            merge=SECTOR_BUNDLING.aggregates("employed", employed=F.max),
        )

    def recompute(self, affected_groups: DataFrame) -> DataFrame:
        return self.figures.read_matching(
            affected_groups, Summary(self.summarise, "sector")
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        # Aggregate across provinces while sectors are still bundled, then unpack only the totals.
        totals = df.groupBy(*self.group, OVERFLOW_COL).agg(
            SECTOR_BUNDLING.row_counts().alias("provinces"),
            *SECTOR_BUNDLING.aggregates("employed", known=F.count, employed=F.sum),
        )
        return SECTOR_BUNDLING.unpack(totals, "provinces", "known", "employed").select(
            *self.result_key,
            "provinces",
            (F.col("provinces") - F.col("known")).alias("withheld"),
            "employed",
        )
