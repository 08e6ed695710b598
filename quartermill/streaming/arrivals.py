"""Monitor the arrival lag of each territory's labour reports."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.periods import add_quarters
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.tables import SCHEMAS
from quartermill.streaming.live_table import RecomputedSummary

# A report is late if it arrives more than this many days after its quarter ends.
DUE_DAYS = 90


class LiveArrivalMonitor(RecomputedSummary):
    """Monthly report counts and arrival lag per territory, from ``labour_reports`` files."""

    group = ["month_start", "territory_id"]
    result_key = ["territory_id", "month_start"]
    result_schema = (
        "territory_id bigint, month_start date, reports bigint, late_reports bigint, "
        "max_lag_days int"
    )

    def updates(self) -> DataFrame:
        received_date = F.col("received_at").cast("date")
        return self._arrivals(SCHEMAS["labour_reports"]).select(
            "report_id",
            "territory_id",
            F.trunc(received_date, "month").alias("month_start"),
            F.datediff(received_date, add_quarters("quarter_start", 1)).alias("lag"),
        )

    @cached_property
    def figures(self) -> KeyedTable:
        return self._table(
            "figures",
            schema="report_id bigint, territory_id bigint, month_start date, lag int",
            key=[*self.group, "report_id"],
            merge=[F.max("lag").alias("lag")],
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.result_key).agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("lag") > DUE_DAYS).alias("late_reports"),
            F.max("lag").alias("max_lag_days"),
        )
