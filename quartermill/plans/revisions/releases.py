"""Revisions between workbook releases, which overlap and restate recent quarters."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.aggregates import newest
from quartermill.model import LABOUR_METRICS, PROVINCE_KEY, RELEASE_KEY, TERRITORY_KEY
from quartermill.operators.batches import split_in_order
from quartermill.operators.crosstab import CrossTabs
from quartermill.operators.ordered import Preceding, with_preceding
from quartermill.plans.facts.sheets import province_blocks
from quartermill.sinks.keyed_table import KeyedTable
from quartermill.sources.archive import read_archive
from quartermill.sources.layout import LABOUR_SHEET
from quartermill.sources.tables import double_columns_ddl, read_table
from quartermill.storage import checkpoint_df, scratch_folder

_PANEL_KEY = [*PROVINCE_KEY, "date"]
_PANEL_SCHEMA = f"territory_id bigint, province string, date date, release_id bigint, {double_columns_ddl(LABOUR_METRICS)}"


class ReleasePanel:
    """A stored labour panel with the latest release's values for each province and quarter.

    A separate *vintages* table holds the values as published in each release. Release counts come
    from that table rather than a running counter, which a repeated merge would inflate.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.vintages = KeyedTable(
            spark,
            f"{store_dir}/release_vintages",
            _PANEL_SCHEMA,
            key=[*_PANEL_KEY, "release_id"],
            merge=[F.max(metric).alias(metric) for metric in LABOUR_METRICS],
        )
        self.newest = KeyedTable(
            spark,
            f"{store_dir}/release_panel",
            _PANEL_SCHEMA,
            key=_PANEL_KEY,
            merge=newest("release_id", LABOUR_METRICS),
        )

    def merge(self, crosstabs: CrossTabs, provinces: DataFrame) -> None:
        """Upsert releases into the panel. The merge is idempotent and order-independent."""
        updates = province_blocks(crosstabs.named(provinces))
        self.newest.upsert(self.vintages.upsert(updates, is_unique=True))

    def read(self) -> DataFrame:
        """Return the panel with the number of releases that cover each row."""
        counts = (
            self.vintages.read()
            .groupBy(_PANEL_KEY)
            .agg(F.count("*").alias("release_count"))
        )
        panel = self.newest.read().join(counts, _PANEL_KEY)
        return panel.select(*_PANEL_KEY, "release_id", "release_count", *LABOUR_METRICS)


def release_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the archived releases, oldest first, into a labour panel of the latest values.

    All nine metrics in a row come from one release: nulls are never filled from older releases.
    """
    panel = ReleasePanel(spark, output_dir or scratch_folder(spark, "panel"))
    crosstabs = read_archive(spark, data_dir).sheets(LABOUR_SHEET)
    provinces = read_table(spark, data_dir, "provinces")
    for batch in split_in_order(crosstabs.cells, "release_id", batches):
        panel.merge(replace(crosstabs, cells=batch), provinces)
    return panel.read()


def _adjacent_release_pairs(releases: DataFrame) -> DataFrame:
    """Map each release to its consecutive (``older``, ``newer``) release pairs, at most two."""
    previous_release = Preceding(F.max, F.col("release_id"), ["release_id"])
    return (
        with_preceding(checkpoint_df(releases), TERRITORY_KEY, older=previous_release)
        .filter(F.isnotnull("older"))
        .withColumnRenamed("release_id", "newer")
        .withColumn("release_id", F.explode(F.array("older", "newer")))
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarterly values that each release added, removed or revised."""
    provinces = read_table(spark, data_dir, "provinces")
    crosstabs = read_archive(spark, data_dir).named(provinces, keep_totals=True)
    observations = (
        crosstabs.rows(F.col("axis") == "quarter")
        .readings()
        .filter(F.isnotnull("value"))
    )
    old, new = F.col("old_value"), F.col("new_value")
    differences = (
        observations.join(
            _adjacent_release_pairs(crosstabs.cells.select(RELEASE_KEY).distinct()),
            RELEASE_KEY,
        )
        .groupBy("territory_id", "older", "newer", "sheet", "row_no", "period_start")
        .agg(
            F.max(F.when(F.col("release_id") == F.col("older"), F.col("value"))).alias(
                "old_value"
            ),
            F.max(F.when(F.col("release_id") == F.col("newer"), F.col("value"))).alias(
                "new_value"
            ),
        )
        .filter(~old.eqNullSafe(new))
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return differences.select(
        "territory_id",
        F.col("newer").alias("release_id"),
        "sheet",
        "row_no",
        F.col("period_start").alias("date"),
        F.col("older").alias("previous_release_id"),
        change_type.alias("change"),
        old,
        new,
    )
