"""Bundling must preserve exactly the distinct rows, whichever values are treated as common."""

import pytest
from pyspark.sql import functions as F

from quartermill.model import SECTORS
from quartermill.operators import skew
from quartermill.operators.bundles import Bundling
from quartermill.plans.panels.industry import province_sector_metrics
from tests.support.tables import make_dataframe, quarter, values, write_tables

ROWS = [
    (1, "", 4.0),
    (1, "a", 1.0),
    (1, "b", None),
    (1, "x", None),
    (2, "a", -2.0),
    (2, "x", 3.0),
    (3, "b", None),
]
COMMON_VALUE_LISTS = [["a", "b", "c"], ["nobody"], [*map(str, range(60)), "a", "b"]]


def pack_sample_rows(spark, bundling):
    df = make_dataframe(spark, "key int, kind string, level double", ROWS * 3)
    return bundling.pack(df, ["key"], "level")


@pytest.mark.parametrize("usual", COMMON_VALUE_LISTS)
def test_round_trip_deduplicates_and_distinguishes_null_from_missing(spark, usual):
    bundling = Bundling("kind", usual)
    assert (
        values(
            bundling.unpack(pack_sample_rows(spark, bundling), "level"),
            "key",
            "kind",
            "level",
        )
        == ROWS
    )


def test_common_values_are_packed_into_one_bundle(spark):
    assert values(
        pack_sample_rows(spark, Bundling("kind", COMMON_VALUE_LISTS[0])),
        "key",
        "unusual",
    ) == [
        (1, None),
        (1, ""),
        (1, "x"),
        (2, None),
        (2, "x"),
        (3, None),
    ]


def test_bundle_aggregation_matches_row_aggregation(spark):
    bundling = Bundling("kind", COMMON_VALUE_LISTS[0])
    totals_df = bundling.aggregate(
        pack_sample_rows(spark, bundling), [], "level", known=F.count, total=F.sum
    )
    assert values(totals_df, "kind", "known", "total") == [
        ("", 1, 4.0),
        ("a", 2, -1.0),
        ("b", 0, None),
        ("x", 1, 3.0),
    ]


@pytest.mark.parametrize("provinces", [400, 1_600])
def test_unpacked_partition_size_is_bounded_as_province_count_grows(
    spark, tmp_path, monkeypatch, provinces
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    rows = [
        (1, sector, f"p{n}", quarter(2020), 1.0)
        for n in range(provinces)
        for sector in SECTORS
    ]
    metrics_df = province_sector_metrics(
        spark, write_tables(tmp_path, industry_reports=rows)
    )
    partition_sizes = [
        size for _, size in values(metrics_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) <= 1_000
