"""Tests for streaming tables: revisions, duplicates, late data and failure recovery."""

import datetime
import os
import uuid
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartermill.model import SECTORS
from quartermill.operators import skew
from quartermill.session import session_settings
from quartermill.sources.layout import standard_layout
from quartermill.sources.tables import SCHEMAS
from quartermill.storage import scratch_folder
from quartermill.streaming.arrivals import LiveArrivalMonitor
from quartermill.streaming.merged_facts import LiveMergedFacts
from quartermill.streaming.totals import LiveSectorTotals
from quartermill.streaming.trends import LiveNationalTrend, LiveProvinceTrends
from tests.support.bulletins import PROVINCES, build_bulletin_workbook, write_files
from tests.support.plans import get_explain_output, sum_stage_metric
from tests.support.tables import (
    make_arrow_table,
    make_dataframe,
    make_labour_report,
    quarter,
    values,
)

Q1 = quarter(2020, 1)


@pytest.fixture
def places(spark, tmp_path):
    """Yield the landing and store directories, then check that no batch leaked scratch files."""
    (tmp_path / "landing").mkdir()
    scratch_root = os.path.dirname(urlparse(scratch_folder(spark, "probe")).path)
    initial_entries = set(os.listdir(scratch_root))
    yield str(tmp_path / "landing"), str(tmp_path / "store")
    assert set(os.listdir(scratch_root)) <= initial_entries


def write_input_batch(stream, rows, table_name="labour_reports"):
    path = f"{stream.landing_dir}/{uuid.uuid4()}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    return path


def fail_before_checkpoint_commit(stream):
    """Write the next micro-batch in full, then fail before it is committed to the checkpoint."""
    original_apply = type(stream).apply

    def apply_then_fail(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        raise RuntimeError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(stream), "apply", apply_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            stream.catch_up()


def counts(report_id, province, unemployed, labour_force):
    return make_labour_report(
        report_id, province, Q1, None, unemployed=unemployed, labour_force=labour_force
    )


def test_revision_retracts_previous_contribution(spark, places):
    stream = LiveNationalTrend(spark, *places)
    assert values(stream.catch_up()) == []
    write_input_batch(
        stream, [counts(1, "a", 10.0, 100.0), counts(2, "b", 50.0, 100.0)]
    )
    assert values(stream.catch_up()) == [(1, Q1, 2, 60.0, 200.0, 30.0)]
    write_input_batch(stream, [counts(5, "b", None, 100.0)])
    fail_before_checkpoint_commit(stream)
    write_input_batch(
        stream, [counts(3, "b", 70.0, 100.0), counts(1, "a", 10.0, 100.0)]
    )
    assert values(stream.catch_up()) == [(1, Q1, 2, 10.0, 100.0, 10.0)]


def test_province_trend_is_added_at_eight_rates_and_removed_below_eight(spark, places):
    stream = LiveProvinceTrends(spark, *places)
    reports = [make_labour_report(n, "a", quarter(2014, n), 12.5) for n in range(1, 13)]
    write_input_batch(stream, reports[:-1])
    assert values(stream.catch_up()) == []
    write_input_batch(stream, reports[-1:])
    assert values(stream.catch_up()) == [
        (1, "a", 8, quarter(2016, 4), 0.0, 12.5, "Stable")
    ]
    write_input_batch(stream, [make_labour_report(99, "a", quarter(2015, 2), None)])
    assert values(stream.catch_up()) == []


def test_duplicate_and_late_rows_are_counted_exactly_once(spark, places):
    stream = LiveSectorTotals(spark, *places, files_per_batch=1)
    first_row = (1, "Mining", "a", Q1, 2.0)
    late_row = (1, "Mining", "a", quarter(2008), None)
    write_input_batch(stream, [first_row, first_row], "industry_reports")
    stream.catch_up()
    write_input_batch(
        stream,
        [(1, "Mining", "b", Q1, 3.0), (1, "Mining", "c", Q1, None)],
        "industry_reports",
    )
    fail_before_checkpoint_commit(stream)
    write_input_batch(stream, [first_row], "industry_reports")
    old_mtime = datetime.datetime(2008, 6, 1).timestamp()
    os.utime(
        write_input_batch(stream, [late_row], "industry_reports"),
        (old_mtime, old_mtime),
    )
    assert values(stream.catch_up()) == [
        (1, "Mining", quarter(2008), 1, 1, None),
        (1, "Mining", Q1, 3, 1, 5.0),
    ]


@pytest.fixture(params=["few groups", "many groups"])
def sector_totals(request, spark, places, monkeypatch):
    """Yield LiveSectorTotals with a batch's affected groups either within or over the broadcast limit."""
    if request.param == "many groups":
        monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield LiveSectorTotals(spark, *places)


def apply(stream, rows, batch_id):
    stream.apply(
        make_dataframe(stream.spark, SCHEMAS["industry_reports"], rows), batch_id
    )


def test_late_rows_shuffle_affected_groups_once(spark, sector_totals):
    territories = range(20)
    provinces = [f"p{n}" for n in range(40)]
    rows = [(t, s, p, Q1, 1.0) for t in territories for s in SECTORS for p in provinces]
    late_rows = [(t, "Mining", "late", Q1, 0.5) for t in territories[:10]]
    apply(sector_totals, rows, 0)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffled_records = sum_stage_metric(
            spark, "shuffleWriteRecords", lambda: apply(sector_totals, late_rows, 1)
        )
    affected_records = len(late_rows) * (len(provinces) + 1)
    # Without a broadcast, groups are shuffle-joined to their totals, replicated across 16 salts.
    join_records = (
        0 if skew.MAX_BROADCAST_GROUPS else len(late_rows) * (len(SECTORS) + 16)
    )
    assert affected_records < shuffled_records < 1.3 * affected_records + join_records
    assert (1, "Mining", Q1, 41, 0, 40.5) in values(sector_totals.read())


def test_arrivals_are_counted_by_event_time_month(spark, places):
    def make_arrival(report_id, *datetime_args):
        return make_labour_report(
            report_id, "a", Q1, 1.0, received_at=datetime.datetime(*datetime_args)
        )

    stream = LiveArrivalMonitor(spark, *places)
    write_input_batch(
        stream,
        [make_arrival(1, 2020, 7, 1, 0, 0), make_arrival(2, 2020, 6, 30, 23, 59)],
    )
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    write_input_batch(
        stream, [make_arrival(1, 2020, 7, 1, 0, 0), make_arrival(3, 2020, 3, 30)] * 3
    )
    fail_before_checkpoint_commit(stream)
    assert "Arrow" not in get_explain_output(stream.updates())
    assert values(stream.catch_up().drop("territory_id")) == [
        (datetime.date(2020, 3, 1), 1, 0, -2),
        (datetime.date(2020, 6, 1), 1, 0, 90),
        (datetime.date(2020, 7, 1), 1, 1, 91),
    ]


def test_quarters_missing_from_correction_fall_back_to_older_release(
    spark, places, tmp_path
):
    provinces_df = make_dataframe(
        spark, SCHEMAS["provinces"], [(1, 1, "a"), (2, 1, "b")]
    )
    stream = LiveMergedFacts(
        spark, *places, layout=standard_layout(spark), provinces=provinces_df
    )

    def upload_workbooks(*uploads):
        """Write synthetic workbooks to the landing directory, with every value // 100 equal to file_id."""
        for territory_id, release_id, file_id, num_quarters in uploads:
            content = build_bulletin_workbook(
                spark, "labour", num_quarters, level=100 * file_id
            )
            filename = f"{territory_id}_{release_id}_labour_{file_id}.xlsx"
            write_files(tmp_path / "landing", {filename: content})

    def get_file_ids_by_quarter(territory_id):
        territory_df = stream.tables()["fact_labour_status"].filter(
            f"territory_id = {territory_id}"
        )
        return [
            employed // 100 for _, employed in values(territory_df, "date", "employed")
        ]

    upload_workbooks((1, 10, 1, 3), (1, 11, 2, 5), (2, 10, 3, 2))
    stream.catch_up()
    assert get_file_ids_by_quarter(1) == [2] * 5
    active_sheets_df = stream.sheets_in_force(
        make_dataframe(spark, "territory_id bigint", [(1,)])
    )
    assert set(values(active_sheets_df, "release_id", "file_id")) == {(11, 2)}

    upload_workbooks((1, 11, 4, 1))
    write_files(tmp_path / "landing", {"2_10_labour_5.xlsx": b"PK cut off"})
    fail_before_checkpoint_commit(stream)
    stream.catch_up()
    assert (get_file_ids_by_quarter(1), get_file_ids_by_quarter(2)) == (
        [4, 1, 1],
        [3, 3],
    )
    assert stream.rejected().count() == 1
    upserts_df = spark.read.parquet(
        str(max((tmp_path / "store/result").glob("upserts-*")))
    )
    assert set(values(upserts_df, "territory_id")) == {(1,)}


def test_merged_facts_are_empty_without_valid_workbooks(spark, places, tmp_path):
    provinces_df = make_dataframe(spark, SCHEMAS["provinces"], PROVINCES)
    stream = LiveMergedFacts(
        spark, *places, layout=standard_layout(spark), provinces=provinces_df
    )
    # The corrupt and misnamed files are synthetic test data.
    write_files(
        tmp_path / "landing", {"1_1_gdp_1.xlsx": b"PK", "notes.txt": "Soon", "none": ""}
    )
    stream.catch_up()
    assert [df.count() for df in stream.tables().values()] == [0] * 10
    assert stream.rejected().count() == 3
