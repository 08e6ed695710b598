"""Tests for CSV exports and stored tables."""

import csv
import logging
import random
from dataclasses import replace
from pathlib import Path

import pytest

from quartermill.functions.aggregates import newest
from quartermill.model import SECTORS
from quartermill.plans.facts.handoff import fact_csv_export
from quartermill.session import session_settings
from quartermill.sinks.csv import export_csv, read_csv
from tests.support.bulletins import write_files
from tests.support.plans import sum_stage_metric
from tests.support.tables import make_dataframe, quarter, values, write_tables


def test_csv_export_round_trips_exactly(spark, tmp_path):
    names = [
        " a ",
        'say "hi"',
        '"',
        "a,b",
        "É\\",
        "",
        None,
        "null",
        "#x",
        "\t",
        "a\nb",
        "a\r\nb",
    ]
    numbers = [0.1 + 0.2, 1e-300, 123456789012.345, None, -5.0, 2.0**70]
    dates = [quarter(1000), quarter(2020, 2), None, quarter(9999, 4)]
    rows = [
        (2**62 + n, name, numbers[n % 6], dates[n % 4]) for n, name in enumerate(names)
    ]
    df = make_dataframe(spark, "id bigint, name string, number double, date date", rows)
    assert values(export_csv(df, f"{tmp_path}/out")) == rows


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text", ["a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"]
)
def test_read_csv_fails_on_malformed_file(spark, tmp_path, text):
    csv_dir = write_files(tmp_path, {"part.csv": text})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, csv_dir, "a int, b int").collect()


def test_fact_export_is_globally_sorted_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    rows = [
        (t, s, "p", quarter(2020, q), None)
        for t in (2, 10)
        for s in "Bab"
        for q in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path / "data", industry_reports=rows[::-1] * 2)
    caplog.set_level(logging.INFO, "quartermill")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for _ in range(2):
            assert values(fact_csv_export(spark, data_dir, str(tmp_path))) == rows
    paths = sorted(Path(tmp_path, "industry_employment").glob("*.csv"))
    files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    assert len(files) > 1
    assert {",".join(file[0]) for file in files} == {
        "territory_id,sector,province,date,employed"
    }
    assert [line for file in files for line in file[1:]] == [
        [*map(str, r[:4]), ""] for r in rows
    ]
    assert f"wrote {len(rows)} rows" in caplog.text


def test_fact_export_scans_input_rows_once(spark, tmp_path):
    rows = [
        (t, s, "p", quarter(2020, q), 1.5)
        for t in (1, 2)
        for s in SECTORS
        for q in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", industry_reports=rows)
    records_read = sum_stage_metric(
        spark, "inputRecords", lambda: fact_csv_export(spark, data_dir, str(tmp_path))
    )
    assert len(rows) <= records_read < 1.5 * len(rows)


@pytest.mark.parametrize(
    ("sent", "expected"),
    [
        ([], []),
        ([(1, None, "p", quarter(2020), 1.0)], []),
        (
            [(1, "Mining", None, None, 1.0), (1, "Mining", None, None, 2.0)] * 2
            + [(None, "", "p", quarter(2020), None), (1, None, None, None, 3.0)],
            [(None, "", "p", quarter(2020), None), (1, "Mining", None, None, 2.0)],
        ),
    ],
)
def test_fact_export_logs_written_row_count_for_edge_cases(
    spark, tmp_path, caplog, sent, expected
):
    data_dir = write_tables(tmp_path / "data", industry_reports=sent)
    caplog.set_level(logging.INFO, "quartermill")
    assert values(fact_csv_export(spark, data_dir, str(tmp_path))) == expected
    assert f"wrote {len(expected)} rows" in caplog.text


SCHEMA = "key int, version int, value double"
