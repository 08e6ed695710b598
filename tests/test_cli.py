"""End-to-end CLI tests using synthetic input files."""

import pytest

from quartermill.cli import main
from quartermill.registry import REPORTS
from quartermill.session import session_settings
from quartermill.sources.corrections import HEADER
from tests.support.bulletins import build_bulletin_workbook, write_files
from tests.support.tables import make_labour_report, quarter, values, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temp directory."""
    write_files(
        tmp_path,
        {
            "books/1_1_labour_1.xlsx": build_bulletin_workbook(
                spark, "labour", quarters=36
            ),
            "maps/1_1.geojson": '{"features": [{"properties": {"name": "Nowhere"}}]}',
            "fixes/1_1.csv": f"{HEADER}\nMining,North,2020-01-01,4.5",
            "manifest.csv": (
                "path,file_id,territory_id,release_id,kind\n"
                f"{tmp_path}/books/1_1_labour_1.xlsx,1,1,1,labour\n"
            ),
            "provinces.csv": "territory_id,province_no,province\n1,1,North\n",
        },
    )
    reports = [
        make_labour_report(n, "North", quarter(2019 + n), 10.0 * n) for n in (1, 2)
    ]
    write_tables(tmp_path / "data", labour_reports=reports, provinces=[(1, 1, "North")])
    parquet_bytes = (tmp_path / "data/labour_reports.parquet").read_bytes()
    write_files(tmp_path, {"landing/first.parquet": parquet_bytes})

    def run_command(command):
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in f"{command} --output @out".split()
            ]
        )
        return capsys.readouterr().out

    # The CLI sets the shared session's time zone to UTC, so restore the original afterwards.
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_command


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        (
            "build-facts --workbooks @books --provinces @provinces.csv --horizon 37",
            " 111|",
        ),
        ("build-merged-facts --workbooks @books --provinces @provinces.csv", " 360|"),
        ("update-merged-facts --workbooks @books --provinces @provinces.csv", " 360|"),
        (
            "build-outlooks --workbooks @books --provinces @data/provinces.parquet",
            "Worsening",
        ),
        ("build-tables --workbooks @books --provinces @provinces.csv", "North"),
        (
            "build-dashboard --manifest @manifest.csv --provinces @provinces.csv",
            "measure",
        ),
        ("scan-workbooks --workbooks @books", "Jan-Mar 2008"),
        ("scan-maps --maps @maps", "Nowhere"),
        ("check-maps --maps @maps --provinces @provinces.csv", "missing"),
        ("scan-corrections --corrections @fixes", "4.5"),
        ("apply-corrections --corrections @fixes --data @data", "inserted"),
        ("follow-workbooks --workbooks @books --provinces @provinces.csv", "North"),
        ("follow-reports national-trend --landing @landing", "2021-01-01"),
    ],
)
def test_jobs_run_and_print_results(run, line, shown):
    assert shown in run(line)


def test_report_applies_slicers(run, spark, tmp_path):
    slicers = "--first-year 2021 --provinces North --areas 1:North 2"
    run(f"report kpi_cards --data @data {slicers} --format csv")
    output_df = spark.read.csv(f"{tmp_path}/out/reports/kpi_cards", header=True)
    assert values(output_df, "mean_rate") == [("20.0",)]


def test_report_rejects_unsupported_slicers(run):
    with pytest.raises(SystemExit):
        run("report dim_date --data @data --first-year 2021")


def test_every_report_is_listed(capsys):
    main(["list"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())
