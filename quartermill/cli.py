"""Run the library's jobs and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.forecast import TWO_YEAR_HORIZON
from quartermill.operators.selection import SELECT_ALL, Selection
from quartermill.plans.intake import boundaries, corrections, pipeline, workbooks
from quartermill.plans.revisions.merged_model import export_history
from quartermill.registry import GROUPS, REPORTS
from quartermill.session import build_session
from quartermill.sinks.csv import export_csv, read_csv
from quartermill.sources.layout import standard_layout
from quartermill.sources.manifest import MANIFEST_SCHEMA
from quartermill.sources.tables import SCHEMAS, read_table
from quartermill.storage import write_parquet
from quartermill.streaming.arrivals import LiveArrivalMonitor
from quartermill.streaming.merged_facts import LiveMergedFacts
from quartermill.streaming.totals import LiveSectorTotals
from quartermill.streaming.trends import LiveNationalTrend, LiveProvinceTrends
from quartermill.streaming.workbooks import LiveLabourFact

LIVE_SUMMARIES = {
    "national-trend": LiveNationalTrend,
    "province-trends": LiveProvinceTrends,
    "sector-totals": LiveSectorTotals,
    "arrivals": LiveArrivalMonitor,
}

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--workbooks": {"required": True, "help": "folder of XLSX files"},
    "--manifest": {
        "required": True,
        "help": "paths and ids of XLSX files, as Parquet or .csv",
    },
    "--maps": {"required": True, "help": "folder of GeoJSON files"},
    "--corrections": {"required": True, "help": "folder of CSV corrections"},
    "--landing": {
        "required": True,
        "help": "folder in which Parquet files of reports arrive",
    },
    "--provinces": {
        "required": True,
        "help": "the official list, as Parquet or a .csv file",
    },
    "--layout": {
        "help": "a layout table, as Parquet or a .csv file (default: the standard form)"
    },
    "--more-quarters": {
        "type": int,
        "default": 0,
        "help": "widen the standard form's quarters",
    },
    "--more-years": {
        "type": int,
        "default": 0,
        "help": "widen the standard form's GDP years",
    },
    "--horizon": {
        "type": int,
        "default": TWO_YEAR_HORIZON,
        "help": "quarters to project",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up)"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in at once"},
    "--expire-folded": {
        "action": "store_true",
        "help": "delete this run's folded segments",
    },
    "--output": {"required": True, "help": "folder under which the results are stored"},
}


def _read_lookup_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _load_workbook_layout(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    """Load the layout and province tables needed to parse workbooks by cell position."""
    if args.layout:
        layout = _read_lookup_table(spark, args.layout, SCHEMAS["sheet_layouts"])
    else:
        layout = standard_layout(spark, args.more_quarters, args.more_years)
    return {
        "layout": layout,
        "provinces": _read_lookup_table(spark, args.provinces, SCHEMAS["provinces"]),
    }


def _area(text: str) -> tuple[int, str | None]:
    territory, has_province, province = text.partition(":")
    return int(territory), province if has_province else None


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(
        **{field.name: getattr(args, field.name) for field in fields(Selection)}
    )


def _accepts_parameter(report_name: str, parameter: str) -> bool:
    return parameter in inspect.signature(REPORTS[report_name]).parameters


def _build_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the ten fact tables from a folder of workbooks and export them as CSV."""
    row_counts = pipeline.build_facts(
        spark,
        args.workbooks,
        args.maps,
        output_dir=args.output,
        horizon=args.horizon,
        **_load_workbook_layout(spark, args),
    )
    return export_csv(row_counts, f"{args.output}/row_counts", row_counts.columns)


def _build_merged_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge releases into one history per territory and export the ten fact tables as CSV."""
    export = pipeline.build_merged_facts(
        spark,
        args.workbooks,
        output_dir=args.output,
        horizon=args.horizon,
        **_load_workbook_layout(spark, args),
    )
    return export.row_counts


def _update_merged_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally merge workbooks added since the last run and export the ten CSV tables."""
    store_dir = f"{args.output}/store"
    batch_options = (args.files_per_batch, args.expire_folded)
    stream = LiveMergedFacts(
        spark,
        args.workbooks,
        store_dir,
        *batch_options,
        horizon=args.horizon,
        **_load_workbook_layout(spark, args),
    )
    stream.catch_up()
    return export_history(spark, [stream.tables], args.output).row_counts


def _build_outlooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build each release's two-year outlook from a folder of workbooks."""
    outlooks = pipeline.build_outlooks(
        spark,
        args.workbooks,
        output_dir=args.output,
        **_load_workbook_layout(spark, args),
    )
    return export_csv(outlooks, f"{args.output}/outlooks")


def _build_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the report input tables in OUTPUT/workbook_tables from a folder of workbooks."""
    data_dir = pipeline.build_tables(
        spark,
        args.workbooks,
        args.maps,
        output_dir=args.output,
        **_load_workbook_layout(spark, args),
    )
    return read_table(spark, data_dir, "labour_reports")


def _build_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a persisted model and all dashboard measures from the workbooks in a manifest."""
    manifest = _read_lookup_table(spark, args.manifest, MANIFEST_SCHEMA)
    return pipeline.build_dashboard(
        manifest, output_dir=args.output, **_load_workbook_layout(spark, args)
    )


def _scan_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a folder of workbooks into a table of cells."""
    return workbooks.scan_workbooks(spark, args.workbooks, args.output)


def _scan_maps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a folder of GeoJSON maps into a table of boundaries."""
    return boundaries.scan_boundaries(spark, args.maps, args.output)


def _check_maps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the boundary names in the maps against the official province list."""
    provinces = _read_lookup_table(spark, args.provinces, SCHEMAS["provinces"])
    return boundaries.check_boundary_names(spark, args.maps, provinces, args.output)


def _scan_corrections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a folder of CSV corrections into valid and rejected records."""
    valid_df = corrections.scan_corrections(spark, args.corrections, args.output)
    return write_parquet(valid_df, f"{args.output}/corrections")


def _apply_corrections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a folder of CSV corrections into the stored industry table."""
    return corrections.apply_corrections(
        spark, args.corrections, args.data, args.output
    )


def _follow_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a summary as report files arrive."""
    stream = LIVE_SUMMARIES[args.summary](
        spark, args.landing, args.output, args.files_per_batch, args.expire_folded
    )
    stream.start(args.every).awaitTermination()
    return stream.read()


def _follow_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update the labour fact table as workbooks arrive."""
    batch_options = args.files_per_batch, args.expire_folded
    stream = LiveLabourFact(
        spark,
        args.workbooks,
        args.output,
        *batch_options,
        **_load_workbook_layout(spark, args),
    )
    stream.start(args.every).awaitTermination()
    return stream.read()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on the input tables and write the result to OUTPUT/reports/NAME."""
    options = (
        {"output_dir": args.output}
        if _accepts_parameter(args.name, "output_dir")
        else {}
    )
    if _build_selection(args) != SELECT_ALL:
        options["selection"] = _build_selection(args)
    write = export_csv if args.format == "csv" else write_parquet
    report_df = REPORTS[args.name](spark, args.data, **options)
    return write(report_df, f"{args.output}/reports/{args.name}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_slicer_arguments(parser: argparse.ArgumentParser) -> None:
    slicers = parser.add_argument_group("slicers, for dashboard reports")
    slicers.add_argument("--first-year", type=int)
    slicers.add_argument("--last-year", type=int)
    slicers.add_argument("--quarters", type=int, nargs="+", choices=range(1, 5))
    slicers.add_argument("--territories", type=int, nargs="+")
    slicers.add_argument(
        "--areas", type=_area, nargs="+", metavar="TERRITORY[:PROVINCE]"
    )
    slicers.add_argument("--official-only", action="store_true")
    for name in ("--provinces", "--sectors", "--genders", "--scenarios"):
        slicers.add_argument(name, nargs="+")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartermill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for option in (*options, "--output"):
            command.add_argument(option, **_OPTIONS[option])
        return command

    layout_options = ("--provinces", "--layout", "--more-quarters", "--more-years")
    workbook_options = ("--workbooks", *layout_options)
    batch_options = ("--files-per-batch", "--expire-folded")
    streaming_options = ("--every", *batch_options)
    for build_parser in (
        add_command("build-facts", _build_facts, *workbook_options, "--horizon"),
        add_command("build-tables", _build_tables, *workbook_options),
    ):
        build_parser.add_argument(
            "--maps", help="folder of GeoJSON files, if there are any"
        )
    add_command(
        "build-merged-facts", _build_merged_facts, *workbook_options, "--horizon"
    )
    add_command(
        "update-merged-facts",
        _update_merged_facts,
        *workbook_options,
        "--horizon",
        *batch_options,
    )
    add_command("build-dashboard", _build_dashboard, "--manifest", *layout_options)
    add_command("build-outlooks", _build_outlooks, *workbook_options)
    add_command("scan-workbooks", _scan_workbooks, "--workbooks")
    add_command("scan-maps", _scan_maps, "--maps")
    add_command("check-maps", _check_maps, "--maps", "--provinces")
    add_command("scan-corrections", _scan_corrections, "--corrections")
    add_command("apply-corrections", _apply_corrections, "--corrections", "--data")
    add_command(
        "follow-workbooks", _follow_workbooks, *workbook_options, *streaming_options
    )
    follow_parser = add_command(
        "follow-reports", _follow_reports, "--landing", *streaming_options
    )
    follow_parser.add_argument("summary", choices=LIVE_SUMMARIES)
    report_parser = add_command("report", _report, "--data")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see the list command"
    )
    report_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    _add_slicer_arguments(report_parser)
    commands.add_parser("list", help="List the reports.")
    return parser


def _print_reports() -> None:
    width = max(map(len, REPORTS))
    for title, reports in GROUPS.items():
        print(title)
        for report in reports:
            print(f"  {report.__name__:{width}}  {_get_docstring_summary(report)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_reports()
        return
    if args.command == "report" and _build_selection(args) != SELECT_ALL:
        if not _accepts_parameter(args.name, "selection"):
            parser.error(f"{args.name} takes no slicers")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quartermill").setLevel(logging.INFO)
    args.run(build_session(), args).show()
