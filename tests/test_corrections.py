"""Test reading and applying CSV corrections. The files and their errors are synthetic."""

from quartermill.plans.intake import corrections
from quartermill.session import session_settings
from quartermill.sources.corrections import (
    HEADER,
    read_folder_lines,
    split_upload_lines,
    parse_corrections,
)
from quartermill.sources.tables import SCHEMAS
from tests.support.bulletins import write_files
from tests.support.tables import make_dataframe, quarter, values, write_tables

Q1 = quarter(2020, 1)

VALID_LINES = {
    "Mining,North,2020-01-01,1.5": ("Mining", "North", Q1, 1.5),
    ' Mining ," A, ""B"" ",\t2020-01-01\xa0,"1e1"': ("Mining", 'A, "B"', Q1, 10.0),
    "#1,back\\slash,2020-01-01,": ("#1", "back\\slash", Q1, None),
    f'Trade,"{"x" * 50_000}",2020-01-01, . ': ("Trade", "x" * 50_000, Q1, None),
}
INVALID_LINES = {
    'Mining,"North,2020-01-01,1': "a quote is misplaced",
    'Mining,"North"x,2020-01-01,1': "a quote is misplaced",
    'Mining,No"rth,2020-01-01,1': "a quote is misplaced",
    "Mining,North,2020-01-01": "the number of fields is wrong",
    "Mining,North,2020-01-01,1,": "the number of fields is wrong",
    " ": "the number of fields is wrong",
    '"",North,2020-01-01,1': "the sector is empty",
    "Mining, ,2020-01-01,1": "the province is empty",
    "Mining,North,2020-02-01,1": "the date is not a quarter's first day",
    "Mining,North,2020-1-1,1": "the date is not a quarter's first day",
    HEADER: "the date is not a quarter's first day",
    "Mining,North,2020-01-01,NaN": "employed is not a number",
    "Mining,North,2020-01-01,-": "employed is not a number",
}
FILES = {
    1: "\ufeff"
    + "\r\n".join([HEADER, *INVALID_LINES, "", *VALID_LINES, *VALID_LINES, ""]),
    2: "sector;province;date;employed\nMining,North,2020-01-01,1",
    3: f"\n{HEADER}\nMining,North,2020-01-01,1",
    4: "",
    5: HEADER,
}


def test_file_split_across_partitions_parses_same_as_table_input(spark, tmp_path):
    large_csv = "\n".join(
        [HEADER, *(f"Mining,p{n},2020-01-01,{n}" for n in range(3_000))]
    )
    contents = FILES | {6: large_csv, 7: large_csv.replace("sector", "Sector")}
    input_dir = write_files(
        tmp_path, {f"1_{file_id}.csv": text for file_id, text in contents.items()}
    )
    uploads_df = make_dataframe(
        spark, SCHEMAS["csv_files"], [(i, 1, "f", None, t) for i, t in contents.items()]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        folder_rows = values(
            parse_corrections(read_folder_lines(spark, input_dir)).drop("file_name")
        )
    assert folder_rows == values(
        parse_corrections(split_upload_lines(uploads_df)).drop("file_name")
    )


def test_upsert_keeps_last_line_of_latest_file_regardless_of_apply_order(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        industry_reports=[(1, sector, "North", Q1, 5.0) for sector in "aabc"],
        provinces=[(1, 1, "North")],
        province_aliases=[(1, "Nord", "North")],
    )
    newer_lines = [
        "b,North,2020-01-01,7",
        "b,Nord,2020-01-01,.",
        "d,North,2020-01-01,8",
        "end",
    ]
    older_lines = [
        "b,North,2020-01-01,1",
        "c,North,2020-01-01,5",
        "a,All provinces,2020-01-01,9",
    ]
    for file_id, lines in [(2, newer_lines), (1, older_lines), (1, older_lines)]:
        files = {f"1_{file_id}.csv": "\n".join([HEADER, *lines])}
        input_dir = write_files(tmp_path / f"in{file_id}", files)
        merged_df = corrections.apply_corrections(
            spark, input_dir, data_dir, f"{tmp_path}/store"
        )

    assert values(merged_df, "sector", "employed", "file_id", "action") == [
        ("a", 5.0, None, "kept"),
        ("b", None, 2, "updated"),
        ("c", 5.0, 1, "updated"),
        ("d", 8.0, 2, "inserted"),
    ]
    rejected_df = corrections.quarantine_table(spark, f"{tmp_path}/store").read()
    assert values(rejected_df, "line", "reason") == [
        (older_lines[-1], "the province is not official"),
        (newer_lines[-1], "the number of fields is wrong"),
    ]
