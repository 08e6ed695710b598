"""Builders for complete labour and GDP workbooks in the standard layout. All values are synthetic."""

from pathlib import Path

from pyspark.sql import SparkSession

from quartermill.functions.periods import QUARTER_NAMES
from quartermill.sources.layout import GDP_SHEET, NEET_SHEET, standard_layout
from tests.support.xlsx import Grid, build_workbook

PROVINCES = [(1, number, f"Province {number}") for number in range(1, 10)]

# NEET data starts in Q3 2012.
_SUPPRESSED_NEET_QUARTERS = 18


def get_cell_value(row_no: int, col_no: int, level: float = 0) -> float:
    """Return the synthetic value for a cell. Values in a row increase by 0.5 per column."""
    return level + row_no % 7 + col_no / 2


def build_bulletin_workbook(
    spark: SparkSession, kind: str, quarters: int = 73, level: float = 0
) -> bytes:
    """Build a ``labour`` workbook starting in 2008, or a ``gdp`` workbook covering 2013 to 2024."""
    sheets: dict[str, Grid] = {}
    for row in standard_layout(spark).collect():
        if (row.sheet == GDP_SHEET) != (kind == "gdp"):
            continue
        grid = sheets.setdefault(row.sheet, {})
        for period_index in range(12 if kind == "gdp" else quarters):
            col_no = period_index + 2
            quarter = f"{QUARTER_NAMES[period_index % 4]} {2008 + period_index // 4}"
            grid[row.header_row, col_no] = (
                str(2013 + period_index) if kind == "gdp" else quarter
            )
            suppressed = (
                row.sheet == NEET_SHEET and period_index < _SUPPRESSED_NEET_QUARTERS
            )
            grid[row.row_no, col_no] = (
                "-" if suppressed else str(get_cell_value(row.row_no, col_no, level))
            )
    return build_workbook(sheets)


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    """Write files to a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
