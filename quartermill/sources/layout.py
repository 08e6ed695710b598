"""Default layout of the labour and GDP workbooks, for users without a layout table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import to_number, to_spaced_number
from quartermill.model import AGE_METRICS, LABOUR_METRICS, SECTORS
from quartermill.sources.tables import SCHEMAS

# Sheet names, exactly as they appear in the published workbooks.
LABOUR_SHEET = "Table 2.3"
AGE_SHEET = "Table2.2"
INDUSTRY_SHEET = "Table3.2"
SECTOR_SHEET = "Table3.1"
GENDER_SHEET = "Table 2"
NEET_SHEET = "Table7c"
GDP_SHEET = "Table 21"
SHEETS = [
    LABOUR_SHEET,
    AGE_SHEET,
    INDUSTRY_SHEET,
    SECTOR_SHEET,
    GENDER_SHEET,
    NEET_SHEET,
    GDP_SHEET,
]

# Layout dimensions. Row and column numbers are 1-based.
PROVINCE_COUNT = 9
QUARTER_HEADER_ROW = 2
QUARTER_COLUMNS = (2, 74)
YEAR_COLUMNS = (2, 13)

# Row offset of each metric from the heading of its labour status block.
ROWS_BELOW_HEADING = {
    "working_age_population": 1,
    "labour_force": 2,
    "employed": 3,
    "unemployed": 4,
    "outside_labour_force": 5,
    "participation_rate": 7,
    "absorption_rate": 8,
    "inactivity_rate": 9,
    "unemployment_rate": 11,
}

# Heading rows of those blocks, by area (the territory total, then provinces 1 to 9) and age group.
PROVINCE_HEADINGS = [5, 21, 69, 133, 149, 205, 253, 269, 349, 365]
AGE_HEADINGS = {
    "15-64": 5,
    "15-24": 21,
    "25-34": 37,
    "35-44": 53,
    "45-54": 69,
    "55-64": 85,
}

# Rows of the rates by gender, and the first rows of the sector and NEET lists.
GENDER_RATE_ROWS = {"Women": 50, "Men": 75}
FIRST_SECTOR_TOTAL_ROW = 6
FIRST_NEET_ROW = 16

# Heading row above each list of provinces, per sector and per GDP metric.
SECTOR_HEADINGS = {
    "Agriculture": 5,
    "Mining": 16,
    "Manufacturing": 27,
    "Utilities": 38,
    "Construction": 49,
    "Trade": 66,
    "Transport": 77,
    "Finance": 88,
    "Community and social services": 99,
    "Private households": 110,
}
GDP_HEADINGS = {
    "current_price_rand": 3,
    "current_price_pct": 16,
    "constant_price_rand": 29,
    "constant_price_growth_pct": 42,
}


def printed_number(text: Column) -> Column:
    """Parse a number in its ``sheet``'s format; two sheets use spaces as thousands separators."""
    allows_spaces = F.col("sheet").isin(GENDER_SHEET, NEET_SHEET)
    return F.when(allows_spaces, to_spaced_number(text)).otherwise(to_number(text))


def _layout_row(
    sheet: str,
    row_no: int,
    metric: str,
    category: str = "All",
    province_no: int = 0,
    year_header: int | None = None,
) -> dict:
    first_col, last_col = YEAR_COLUMNS if year_header else QUARTER_COLUMNS
    return {
        "sheet": sheet,
        "row_no": row_no,
        "axis": "year" if year_header else "quarter",
        "header_row": year_header or QUARTER_HEADER_ROW,
        "first_col": first_col,
        "last_col": last_col,
        "province_no": province_no,
        "category": category,
        "metric": metric,
    }


def _metric_block(
    sheet: str, heading_row: int, metrics: list[str], **fields
) -> Iterator[dict]:
    for offset, metric in zip(ROWS_BELOW_HEADING.values(), metrics, strict=True):
        yield _layout_row(sheet, heading_row + offset, metric, **fields)


def _province_rows(sheet: str, first_row: int, metric: str, **fields) -> Iterator[dict]:
    for index in range(PROVINCE_COUNT):
        yield _layout_row(
            sheet, first_row + index, metric, province_no=index + 1, **fields
        )


def _standard_rows() -> Iterator[dict]:
    for province_no, heading_row in enumerate(PROVINCE_HEADINGS):
        yield from _metric_block(
            LABOUR_SHEET, heading_row, LABOUR_METRICS, province_no=province_no
        )
    for age_group, heading_row in AGE_HEADINGS.items():
        yield from _metric_block(
            AGE_SHEET, heading_row, AGE_METRICS, category=age_group
        )
    for sector, heading_row in SECTOR_HEADINGS.items():
        yield from _province_rows(
            INDUSTRY_SHEET, heading_row + 1, "employed", category=sector
        )
    for row_no, sector in enumerate(SECTORS, start=FIRST_SECTOR_TOTAL_ROW):
        yield _layout_row(SECTOR_SHEET, row_no, "employed_thousands", sector)
    for gender, row_no in GENDER_RATE_ROWS.items():
        yield _layout_row(GENDER_SHEET, row_no, "unemployment_rate", gender)
    yield from _province_rows(NEET_SHEET, FIRST_NEET_ROW, "neet_thousands")
    for metric, heading_row in GDP_HEADINGS.items():
        yield from _province_rows(
            GDP_SHEET, heading_row + 1, metric, year_header=heading_row
        )


def standard_layout(
    spark: SparkSession, extra_quarters: int = 0, extra_years: int = 0
) -> DataFrame:
    """Return the default ``sheet_layouts`` table, optionally with extra period columns."""
    extra_cols = {"quarter": extra_quarters, "year": extra_years}
    rows = [
        row | {"last_col": row["last_col"] + extra_cols[row["axis"]]}
        for row in _standard_rows()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS["sheet_layouts"])
