"""Label parsing and calendar arithmetic for quarters and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.text import PADDING, to_number

# Quarter names as they appear in column headers.
QUARTER_NAMES = ["Jan-Mar", "Apr-Jun", "Jul-Sep", "Oct-Dec"]

_QUARTER_LABEL = rf"\A[{PADDING}]*+({'|'.join(QUARTER_NAMES)}) ([1-9][0-9]{{3}})"


def quarter_from_label(label: Column) -> Column:
    """Parse ``Apr-Jun 2020`` as 2020-04-01, ignoring trailing footnote marks; null if invalid."""
    quarter = F.array_position(
        F.lit(QUARTER_NAMES), F.regexp_extract(label, _QUARTER_LABEL, 1)
    )
    year = F.regexp_extract(label, _QUARTER_LABEL, 2)
    first_day = F.make_date(year.cast("int"), (quarter * 3 - 2).cast("int"), F.lit(1))
    return F.when(quarter > 0, first_day)


def year_from_label(label: Column) -> Column:
    """Parse a four-digit number such as ``2013`` or ``2013.0`` as 1 January of that year."""
    year = to_number(label)
    return F.when(
        (year >= 1000) & (year < 10000),
        F.make_date(year.cast("int"), F.lit(1), F.lit(1)),
    )


def period_from_label(label: Column, axis: Column) -> Column:
    """Parse a header label on a ``quarter`` or ``year`` axis into the period's start date."""
    return F.when(axis == "quarter", quarter_from_label(label)).when(
        axis == "year", year_from_label(label)
    )


def quarter_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one each quarter."""
    return F.year(date) * 4 + F.quarter(date)


def add_quarters(date: Column | str, quarters: Column | int) -> Column:
    """Shift a date by a number of calendar quarters."""
    return F.add_months(date, quarters * 3)


def quarter_label(date: Column | str) -> Column:
    """Format a date's quarter for display, e.g. ``Q1 2008``."""
    return F.concat(
        F.lit("Q"),
        F.quarter(date).cast("string"),
        F.lit(" "),
        F.year(date).cast("string"),
    )


def quarter_sort(date: Column | str) -> Column:
    """Return a chronological sort key for quarter labels, e.g. 20081."""
    return F.year(date) * 10 + F.quarter(date)


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``quarter`` and ``quarter_label`` columns used in fact tables."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "quarter_label": quarter_label(date),
    }
