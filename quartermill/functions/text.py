"""Parse numbers from spreadsheet and CSV text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding characters: space, tab, line breaks and the no-break space common in spreadsheets.
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
PADDING = " \t\r\n" + NO_BREAK_SPACE

# Placeholders that publishers use for suppressed values.
SUPPRESSION_MARKS = ["-", "."]

CELL_CLASSES = ["blank", "suppressed", "number", "spaced", "junk"]

# Possessive quantifiers prevent backtracking, so matching takes linear time on very long cells.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL = rf"\A[{PADDING}]*+{_DECIMAL}[{PADDING}]*+\z"


def trim(text: Column | str) -> Column:
    """Strip padding from both ends."""
    return F.btrim(text, F.lit(PADDING))


def to_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null for anything else.

    A plain cast is too permissive: it accepts ``12d``, ``0x1p3`` and ``NaN``.
    """
    # The cast ignores all padding characters except the no-break space.
    castable = F.replace(text, F.lit(NO_BREAK_SPACE))
    value = F.when(text.rlike(_PADDED_DECIMAL), castable.cast("double"))
    return F.when(F.abs(value) < math.inf, value)


def to_spaced_number(text: Column) -> Column:
    """Like `to_number`, but allow spaces as thousands separators, as in ``1 234.5``."""
    return to_number(F.replace(text, F.lit(" ")))


def cell_class(text: Column) -> Column:
    """Classify a cell's text as the first matching entry in `CELL_CLASSES`."""
    trimmed = F.coalesce(trim(text), F.lit(""))
    return (
        F.when(to_number(text).isNotNull(), "number")
        .when(trimmed == "", "blank")
        .when(trimmed.isin(SUPPRESSION_MARKS), "suppressed")
        .when(to_spaced_number(text).isNotNull(), "spaced")
        .otherwise("junk")
    )
