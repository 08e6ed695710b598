"""Test column expressions against hand-computed values and published reference tables."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.functions import numbers, periods, text
from quartermill.functions.student_t import t_critical
from quartermill.session import session_settings
from tests.support.tables import make_dataframe, quarter


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Map each input to the expression's result, computed in tasks to avoid constant folding."""
    df = make_dataframe(
        spark, f"given {data_type}", [(value,) for value in inputs]
    ).repartition(1)
    return dict(df.select("given", column_fn(F.col("given"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_number_accepts_only_decimal_notation(spark, either_mode):
    expected = {
        "1.5": 1.5,
        "\t+.5\xa0": 0.5,
        "-3.": -3.0,
        "1.003E+03\r\n": 1003.0,
        "007": 7.0,
    }
    invalid = [
        "",
        "-",
        ".",
        "1 234.5",
        "1,5",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1_000",
    ]
    expected |= dict.fromkeys([*invalid, "1\xa02", "1\N{LINE SEPARATOR}", "3.1*", None])
    assert evaluate(spark, text.to_number, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789.+-eEd ,\t\n\xa0", max_size=7), min_size=200, max_size=200
    )
)
def test_to_number_matches_python_reference(spark, texts):
    def parse_number(value):
        value = value.strip(text.PADDING)
        is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
        return float(value) if is_decimal and math.isfinite(float(value)) else None

    assert evaluate(spark, text.to_number, texts) == {
        value: parse_number(value) for value in texts
    }


def test_to_spaced_number_accepts_only_ascii_space_separators(spark):
    expected = {"1 234.5": 1234.5, "- 1": -1.0, "1\xa0234": None, " -": None}
    assert evaluate(spark, text.to_spaced_number, expected) == expected


def test_cell_classification(spark):
    expected = {None: "blank", " \xa0": "blank", " -": "suppressed", ".": "suppressed"}
    expected |= {" 1 ": "number", "1 000": "spaced", "n/a": "junk", "--": "junk"}
    assert evaluate(spark, text.cell_class, expected) == expected


def test_parses_quarter_labels(spark, either_mode):
    expected = {
        "Jan-Mar 2008": quarter(2008, 1),
        " Apr-Jun 2020 ": quarter(2020, 2),
        "\xa0Jul-Sep 2015\n(thousand)": quarter(2015, 3),
        "Oct-Dec 99991": quarter(9999, 4),
    }
    invalid = [
        "apr-jun 2020",
        "Q2 2020",
        "x Apr-Jun 2020",
        "Apr-Jun  2020",
        "Apr-Jun 0999",
    ]
    expected |= dict.fromkeys([*invalid, "x\nApr-Jun 2020", "", None])
    assert evaluate(spark, periods.quarter_from_label, expected) == expected


def test_parses_year_labels(spark, either_mode):
    expected = dict.fromkeys(["2013", " 2013.0 ", "2013.9", "2.013e3"], quarter(2013))
    expected |= dict.fromkeys(["2013*", "999.9", "10000", "-2013", "1e300", None])
    assert evaluate(spark, periods.year_from_label, expected) == expected


def test_quarter_label_and_sort_key(spark):
    def build_label_and_key(date):
        return F.struct(periods.quarter_label(date), periods.quarter_sort(date))

    assert evaluate(spark, build_label_and_key, [quarter(2012, 3)], "date") == {
        quarter(2012, 3): ("Q3 2012", 20123)
    }


def test_clamp_preserves_nulls(spark):
    expected = {-1.0: 0.0, 50.0: 50.0, 101.0: 100.0, None: None}
    assert (
        evaluate(spark, lambda v: numbers.clamp(v, (0.0, 100.0)), expected, "double")
        == expected
    )


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate(
        spark, lambda v: numbers.round_to(v, 1), [0.25, 0.75, -0.01], "double"
    )
    assert [str(rounded[value]) for value in (0.25, 0.75, -0.01)] == [
        "0.2",
        "0.8",
        "0.0",
    ]


def test_division_by_zero_returns_null(spark, either_mode):
    def compute_percentages(base):
        return F.array(
            numbers.percent(F.lit(3.0), base), numbers.growth_pct(F.lit(3.0), base)
        )

    assert evaluate(spark, compute_percentages, [0.0, 2.0], "double") == {
        0.0: [None, None],
        2.0: [150.0, 50.0],
    }


def test_critical_values_match_published_tables(spark):
    expected = {
        1: 12.7062047362,
        2: 4.3026527297,
        6: 2.4469118511,
        21: 2.0796138447,
        43: 2.0166921992,
        120: 1.9799304051,
        200: 1.9718962236,
        1000: 1.9623390808,
        0: None,
    }
    assert evaluate(spark, t_critical, expected, "int") == pytest.approx(
        expected, abs=1e-9
    )
