"""Tests for text, number and date parsing. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tendermill.functions import dates, numbers, text
from tests.brute_force import values

batched_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def apply_column_function(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, pa.string())}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def text_batch_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=7).map("".join),
        min_size=150,
        max_size=150,
    )


CASES = {
    text.clean_text: {
        "  Acme \t Ltd\nUnder PMA": "Acme Ltd",
        "\r\n\u00a0ＡＢＣ ﬁve ½": "ABC five 1⁄2",
        "Ｎ／Ａ": None,
        " NA ": None,
        "n/a": "n/a",
        "a\u200b": "a\u200b",
        "word " * 50_000: ("word " * 50_000).strip(),
        None: None,
    },
    text.parse_flag: {
        " Qualified": True,
        "n/a": False,
        "": False,
        "2": None,
        None: None,
    },
    text.buyer_of: {"A / B / C": "C", "A": "A", "A / ": "A", "/": "N/A", "N/A": "N/A"},
    numbers.parse_amount: {
        "₹ 1,23,456.50": Decimal("123456.50"),
        "Rs. 500": 500,
        "INR 75": 75,
        "Rs 500": None,
        "2.675": Decimal("2.68"),
        "-1.005": Decimal("-1.01"),
        "999999999999999.99": Decimal("999999999999999.99"),
        "1e15": None,
        "1e-99999999": 0,
        "0e99": 0,
        "inf": None,
    },
    numbers.parse_quote: {"₹100": 100, "free": 0, None: 0},
    numbers.parse_result_price: {"` 1,250.005": 1250.005, "₹100": 0, "1d": 0, None: 0},
    numbers.parse_count: {
        "1,200": 1200,
        "-12.9": -12,
        "1.5e1": 15,
        "12 pcs": None,
        "1_000": None,
        "１２": None,
    },
    dates.parse_datetime: {
        "7-3-2025 4:05 PM": datetime(2025, 3, 7, 16, 5),
        "07-03-2025 12:05:09 am": datetime(2025, 3, 7, 0, 5, 9),
        "07-03-2025 12:12 PM": datetime(2025, 3, 7, 12, 12),
        " 07-03-2025\u00a0 12:05 ": datetime(2025, 3, 7, 12, 5),
        "9-3-2025 2:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-07T10:00:00.123+05:30": datetime(2025, 3, 7, 10),
        "2025-3-7": datetime(2025, 3, 7),
        "2025-3-7 10:00": None,
        "7-3-2025 0:05 AM": None,
        "7-3-2025 24:00": None,
        "31-02-2025": None,
        "1-1-0000": None,
    },
    dates.is_unreadable_date: {
        "07/03/2025": True,
        "NA": True,
        " N/A ": False,
        "7-3-2025": False,
        None: False,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert apply_column_function(spark, function, list(CASES[function])) == list(
        CASES[function].values()
    )


def test_hierarchy_splits_at_first_slash(spark):
    parts = apply_column_function(
        spark,
        lambda path: array(*text.split_hierarchy(path)),
        ["A / B / C", "A", "/", None],
    )
    assert parts == [["A", "B / C"], [None, "A"], ["", ""], [None, None]]


@batched_hypothesis_settings
@given(
    text_batch_strategy(
        " ",
        "\t",
        "\n",
        "\r",
        "\u00a0",
        "\u3000",
        "\u2028",
        "\u0301",
        "e",
        "Ⅱ",
        "N",
        "A",
        "/",
        "Ａ",
        "😀",
    )
)
def test_clean_text_matches_reference_and_is_idempotent(spark, inputs):
    cleaned = apply_column_function(spark, text.clean_text, inputs)
    assert cleaned == [values.clean(value) for value in inputs]
    assert apply_column_function(spark, text.clean_text, cleaned) == cleaned


@batched_hypothesis_settings
@given(
    text_batch_strategy(
        "0", "5", "49", "99999999", ".", ",", "-", "+", "e", " ", "₹", "Rs.", "INR"
    )
)
def test_number_parsing_matches_reference(spark, inputs):
    assert apply_column_function(spark, numbers.parse_amount, inputs) == [
        values.amount(value) for value in inputs
    ]
    assert apply_column_function(spark, numbers.parse_count, inputs) == [
        values.count(value) for value in inputs
    ]


DATE_PATTERN = r"([0-3]?[0129]-[01]?[023]-202[45]|202[45]-[01]?[023]-[0-3]?[0129])([ T][012]?[0-4](:[056]?[09]){1,2})?"


@batched_hypothesis_settings
@given(
    st.lists(
        st.from_regex(DATE_PATTERN + "( [aP][mM]|Z)?", fullmatch=True),
        min_size=80,
        max_size=80,
    )
)
def test_date_parsing_matches_reference(spark, inputs):
    assert apply_column_function(spark, dates.parse_datetime, inputs) == [
        values.moment(value) for value in inputs
    ]


CENTS_STRATEGY = st.one_of(st.integers(1, 4000), st.integers(1, 10**18 - 1))


@batched_hypothesis_settings
@given(
    st.lists(
        st.tuples(CENTS_STRATEGY, CENTS_STRATEGY, st.sampled_from([1, -1])),
        min_size=100,
        max_size=100,
    )
)
def test_percent_rounds_exact_ratio_half_up(spark, cents):
    edge_cases = [
        (1, 20_000, 1),
        (1, 20_000, -1),
        (10**13, 2 * 10**17 + 1, 1),
        (10**18 - 1, 1, 1),
        (1, 0, 1),
    ]
    pairs = [
        (Decimal(sign * part) / 100, Decimal(whole) / 100)
        for part, whole, sign in cents + edge_cases
    ]
    df = spark.createDataFrame(pairs, "part decimal(18,2), whole decimal(18,2)")
    actual = [
        row[0]
        for row in df.select(
            numbers.percent(col("part"), col("whole"), places=2)
        ).collect()
    ]
    assert actual == [
        whole and values.round_half_up(100 * Fraction(part) / Fraction(whole))
        for part, whole in pairs
    ]
