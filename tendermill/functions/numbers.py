"""Numeric parsing and exactly rounded ratios.

Monetary values stay decimal until the final output, so sums do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from tendermill.functions.text import strip, remove_substrings
from tendermill.schemas import MONEY

# Currency markers stripped from amounts. The portal's font renders the backtick as a rupee sign.
CURRENCY_SYMBOLS = "₹$£€`"
CURRENCY_LABELS = ("Rs.", "INR")

# The smaller set of tokens stripped from bid result prices, in this order.
RESULT_PRICE_STRIP_TOKENS = ("`", "Rs.", ",")

_MAX_MAGNITUDE = 1e15
_MIN_MAGNITUDE = 1e-20
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,15}(?:\.[0-9]*)?\z"


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a double. Return null if invalid or of magnitude 10^15 or more."""
    value = text.try_cast("double")
    return when(
        text.rlike(_PLAIN_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(value) < _MAX_MAGNITUDE)),
        value,
    )


def _parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    value = text.try_cast(decimal_type)
    magnitude = F.abs(text.try_cast("double"))
    # Rescaling a decimal such as 1e-99999999 would take minutes, so check the magnitude as a double first.
    bounded = when(magnitude < _MIN_MAGNITUDE, lit(0).cast(decimal_type)).when(
        magnitude < _MAX_MAGNITUDE, value
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), value).when(
        text.rlike(_NUMBER_PATTERN), bounded
    )


def parse_amount(text: Column, places: int = MONEY.scale) -> Column:
    """Parse an amount, ignoring currency markers, commas and whitespace. Round half-up to ``places``; null if invalid."""
    decimal_type = DecimalType(MONEY.precision - MONEY.scale + places, places)
    stripped = remove_substrings(
        regexp_replace(text, rf"(?U)[{CURRENCY_SYMBOLS},\s]", ""), *CURRENCY_LABELS
    )
    return when(
        text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(decimal_type)
    ).otherwise(_parse_decimal(stripped, decimal_type))


def parse_quote(text: Column) -> Column:
    """Parse a quoted price as an amount, defaulting to 0, which means "no quote"."""
    return coalesce(parse_amount(text), lit(0))


def parse_result_price(
    text: Column, marks: Sequence[str] | None = RESULT_PRICE_STRIP_TOKENS
) -> Column:
    """Parse a result price without rounding, stripping only ``marks``; 0 if invalid. With None, parse it as a quote."""
    price = (
        parse_amount(text)
        if marks is None
        else parse_number(strip(remove_substrings(text, *marks)))
    )
    return coalesce(price.cast("double"), lit(0.0))


def parse_count(text: Column) -> Column:
    """Parse a number as a long, ignoring commas and truncating toward zero. Return null if invalid."""
    fallback = _parse_decimal(
        strip(remove_substrings(text, ",")), DecimalType(38, 22)
    ).cast("long")
    return when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("long")).otherwise(
        fallback
    )


def extract_digits(text: Column) -> Column:
    """Remove everything except ASCII digits, e.g. ``1,200 pcs`` becomes ``1200``."""
    return regexp_replace(text, "[^0-9]+", "")


def size_or_zero(values: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0)).cast("long")


def rounded_ratio(
    numerator: Column, denominator: Column, places: int = 2, factor: int = 1
) -> Column:
    """Compute ``factor * numerator / denominator`` for counts or amounts, rounded half-up; null on division by zero.

    Decimal division rounds implicitly, which could cause a double-rounding error near a tie. Subtracting the
    remainder first makes the division exact to ``places + 1`` decimal places.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast("decimal(28,2)") * (factor * scale_factor)
    divisor = denominator.cast("decimal(28,2)")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor * scale_factor)
    return F.round(truncated, places).cast(DecimalType(28, places))


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Return the ratio as a percentage, rounded half-up; 0 if the denominator is zero or either input is null."""
    return coalesce(rounded_ratio(numerator, denominator, places, factor=100), lit(0))


def rounded_mean(value: Column) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded half-up to 2 decimal places."""
    return rounded_ratio(F.sum(value), count(value))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
