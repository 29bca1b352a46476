"""Text cleaning. Whitespace always means Unicode whitespace, which Spark's ``trim`` does not handle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    element_at,
    get,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

# Placeholder written during extraction when a value is missing from the page.
MISSING_PLACEHOLDER = "N/A"

# Strings treated as null in raw records. Matching is case-sensitive: "n/a" is ordinary text at this stage.
NULL_STRINGS = ("", "N/A", "NA", "na", "null", "None")

# Strings that CSV tools parse as null, so reports treat them as null too.
NA_VALUES = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Lowercase strings recognized as booleans.
TRUE_STRINGS = ("true", "yes", "1", "qualified")
FALSE_STRINGS = ("false", "no", "0", "disqualified", "n/a", "")

# The portal's bid id format, and a minimal check for email addresses.
BID_ID_PATTERN = "TND/[0-9]{4}/[A-Z]/[0-9]+"
EMAIL_PATTERN = r"\A[^@]+@[^@]+[.][^@]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def first_line(text: Column) -> Column:
    """Return the first non-blank line, stripped. In name and rank fields, subsequent lines are badge labels."""
    return regexp_extract(text, r"(?U)\S(?:[^\n]*\S)?", 0)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the given order."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace any of ``null_values`` with null."""
    return when(~text.isin(*null_values), text)


def fill_missing_text(text: Column) -> Column:
    """Replace null or empty text with ``MISSING_PLACEHOLDER``."""
    return coalesce(nullif(text, lit("")), lit(MISSING_PLACEHOLDER))


def normalize_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization using Spark's bundled ICU library, which avoids a Python UDF.

    Spark treats ``java_method`` as non-deterministic: select the result before joining or aggregating on it.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(text.isNotNull(), normalized)


def clean_text(text: Column) -> Column:
    """Apply NFKC, collapse spaces, keep the stripped first line and map ``NULL_STRINGS`` to null. Case is preserved.

    Most values are printable ASCII with single spaces, so they take a fast path that only needs trimming.
    """
    is_simple_ascii = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    cleaned = first_line(regexp_replace(normalize_nfkc(text), "[ \t]+", " "))
    # Unlike null_if_in, array_except evaluates the expensive input expression only once.
    cleaned_or_null = get(array_except(array(cleaned), lit(list(NULL_STRINGS))), 0)
    return when(~is_simple_ascii, cleaned_or_null).otherwise(
        null_if_in(trim(text), NULL_STRINGS)
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean string case-insensitively. Return null for unrecognized values."""
    normalized = lower(strip(text))
    return when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def split_and_trim(text: Column, separator: str) -> Column:
    """Split on the ``separator`` regex, strip each element and drop empty ones."""
    return array_remove(transform(split(text, separator), strip), "")


def extract_words(text: Column) -> Column:
    """Tokenize the text into lowercase words, dropping digits and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def split_hierarchy(path: Column) -> tuple[Column, Column]:
    """Split ``ministry / department`` into two columns. The ministry is null if there is no slash."""
    parts = split(path, "/", 2)
    return when(path.contains("/"), strip(get(parts, 0))), strip(element_at(parts, -1))


def buyer_of(path: Column) -> Column:
    """Return the last non-blank segment of a slash-separated buyer path."""
    return fill_missing_text(
        when(
            path != MISSING_PLACEHOLDER,
            try_element_at(split_and_trim(path, "/"), lit(-1)),
        )
    )
