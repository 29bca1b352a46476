"""Date parsing and arithmetic. Timestamps are timezone-naive and independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import make_dt_interval, regexp_replace, to_date, trunc, when

from tendermill.functions.text import strip

# Placeholders for a missing date. These do not trigger a parse warning.
NULL_DATE_STRINGS = ("", "N/A", "null", "None")

_DATE_PART_PATTERN = "[0-9]{1,2}"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MINUTES_SECONDS_PATTERN = f":{_DATE_PART_PATTERN}(?::{_DATE_PART_PATTERN})?"

# d-M-yyyy with an optional 24-hour or 12-hour time.
_DAY_FIRST_PATTERN = (
    rf"(?U)\A\s*({_DATE_PART_PATTERN})-({_DATE_PART_PATTERN})-({_YEAR_PATTERN})"
    rf"(?:\s+((?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN})\s+[AaPp][Mm]|\s+({_DATE_PART_PATTERN}{_MINUTES_SECONDS_PATTERN}))?\s*\z"
)
# An ISO timestamp with any suffix, or yyyy-M-d with an optional H:m:s time.
_YEAR_FIRST_PATTERN = (
    rf"(?sU)\A\s*(?:({_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9])T([0-9][0-9]:[0-9][0-9]:[0-9][0-9]).*"
    rf"|({_YEAR_PATTERN}-{_DATE_PART_PATTERN}-{_DATE_PART_PATTERN})(?:(?:T|\s+)({_DATE_PART_PATTERN}:{_DATE_PART_PATTERN}:{_DATE_PART_PATTERN}))?\s*)\z"
)


def parse_datetime(text: Column) -> Column:
    """Parse a day-first or year-first date with an optional time. Return null for other formats and invalid dates.

    The string is rewritten to ISO order and cast once. Trying each format in turn would throw and
    catch an exception inside Spark for every failed attempt.
    """
    half_day_offset = text.rlike("[Pp]").cast("int") - text.rlike(
        r"(?sU)\s12:.*[Mm]"
    ).cast("int")
    day_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4$5").try_cast(
        "timestamp_ntz"
    )
    year_first = regexp_replace(text, _YEAR_FIRST_PATTERN, "$1$3 $2$4").try_cast(
        "timestamp_ntz"
    )
    day_first_24h = day_first + make_dt_interval(hours=half_day_offset * 12)
    return when(text.rlike(_DAY_FIRST_PATTERN), day_first_24h).when(
        text.rlike(_YEAR_FIRST_PATTERN), year_first
    )


def is_unreadable_date(text: Column, parsed: Column | None = None) -> Column:
    """Return whether a non-missing date string fails to parse. Pass ``parsed`` to avoid parsing it again."""
    parsed = parse_datetime(text) if parsed is None else parsed
    return parsed.isNull() & text.isNotNull() & ~strip(text).isin(*NULL_DATE_STRINGS)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(24,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return seconds_between(start, end) / timedelta(days=1).total_seconds()
