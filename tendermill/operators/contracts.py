"""Model awards as fixed-term contracts to compute monthly committed spend and expiry dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    to_date,
    when,
)

from tendermill.functions.dates import truncate_to_month
from tendermill.functions.numbers import total
from tendermill.operators.buyers import UNKNOWN_BUYER, awards
from tendermill.operators.shaping import alias_columns

_DURATION_PART_PATTERN = "[0-9]{1,3} (?:year|month|day)s?"
_DURATION_PATTERN = rf"(?i)\A{_DURATION_PART_PATTERN}(?: {_DURATION_PART_PATTERN})*+\z"


def _sum_duration_units(duration: Column, unit: str) -> Column:
    counts = regexp_extract_all(duration, lit(f"(?i)([0-9]+) {unit}"), 1)
    return aggregate(counts, lit(0), lambda acc, x: acc + x.cast("int"))


def contract_expiry(start: Column, duration: Column) -> Column:
    """Return a contract's exclusive end date for a duration such as ``1 Year 6 months``, or null if unparseable.

    Years and months are added first, clamping to the last day of a shorter month, and then days are added.
    """
    months = 12 * _sum_duration_units(duration, "year") + _sum_duration_units(
        duration, "month"
    )
    return when(
        duration.rlike(_DURATION_PATTERN),
        date_add(add_months(start, months), _sum_duration_units(duration, "day")),
    )


def spend_calendar(results: DataFrame) -> DataFrame:
    """Aggregate the count and value of active and expiring contracts per ministry and month.

    A contract starts on its bid's end date, and its value is prorated evenly by day. Contracts with the same ministry,
    start and expiry are pre-aggregated before being exploded into months.
    """
    start = to_date("end_date")
    date_cols = alias_columns(
        start=start, expiry=contract_expiry(start, col("contract_duration"))
    )
    contracts = (
        awards(results)
        .fillna(UNKNOWN_BUYER, ["ministry"])
        .select("ministry", *date_cols, "awarded_value")
    )
    term_aggs = alias_columns(count=count("*"), value=F.sum("awarded_value"))
    term_totals = contracts.groupBy("ministry", "start", "expiry").agg(*term_aggs)

    last_month = truncate_to_month(date_sub("expiry", 1))
    months = explode(
        sequence(truncate_to_month("start"), last_month, expr("INTERVAL 1 MONTH"))
    )
    active_days = datediff(
        least("expiry", add_months("month", 1)), greatest("start", "month")
    )
    is_last_month = col("month") == last_month
    monthly_aggs = alias_columns(
        running_contracts=F.sum("count"),
        committed_value=F.sum(
            col("value").cast("double") * active_days / datediff("expiry", "start")
        ),
        ending_contracts=total(when(is_last_month, col("count"))),
        ending_value=total(when(is_last_month, col("value"))),
    )
    return (
        term_totals.where("start < expiry")
        .withColumn("month", months)
        .groupBy("ministry", "month")
        .agg(*monthly_aggs)
    )
