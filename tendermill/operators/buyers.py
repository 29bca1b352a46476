"""Buyer spend aggregations and award patterns that may warrant an audit."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lag,
    lead,
    lit,
    lower,
    min_by,
    negative,
    regr_slope,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tendermill.functions.dates import truncate_to_month
from tendermill.functions.numbers import percent, rounded_mean, total
from tendermill.operators.ordered import with_run_numbers
from tendermill.operators.reports import FLAG_COUNTERS, anomaly_metrics
from tendermill.operators.shaping import alias_columns
from tendermill.settings import DEFAULTS

AWARDED_STATUSES = ("Bid Award",)
UNKNOWN_BUYER = "(none)"
BUYER_HIERARCHY = ("ministry", "department", "organisation", "office")

# Office names are not unique across organisations, so use a composite key.
OFFICE_KEY = ("organisation", "office")

MIN_RUN_LENGTH = 3
MIN_REPEAT_AWARDS = 5
BURST_GAP = timedelta(hours=168)
TRAILING_MONTHS = 3
SHORT_NOTICE = timedelta(days=5)


def _fill_unknown_buyer(level: str) -> Column:
    return coalesce(level, lit(UNKNOWN_BUYER)).alias(level)


def _positive_total() -> Column:
    return total(expr("CASE WHEN awarded_value > 0 THEN awarded_value END")).alias(
        "total_value"
    )


def awards(results: DataFrame) -> DataFrame:
    """Return results with a bid ID, a winner and a positive awarded value, regardless of status."""
    return results.where(
        "bid_id IS NOT NULL AND winner_name IS NOT NULL AND awarded_value > 0"
    )


def awarded_listings(
    listings: DataFrame, statuses: Sequence[str] = AWARDED_STATUSES
) -> DataFrame:
    """Filter listings to those with an awarded status."""
    return listings.where(col("bid_status").isin(*statuses))


def bid_facts(listings: DataFrame, results: DataFrame, bids: DataFrame) -> DataFrame:
    """Return one row per awarded listing, left-joined to its result and its ``pricing.bid_flags`` metrics."""
    joined = (
        awarded_listings(listings)
        .join(results, "bid_id", "left")
        .join(bids, "bid_id", "left")
    )
    return joined.select(
        "bid_id",
        "ministry",
        "department",
        "item_category",
        "quantity",
        "end_date",
        truncate_to_month("end_date").alias("end_month"),
        "organisation",
        "winner_name",
        "awarded_value",
        zeroifnull("participant_count").alias("participant_count"),
        "l1_price",
        "price_spread_pct",
        "flag_count",
    )


def vendor_concentration(results: DataFrame) -> DataFrame:
    """Compute the top vendor's share of awarded value and the Herfindahl-Hirschman index per organisation."""
    vendor_totals = (
        awards(results)
        .where("organisation IS NOT NULL")
        .groupBy("organisation", "winner_name")
        .agg(*alias_columns(awards=count("*"), value=F.sum("awarded_value")))
    )
    value = col("value").cast("double")
    total_value = F.sum("value").cast("double")
    return vendor_totals.groupBy("organisation").agg(
        F.sum("awards").alias("award_count"),
        F.sum("value").alias("total_value"),
        count("*").alias("winner_count"),
        min_by("winner_name", struct(negative("value"), "winner_name")).alias(
            "top_vendor"
        ),
        (F.max(value) / total_value * 100).alias("top_share_pct"),
        (F.sum(value * value) / (total_value * total_value) * 100**2).alias("hhi"),
    )


def value_rollup(results: DataFrame) -> DataFrame:
    """Roll up awards at every ``depth`` of the buyer hierarchy; levels below that depth are empty strings."""
    buyer_awards = awards(results).select(
        *map(_fill_unknown_buyer, BUYER_HIERARCHY), "winner_name", "awarded_value"
    )
    rolled_up = buyer_awards.rollup(*BUYER_HIERARCHY).agg(
        (len(BUYER_HIERARCHY) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("award_count"),
        F.sum("awarded_value").alias("total_value"),
        count_distinct("winner_name").alias("winner_count"),
    )
    filled = rolled_up.where("award_count > 0").fillna("", BUYER_HIERARCHY)
    return filled.select(
        "depth", *BUYER_HIERARCHY, "award_count", "total_value", "winner_count"
    )


def monthly_trend(results: DataFrame) -> DataFrame:
    """Aggregate awards by ministry and month, zero-filling gaps, with month-over-month change and a trailing total."""
    monthly_totals = (
        awards(results)
        .where("end_date IS NOT NULL")
        .groupBy(
            _fill_unknown_buyer("ministry"),
            truncate_to_month("end_date").alias("month"),
        )
        .agg(*alias_columns(award_count=count("*"), total_value=F.sum("awarded_value")))
    )
    # Window partitions stay small: each ministry has one row per calendar month, regardless of its award count.
    ministry_window = Window.partitionBy("ministry").orderBy("month")
    gap_end = coalesce(add_months(lead("month").over(ministry_window), -1), "month")
    gap_filled = (
        monthly_totals.withColumn("until", gap_end)
        .selectExpr(
            "* EXCEPT (month, until)",
            "posexplode(sequence(month, until, INTERVAL 1 MONTH))",
        )
        .selectExpr(
            "ministry",
            "col AS month",
            "if(pos = 0, award_count, 0) AS award_count",
            "if(pos = 0, total_value, 0) AS total_value",
        )
    )
    prev_value = lag("total_value").over(ministry_window)
    change_pct = try_divide(
        (col("total_value") - prev_value).cast("double") * 100,
        prev_value.cast("double"),
    )
    trailing_value = F.sum("total_value").over(
        ministry_window.rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    return gap_filled.withColumns(
        {"change_pct": change_pct, "trailing_value": trailing_value}
    )


def closing_months(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``bid_id, month, ministry`` and any ``extra_cols`` from listings that have an end date."""
    dated = listings.where("end_date IS NOT NULL")
    return dated.select(
        "bid_id",
        truncate_to_month("end_date").alias("month"),
        _fill_unknown_buyer("ministry"),
        *extra_cols,
    )


def monthly_report(bids: DataFrame) -> DataFrame:
    """Aggregate bid count, result count, awarded value and distinct winners by month and ministry.

    ``bids`` is the output of ``closing_months`` with an additional ``result`` struct column.
    """
    return (
        bids.select("*", "result.*")
        .groupBy("month", "ministry")
        .agg(
            count("*").alias("bid_count"),
            count("result").alias("result_count"),
            _positive_total(),
            count_distinct("winner_name").alias("winner_count"),
        )
    )


def risk_scorecard(
    listings: DataFrame,
    bids: DataFrame,
    risk_limits: Sequence[int] = DEFAULTS.risk_limits,
) -> DataFrame:
    """Compute anomaly metrics and the percentage of flagged bids per ministry and month."""
    metrics = anomaly_metrics(
        bids.join(closing_months(listings), "bid_id"),
        by=["ministry", "month"],
        risk_limits=risk_limits,
        bid_count=count("*"),
        flagged_pct=percent(count_if(col("flag_count") > 0), count("*")),
    )
    summary_cols = ("total_anomaly_flags", "anomaly_risk_level", "flagged_pct")
    return metrics.select(
        "ministry", "month", "bid_count", *FLAG_COUNTERS, *summary_cols
    )


def notice_effects(
    listings: DataFrame, bids: DataFrame, short_notice: timedelta = SHORT_NOTICE
) -> DataFrame:
    """Compare quote counts of evaluated bids open for less than ``short_notice`` with the rest, per department."""
    is_short = col("end_date") - col("start_date") < short_notice
    quote_count = col("vendor_count")
    return (
        bids.join(listings.where("start_date <= end_date"), "bid_id")
        .groupBy(_fill_unknown_buyer("ministry"), _fill_unknown_buyer("department"))
        .agg(
            count("*").alias("bid_count"),
            count_if(is_short).alias("short_notice_bids"),
            percent(count_if(is_short), count("*")).alias("short_notice_pct"),
            rounded_mean(when(is_short, quote_count)).alias("avg_quotes_short_notice"),
            rounded_mean(when(~is_short, quote_count)).alias("avg_quotes_otherwise"),
        )
    )


def winning_streaks(results: DataFrame, min_wins: int = MIN_RUN_LENGTH) -> DataFrame:
    """Find runs of consecutive awards from one office to the same vendor, ordered by end date."""
    order_cols = ("end_date", "seq")
    valid_awards = awards(results).dropna(subset=[*OFFICE_KEY, "end_date"])
    runs = with_run_numbers(
        valid_awards,
        OFFICE_KEY,
        order_cols,
        "winner_name",
        lambda prev, curr: prev == curr,
    )
    streaks = runs.groupBy(*OFFICE_KEY, "run_no", "winner_name").agg(
        min_by("bid_id", struct(*order_cols)).alias("first_bid_id"),
        *alias_columns(first_end=F.min("end_date"), last_end=F.max("end_date")),
        *alias_columns(win_count=count("*"), total_value=F.sum("awarded_value")),
    )
    return streaks.where(col("win_count") >= min_wins).select(
        "first_bid_id",
        *OFFICE_KEY,
        "winner_name",
        "first_end",
        "last_end",
        "win_count",
        "total_value",
    )


def purchase_bursts(
    listings: DataFrame,
    results: DataFrame,
    max_gap: timedelta = BURST_GAP,
    min_bids: int = MIN_RUN_LENGTH,
) -> DataFrame:
    """Sessionize bids by office and category into bursts, with at most ``max_gap`` between consecutive start dates."""
    group_cols = (*OFFICE_KEY, "category")
    order_cols = ("start_date", "bid_id")
    bid_starts = listings.selectExpr(
        "bid_id", "lower(item_category) AS category", "start_date"
    )
    outcomes = results.select("bid_id", *OFFICE_KEY, "winner_name", "awarded_value")
    bids = bid_starts.join(outcomes, "bid_id").dropna(
        subset=[*group_cols, "start_date"]
    )
    runs = with_run_numbers(
        bids,
        group_cols,
        order_cols,
        "start_date",
        lambda prev, curr: curr - prev <= max_gap,
    )
    bursts = runs.groupBy(*group_cols, "run_no").agg(
        min_by("bid_id", struct(*order_cols)).alias("first_bid_id"),
        *alias_columns(first_start=F.min("start_date"), last_start=F.max("start_date")),
        *alias_columns(
            bid_count=count("*"), winner_count=count_distinct("winner_name")
        ),
        _positive_total(),
    )
    return bursts.where(col("bid_count") >= min_bids).select(
        "first_bid_id",
        *group_cols,
        "first_start",
        "last_start",
        "bid_count",
        "winner_count",
        "total_value",
    )


def purchase_histories(
    listings: DataFrame, quotes: DataFrame, min_awards: int = MIN_REPEAT_AWARDS
) -> DataFrame:
    """Compute vendor retention and the price trend for each buyer and category with at least ``min_awards`` awards.

    Each bid uses its lowest winning quote. ``retention_pct`` is the percentage of awards that went to the previous
    award's winner. ``yearly_log_price_change`` is the least-squares slope of log unit price against time in years,
    which approximates the fractional annual increase for small values; it is null if all bids closed on the same day.
    """
    group_cols = ("ministry", "department", "buyer_name", "category")
    order_cols = ("end_date", "bid_id")
    winning_quotes = (
        quotes.where("won")
        .groupBy("bid_id")
        .agg(expr("min(struct(quoted_price, vendor_name)) AS award"))
    )
    purchases = listings.withColumn("category", lower("item_category")).dropna(
        subset=[*group_cols[2:], "end_date"]
    )
    bids = (
        purchases.where("quantity > 0")
        .join(winning_quotes, "bid_id")
        .selectExpr(
            *group_cols,
            *order_cols,
            "award.vendor_name AS winner",
            "ln(double(award.quoted_price) / quantity) AS log_price",
        )
    )
    runs = with_run_numbers(
        bids, group_cols, order_cols, "winner", lambda prev, curr: prev == curr
    )
    years = unix_date(to_date("end_date")) / 365.25
    transition_count = count("*") - 1
    slope = when(F.min(years) < F.max(years), regr_slope("log_price", years))
    histories = runs.groupBy(*group_cols).agg(
        *alias_columns(
            award_count=count("*"),
            first_end=F.min("end_date"),
            last_end=F.max("end_date"),
        ),
        count_distinct("winner").alias("winner_count"),
        percent(transition_count - F.max("run_no"), transition_count).alias(
            "retention_pct"
        ),
        F.round(slope, 6).alias("yearly_log_price_change"),
    )
    return histories.where(col("award_count") >= min_awards)
