"""Vendors that keep handing in their offers within minutes of each other, as if one hand filed for both."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lower,
    row_number,
    struct,
)

from tendermill.functions.dates import parse_datetime
from tendermill.functions.text import NA_VALUES, clean_text, null_if_in
from tendermill.operators.joins import lookup, skew_safe_join
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

MAX_GAP = timedelta(minutes=5)
MIN_CLOSE_BIDS = 2


def get_submission_times(
    technical_rows: DataFrame, raw_results: DataFrame
) -> DataFrame:
    """Per ``bid_id`` and lower-cased ``vendor``, the earliest ``second`` of its entries. A date alone is no time."""
    listed = raw_results.select("bid_id", inline("technical_sellers"))
    entries = union_by_name(
        rows.select("bid_id", "seller_name", "participated_on")
        for rows in (technical_rows, listed)
    )
    stated = col("participated_on")
    texts = alias_columns(
        bid_id=clean_text(col("bid_id")), vendor=clean_text(col("seller_name"))
    )
    cleaned = entries.where(stated.contains(":")).select(
        *texts, parse_datetime(stated).alias("moment")
    )
    bid_id, vendor = (null_if_in(col(name), NA_VALUES) for name in ("bid_id", "vendor"))
    second = expr("bigint(moment - TIMESTAMP_NTZ '0001-01-01 00:00:00')")
    counting = cleaned.select(
        *alias_columns(bid_id=bid_id, vendor=lower(vendor), second=second)
    ).dropna()
    return counting.groupBy("bid_id", "vendor").agg(F.min("second").alias("second"))


def _with_excluded_bids(times: DataFrame, count: int) -> DataFrame:
    """Add each vendor's number of ``bids``, and those that it sets ``aside``: the ``count`` most crowded in time."""
    slots = times.groupBy("bid_id", "slot").count()
    crowding = slots.groupBy("bid_id").agg(F.sum(F.pow("count", 2)).alias("crowding"))
    ranked = materialize(lookup(times, crowding, "bid_id"))
    # The limit on the row number is applied before the shuffle, so a busy vendor sends only a few rows per task.
    place = row_number().over(
        Window.partitionBy("vendor").orderBy(desc("crowding"), "bid_id")
    )
    aside = ranked.select("vendor", "bid_id", place.alias("place")).where(
        col("place") <= count
    )
    figures = alias_columns(aside=collect_list("bid_id"), bids=F.count("second"))
    vendors = (
        union_by_name([aside, ranked.select("vendor", "second")])
        .groupBy("vendor")
        .agg(*figures)
    )
    return materialize(lookup(ranked, vendors, "vendor"))


def _join_submission_time(
    rows: DataFrame, times: DataFrame, side: str, how: str = "inner"
) -> DataFrame:
    entries = times.selectExpr(
        "bid_id", f"vendor AS vendor_{side}", f"second AS second_{side}"
    )
    return lookup(rows, entries, ["bid_id", f"vendor_{side}"], how)


def find_synchronized_pairs(
    times: DataFrame, max_gap: timedelta = MAX_GAP, min_close: int = MIN_CLOSE_BIDS
) -> DataFrame:
    """Pairs of vendors that entered within ``max_gap`` of each other in at least ``min_close`` bids.

    Entries meet only those of their own and the next slot of time, never a whole bid. Besides, every vendor sets aside
    its ``min_close - 1`` most crowded bids, since a pair that counts still meets in another. So even a bid in which all
    entered at once is not paired up. Pairs that count are then measured over the bids of their less busy vendor.
    """
    gap = int(max_gap.total_seconds())
    slotted = materialize(times.withColumn("slot", expr(f"second div {gap + 1}")))
    entries = _with_excluded_bids(slotted, min_close - 1)
    present = entries.where("NOT array_contains(aside, bid_id)")
    entry = "struct(second, struct(bids, vendor, aside) AS who)"
    early = present.selectExpr(
        f"{entry} AS a", "bid_id", "explode(array(slot, slot + 1)) AS slot"
    )
    late = present.selectExpr(f"{entry} AS b", "bid_id", "slot")
    sides = [
        rows.withColumn("venue", struct("bid_id", "slot")).drop("bid_id", "slot")
        for rows in (early, late)
    ]
    close = skew_safe_join(*sides, "venue").where(
        f"a < b AND b.second - a.second <= {gap}"
    )
    met = close.groupBy(
        *alias_columns(a=least("a.who", "b.who"), b=greatest("a.who", "b.who"))
    ).count()

    pair = ("vendor_a", "vendor_b")
    apart = F.abs(col("second_a") - col("second_b"))
    set_aside = "explode_outer(array_union(a.aside, b.aside)) AS bid_id"
    unseen = met.selectExpr(
        "a.vendor AS vendor_a", "b.vendor AS vendor_b", "count", set_aside
    )
    looked_up = _join_submission_time(
        _join_submission_time(unseen, entries, "a", "left"), entries, "b", "left"
    )
    counted = looked_up.groupBy(*pair).agg(
        (F.max("count") + count_if(apart <= gap)).alias("close_bids")
    )
    of_a = entries.selectExpr("vendor AS vendor_a", "bid_id", "second AS second_a")
    suspects = materialize(counted.where(col("close_bids") >= min_close))
    shared = _join_submission_time(
        skew_safe_join(suspects, of_a, "vendor_a"), entries, "b"
    )
    in_order = alias_columns(vendor_a=least(*pair), vendor_b=greatest(*pair))
    return shared.groupBy(*in_order, "close_bids").agg(
        *alias_columns(shared_bids=F.count("*"), min_gap_seconds=F.min(apart))
    )
