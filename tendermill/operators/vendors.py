"""Vendor performance metrics: track records, technical rejections and outcomes by seller class."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    posexplode,
    size,
    upper,
)

from tendermill.functions.numbers import percent
from tendermill.functions.text import clean_text
from tendermill.operators.dedup import first_per_key
from tendermill.operators.evaluation import is_qualified_status
from tendermill.operators.joins import lookup
from tendermill.operators.ordered import running_max, ordered, running_sum
from tendermill.operators.shaping import alias_columns
from tendermill.workspace import materialize

RECENT_PERIOD = timedelta(days=180)

# A sole technical qualifier is only significant if at least this many vendors were evaluated.
MIN_ENTRIES_FOR_SOLE_QUALIFIER = 3


def compute_track_records(
    evaluations: DataFrame, listings: DataFrame, period: timedelta = RECENT_PERIOD
) -> DataFrame:
    """Return each entry's vendor bid and win counts in the ``period`` before the bid closed, and the last win date.

    An entry counts from its bid's end date until ``period`` later, so the trailing counts can be computed as
    a single running sum over add and expiry events.
    """
    end_dates = listings.where("end_date IS NOT NULL").select("bid_id", "end_date")
    named_entries = evaluations.where("vendor_name IS NOT NULL").select(
        "bid_id", "vendor_name", "awarded_flag"
    )
    entries = materialize(lookup(named_entries, end_dates, "bid_id"))
    counts_by_end_date = entries.groupBy("vendor_name", "end_date").agg(
        *alias_columns(bids=count("*"), wins=count_if("awarded_flag"))
    )
    events = counts_by_end_date.withColumn(
        "expiry", col("end_date") + period
    ).selectExpr(
        "vendor_name",
        "stack(2, end_date, false, bids, wins, expiry, true, -bids, -wins) AS (end_date, expires, bids, wins)",
    )
    track_records = ordered(
        events, ["vendor_name"], ["end_date", "expires"]
    ).with_preceding(
        recent_bids=running_sum("bids"),
        recent_wins=running_sum("wins"),
        last_win_end=running_max(expr("CASE WHEN wins > 0 THEN end_date END")),
    )
    return lookup(
        entries, track_records.rows.where("NOT expires"), ["vendor_name", "end_date"]
    ).select(
        "bid_id",
        "vendor_name",
        "end_date",
        "recent_bids",
        "recent_wins",
        "last_win_end",
    )


def count_technical_rejections(
    evaluations: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count technically rejected entries and bids with a sole qualifier per department."""
    is_rejected = ~is_qualified_status(col("remarks"), strict=True)
    bid_counts = (
        evaluations.where(
            "evaluation_round IN ('Technical', 'Both') AND remarks IS NOT NULL"
        )
        .groupBy("bid_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_rejected).alias("rejected"),
            count_if(is_rejected & col("technically_qualified")).alias("misread"),
        )
    )
    has_sole_qualifier = (col("entries") >= MIN_ENTRIES_FOR_SOLE_QUALIFIER) & expr(
        "entries - rejected = 1"
    )
    return (
        bid_counts.join(listings.where("department IS NOT NULL"), "bid_id")
        .groupBy("department")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.sum("rejected").alias("rejected_count"),
            percent(F.sum("rejected"), F.sum("entries")).alias("rejection_pct"),
            F.sum("misread").alias("misread_count"),
            count_if(has_sole_qualifier).alias("sole_survivor_bids"),
        )
    )


def aggregate_seller_class_outcomes(raw_results: DataFrame) -> DataFrame:
    """Count technical entries, passes, quotes and wins per seller class (MSE, MII or neither)."""
    seller_lists = raw_results.select(
        "seq",
        clean_text(col("bid_id")).alias("bid_id"),
        "technical_sellers",
        col("financial_sellers.seller_name").alias("quoting"),
        "winner_name",
    )
    results = first_per_key(seller_lists.where("bid_id IS NOT NULL"), ["bid_id"])
    # Concatenate a result's seller names into one array: technical entries, then quotes, then the winner.
    seller_names = concat(
        "technical_sellers.seller_name",
        coalesce("quoting", array()),
        array("winner_name"),
    )
    zipped = arrays_zip(
        seller_names.alias("name"), col("technical_sellers").alias("entry")
    )
    exploded = (
        results.withColumns(
            {"entries": size("technical_sellers"), "winner_pos": size(seller_names) - 1}
        )
        .select("bid_id", "entries", "winner_pos", posexplode(zipped))
        .withColumn("seller", lower(clean_text(col("col.name"))))
    )
    sellers = exploded.groupBy("bid_id", "seller").agg(
        expr("max_by(col.entry, CASE WHEN pos < entries THEN pos END) AS entry"),
        expr("bool_or(pos >= entries AND pos < winner_pos) AS quoted"),
        expr("bool_or(pos = winner_pos) AS won"),
    )
    entries = sellers.where("seller IS NOT NULL AND entry IS NOT NULL").select(
        coalesce(upper(clean_text(col("entry.mse_mii_status"))), lit("NONE")).alias(
            "seller_class"
        ),
        is_qualified_status(clean_text(col("entry.status")), strict=True).alias(
            "passed"
        ),
        "quoted",
        "won",
    )
    return entries.groupBy("seller_class").agg(
        count("*").alias("entry_count"),
        count_if("passed").alias("passed_count"),
        count_if("quoted").alias("financial_count"),
        count_if("won").alias("win_count"),
        percent(count_if("won"), count("*")).alias("win_rate_pct"),
    )
