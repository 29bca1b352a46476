"""Match scraped listings to scraped results of the same bid within a time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from tendermill.functions.dates import seconds_between
from tendermill.operators.ordered import running_min, ordered, running_sum
from tendermill.operators.shaping import alias_columns

RESULT_LOOKBACK = timedelta(hours=1)
RESULT_LOOKAHEAD = timedelta(hours=24)

# Tie-break order for equal timestamps: a window opens before results and closes after them, so its bounds are inclusive.
_OPENS, _RESULT, _CLOSES = range(3)


def match_results(
    observations: DataFrame,
    lookback: timedelta = RESULT_LOOKBACK,
    lookahead: timedelta = RESULT_LOOKAHEAD,
) -> DataFrame:
    """For each listing observation, count its bid's results within the time window and find the earliest.

    The window runs from ``lookback`` before the observation to ``lookahead`` after it. ``observations`` has the columns
    ``seq, bid_id, scraped_at, is_result``. The match count is the number of results after the window opens minus the
    number after it closes, which avoids a range join between listings and results.
    """
    scraped_at = col("scraped_at")

    def make_event(timestamp: Column, phase: int) -> Column:
        return struct(*alias_columns(moment=timestamp, phase=lit(phase)))

    window_events = array(
        make_event(scraped_at - lookback, _OPENS),
        make_event(scraped_at + lookahead, _CLOSES),
    )
    result_events = array(make_event(scraped_at, _RESULT))
    events = observations.select(
        "*", inline(when(col("is_result"), result_events).otherwise(window_events))
    )
    latest_first = ordered(
        events, ["bid_id"], [desc("moment"), desc("phase"), "seq"]
    ).with_preceding(
        later_results=running_sum(col("is_result").cast("int")),
        next_result=running_min(when(col("is_result"), struct("scraped_at", "seq"))),
    )
    by_listing = latest_first.rows.where("NOT is_result").groupBy(
        "seq", "bid_id", "scraped_at"
    )
    match_count = F.max("later_results") - F.min("later_results")
    matched = by_listing.agg(
        *alias_columns(
            match_count=match_count, result=when(match_count > 0, F.min("next_result"))
        )
    )
    return matched.select(
        col("seq").alias("listing_seq"),
        "bid_id",
        "match_count",
        *alias_columns(
            result_seq=col("result.seq"),
            wait_seconds=seconds_between(scraped_at, col("result.scraped_at")),
        ),
    )
