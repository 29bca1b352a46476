"""Incrementally maintained tables over the evaluation feed. None uses a watermark, as late rows must always count."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, to_date, when

from tendermill.functions.numbers import total
from tendermill.operators.normalize import clean, curate
from tendermill.operators.ordered import running_max, ordered
from tendermill.operators.pricing import (
    FLAG_INPUTS,
    has_winning_rank,
    is_priced,
    price_aggregates,
    with_anomaly_flags,
    with_flag_count,
    with_price_measures,
)
from tendermill.operators.reports import vendor_totals
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.schemas import (
    ANOMALY_FLAGS,
    DATE,
    EVALUATIONS,
    BOOLEAN,
    LONG,
    MONEY,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    struct,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.batches import AppendTable
from tendermill.sources.logged import KeyedTable, LoggedTable
from tendermill.streaming.arrivals import KeyedStream, deduplicate_streams
from tendermill.streaming.feeds import Feed
from tendermill.streaming.steps import StepRunner, StreamingStep

# A row is late if its scrape time lags the latest scrape time among preceding rows by more than this.
LATENESS_THRESHOLD = timedelta(hours=24)

_BID_AGGREGATE_SCHEMA = struct(
    bid_id=STRING,
    vendor_count=LONG,
    min_quote=MONEY,
    max_quote=MONEY,
    quote_total=MONEY_TOTAL,
    has_winning_rank=BOOLEAN,
    has_tie=BOOLEAN,
)
_FLAGGED_BID_SCHEMA = struct(
    struct(bid_id=STRING, vendor_count=LONG, l1_price=MONEY), ANOMALY_FLAGS
)
_VENDOR_STATS_SCHEMA = struct(
    vendor_name=STRING,
    participations=LONG,
    wins=LONG,
    awarded_total=MONEY_TOTAL,
    last_seen=TIMESTAMP,
)
_DAILY_COUNTS_SCHEMA = struct(
    row_count=LONG, missing_key_rows=LONG, bad_price_rows=LONG, late_rows=LONG
)
_DAILY_QUALITY_SCHEMA = struct(
    struct(scrape_day=DATE), _DAILY_COUNTS_SCHEMA, last_seen=TIMESTAMP
)


def _deduplicated_entries_stream(
    evaluations: Feed, output_dir: str, *columns: str
) -> DataFrame:
    """Append the first row per bid and vendor to ``first_entries``, and return a curated stream of that table."""
    cleaned = clean(
        evaluations.stream(), EVALUATIONS, ["seq", *EVALUATIONS.key, *columns]
    )
    entries_table = LoggedTable(
        evaluations.spark, output_dir, "first_entries", cleaned.schema
    )
    evaluations.run(
        deduplicate_streams(
            {"rows": KeyedStream(cleaned, EVALUATIONS.key)}, entries_table.write
        ),
        output_dir,
    )
    return curate(entries_table.follow())


def _price_stats_stream(
    entries: DataFrame, output_dir: str, run_step: StepRunner
) -> DataFrame:
    """Stream price aggregates of new entries per batch and bid, flagging tied prices within or across batches."""
    stats_table = LoggedTable(
        entries.sparkSession, output_dir, "bid_tallies", _BID_AGGREGATE_SCHEMA
    )
    aggregates = alias_columns(
        **price_aggregates(),
        has_winning_rank=has_winning_rank(),
        has_tie=count_if(col("count") > 1) > 0
    )
    price_counts = (
        entries.where(is_priced())
        .groupBy("bid_id", col("quoted_price").alias("price"))
        .count()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stats_table.write(batch_id, batch.groupBy("bid_id").agg(*aggregates))

    run_step(
        StreamingStep(union_by_name([entries, price_counts]), process_batch, "prices"),
        output_dir,
    )
    return stats_table.follow()


def track_flagged_bids(
    evaluations: Feed, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``flagged_bids``: re-evaluate each bid with new rows, then upsert it, or delete it if it has no flags.

    The state store holds a few aggregates per bid and a count per price, so earlier rows are never reread.
    """
    flagged_table = KeyedTable(
        evaluations.spark, output_dir, "flagged_bids", _FLAGGED_BID_SCHEMA, "bid_id"
    )
    entries = _deduplicated_entries_stream(evaluations, output_dir, *FLAG_INPUTS).where(
        "bid_id IS NOT NULL"
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("vendor_count", "quote_total")]
    max_aggs = [
        F.max(name).alias(name) for name in ("max_quote", "has_winning_rank", "has_tie")
    ]
    price_stats = _price_stats_stream(entries, output_dir, evaluations.run)
    bids = price_stats.groupBy("bid_id").agg(
        *sum_aggs, *max_aggs, *alias_columns(min_quote=F.min("min_quote"))
    )
    bids_with_flags = with_flag_count(
        with_anomaly_flags(with_price_measures(bids), settings.limits)
    )
    has_no_flags = col("flag_count") == 0
    evaluations.run(
        StreamingStep(
            bids_with_flags,
            lambda batch, batch_id: flagged_table.write(batch_id, batch, has_no_flags),
        ),
        output_dir,
    )
    return flagged_table.read()


def track_vendor_standings(evaluations: Feed, output_dir: str) -> DataFrame:
    """Maintain ``vendor_standings``: each vendor's participations, wins, awarded total and last seen timestamp."""
    standings_table = KeyedTable(
        evaluations.spark,
        output_dir,
        "vendor_standings",
        _VENDOR_STATS_SCHEMA,
        "vendor_name",
    )
    entries = _deduplicated_entries_stream(
        evaluations, output_dir, "scraped_at", "quoted_price", "awarded_flag"
    )
    awarded_total = total(when(col("awarded_flag"), col("quoted_price")))
    totals = vendor_totals(
        entries, awarded_total=awarded_total, last_seen=F.max("scraped_at")
    )
    evaluations.run(
        StreamingStep(
            totals, lambda batch, batch_id: standings_table.write(batch_id, batch)
        ),
        output_dir,
    )
    return standings_table.read()


def track_daily_quality(
    evaluations: Feed, output_dir: str, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Maintain ``daily_quality``: counts of raw, invalid and late rows per scrape day.

    The table has only one row per day, so each batch writes a full snapshot and reads only the previous one.
    """
    quality_table = AppendTable(
        evaluations.spark, output_dir, "daily_quality", _DAILY_QUALITY_SCHEMA
    )
    timestamped = evaluations.stream().where("scraped_at IS NOT NULL")
    checked = clean(
        timestamped,
        EVALUATIONS,
        ["seq", "scraped_at", *EVALUATIONS.key, "quoted_price"],
    ).selectExpr(
        "seq",
        "scraped_at AS last_seen",
        "int(bid_id IS NULL OR vendor_name IS NULL) AS missing_key_rows",
        "int(quoted_price IS NULL OR quoted_price < 0) AS bad_price_rows",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_snapshot = quality_table.read_batches(range(batch_id)[-1:])
        df = (
            ordered(batch, [], ["seq"])
            .with_preceding(newest=running_max("last_seen"))
            .rows
        )
        is_late = (
            greatest("newest", previous_snapshot.agg(F.max("last_seen")).scalar())
            - col("last_seen")
            > late_after
        )
        derived_cols = {
            "scrape_day": to_date("last_seen"),
            "row_count": lit(1),
            "late_rows": is_late.cast("int"),
        }
        totals = alias_columns(
            **{name: total(name) for name in _DAILY_COUNTS_SCHEMA.names},
            last_seen=F.max("last_seen")
        )
        quality_table.write(
            batch_id,
            union_by_name([df.withColumns(derived_cols), previous_snapshot])
            .groupBy("scrape_day")
            .agg(*totals),
        )

    evaluations.run(StreamingStep(checked, process_batch), output_dir)
    return quality_table.read_batches(quality_table.batch_ids()[-1:]).drop("last_seen")
