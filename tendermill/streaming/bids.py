"""Streaming jobs that incrementally update bid tables as listings and results arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    negative,
    sequence,
    to_date,
    transform,
    when,
)

from tendermill.operators.buyers import closing_months, monthly_report
from tendermill.operators.dedup import first_per_key
from tendermill.operators.history import STATE_COLUMNS, extend_bid_versions
from tendermill.operators.joins import lookup
from tendermill.operators.matching import (
    RESULT_LOOKBACK,
    RESULT_LOOKAHEAD,
    match_results,
)
from tendermill.operators.normalize import clean, curate_bids
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.schemas import (
    DATE,
    DOUBLE,
    INT,
    LISTINGS,
    LONG,
    MONEY_TOTAL,
    RESULTS,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    Dataset,
    struct,
)
from tendermill.sources import folders
from tendermill.sources.logged import KeyedTable
from tendermill.sources.periods import (
    PeriodPartitionedTable,
    collect_distinct_periods,
    period_start,
)
from tendermill.sources.tables import read_parquet, overwrite_partitions, table_path
from tendermill.streaming.feeds import Feed
from tendermill.streaming.steps import StreamingStep
from tendermill.workspace import materialize, run_concurrently

# Days per partition of stored sightings. 1 suits a high-volume feed, but the value cannot change once data is written.
PERIOD_DAYS = 14

_LATEST_LISTING_SCHEMA = struct(
    bid_id=STRING,
    seq=LONG,
    scraped_at=TIMESTAMP,
    bid_status=STRING,
    quantity=LONG,
    end_date=TIMESTAMP,
    first_seen=TIMESTAMP,
)
_VERSION_SCHEMA = struct(
    struct(
        bid_id=STRING,
        version_no=INT,
        bid_status=STRING,
        quantity=LONG,
        end_date=TIMESTAMP,
    ),
    struct(
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        sightings=LONG,
        changed_fields=STRING_ARRAY,
    ),
)
_POSITION_SCHEMA = struct(scraped_at=TIMESTAMP, seq=LONG)
_MATCH_SCHEMA = struct(
    listing_seq=LONG,
    bid_id=STRING,
    match_count=LONG,
    result_seq=LONG,
    wait_seconds=DOUBLE,
)
_MONTHLY_REPORT_SCHEMA = struct(
    month=DATE,
    ministry=STRING,
    bid_count=LONG,
    result_count=LONG,
    total_value=MONEY_TOTAL,
    winner_count=LONG,
)


def _sightings(feed: Feed, dataset: Dataset, *columns: str) -> DataFrame:
    cleaned_df = clean(feed.stream(), dataset, ["seq", "bid_id", *columns]).where(
        "bid_id IS NOT NULL"
    )
    return cleaned_df.withColumn("is_result", lit(dataset is RESULTS))


def upsert_listings(listings: Feed, output_dir: str) -> DataFrame:
    """Upsert the most recently scraped version of each bid into ``latest_listings``, regardless of arrival order."""
    table = KeyedTable(
        listings.spark, output_dir, "latest_listings", _LATEST_LISTING_SCHEMA, "bid_id"
    )
    # Nulls sort first inside a struct, so a version with a null ``scraped_at`` counts as the oldest.
    aggregates = alias_columns(
        version=F.max(F.struct("scraped_at", "seq", *STATE_COLUMNS)),
        first_seen=F.min("scraped_at"),
    )
    bids = (
        _sightings(listings, LISTINGS, "scraped_at", *STATE_COLUMNS)
        .groupBy("bid_id")
        .agg(*aggregates)
    )
    listings.run(
        StreamingStep(
            bids.select("*", "version.*"),
            lambda batch_df, batch_id: table.write(batch_id, batch_df),
        ),
        output_dir,
    )
    return table.read()


def _track_bid_periods(sightings: DataFrame, period: Column) -> DataFrame:
    """Return a stream that emits, for each bid in a batch, one row with all its ``periods`` and one per new period."""
    bid_periods = sightings.select(
        "bid_id", *alias_columns(seen_in=period, arrived=current_timestamp())
    )
    bid_periods = bid_periods.withColumn(
        "new_period", explode(array("seen_in", lit(None)))
    )
    aggregates = alias_columns(
        periods=collect_set("seen_in"), is_new=F.min("arrived") == F.max("arrived")
    )
    return (
        bid_periods.groupBy("bid_id", "new_period")
        .agg(*aggregates)
        .where("new_period IS NULL OR is_new")
        .drop("is_new")
    )


def track_bid_history(
    listings: Feed, output_dir: str, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Incrementally update the SCD Type 2 table ``bid_history``, at a cost that does not grow with a bid's age.

    Each batch stores the open version of its bids. In-order sightings either extend that version or start a new one.
    Only a bid with a late sighting has all its versions recomputed, by reading its bucket from the periods in which
    it was seen; the state store tracks those periods. A new sighting never reduces a bid's version count, so no
    deletes are needed.
    """
    spark = listings.spark
    position = F.struct("scraped_at", "seq")
    stream = _sightings(listings, LISTINGS, "scraped_at", *STATE_COLUMNS).where(
        "scraped_at IS NOT NULL"
    )
    sightings_table = PeriodPartitionedTable(
        spark, output_dir, "sightings", stream.schema
    )
    open_versions_table = PeriodPartitionedTable(
        spark,
        output_dir,
        "open_versions",
        struct(_VERSION_SCHEMA, last=_POSITION_SCHEMA),
    )
    history_table = KeyedTable(
        spark, output_dir, "bid_history", _VERSION_SCHEMA, "bid_id", "version_no"
    )
    period = period_start(col("scraped_at"), period_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_sightings = batch_df.where("periods IS NULL").select(stream.columns)
        sighting_position = when(isnull("periods"), position)
        prior_periods = array_except(
            F.max(expr("if(new_period IS NULL, periods, NULL)")),
            collect_list("new_period"),
        )
        bids = materialize(
            batch_df.groupBy("bid_id").agg(
                *alias_columns(
                    first=F.min(sighting_position),
                    last=F.max(sighting_position),
                    periods=prior_periods,
                )
            )
        )

        stored_versions = open_versions_table.read_bids(
            bids, array_compact(array(array_max("periods"))), before=batch_id
        )
        latest_versions = stored_versions.groupBy("bid_id").agg(
            max_by(F.struct(*_VERSION_SCHEMA.names, "last"), "batch").alias("open")
        )
        bids = materialize(bids.join(latest_versions, "bid_id", "left"))
        late_bids = bids.where("first < open.last")
        prior_sightings = lookup(
            sightings_table.read_bids(late_bids, col("periods"), before=batch_id),
            late_bids,
            "bid_id",
            "left_semi",
        )
        versions_to_extend = bids.where("first >= open.last").select("open.*")
        versions = materialize(
            extend_bid_versions(
                versions_to_extend, union_by_name([new_sightings, prior_sightings])
            )
        )

        last_positions = bids.select(
            "bid_id", greatest("last", "open.last").alias("last")
        )
        open_versions = versions.where("valid_to IS NULL").join(
            last_positions, "bid_id"
        )
        writes = [
            partial(sightings_table.write, batch_id, new_sightings, period),
            partial(
                open_versions_table.write,
                batch_id,
                open_versions,
                period_start(col("last.scraped_at"), period_days),
            ),
            partial(history_table.write, batch_id, versions),
        ]
        run_concurrently(spark, writes)

    listings.run(
        StreamingStep(
            union_by_name([stream, _track_bid_periods(stream, period)]), process_batch
        ),
        output_dir,
    )
    return history_table.read()


def track_result_matches(
    listings: Feed, results: Feed, output_dir: str, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Incrementally update ``result_matches``, rematching each batch's bids only in the periods around its rows.

    A stream-stream outer join would require a watermark, which would drop late-arriving rows.
    """
    streams = [
        _sightings(listings, LISTINGS, "scraped_at"),
        _sightings(results, RESULTS, "scraped_at"),
    ]
    stream = union_by_name(streams).where("scraped_at IS NOT NULL")
    sightings_table = PeriodPartitionedTable(
        listings.spark, output_dir, "sightings", stream.schema
    )
    matches_table = KeyedTable(
        listings.spark, output_dir, "result_matches", _MATCH_SCHEMA, "listing_seq"
    )
    scraped_at = col("scraped_at")
    period_ts = col("period").cast("timestamp_ntz")

    def periods_between(start: Column, end: Column) -> Column:
        days = sequence(to_date(start), to_date(end))
        return array_distinct(
            transform(days, lambda day: period_start(day, period_days))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        sightings_table.write(batch_id, batch_df, period_start(scraped_at, period_days))
        # A new row affects every listing it could match, and rematching those requires all of their candidate results.
        affected_period = explode(
            periods_between(scraped_at - RESULT_LOOKAHEAD, scraped_at + RESULT_LOOKBACK)
        ).alias("period")
        affected_keys = materialize(
            batch_df.select("bid_id", affected_period).distinct()
        )
        required_periods = periods_between(
            period_ts - RESULT_LOOKBACK,
            period_ts + timedelta(days=period_days) + RESULT_LOOKAHEAD,
        )
        stored_df = sightings_table.read(
            collect_distinct_periods(affected_keys, required_periods)
        )
        candidate_dfs = [
            lookup(
                stored_df.where("NOT is_result"),
                affected_keys,
                ["bid_id", "period"],
                "left_semi",
            ),
            lookup(
                stored_df.where("is_result"),
                affected_keys.select("bid_id").distinct(),
                "bid_id",
                "left_semi",
            ),
        ]
        matches_table.write(
            batch_id, match_results(union_by_name(candidate_dfs).select(stream.columns))
        )

    listings.run(StreamingStep(stream, process_batch), output_dir)
    return matches_table.read()


def track_monthly_report(listings: Feed, results: Feed, output_dir: str) -> DataFrame:
    """Incrementally update ``monthly_report``, reading and overwriting only the months in which a batch's bids close.

    A stateful aggregation pairs each bid's first listing with its first result, regardless of arrival order.
    """
    spark = listings.spark
    report_path = table_path(output_dir, "monthly_report")
    streams = [
        _sightings(listings, LISTINGS, "ministry", "end_date"),
        _sightings(results, RESULTS, "winner_name", "awarded_value"),
    ]
    first_records = (
        curate_bids(union_by_name(streams))
        .groupBy("bid_id")
        .agg(
            expr(
                "min_by(struct(ministry, end_date), if(is_result, NULL, seq)) AS listing"
            ),
            expr(
                "min_by(struct(winner_name, awarded_value), if(is_result, seq, NULL)) AS result"
            ),
        )
    )
    stream = closing_months(
        first_records.select("bid_id", "listing.*", "result"), "result"
    )
    bids_table = PeriodPartitionedTable(
        spark, output_dir, "monthly_bids", stream.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        bids_table.write(batch_id, batch_df, col("month"))
        stored_df = bids_table.read(
            collect_distinct_periods(batch_df, array("month"))
        ).withColumn("age", negative("batch"))
        report = monthly_report(first_per_key(stored_df, ["bid_id"], ["age"]))
        overwrite_partitions(report, _MONTHLY_REPORT_SCHEMA, report_path, "month")

    folders.ensure_folder(spark, report_path)
    listings.run(StreamingStep(stream, process_batch), output_dir)
    return read_parquet(spark, _MONTHLY_REPORT_SCHEMA, report_path)
