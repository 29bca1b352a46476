"""Plans that run the streaming jobs on a directory of tables.

By default, a plan replays its tables as micro-batches in arrival order. With ``follow`` it reads each table in place as
a streaming file source: ``True`` processes the available files and stops, while a ``ContinuousRunner`` keeps the job
running and the plan returns immediately. In either mode, a rerun resumes from the checkpoint in ``output_dir``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators.history import STATE_COLUMNS
from tendermill.operators.pricing import FLAG_INPUTS
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.schemas import TABLES, struct
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.tables import read_table, table_path
from tendermill.streaming import bids, first_wins, ingest, monitors
from tendermill.streaming.backfill import replay
from tendermill.streaming.feeds import Feed
from tendermill.streaming.steps import ContinuousRunner, drain
from tendermill.workspace import new_temp_path

Follow = bool | ContinuousRunner

_BID_COLUMNS = ("seq", "bid_id")
_SCRAPE_COLUMNS = ("seq", "scraped_at", "bid_id")
_EVALUATION_COLUMNS = (*_SCRAPE_COLUMNS, "vendor_name", "quoted_price")


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    follow: Follow,
    **table_columns: Sequence[str],
) -> DataFrame:
    """Run a streaming job on the selected columns of each input table."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    if not follow:
        input_dfs = [
            read_table(spark, data_dir, table).select(*columns)
            for table, columns in table_columns.items()
        ]
        return cast_decimals_to_double(replay(job, input_dfs, job_dir))
    runner = follow if isinstance(follow, ContinuousRunner) else drain
    feeds = [
        Feed(
            spark,
            table_path(data_dir, table),
            struct([TABLES[table][name] for name in columns]),
            run=runner,
        )
        for table, columns in table_columns.items()
    ]
    return cast_decimals_to_double(job(*feeds, output_dir=job_dir))


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the three raw tables from a page stream, where a detail page may arrive long after its listing card."""
    synonyms = read_table(spark, data_dir, "header_synonyms")
    job = partial(ingest.ingest_page_stream, synonyms=synonyms, settings=settings)
    return _run_job(
        job,
        spark,
        data_dir,
        output_dir,
        follow,
        portal_pages=TABLES["portal_pages"].names,
    )


def stream_normalize_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the three cleaned tables from a stream of JSON files, reading each file once."""
    job = partial(first_wins.normalize_file_stream, settings=settings)
    return _run_job(
        job,
        spark,
        data_dir,
        output_dir,
        follow,
        export_files=TABLES["export_files"].names,
    )


def stream_dedup_bids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Deduplicate the listing stream, emitting only the first record for each bid."""
    columns = (*_SCRAPE_COLUMNS, "bid_status", "quantity")
    return _run_job(
        first_wins.emit_bids_once,
        spark,
        data_dir,
        output_dir,
        follow,
        bid_listings=columns,
    )


def stream_bid_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the bids still flagged after all evaluations are processed; later batches may retract earlier flags."""
    job = partial(monitors.track_flagged_bids, settings=settings)
    return _run_job(
        job,
        spark,
        data_dir,
        output_dir,
        follow,
        vendor_evaluations=(*_BID_COLUMNS, "vendor_name", *FLAG_INPUTS),
    )


def stream_vendor_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Maintain running totals of entries, wins and awarded value per vendor, ignoring duplicate rows."""
    columns = (*_EVALUATION_COLUMNS, "awarded_flag")
    return _run_job(
        monitors.track_vendor_standings,
        spark,
        data_dir,
        output_dir,
        follow,
        vendor_evaluations=columns,
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Count total, missing-key, invalid-price and late-arriving evaluation rows per scrape date."""
    return _run_job(
        monitors.track_daily_quality,
        spark,
        data_dir,
        output_dir,
        follow,
        vendor_evaluations=_EVALUATION_COLUMNS,
    )


def stream_match_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Join each listing record to the results scraped from 1 hour before to 24 hours after it, with the wait time."""
    table_columns = {"bid_listings": _SCRAPE_COLUMNS, "bid_results": _SCRAPE_COLUMNS}
    return _run_job(
        bids.track_result_matches, spark, data_dir, output_dir, follow, **table_columns
    )


def upsert_latest_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Upsert each micro-batch of listings, keeping the latest version of each bid."""
    return _run_job(
        bids.upsert_listings,
        spark,
        data_dir,
        output_dir,
        follow,
        bid_listings=(*_SCRAPE_COLUMNS, *STATE_COLUMNS),
    )


def bid_change_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Return every version of each bid with its validity period (SCD2), to trace deadline changes and cancellations."""
    return _run_job(
        bids.track_bid_history,
        spark,
        data_dir,
        output_dir,
        follow,
        bid_listings=(*_SCRAPE_COLUMNS, *STATE_COLUMNS),
    )


def refresh_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: Follow = False,
) -> DataFrame:
    """Incrementally aggregate bids, results, awarded value and winners by month and ministry from both streams."""
    table_columns = {
        "bid_listings": (*_BID_COLUMNS, "department", "end_date"),
        "bid_results": (*_BID_COLUMNS, "winner_name", "awarded_value"),
    }
    return _run_job(
        bids.track_monthly_report, spark, data_dir, output_dir, follow, **table_columns
    )
