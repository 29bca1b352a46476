"""Streaming tests across micro-batches, restarts and replays. Parity with batch results is tested elsewhere."""

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tendermill import cli
from tendermill.plans import get_topic_plans, streams
from tendermill.plans.sql import get_all_statements
from tendermill.plans.sql.streams import STREAM_DAILY_QUALITY
from tendermill.schemas import DATASETS, TABLES
from tendermill.streaming import bids, first_wins, monitors
from tendermill.streaming.ingest import ingest_page_stream
from tendermill.streaming.steps import ContinuousRunner
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.comparing import assert_same_rows, collect_rows, shown, query_duckdb
from tests.made_up import (
    START_TIME,
    FakeFeed,
    bid_id,
    card,
    make_df,
    make_result_html,
    page,
    inject_write_failure,
    make_synonym_rows,
    write_tables,
)


def quote(seq, vendor, price, **overrides):
    row = {
        "seq": seq,
        "bid_id": "B",
        "vendor_name": vendor,
        "vendor_rank": "L1",
        "quoted_price": Decimal(price),
    }
    return row | {"financially_qualified": True} | overrides


def test_deduplicates_bids_keeping_lowest_seq_regardless_of_order_in_batch(
    spark, tmp_path
):
    source = FakeFeed(spark, tmp_path, "bid_listings")
    output_dir = str(tmp_path / "out")
    first_wins.emit_bids_once(
        source.deliver(
            {"seq": 3, "bid_id": "A"}, {"seq": 1, "bid_id": "A"}, {"seq": 2}
        ),
        output_dir,
    )
    source.deliver({"seq": 4, "bid_id": "A"}, {"seq": 5}, {"seq": 6, "bid_id": "a"})
    emitted_df = first_wins.emit_bids_once(source.feed, output_dir)
    assert shown(emitted_df, "seq", "bid_id") == [(1, "A"), (2, None), (6, "a")]


def test_anomaly_flags_are_set_cleared_and_set_again(spark, tmp_path):
    source = FakeFeed(spark, tmp_path, "vendor_evaluations")
    output_dir = str(tmp_path / "out")

    def process_batch(*rows):
        flagged_df = monitors.track_flagged_bids(source.deliver(*rows), output_dir)
        return shown(
            flagged_df,
            "vendor_count",
            "anomaly_single_vendor",
            "anomaly_duplicate_price",
        )

    assert process_batch(quote(1, "A", 100)) == [(1, True, False)]
    assert (
        process_batch(quote(2, "B", 110), quote(3, "C", 120), quote(4, " A ", 110))
        == []
    )
    assert process_batch(quote(5, "D", 100)) == [(4, False, True)]


def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, tmp_path, monkeypatch
):
    source = FakeFeed(spark, tmp_path, "vendor_evaluations")
    output_dir = str(tmp_path / "out")
    monitors.track_vendor_standings(
        source.deliver(quote(1, "A", 100, awarded_flag=True)), output_dir
    )
    source.deliver(
        quote(2, "A", 999, awarded_flag=True),
        quote(3, "A", 50, awarded_flag=True, bid_id="other"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, "vendor_standings", batch_id=1, completes=True)
        monitors.track_vendor_standings(source.feed, output_dir)
    standings_df = monitors.track_vendor_standings(source.feed, output_dir)
    assert shown(
        standings_df, "vendor_name", "participations", "wins", "awarded_total"
    ) == [("A", 2, 2, 150)]


def test_detail_page_matches_card_from_earlier_batch_despite_partial_write(
    spark, tmp_path, monkeypatch
):
    source = FakeFeed(spark, tmp_path, "portal_pages")

    def ingest():
        return ingest_page_stream(
            source.feed,
            make_df(spark, "header_synonyms", make_synonym_rows()),
            str(tmp_path),
        )

    source.deliver(
        page(1, make_result_html(1, ("Too early", "1", "L1")), result_of=1),
        page(2, card(1)),
        page(3, ""),
    )
    ingest()
    source.deliver(
        page(3, ""),
        page(4, card(1)),
        page(5, make_result_html(1, ("Acme", "5", "L1")), result_of=1),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, "vendor_evaluations", batch_id=2, completes=False)
        ingest()
    source.deliver(page(6, make_result_html(1, ("Changed", "9", "L1")), result_of=1))
    assert shown(ingest(), "dataset", "page_id", "vendor_name") == [
        ("bid_listings", 2, None),
        ("bid_results", 5, "Acme"),
        ("vendor_evaluations", 5, "Acme"),
    ]
    assert shown(
        spark.read.parquet(str(tmp_path / "quarantine.parquet")), "page_id"
    ) == [(3,)]


def test_later_files_insert_only_new_keys_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = FakeFeed(spark, tmp_path, "export_files")

    def make_listings_file(file_id, body):
        return {
            "file_id": file_id,
            "dataset": "bid_listings",
            "file_format": "json",
            "body": body,
        }

    first_wins.normalize_file_stream(
        source.deliver(make_listings_file(1, '[{"bid_id": "A"}]')), str(tmp_path)
    )
    source.deliver(
        make_listings_file(2, '[{"bid_id": " A "}, null, {"bid_id": "B"}]'),
        make_listings_file(3, None),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, "cleaned_bid_listings", batch_id=1, completes=True)
        first_wins.normalize_file_stream(source.feed, str(tmp_path))
    stored_df = first_wins.normalize_file_stream(source.feed, str(tmp_path))
    assert shown(stored_df, "file_id", "bid_id") == [(1, "A"), (2, "B")]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_records.parquet"))
    assert shown(quarantined_df, "file_id", "reason") == [
        (2, "not_object"),
        (3, "missing"),
    ]


def test_late_result_updates_listing_match(spark, tmp_path):
    listings = FakeFeed(spark, tmp_path, "bid_listings")
    results = FakeFeed(spark, tmp_path, "bid_results")

    def make_row(seq, **offset):
        return {
            "seq": seq,
            "bid_id": "B",
            "scraped_at": START_TIME + timedelta(**offset),
        }

    def process_batch(*rows):
        matches_df = bids.track_result_matches(
            listings.feed, results.deliver(*rows), str(tmp_path)
        )
        return shown(matches_df, "match_count", "result_seq", "wait_seconds")

    listings.deliver(make_row(1))
    assert process_batch(
        make_row(1, days=90), make_row(2, hours=24, microseconds=1)
    ) == [(0, None, None)]
    assert process_batch(make_row(3, hours=24), make_row(4, hours=-1)) == [
        (2, 4, -3600)
    ]


def test_upsert_keeps_latest_version_over_stale_or_duplicate_rows(spark, tmp_path):
    source = FakeFeed(spark, tmp_path, "bid_listings")
    output_dir = str(tmp_path / "out")
    newer = {"seq": 1, "bid_id": "B", "scraped_at": START_TIME, "quantity": "2"}
    older = {
        "seq": 2,
        "bid_id": " B",
        "scraped_at": START_TIME - timedelta(days=9),
        "quantity": "1",
    }
    bids.upsert_listings(source.deliver(newer), output_dir)
    latest_df = bids.upsert_listings(
        source.deliver(older, newer, {"seq": 3, "bid_id": "B"}), output_dir
    )
    assert shown(latest_df, "seq", "quantity", "first_seen") == [
        (1, 2, older["scraped_at"])
    ]


def test_late_listing_splits_history_version_across_replay(
    spark, tmp_path, monkeypatch
):
    source = FakeFeed(spark, tmp_path, "bid_listings")
    output_dir = str(tmp_path / "out")

    def make_listing(seq, days, quantity):
        return {
            "seq": seq,
            "bid_id": "B",
            "scraped_at": START_TIME + timedelta(days),
            "quantity": quantity,
        }

    bids.track_bid_history(
        source.deliver(make_listing(1, 0, "5"), make_listing(2, 200, "5.0")), output_dir
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, "bid_history", batch_id=1, completes=False)
        bids.track_bid_history(source.deliver(make_listing(3, 100, None)), output_dir)
    history_df = bids.track_bid_history(source.feed, output_dir)
    assert shown(
        history_df, "version_no", "quantity", "valid_to", "sightings", "changed_fields"
    ) == [
        (1, 5, START_TIME + timedelta(100), 1, []),
        (2, None, START_TIME + timedelta(200), 1, ["quantity"]),
        (3, 5, None, 1, ["quantity"]),
    ]


def test_long_lived_bid_history_is_extended_without_reading_old_files(spark, tmp_path):
    source = FakeFeed(spark, tmp_path, "bid_listings")
    output_dir = tmp_path / "out"

    def make_listing(days, quantity):
        return {
            "seq": days,
            "bid_id": "B",
            "scraped_at": START_TIME + timedelta(days),
            "quantity": str(quantity),
        }

    bids.track_bid_history(
        source.deliver(
            *[make_listing(days, days // 300) for days in range(0, 700, 50)]
        ),
        str(output_dir),
    )
    old_files = {path: path.read_bytes() for path in output_dir.rglob("part-*.parquet")}
    bids.track_bid_history(source.deliver(make_listing(700, 2)), str(output_dir))
    # Corrupt the old files so that any attempt to read them fails.
    for path, content in old_files.items():
        path.write_bytes(bytes(len(content)))
    history_df = bids.track_bid_history(
        source.deliver(make_listing(701, 2), make_listing(800, 9)), str(output_dir)
    )
    for path, content in old_files.items():
        path.write_bytes(content)
    assert shown(
        history_df,
        "version_no",
        "quantity",
        "valid_from",
        "sightings",
        "changed_fields",
    ) == [
        (1, 0, START_TIME, 6, []),
        (2, 1, START_TIME + timedelta(300), 6, ["quantity"]),
        (3, 2, START_TIME + timedelta(600), 4, ["quantity"]),
        (4, 9, START_TIME + timedelta(800), 1, ["quantity"]),
    ]


def test_continuous_runner_propagates_failure_from_any_query(
    spark, tmp_path, monkeypatch
):
    inject_write_failure(monkeypatch, "vendor_standings", batch_id=0, completes=False)
    with ContinuousRunner(timedelta(seconds=0.2)) as runner, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        source = FakeFeed(spark, tmp_path, "vendor_evaluations", runner)
        monitors.track_vendor_standings(
            source.deliver(quote(1, "A", 100)), str(tmp_path)
        )
        runner.wait()
    assert [query.isActive for query in runner.queries] == [False, False]


def test_cli_runs_stream_continuously(spark, tmp_path, monkeypatch):
    source = FakeFeed(spark, tmp_path, "bid_listings")
    original_wait = ContinuousRunner.wait
    (tmp_path / "bid_listings.parquet").symlink_to(source.folder)

    def deliver_and_stop(runner):
        for seq, bid_key in enumerate("ABA"):
            source.deliver({"seq": seq, "bid_id": bid_key})
            runner.catch_up()
        runner.queries[0].stop()
        original_wait(runner)

    monkeypatch.setattr(ContinuousRunner, "wait", deliver_and_stop)
    cli_args = [
        "run",
        "stream_dedup_bids",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--every",
        "0.1",
    ]
    with pytest.raises(SystemExit, match="needs --follow"):
        cli.main(cli_args)
    cli.main([*cli_args, "--follow"])
    assert shown(
        spark.read.parquet(str(tmp_path / "first_listings.parquet")), "seq", "bid_id"
    ) == [(0, "A"), (1, "B")]


def test_late_result_rewrites_only_its_listing_month_partition(spark, tmp_path):
    listings = FakeFeed(spark, tmp_path, "bid_listings")
    results = FakeFeed(spark, tmp_path, "bid_results")

    def list_partition_files(month):
        return set(
            tmp_path.glob(f"monthly_report.parquet/month=2025-{month}-01/*.parquet")
        )

    listings.deliver({"seq": 1, "bid_id": "A", "end_date": "5-1-2025"})
    listings.deliver({"seq": 2, "bid_id": "B", "end_date": "5-2-2025"})
    bids.track_monthly_report(listings.feed, results.feed, str(tmp_path))
    january_files = list_partition_files("01")
    february_files = list_partition_files("02")
    results.deliver({"seq": 1, "bid_id": "A", "awarded_value": "7"})
    report_df = bids.track_monthly_report(listings.feed, results.feed, str(tmp_path))
    assert shown(report_df, "bid_count", "result_count", "total_value") == [
        (1, 0, 0),
        (1, 1, 7),
    ]
    assert (
        list_partition_files("01").isdisjoint(january_files)
        and list_partition_files("02") == february_files != set()
    )


def make_bid_tables(bid_numbers, day_offsets):
    """Build rows for every streamed table, with each bid scraped and closing at its day offset from START_TIME."""
    tables = defaultdict(list)
    for bid_number, day_offset in zip(bid_numbers, day_offsets):
        scraped_at = START_TIME + timedelta(days=day_offset)
        seq = 1000 * day_offset + 2 * bid_number
        row = quote(
            seq,
            f"V{bid_number % 3}",
            5 + day_offset,
            bid_id=bid_id(bid_number),
            scraped_at=scraped_at,
            awarded_flag=True,
        )
        for dataset in DATASETS:
            tables[dataset.name].append(
                row
                | {"end_date": f"{scraped_at:%Y-%m-%d}", "quantity": str(day_offset)}
            )
        tables["portal_pages"].append(page(seq, card(bid_number)))
        tables["portal_pages"].append(
            page(
                seq + 1,
                make_result_html(bid_number, ("Acme", "5", "L1")),
                result_of=bid_number,
            )
        )
        file_metadata = {
            "file_id": seq,
            "dataset": "bid_results",
            "file_format": "json",
        }
        tables["export_files"].append(
            file_metadata | {"body": json.dumps([{"bid_id": bid_id(bid_number)}])}
        )
    return tables


def run_with_early_files_garbled(spark, home, name):
    """Run a stream over three batches, corrupting the first batch's output files while the third runs.

    Return the stream's output rows and a directory containing all of the input data.
    """
    input_dir = home / "in"
    output_dir = home / "out"
    all_inputs = defaultdict(list)

    def process_batch(batch_id, **tables):
        for table, rows in tables.items():
            (table_dir := input_dir / f"{table}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])),
                table_dir / f"{batch_id}.parquet",
            )
            all_inputs[table] += rows
        return get_topic_plans("streams")[name](
            spark, str(input_dir), str(output_dir), follow=True
        )

    process_batch(
        0,
        header_synonyms=make_synonym_rows(),
        **make_bid_tables(range(12), range(0, 600, 50)),
    )
    old_files = {path: path.read_bytes() for path in output_dir.rglob("part-*.parquet")}
    process_batch(1, **make_bid_tables([20], [700]))
    # Corrupt the old files so that any attempt to read them fails.
    for path, content in old_files.items():
        path.write_bytes(bytes(len(content)))
    result_df = process_batch(2, **make_bid_tables([20, 21], [701, 701]))
    for path, content in old_files.items():
        path.write_bytes(content)
    assert old_files
    return collect_rows(result_df), write_tables(home / "whole", **all_inputs)


@pytest.fixture(scope="module")
def garbled_runs(request, spark, tmp_path_factory):
    """Yield a future for each selected stream. Streams run concurrently because a single one leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "garbled_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        submit_run = partial(pool.submit, run_with_early_files_garbled, spark)
        yield {name: submit_run(tmp_path_factory.mktemp(name), name) for name in names}


@pytest.mark.parametrize("name", get_topic_plans("streams"))
def test_incremental_batch_after_two_years_does_not_read_old_files(garbled_runs, name):
    actual, full_input_dir = garbled_runs[name].result()
    expected = (
        REFERENCE_IMPLEMENTATIONS[name](full_input_dir)
        if name in REFERENCE_IMPLEMENTATIONS
        else query_duckdb(get_all_statements()[name], full_input_dir)[1]
    )
    assert expected
    assert_same_rows(actual, expected)


def test_interrupted_backfill_resumes_in_same_output_dir(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, "daily_quality", batch_id=0, completes=True)
        streams.stream_daily_quality(spark, awkward_dir, str(tmp_path))
    resumed_df = streams.stream_daily_quality(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, query_duckdb(STREAM_DAILY_QUALITY, awkward_dir)[1])
    assert len(list(tmp_path.glob("daily_quality.parquet/batch=*"))) == 3
