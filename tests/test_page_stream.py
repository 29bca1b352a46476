"""Test streaming page ingestion: pending links in state, long-running queries and ledger reconciliation."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans import stages
from tendermill.schemas import DATASETS
from tendermill.sources.logged import unwrap_struct
from tendermill.sources.tables import read_table
from tendermill.streaming.ingest import PageIngest
from tendermill.streaming.progress import read_batch_log
from tendermill.streaming.steps import ContinuousRunner, checkpoint_path
from tests.brute_force import ingest as plain
from tests.comparing import assert_same_rows, collect_rows, shown
from tests.made_up import (
    FakeFeed,
    card,
    make_df,
    make_result_html,
    page,
    inject_write_failure,
    make_synonym_rows,
)

PENDING_LINK_COUNT = 20_000


def test_continuous_queries_update_only_links_added_or_resolved_by_batch(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    bids = range(PENDING_LINK_COUNT)
    ingest = PageIngest(
        make_df(spark, "header_synonyms", make_synonym_rows()), str(output_dir)
    )
    with ContinuousRunner(timedelta(seconds=0.2)) as runner:
        source = FakeFeed(spark, tmp_path, "portal_pages", runner)
        ingest.take_in(source.feed)
        source.deliver(
            *[
                page(page_id, "".join(map(card, bids[page_id::500])))
                for page_id in range(500)
            ]
        )
        runner.catch_up()
        assert shown(ingest.run_figures(), "new_bids", "failures") == [
            (PENDING_LINK_COUNT, PENDING_LINK_COUNT)
        ]

        existing_files = set(output_dir.rglob("part-*.parquet"))
        source.deliver(
            page(500, card(-1), run_id=2),
            page(501, make_result_html(7, ("Acme", "5", "L1")), result_of=7, run_id=2),
        )
        runner.catch_up()
        plan = runner.queries[0]._jsq.explainInternal(False)
        assert [query.isActive for query in runner.queries] == [True] * 3

    assert plan.count("MapInArrow") == 2, "one parse for each kind of page"
    assert shown(read_table(spark, str(output_dir), "bid_results"), "winner_name") == [
        ("Acme",)
    ]
    assert shown(ingest.run_figures(), "run_id", "failures", "vendor_rows") == [
        (1, PENDING_LINK_COUNT - 1, 1),
        (2, 1, 0),
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(output_dir.rglob("part-*.parquet")) - existing_files
        )
        < 25
    )
    pending_bids = {
        int(url.rpartition("/")[2])
        for (url,) in shown(ingest.waiting_links(), "result_url")
    }
    assert pending_bids == set(bids) - {7} | {-1}

    batch_log = read_batch_log(spark, str(output_dir))
    state_metrics = (
        "state_rows_updated",
        "state_rows_removed",
        "counts.links_left_waiting",
        "counts.links_resolved_late",
    )
    assert shown(batch_log.where("step = 'links'"), *state_metrics) == [
        (1, 1, 1, 1),
        (PENDING_LINK_COUNT, 0, PENDING_LINK_COUNT, 0),
    ]
    parse_counts = shown(
        batch_log.where("step = 'pages'"),
        "counts.listing_pages",
        "counts.cards",
        "counts.detail_pages",
    )
    assert parse_counts == [(1, 1, 1), (500, PENDING_LINK_COUNT, 0)]


@pytest.mark.parametrize(
    ("knows_all_links", "passed_on"), [(True, [5, 8]), (False, [1, 3, 5, 6, 7, 8])]
)
def test_only_captures_of_links_from_earlier_batches_reach_stateful_step(
    spark, tmp_path, knows_all_links, passed_on
):
    def make_result_page(page_id, bid_number):
        return page(
            page_id,
            make_result_html(bid_number, (f"Firm {bid_number}", "5", "L1")),
            result_of=bid_number,
        )

    output_dir = str(tmp_path / "out")
    source = FakeFeed(spark, tmp_path, "portal_pages")
    if not knows_all_links:
        Path(checkpoint_path(output_dir, "pages")).mkdir(parents=True)
    ingest = PageIngest(
        make_df(spark, "header_synonyms", make_synonym_rows()), output_dir
    )
    ingest.take_in(
        source.deliver(
            make_result_page(1, 3),
            page(2, card(1) + card(2) + card(3)),
            make_result_page(3, 1),
        )
    )
    ingest.take_in(
        source.deliver(
            page(4, card(4)),
            make_result_page(5, 2),
            make_result_page(6, 4),
            make_result_page(7, 5),
            make_result_page(8, 3),
        )
    )
    assert shown(read_table(spark, output_dir, "bid_results"), "winner_name") == [
        (f"Firm {n}",) for n in range(1, 5)
    ]
    captures = unwrap_struct(
        spark.read.parquet(f"{output_dir}/sightings.parquet"), "capture"
    )
    assert shown(captures, "page_id") == [(page_id,) for page_id in passed_on]


def test_ledger_reconciles_after_failure_in_each_step(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for table, batch_id, write_completes in (
        ("sightings", 0, True),
        ("readings", 1, False),
        ("ledger", 2, True),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_write_failure(patch, table, batch_id, write_completes)
            stages.reconcile_ingest_runs(spark, awkward_dir, str(tmp_path))
    ledger = collect_rows(
        stages.reconcile_ingest_runs(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(ledger, plain.reconcile_ingest_runs(awkward_dir))
    assert {row["fate"] for row in ledger} >= {
        "unlinked",
        "invalid",
        "already_stored",
        "added",
        "repeat",
    }

    # This instance is not given the pre-existing rows, so it treats them as new rows missing from the ledger.
    ingest = PageIngest(
        read_table(spark, awkward_dir, "header_synonyms"), str(tmp_path)
    )
    assert_same_rows(
        cast_decimals_to_double(ingest.run_figures()),
        plain.ingest_run_metrics(awkward_dir),
    )
    with pytest.raises(ValueError, match="differ from their ledger"):
        ingest.check_growth()
    for dataset in DATASETS:
        existing_rows = collect_rows(
            read_table(spark, awkward_dir, dataset.name).orderBy("seq")
        )
        assert (
            collect_rows(read_table(spark, str(tmp_path), dataset.name).orderBy("seq"))[
                : len(existing_rows)
            ]
            == existing_rows
        )
        lineage = shown(ingest.tables[dataset.name].read(), "seq", "page_id", "row_no")[
            len(existing_rows) :
        ]
        assert lineage == sorted(lineage, key=lambda row: row[1:]) and len(
            {row[0] for row in lineage}
        ) == len(lineage)
