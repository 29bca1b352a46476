"""Test that Python worker memory stays bounded regardless of partition size. All documents are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from tendermill.sources import pages
from tendermill.sources.json_files import json_elements
from tests.made_up import START_TIME, card, make_df, make_result_html

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DOCUMENT_COUNT = 400
LONG_TEXT = "x" * 50_000


@pytest.fixture
def run_task(spark, monkeypatch):
    """Run a reader's ``mapInArrow`` function in-process on one batch; return its output row count and peak memory."""
    session, map_funcs = spark.newSession(), []
    df_class = type(session.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, *args, **kwargs):
        if df.sparkSession is session:
            map_funcs.append(func)
        return original_map_in_arrow(df, func, *args, **kwargs)

    def run(reader, table, rows):
        reader(make_df(session, table, []))
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(zip(*rows))}
        )
        tracemalloc.start()
        try:
            return (
                sum(map(len, map_funcs[-1](iter([batch])))),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return run


def assert_peak_memory_bounded(run_task, html, *extractors):
    rows = [
        (page_id, 1, START_TIME, "listing", html) for page_id in range(DOCUMENT_COUNT)
    ]
    row_count, peak_bytes = run_task(
        lambda df: pages.apply_extractors(df, *extractors), "portal_pages", rows
    )
    assert row_count == DOCUMENT_COUNT and peak_bytes < DOCUMENT_COUNT * len(html) / 2


def test_readers_use_small_arrow_batches_unless_size_is_configured(spark):
    session = spark.newSession()
    pages.apply_extractors(
        make_df(session, "portal_pages", []), pages.CONTROLS_EXTRACTOR
    )
    texts_df = session.range(0, DOCUMENT_COUNT, numPartitions=1).selectExpr(
        f"repeat('x', {len(LONG_TEXT)}) || id"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 << 20

    session.conf.set(ARROW_MAX_BYTES_KEY, "12345678")
    pages.apply_extractors(
        make_df(session, "portal_pages", []), pages.CONTROLS_EXTRACTOR
    )
    assert session.conf.get(ARROW_MAX_BYTES_KEY) == "12345678"


def test_detail_pages_are_parsed_with_bounded_memory(run_task):
    assert_peak_memory_bounded(
        run_task, make_result_html(1, (LONG_TEXT, "5", "L1")), *pages.DETAIL_EXTRACTORS
    )


def test_json_files_are_parsed_with_bounded_memory(run_task):
    rows = [
        (file_id, "bid_listings", START_TIME, None, f'[{{"bid_id": "{LONG_TEXT}"}}]')
        for file_id in range(DOCUMENT_COUNT)
    ]
    row_count, peak_bytes = run_task(json_elements, "export_files", rows)
    assert (
        row_count == DOCUMENT_COUNT and peak_bytes < DOCUMENT_COUNT * len(LONG_TEXT) / 2
    )


def test_listing_pages_are_parsed_with_bounded_memory(run_task):
    assert_peak_memory_bounded(
        run_task,
        card(1) + LONG_TEXT,
        pages.build_cards_extractor("https://bids.portal.example"),
    )


def test_audited_pages_are_parsed_with_bounded_memory(run_task):
    assert_peak_memory_bounded(
        run_task,
        card(1) + LONG_TEXT,
        pages.build_attributes_extractor([("div", "class", "card")], 50),
    )
