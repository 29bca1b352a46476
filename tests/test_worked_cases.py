"""Hand-computed boundary tests for detection rules and thresholds, pairing each match with a near miss."""

import math
import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tendermill.plans import buyers, competition, pages, quality, vendors
from tests.made_up import START_TIME, card, make_result_html, page, write_tables

ONE_SECOND = timedelta(seconds=1)


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a plan and collects its sorted rows, assigning `seq` to input rows in order."""

    def run_plan(plan, *columns, **tables):
        tables_with_seq = {
            name: [{"seq": seq} | row for seq, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        return sorted(
            map(
                tuple,
                plan(spark, write_tables(tmp_path, **tables_with_seq))
                .select(*columns)
                .collect(),
            )
        )

    return run_plan


def entries(bid_id, winner, *losers):
    """Build evaluation rows for one bid: the winner quotes 100 and each subsequent vendor quotes 10 more."""
    return [
        {
            "bid_id": bid_id,
            "vendor_name": name,
            "quoted_price": Decimal(100 + 10 * position),
            "awarded_flag": position == 0,
        }
        | {"financially_qualified": True}
        for position, name in enumerate((winner, *losers))
    ]


def day(offset):
    return f"{START_TIME + offset:%Y-%m-%d %H:%M:%S}"


def test_bid_rotation_requires_balanced_wins_and_more_alternation_than_chance(
    result_of,
):
    win_sequences = {
        "AB": "AB" * 6,
        "CD": "CD" * 5,
        "EF": "".join(random.Random(1).choices("EF", k=200)),
        "GH": "HHHHHG" * 3 + "HHHHH",
        "IJ": "IIIJ" * 40,
    }
    bids = [
        (f"{pair}{n}", n, winner, pair.replace(winner, ""))
        for pair in win_sequences
        for n, winner in enumerate(win_sequences[pair])
    ]
    assert result_of(
        vendors.bid_rotation_pairs,
        "*",
        recurring_listings=[
            {"bid_id": bid_id, "end_date": day(timedelta(n))}
            for bid_id, n, _, _ in bids
        ],
        recurring_evaluations=[
            row
            for bid_id, _, *bidders in reversed(bids)
            for row in entries(bid_id, *bidders)
        ],
    ) == [("A", "B", 12, 6, 6, 11, 100.0, 6.0, pytest.approx(5 / (30 / 11) ** 0.5))]


def test_cover_bidder_requires_no_wins_and_three_losses_to_one_rival_in_most_quotes(
    result_of,
):
    bids = [("A", "Cover", "Won once", "Half", "Twice")] * 2 + [
        ("A", "Half", "Cover", "Won once")
    ]
    bids += [("Won once", "Half"), ("B", "Half"), ("C", "Half")]
    evaluations = [
        row
        for bid_id, bidders in enumerate(bids)
        for row in entries(str(bid_id), *bidders)
    ]
    assert result_of(vendors.cover_bidders, "*", vendor_evaluations=evaluations) == [
        ("Cover", "A", 3, 3, 13.33)
    ]


def test_repeat_purchase_requires_at_least_five_awards(result_of):
    # The quantity halves every four years at the same total price, so the unit price doubles.
    bids = [("Bolt", *award) for award in enumerate("AABBA")] + [
        ("Nut", *award) for award in enumerate("AAAA")
    ]
    listings = [
        {
            "bid_id": f"{item}{n}",
            "item_category": item,
            "buyer_name": "Depot",
            "quantity": str(16 >> n),
        }
        | {"end_date": f"1-1-{2001 + 4 * n}"}
        for item, n, _ in bids
    ]
    evaluations = [
        row for item, n, winner in bids for row in entries(f"{item}{n}", winner, "C")
    ]
    columns = ("category", "winner_count", "retention_pct", "yearly_log_price_change")
    actual = result_of(
        buyers.repeat_purchases,
        *columns,
        bid_listings=listings,
        vendor_evaluations=evaluations,
    )
    assert actual == [("bolt", 2, 50.0, round(math.log(2) / 4, 6))]


def test_vendor_names_merge_only_within_edit_distance_one_and_when_long_enough(
    result_of,
):
    bids = [
        ("Alder Traders", "Short"),
        ("ALDER-TRADER", "Shirt"),
        ("Elder Graders", "Alder Traders"),
    ]
    evaluations = [
        row
        for bid_id, bidders in enumerate(bids)
        for row in entries(str(bid_id), *bidders)
    ]
    assert result_of(
        vendors.merged_vendor_win_rates, "*", vendor_evaluations=evaluations
    ) == [
        ("Alder Traders", 2, 3, 2, 66.7),
        ("Elder Graders", 1, 1, 1, 100.0),
        ("Shirt", 1, 1, 0, 0.0),
        ("Short", 1, 1, 0, 0.0),
    ]


def test_short_notice_is_strictly_under_five_days(result_of):
    notice_periods = {
        "short": timedelta(days=5) - ONE_SECOND,
        "enough": timedelta(days=5),
    }
    listings = [
        {
            "bid_id": bid_id,
            "department": "M / D",
            "start_date": day(timedelta()),
            "end_date": day(period),
        }
        for bid_id, period in notice_periods.items()
    ]
    evaluations = entries("short", "A") + entries("enough", "A", "B", "C")
    actual = result_of(
        buyers.short_notice_buyers,
        "*",
        bid_listings=listings,
        vendor_evaluations=evaluations,
    )
    assert actual == [("M", "D", 2, 1, 50.0, 1.0, 3.0)]


def test_award_mismatch_flags_one_cent_difference_but_ignores_formatting(result_of):
    awarded_values = {"cent": "100.01", "spelled": "Rs. 100.004"}
    results = [
        {"bid_id": bid_id, "winner_name": "A", "awarded_value": value}
        for bid_id, value in awarded_values.items()
    ]
    tables = {
        "bid_results": results,
        "vendor_evaluations": entries("cent", "A") + entries("spelled", "A", "B"),
    }
    assert result_of(quality.award_value_mismatches, "*", **tables) == [
        ("cent", "A", 100.0, 100.01, 0.01)
    ]


def test_recrawl_queue_contains_only_urls_without_valid_capture(result_of):
    valid_html = make_result_html(1, ("A", "5", "L1"))
    unpriced_html = make_result_html(2, ("A", "free", "L1"))
    crawled_pages = [
        page(1, card(1) + card(2) + card(3)),
        page(2, valid_html, 1),
        page(3, None, 1),
        page(4, unpriced_html, 2),
    ]
    assert result_of(
        pages.recrawl_queue,
        "result_url",
        "times_captured",
        "errors",
        portal_pages=crawled_pages,
    ) == [
        (
            "https://bids.portal.example/getBidResultView/2",
            1,
            ["non_positive_awarded_value"],
        ),
        ("https://bids.portal.example/getBidResultView/3", 0, ["not_captured"]),
    ]


def test_purchase_burst_ends_only_when_gap_exceeds_168_hours(result_of):
    week = timedelta(hours=168)
    start_offsets = [0 * week, week, 2 * week, 3 * week + ONE_SECOND, 4 * week]
    purchase = {"item_category": "Bolt", "organisation": "O", "office": "Depot"}
    bids = [
        purchase | {"bid_id": str(bid_id), "start_date": day(offset)}
        for bid_id, offset in enumerate(start_offsets)
    ]
    actual = result_of(
        buyers.split_purchase_bursts,
        "first_bid_id",
        "bid_count",
        bid_listings=bids,
        bid_results=bids,
    )
    assert actual == [("0", 3)]


def test_recent_bids_window_includes_180_day_boundary_and_excludes_current_timestamp(
    result_of,
):
    end_offsets = {
        "a": timedelta(),
        "b": timedelta(days=180),
        "c": timedelta(days=180),
        "d": timedelta(days=180) + ONE_SECOND,
    }
    tables = {
        "bid_listings": [
            {"bid_id": bid_id, "end_date": day(offset)}
            for bid_id, offset in end_offsets.items()
        ],
        "vendor_evaluations": [
            row for bid_id in end_offsets for row in entries(bid_id, "A")
        ],
    }
    assert result_of(
        vendors.vendor_track_record, "bid_id", "recent_bids", **tables
    ) == list(zip("abcd", (0, 1, 1, 2)))


def test_unit_prices_at_exactly_five_times_or_one_fifth_of_median_are_not_outliers(
    result_of,
):
    awarded_values = ("39.99", "40", "200", "200", "200", "1000", "1000.01")
    purchase = {"item_category": "Bolt", "quantity": "2"}
    bids = [
        purchase | {"bid_id": str(bid_id), "awarded_value": value}
        for bid_id, value in enumerate(awarded_values)
    ]
    assert result_of(
        buyers.unit_price_outliers, "bid_id", bid_listings=bids, bid_results=bids
    ) == [("0",), ("6",)]


def test_rank_audit_accepts_only_ranks_within_tied_price_range(result_of):
    quotes = [(100, "L1"), (100, "L3"), (100, "L4"), (120, "L3"), (130, "L5")]
    evaluations = [
        entries("B", str(seq))[0]
        | {"quoted_price": Decimal(price), "vendor_rank": rank}
        for seq, (price, rank) in enumerate(quotes)
    ]
    actual = result_of(
        competition.rank_label_audit, "seq", "finding", vendor_evaluations=evaluations
    )
    assert actual == [(2, "ranked_too_badly"), (3, "ranked_too_well")]


def test_quality_report_counts_regional_buyers_as_missing_ministry(result_of):
    base_listing = dict.fromkeys(
        ("bid_number", "item_category", "buyer_name", "bid_status", "bid_link"), "x"
    )
    base_listing |= {
        "quantity": "1",
        "bid_value": "0.0",
        "start_date": "1-1-2025",
        "end_date": "2-1-2025 3:00 PM",
    }
    listings = [
        base_listing
        | {"bid_id": str(n), "department": "Energy" if n < 19 else "Power / Grid"}
        for n in range(59)
    ]
    listings[0]["buyer_name"] = "N/A"
    report = result_of(quality.data_quality_report, "*", bid_listings=listings)
    assert [row[1:] for row in report if row[0] == "bid_listings"] == [
        ("duplicates_removed", "", 0),
        ("input_count", "", 59),
        ("missing_field_counts", "buyer_name", 1),
        ("missing_field_counts", "ministry", 19),
        ("normalization_warnings", "", 0),
        ("output_count", "", 59),
    ]
