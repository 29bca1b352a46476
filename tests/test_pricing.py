"""Test price metrics, anomaly flags and winner selection against hand-computed results."""

from decimal import Decimal

import pytest

from tendermill.operators import evaluation, pricing, reports
from tendermill.schemas import ANOMALY_FLAGS
from tests.made_up import make_df


def make_bid_evaluations(spark, *quotes):
    """Build one bid's evaluations from strings with a price and an optional rank, such as ``"100 L1"``."""
    rows = [
        {
            "seq": seq,
            "bid_id": "B",
            "vendor_name": f"V{seq}",
            "vendor_rank": rank or None,
        }
        | {"quoted_price": Decimal(price), "financially_qualified": True}
        for seq, (price, _, rank) in enumerate(quote.partition(" ") for quote in quotes)
    ]
    return make_df(spark, "vendor_evaluations", rows)


def test_price_differences_from_lowest_quote(spark):
    rows = (
        pricing.with_bid_prices(
            make_bid_evaluations(spark, "23482 L1", "25300 L2", "27800 L3")
        )
        .orderBy("seq")
        .collect()
    )
    assert [str(row.l1_vs_vendor_diff) for row in rows] == [
        "0.00",
        "1818.00",
        "4318.00",
    ]
    assert [str(row.l1_vs_vendor_pct) for row in rows] == ["0.00", "7.74", "18.39"]
    assert {(str(row.avg_quote), str(row.price_spread_pct)) for row in rows} == {
        ("25527.33", "18.39")
    }


@pytest.mark.parametrize(
    ("quotes", "raised"),
    [
        (["100 L1"], {"single_vendor", "low_participation"}),
        (["100 L1", "200 L2"], {"low_participation"}),
        (["100 L1", "150 L2", "200.01 L3"], {"abnormal_spread"}),
        (["100000 L1", "150000 L2", "200004 L3"], set()),
        (["100 L1", "100 L1", "120 L3"], {"duplicate_price"}),
        (["120", "100", "110"], {"missing_rank"}),
        (["0 L1", "100 L2"], {"single_vendor", "low_participation"}),
        (["0", "0"], set()),
    ],
)
def test_anomaly_flags(spark, quotes, raised):
    bid = pricing.bid_flags(make_bid_evaluations(spark, *quotes)).first()
    assert {
        flag.removeprefix("anomaly_") for flag in ANOMALY_FLAGS.names if bid[flag]
    } == raised


def test_thresholds_are_configurable(spark):
    bids = pricing.bid_flags(
        make_bid_evaluations(spark, "100 L1", "120 L2"),
        pricing.AnomalyThresholds(min_quotes=2, max_spread_pct=10),
    )
    metrics = reports.anomaly_metrics(bids, risk_limits=(0, 1)).first()
    assert (metrics.low_participation_bids, metrics.abnormal_price_spreads) == (0, 1)
    assert metrics.anomaly_risk_level == "MEDIUM"


@pytest.mark.parametrize("quotes", [["100"], ["100", "120", "100"]])
def test_l2_price_equals_l1_for_single_or_tied_lowest_quote(spark, quotes):
    bid = pricing.bid_pricing(make_bid_evaluations(spark, *quotes)).first()
    assert (bid.l2_price, bid.l1_vs_l2_pct) == (100, 0)


def test_concentration_excludes_listings_with_null_ministry(spark):
    ministries = ["Salt"] * 33 + ["Ropeways"] * 3 + ["D", "C", "B", "A"] + [None] * 19
    listings = spark.createDataFrame(
        [(name, "Stores") for name in ministries], "ministry string, department string"
    )
    rows = reports.ministry_section(listings, make_bid_evaluations(spark)).collect()
    assert [
        row.value for row in rows if row.metric == "top_ministry_concentration_pct"
    ] == [82.5]
    assert [
        row.label
        for row in rows
        if (row.metric, row.rank) == ("top_ministries_by_bid_count", 3)
    ] == ["A"]


def make_sellers_df(spark, table, column, *rows):
    records = [
        {"row_pos": position, "seller_name": name, column: value}
        for position, (name, value) in enumerate(rows)
    ]
    return make_df(spark, table, [row | {"capture_id": 1} for row in records])


@pytest.mark.parametrize(("strict", "passes"), [(False, True), (True, False)])
def test_disqualified_seller_passes_only_non_strict_status_check(spark, strict, passes):
    technical = make_sellers_df(
        spark,
        "technical_rows",
        "tech_status",
        ("acme", "Qualified"),
        ("ACME", "Disqualified"),
    )
    financial = make_sellers_df(
        spark, "financial_rows", "rank_text", ("Acme\nUnder PMA", "L1")
    )
    sellers = evaluation.captured_sellers(technical, financial)
    [row] = evaluation.merge_sellers(
        sellers, "capture_id", strict_status=strict
    ).collect()
    assert (row.vendor_name, row.evaluation_round, row.technically_qualified) == (
        "Acme",
        "Both",
        passes,
    )


def test_l1_tie_resolves_to_first_seller_in_evaluations_and_last_in_results(spark):
    financial = make_sellers_df(
        spark, "financial_rows", "rank_text", ("A", "L1"), ("B", "L1")
    )
    sellers = evaluation.captured_sellers(
        make_df(spark, "technical_rows", []), financial
    )
    awarded = evaluation.merge_sellers(sellers, "capture_id").where("awarded_flag")
    assert [row.vendor_name for row in awarded.collect()] == ["A"]
    assert evaluation.captured_winners(financial).first().winner_name == "B"
