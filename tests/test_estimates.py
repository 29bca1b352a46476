"""Estimates stay within their documented error bounds on inputs large enough to exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest

from tendermill.operators import sketches
from tendermill.plans import estimates, get_topic_plans
from tendermill.plans.sql.shared import build_statement
from tests.comparing import assert_same_rows, query_duckdb


def test_distinct_counts_per_period(spark, stored_dir):
    exact_sql = build_statement("""
        SELECT period, count(*) AS row_count, count(DISTINCT vendor_name) AS vendors, count(DISTINCT bid_id) AS bids
        FROM (
            SELECT *, unnest([strftime(scraped_at, '%Y-%m'), strftime(scraped_at, '%Y'), 'all']) AS period
            FROM cleaned_evaluations WHERE scraped_at IS NOT NULL)
        GROUP BY period""")
    expected = {
        row["period"]: (
            row["row_count"],
            pytest.approx((row["vendors"], row["bids"]), rel=0.05, abs=2),
        )
        for row in query_duckdb(exact_sql, stored_dir)[1]
    }
    actual = estimates.approx_unique_vendors(spark, stored_dir).collect()
    assert {
        row.period: (row.row_count, (row.unique_vendors, row.unique_bids))
        for row in actual
    } == expected


def test_sketches_stay_small_and_deduplicate_vendors_across_months(spark):
    df = spark.range(600_000).selectExpr(
        "make_timestamp_ntz(2025, 1 + id % 3, 1, 0, 0, 0) AS scraped_at",
        "string(id % 100000) AS vendor_name",
        "string(NULL) AS bid_id",
    )
    monthly_df = sketches.monthly_sketches(df)
    assert max(len(row.vendors) for row in monthly_df.collect()) < 17_000
    overall = sketches.distinct_estimates(monthly_df).where("period = 'all'").first()
    assert (overall.unique_vendors, overall.unique_bids) == (
        pytest.approx(100_000, rel=0.05),
        0,
    )


@pytest.mark.parametrize("folder", ["stored_dir", "awkward_dir"])
def test_price_quantiles_are_observed_prices_within_rank_error(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = build_statement("""
        SELECT ministry, list_sort(list(quoted_price::DOUBLE)) AS prices
        FROM (
            SELECT quoted_price, unnest([coalesce(ministry, '(none)'), '']) AS ministry
            FROM quotes LEFT JOIN listings USING (bid_id))
        GROUP BY ministry""")
    prices_by_ministry = {
        row["ministry"]: row["prices"] for row in query_duckdb(exact_sql, data_dir)[1]
    }
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.ministry for row in actual) == sorted(prices_by_ministry)
    for row in actual:
        prices = prices_by_ministry[row.ministry]
        assert (row.quote_count, row.is_total) == (len(prices), row.ministry == "")
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in prices
            assert bisect_left(prices, row[name]) <= (quantile + 0.005) * len(prices)
            assert bisect_right(prices, row[name]) >= (quantile - 0.005) * len(prices)


def test_finds_frequent_vendors_when_cardinality_far_exceeds_counters(spark):
    name_expr = """CASE WHEN id % 500 = 0 THEN 'spread thin' WHEN id < 1004 THEN 'early' WHEN id > 499600 THEN 'too rare'
        ELSE string(id) END AS vendor_name"""
    actual = sketches.frequent_vendors(
        spark.range(0, 500_000, numPartitions=12).selectExpr(name_expr)
    ).collect()
    expected_counts = {"spread thin": 1000, "early": 1001}
    assert {row.vendor_name: row.estimated_rows for row in actual} == pytest.approx(
        expected_counts, abs=500
    )
    assert {row.total_rows for row in actual} == {500_000}


def test_frequent_vendors_are_exact_on_small_input(spark, stored_dir):
    exact_sql = build_statement("""
        SELECT vendor_name, count(*) AS estimated_rows, sum(count(*)) OVER () AS total_rows
        FROM cleaned_evaluations WHERE vendor_name IS NOT NULL
        GROUP BY vendor_name QUALIFY estimated_rows * 500 >= total_rows""")
    assert_same_rows(
        estimates.approx_frequent_vendors(spark, stored_dir),
        query_duckdb(exact_sql, stored_dir)[1],
    )


@pytest.mark.parametrize("plan", get_topic_plans("estimates").values())
def test_empty_input_returns_no_estimates(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
