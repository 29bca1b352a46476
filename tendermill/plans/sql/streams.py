"""Batch SQL equivalents of the streaming jobs' final outputs, computed over the full tables."""

from tendermill.plans.sql.shared import build_statement

STREAM_DEDUP_BIDS = """
    SELECT seq, scraped_at, bid_id, bid_status, quantity FROM bid_listings
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY seq) = 1"""

STREAM_BID_ANOMALIES = build_statement("""
    SELECT bid_id, vendor_count, l1_price::DOUBLE AS l1_price, COLUMNS('^anomaly_')
    FROM bids WHERE flag_count > 0""")

STREAM_VENDOR_STANDINGS = build_statement("""
    SELECT vendor_name, count(*) AS participations, count(*) FILTER (awarded_flag) AS wins,
        coalesce(sum(quoted_price) FILTER (awarded_flag), 0)::DOUBLE AS awarded_total, max(scraped_at) AS last_seen
    FROM evaluations WHERE vendor_name IS NOT NULL GROUP BY vendor_name""")

STREAM_DAILY_QUALITY = build_statement("""
    SELECT scraped_at::DATE AS scrape_day, count(*) AS row_count,
        count(*) FILTER (bid_id IS NULL OR vendor_name IS NULL) AS missing_key_rows,
        count(*) FILTER (quoted_price IS NULL OR quoted_price < 0) AS bad_price_rows,
        count(*) FILTER (scraped_at + INTERVAL 24 HOURS < newest) AS late_rows
    FROM (SELECT *, max(scraped_at) OVER (ORDER BY seq) AS newest FROM cleaned_evaluations)
    WHERE scraped_at IS NOT NULL GROUP BY scrape_day""")

STREAM_MATCH_RESULTS = build_statement("""
    SELECT l.seq AS listing_seq, l.bid_id, count(r.seq) AS match_count,
        first(r.seq ORDER BY r.scraped_at, r.seq) AS result_seq,
        min(epoch_us(r.scraped_at) - epoch_us(l.scraped_at)) / 1e6 AS wait_seconds
    FROM cleaned_listings l LEFT JOIN cleaned_results r ON l.bid_id = r.bid_id
        AND r.scraped_at BETWEEN l.scraped_at - INTERVAL 1 HOUR AND l.scraped_at + INTERVAL 24 HOURS
    WHERE l.bid_id IS NOT NULL AND l.scraped_at IS NOT NULL GROUP BY 1, 2""")

UPSERT_LATEST_LISTINGS = build_statement(
    """
    SELECT bid_id, seq, scraped_at, bid_status, quantity, end_date,
        min(scraped_at) OVER (PARTITION BY bid_id) AS first_seen
    FROM cleaned_listings WHERE bid_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY scraped_at DESC NULLS LAST, seq DESC) = 1"""
)

REFRESH_MONTHLY_REPORT = build_statement("""
    SELECT date_trunc('month', l.end_date)::DATE AS month, coalesce(l.ministry, '(none)') AS ministry,
        count(*) AS bid_count, count(r.seq) AS result_count,
        coalesce(sum(awarded_value) FILTER (awarded_value > 0), 0)::DOUBLE AS total_value,
        count(DISTINCT winner_name) AS winner_count
    FROM listings l LEFT JOIN results r USING (bid_id)
    WHERE bid_id IS NOT NULL AND l.end_date IS NOT NULL GROUP BY 1, 2""")
