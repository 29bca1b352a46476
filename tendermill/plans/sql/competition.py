"""Reference SQL for the bid-level competition plans."""

from tendermill.plans.sql.shared import (
    amount,
    first_line,
    narrow_price,
    build_statement,
    strip,
)


def _clean_cell_sql(text: str) -> str:
    return f"coalesce(nullif({strip(text)}, ''), 'N/A')"


PARSE_QUOTED_PRICES = f"""
    SELECT DISTINCT capture_id, row_pos, coalesce({amount("price_text")}, 0)::DOUBLE AS quoted_price,
        {narrow_price("price_text")} AS narrow_price, quoted_price > 0 AND narrow_price = 0 AS is_lost
    FROM financial_rows"""

MERGE_EVALUATION_ROUNDS = f"""
    WITH technical AS (
        SELECT DISTINCT capture_id, row_pos, bid_id, {first_line("seller_name")} AS vendor_name,
            lower(vendor_name) AS seller, {_clean_cell_sql("tech_status")} AS status
        FROM technical_rows WHERE {_clean_cell_sql("seller_name")} != 'N/A'
    ), financial AS (
        SELECT DISTINCT capture_id, row_pos, bid_id, {first_line("seller_name")} AS vendor_name,
            lower(vendor_name) AS seller, {first_line(_clean_cell_sql("rank_text"))} AS vendor_rank,
            coalesce({amount("price_text")}, 0)::DOUBLE AS quoted_price
        FROM financial_rows WHERE {_clean_cell_sql("seller_name")} != 'N/A'
    ), statuses AS (
        SELECT capture_id, seller, arg_max(status, row_pos) AS status FROM technical GROUP BY ALL
    ), leaders AS (
        SELECT capture_id, arg_min(seller, row_pos) AS leader FROM financial WHERE vendor_rank = 'L1' GROUP BY ALL
    ), merged AS (
        SELECT capture_id, true AS financially_qualified, row_pos, bid_id, vendor_name, vendor_rank, quoted_price,
            coalesce(status, 'N/A') AS remarks, if(status IS NULL, 'Financial', 'Both') AS evaluation_round,
            seller IS NOT DISTINCT FROM leader AS awarded_flag
        FROM financial LEFT JOIN statuses USING (capture_id, seller) LEFT JOIN leaders USING (capture_id)
        UNION ALL SELECT capture_id, false, row_pos, bid_id, vendor_name, 'N/A', 0, status, 'Technical', false
        FROM technical ANTI JOIN financial USING (capture_id, seller))
    SELECT * EXCLUDE (remarks, evaluation_round, awarded_flag),
        remarks ILIKE '%qualified%' AS technically_qualified, remarks, evaluation_round, awarded_flag
    FROM merged"""

PICK_WINNERS = f"""
    WITH sellers AS (
        SELECT DISTINCT capture_id, row_pos, bid_id, coalesce({first_line("seller_name")}, '') AS winner_name,
            {narrow_price("price_text")} AS awarded_value, {first_line("rank_text")} AS label
        FROM financial_rows
    ), preferred AS (
        SELECT *, CASE
            WHEN winner_name != '' AND row_pos = max(row_pos) FILTER (label = 'L1') OVER (PARTITION BY capture_id)
                THEN 1
            WHEN contains(label, 'L1') THEN 2 ELSE 3 END AS choice
        FROM sellers)
    SELECT * EXCLUDE (label, choice), ['last_l1', 'contains_l1', 'first_row'][choice] AS winner_rule
    FROM preferred QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY choice, row_pos) = 1"""

BID_PRICING = build_statement("""
    SELECT bid_id, vendor_count, COLUMNS(* EXCLUDE (bid_id, vendor_count))::DOUBLE
    FROM (
        SELECT bid_id, vendor_count, l1_price, l2_price, l2_price - l1_price AS l1_vs_l2_diff, l1_vs_l2_pct,
            avg_quote, max_quote, l1_price AS min_quote, price_spread_pct
        FROM bids)""")

QUOTE_GAPS = build_statement("""
    SELECT seq, bid_id, vendor_name, COLUMNS(* EXCLUDE (seq, bid_id, vendor_name))::DOUBLE
    FROM (
        SELECT seq, bid_id, vendor_name, quoted_price, l1_price, l1_vs_vendor_diff, l1_vs_vendor_pct, avg_quote,
            price_spread_pct
        FROM gaps)""")

BID_ANOMALY_FLAGS = build_statement(
    "SELECT bid_id, vendor_count, COLUMNS('^anomaly_'), flag_count FROM bids"
)

RANK_LABEL_AUDIT = build_statement("""
    WITH placed AS (
        SELECT seq, bid_id, vendor_name, vendor_rank, quoted_price::DOUBLE AS quoted_price,
            rank() OVER by_price AS best_rank, count(*) OVER by_price AS worst_rank,
            TRY_CAST(regexp_extract(vendor_rank, '^L([0-9]{1,9})$', 1) AS BIGINT) AS label
        FROM quotes WHERE bid_id IS NOT NULL WINDOW by_price AS (PARTITION BY bid_id ORDER BY quoted_price))
    SELECT * EXCLUDE label, CASE
        WHEN label IS NULL THEN 'unlabelled' WHEN label < best_rank THEN 'ranked_too_well'
        WHEN label > worst_rank THEN 'ranked_too_badly' END AS finding
    FROM placed WHERE finding IS NOT NULL""")

AWARDED_BID_FACTS = build_statement("""
    SELECT bid_id, l.ministry, l.department, item_category, quantity, l.end_date,
        date_trunc('month', l.end_date)::DATE AS end_month, organisation, winner_name,
        awarded_value::DOUBLE AS awarded_value, coalesce(participant_count, 0) AS participant_count,
        l1_price::DOUBLE AS l1_price, price_spread_pct::DOUBLE AS price_spread_pct, flag_count
    FROM listings l LEFT JOIN results USING (bid_id) LEFT JOIN bids USING (bid_id)
    WHERE bid_id IS NOT NULL AND l.bid_status = 'Bid Award'""")
