"""Reference SQL for the buyer and market analysis plans."""

from tendermill.plans.sql.reports import ANOMALY_COLUMNS
from tendermill.plans.sql.shared import clean, mean, percent, build_statement

MINISTRY_RISK_SCORECARD = build_statement(f"""
    SELECT coalesce(ministry, '(none)') AS ministry, date_trunc('month', end_date)::DATE AS month,
        count(*) AS bid_count, {ANOMALY_COLUMNS},
        {percent("count(*) FILTER (flag_count > 0)", "count(*)")}::DOUBLE AS flagged_pct
    FROM bids JOIN listings USING (bid_id) WHERE end_date IS NOT NULL GROUP BY 1, 2""")

SHORT_NOTICE_BUYERS = build_statement(f"""
    SELECT coalesce(ministry, '(none)') AS ministry, coalesce(department, '(none)') AS department,
        count(*) AS bid_count, count(*) FILTER (is_short) AS short_notice_bids,
        {percent("short_notice_bids", "bid_count")}::DOUBLE AS short_notice_pct,
        {mean("if(is_short, vendor_count, NULL)")}::DOUBLE AS avg_quotes_short_notice,
        {mean("if(is_short, NULL, vendor_count)")}::DOUBLE AS avg_quotes_otherwise
    FROM (SELECT *, end_date < start_date + INTERVAL 5 DAYS AS is_short FROM listings) JOIN bids USING (bid_id)
    WHERE start_date <= end_date GROUP BY 1, 2""")

BUYER_VENDOR_CONCENTRATION = build_statement("""
    WITH shares AS (
        SELECT organisation, winner_name, count(*) AS n, sum(awarded_value) AS worth,
            100 * worth::DOUBLE / sum(worth) OVER (PARTITION BY organisation) AS share
        FROM awards WHERE organisation IS NOT NULL GROUP BY organisation, winner_name)
    SELECT organisation, sum(n)::BIGINT AS award_count, sum(worth)::DOUBLE AS total_value,
        count(*) AS winner_count, first(winner_name ORDER BY worth DESC, winner_name) AS top_vendor,
        max(share) AS top_share_pct, sum(share * share) AS hhi
    FROM shares GROUP BY organisation""")


def _rollup_level_sql(depth: int) -> str:
    hierarchy_exprs = [
        (
            f"coalesce({column}, '(none)') AS {column}"
            if level < depth
            else f"'' AS {column}"
        )
        for level, column in enumerate(
            ["ministry", "department", "organisation", "office"]
        )
    ]
    return f"""
        SELECT {depth} AS depth, {", ".join(hierarchy_exprs)}, count(*) AS award_count,
            sum(awarded_value)::DOUBLE AS total_value, count(DISTINCT winner_name) AS winner_count
        FROM awards GROUP BY ALL HAVING count(*) > 0"""


AWARD_VALUE_ROLLUP = build_statement(
    " UNION ALL ".join(map(_rollup_level_sql, range(5)))
)

MONTHLY_AWARD_TREND = build_statement("""
    WITH dated AS (
        SELECT coalesce(ministry, '(none)') AS ministry, date_trunc('month', end_date)::DATE AS month, awarded_value
        FROM awards WHERE end_date IS NOT NULL
    ), calendar AS (
        SELECT ministry, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM dated GROUP BY ministry
    ), months AS (
        SELECT ministry, month, count(awarded_value) AS award_count, coalesce(sum(awarded_value), 0) AS worth
        FROM calendar LEFT JOIN dated USING (ministry, month) GROUP BY ALL)
    SELECT ministry, month, award_count, worth::DOUBLE AS total_value,
        (worth - lag(worth) OVER timeline)::DOUBLE * 100 / nullif(lag(worth) OVER timeline, 0) AS change_pct,
        (sum(worth) OVER (timeline ROWS 2 PRECEDING))::DOUBLE AS trailing_value
    FROM months WINDOW timeline AS (PARTITION BY ministry ORDER BY month)""")

WINNING_STREAKS = build_statement(
    """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY organisation, office ORDER BY end_date, seq)
            - row_number() OVER (PARTITION BY organisation, office, winner_name ORDER BY end_date, seq) AS run
        FROM awards WHERE organisation IS NOT NULL AND office IS NOT NULL AND end_date IS NOT NULL)
    SELECT first(bid_id ORDER BY end_date, seq) AS first_bid_id, organisation, office, winner_name,
        min(end_date) AS first_end, max(end_date) AS last_end, count(*) AS win_count,
        sum(awarded_value)::DOUBLE AS total_value
    FROM numbered GROUP BY organisation, office, winner_name, run HAVING win_count >= 3"""
)

SPLIT_PURCHASE_BURSTS = build_statement("""
    WITH spaced AS (
        SELECT bid_id, organisation, office, lower(item_category) AS category, l.start_date, winner_name,
            awarded_value, l.start_date > INTERVAL 168 HOURS + lag(l.start_date)
                OVER (PARTITION BY organisation, office, category ORDER BY l.start_date, bid_id) AS is_apart
        FROM listings l JOIN results USING (bid_id)
        WHERE item_category IS NOT NULL AND l.start_date IS NOT NULL
            AND organisation IS NOT NULL AND office IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (is_apart)
            OVER (PARTITION BY organisation, office, category ORDER BY start_date, bid_id) AS run
        FROM spaced)
    SELECT first(bid_id ORDER BY start_date, bid_id) AS first_bid_id, organisation, office, category,
        min(start_date) AS first_start, max(start_date) AS last_start, count(*) AS bid_count,
        count(DISTINCT winner_name) AS winner_count,
        coalesce(sum(awarded_value) FILTER (awarded_value > 0), 0)::DOUBLE AS total_value
    FROM numbered GROUP BY organisation, office, category, run HAVING bid_count >= 3""")

CATEGORY_COMPETITION = build_statement("""
    WITH categories AS (
        SELECT bid_id, left(item_category, 60) AS category FROM listings WHERE item_category IS NOT NULL
    ), sellers AS (
        SELECT category, count(DISTINCT vendor_name) AS distinct_vendors
        FROM quotes JOIN categories USING (bid_id) GROUP BY category)
    SELECT category, count(*) AS bid_count, distinct_vendors, avg(vendor_count) AS avg_vendor_count,
        count(*) FILTER (vendor_count = 1) AS single_vendor_bids,
        sum(price_spread_pct)::DOUBLE / count(*) AS avg_spread_pct,
        median((l1_vs_l2_pct * 100)::DOUBLE) FILTER (vendor_count > 1) / 100 AS median_l1_l2_pct
    FROM bids JOIN categories USING (bid_id) JOIN sellers USING (category)
    WHERE vendor_count > 0 GROUP BY ALL""")

UNIT_PRICE_OUTLIERS = build_statement("""
    WITH prices AS (
        SELECT bid_id, lower(item_category) AS category, awarded_value::DOUBLE / quantity AS unit_price
        FROM listings JOIN results USING (bid_id)
        WHERE item_category IS NOT NULL AND quantity > 0 AND awarded_value > 0
    ), usual AS (
        SELECT category, (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median_unit_price,
            len(sorted) AS peer_count
        FROM (SELECT category, list_sort(list(unit_price)) AS sorted FROM prices GROUP BY category))
    SELECT *, unit_price / median_unit_price AS price_ratio FROM prices JOIN usual USING (category)
    WHERE peer_count >= 5 AND (price_ratio > 5 OR price_ratio < 0.2)""")

ITEM_DEMAND = build_statement(f"""
    WITH entries AS (
        SELECT DISTINCT seq, lower({clean("item")}) AS item_name
        FROM (
            SELECT seq, unnest(items) AS item FROM bid_listings
            SEMI JOIN (SELECT seq FROM normalized_listings WHERE bid_id IS NOT NULL) USING (seq))
        WHERE item_name IS NOT NULL
    ), companions AS (
        SELECT a.item_name, b.item_name AS top_companion, count(*) AS together
        FROM entries a JOIN entries b ON a.seq = b.seq AND a.item_name != b.item_name GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY a.item_name ORDER BY together DESC, top_companion) = 1)
    SELECT item_name, count(*) AS bid_count, count(*) FILTER (n = 1) AS sole_item_bids, top_companion,
        coalesce(together, 0) AS companion_bids
    FROM (SELECT *, count(*) OVER (PARTITION BY seq) AS n FROM entries) LEFT JOIN companions USING (item_name)
    GROUP BY ALL""")


def _duration_units_sql(unit: str) -> str:
    return f"coalesce(list_sum(regexp_extract_all(lower(contract_duration), '([0-9]+) {unit}', 1)::INT[]), 0)::INT"


COMMITTED_SPEND_CALENDAR = build_statement(f"""
    WITH terms AS (
        SELECT bid_id, coalesce(ministry, '(none)') AS ministry, awarded_value, end_date::DATE AS first_day,
            (first_day + to_months(12 * {_duration_units_sql("year")} + {_duration_units_sql("month")}))::DATE + {_duration_units_sql("day")} AS expiry
        FROM awards
        WHERE regexp_full_match(lower(contract_duration) || ' ', '([0-9]{{1,3}} (year|month|day)s? )+')),
    months AS (
        SELECT bid_id, ministry, awarded_value, date_trunc('month', day)::DATE AS month,
            count(*) / (min(expiry) - min(first_day)) AS share, max(day)::DATE + 1 = min(expiry) AS ends
        FROM (SELECT *, unnest(range(first_day, expiry, INTERVAL 1 DAY)) AS day FROM terms) GROUP BY 1, 2, 3, 4)
    SELECT ministry, month, count(*) AS running_contracts, fsum(awarded_value * share) AS committed_value,
        count(*) FILTER (ends) AS ending_contracts,
        coalesce(sum(awarded_value) FILTER (ends), 0)::DOUBLE AS ending_value
    FROM months GROUP BY 1, 2""")

# The plan is approximate and may miss a few of these rows, so tests check recall instead of comparing row by row.
EXACT_COMPARABLE_AWARDS = build_statement(r"""
    WITH worded AS MATERIALIZED (
        SELECT bid_id, listings.end_date, quantity, awarded_value,
            list_distinct(regexp_extract_all(lower(item_category), '[\pL\pM\p{Nd}]+')) AS words
        FROM listings LEFT JOIN awards USING (bid_id) WHERE bid_id IS NOT NULL AND len(words) > 0),
    pairs AS (
        SELECT a.bid_id, b.bid_id AS comparable_bid_id, b.end_date, b.awarded_value::DOUBLE / b.quantity AS unit_price,
            len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
        FROM (FROM worded WHERE awarded_value IS NULL) a
        JOIN (FROM worded WHERE awarded_value > 0 AND quantity > 0) b ON b.end_date < a.end_date)
    SELECT bid_id, comparable_bid_id,
        row_number() OVER (PARTITION BY bid_id ORDER BY similarity DESC, end_date DESC, comparable_bid_id)::INT AS rank,
        similarity, unit_price
    FROM pairs WHERE similarity >= 0.5 QUALIFY rank <= 5""")
