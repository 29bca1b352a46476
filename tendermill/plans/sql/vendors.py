"""SQL equivalents of the vendor analytics plans."""

from tendermill.plans.sql.shared import (
    clean,
    date,
    mean,
    percent,
    build_statement,
    unmarked,
    with_recurring,
)

TECHNICAL_REJECTION_RATES = build_statement(f"""
    WITH entries AS (
        SELECT department, bid_id, technically_qualified, lower(remarks) != 'qualified' AS rejected,
            count(*) OVER bid >= 3 AND count(*) FILTER (NOT rejected) OVER bid = 1 AS has_sole_survivor
        FROM evaluations JOIN listings USING (bid_id)
        WHERE evaluation_round IN ('Technical', 'Both') AND remarks IS NOT NULL AND department IS NOT NULL
        WINDOW bid AS (PARTITION BY bid_id))
    SELECT department, count(*) AS entry_count, count(*) FILTER (rejected) AS rejected_count,
        {percent("rejected_count", "entry_count")}::DOUBLE AS rejection_pct,
        count(*) FILTER (rejected AND technically_qualified) AS misread_count,
        count(DISTINCT bid_id) FILTER (has_sole_survivor) AS sole_survivor_bids
    FROM entries GROUP BY department""")

SMALL_BUSINESS_OUTCOMES = build_statement(f"""
    WITH kept AS (
        SELECT seq, technical_sellers, financial_sellers, lower(r.winner_name) AS winner
        FROM normalized_results r JOIN bid_results USING (seq) WHERE r.bid_id IS NOT NULL
    ), entries AS (
        SELECT seq, winner, lower({clean("entry.seller_name")}) AS seller,
            coalesce(upper({clean("entry.mse_mii_status")}), 'NONE') AS seller_class,
            lower({clean("entry.status")}) AS status
        FROM (
            SELECT seq, winner, unnest(technical_sellers) AS entry,
                generate_subscripts(technical_sellers, 1) AS place
            FROM kept)
        WHERE seller IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq, seller ORDER BY place DESC) = 1
    ), quoting AS (
        SELECT DISTINCT seq, lower({clean("entry.seller_name")}) AS seller, true AS quoted
        FROM (SELECT seq, unnest(financial_sellers) AS entry FROM kept))
    SELECT seller_class, count(*) AS entry_count, count(*) FILTER (status = 'qualified') AS passed_count,
        count(quoted) AS financial_count, count(*) FILTER (seller = winner) AS win_count,
        {percent("win_count", "entry_count")}::DOUBLE AS win_rate_pct
    FROM entries LEFT JOIN quoting USING (seq, seller) GROUP BY seller_class""")

VENDOR_TRACK_RECORD = build_statement("""
    SELECT bid_id, vendor_name, end_date, count(*) OVER recent AS recent_bids,
        count(*) FILTER (awarded_flag) OVER recent AS recent_wins,
        max(end_date) FILTER (awarded_flag) OVER past AS last_win_end
    FROM evaluations JOIN listings USING (bid_id) WHERE vendor_name IS NOT NULL AND end_date IS NOT NULL
    WINDOW recent AS (
        PARTITION BY vendor_name ORDER BY end_date
        RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ), past AS (
        PARTITION BY vendor_name ORDER BY end_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)""")

_ITERATIONS = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
        SELECT vendor_name, defeats, n, 0.15::DOUBLE / n + 0.85 * (
            coalesce(received, 0) + coalesce(sum(score) FILTER (defeats IS NULL) OVER (), 0) / n) AS score
        FROM scores_{step} LEFT JOIN (
            SELECT winner AS vendor_name, sum(score * weight / defeats) AS received
            FROM links JOIN scores_{step} ON loser = vendor_name GROUP BY winner) USING (vendor_name))"""
    for step in range(20)
)

VENDOR_DOMINANCE_RANK = build_statement(f"""
    WITH links AS MATERIALIZED (
        SELECT a.vendor_name AS loser, b.vendor_name AS winner, count(*) AS weight
        FROM quotes a JOIN quotes b USING (bid_id)
        WHERE NOT a.won AND b.won AND loser IS NOT NULL AND winner IS NOT NULL GROUP BY ALL
    ), scores_0 AS MATERIALIZED (
        SELECT vendor_name, (SELECT sum(weight)::BIGINT FROM links WHERE loser = vendor_name) AS defeats,
            count(*) OVER () AS n, 1 / n AS score
        FROM (SELECT loser AS vendor_name FROM links UNION SELECT winner FROM links)
    ), {_ITERATIONS}
    SELECT vendor_name, score, (SELECT count(*) FROM links WHERE winner = vendor_name) AS rivals_beaten
    FROM scores_20""")

CO_BIDDING_PAIRS = build_statement("""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY vendor_name) AS n FROM quotes WHERE bid_id IS NOT NULL)
    SELECT a.vendor_name AS vendor_a, b.vendor_name AS vendor_b, count(*) AS shared_bids,
        count(*) FILTER (a.won) AS wins_a, count(*) FILTER (b.won) AS wins_b,
        count(*) FILTER (a.quoted_price = b.quoted_price) AS equal_price_bids,
        count(*) / (max(a.n + b.n) - count(*)) AS overlap
    FROM counted a JOIN counted b ON a.bid_id = b.bid_id AND a.vendor_name < b.vendor_name
    GROUP BY 1, 2 HAVING shared_bids >= 3""")

IDENTICAL_PRICE_RINGS = build_statement("""
    WITH RECURSIVE partners AS (
        SELECT a.vendor_name, b.vendor_name AS partner FROM quotes a JOIN quotes b USING (bid_id, quoted_price)
        WHERE a.vendor_name != b.vendor_name GROUP BY ALL HAVING count(*) >= 2
    ), reached AS (
        SELECT vendor_name, vendor_name AS origin FROM partners
        UNION SELECT partner, origin FROM reached JOIN partners USING (vendor_name) WHERE origin < partner
    ), rings AS (SELECT vendor_name, min(origin) AS ring_id FROM reached GROUP BY vendor_name)
    SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size,
        (SELECT count(*) FROM partners WHERE vendor_name = rings.vendor_name) AS partner_count
    FROM rings""")

_DEFEATS = f"""
    SELECT bid_id, a.vendor_name AS loser, b.vendor_name AS winner,
        {percent("a.quoted_price - b.quoted_price", "b.quoted_price", 2)} AS margin
    FROM quotes a JOIN (
        SELECT * FROM quotes WHERE won AND vendor_name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bid_id) = 1
    ) b USING (bid_id)
    WHERE loser != winner"""

BID_ROTATION_PAIRS = with_recurring(
    build_statement(
        f"""
    WITH duels AS (
        SELECT least(loser, winner) AS vendor_a, greatest(loser, winner) AS vendor_b, winner,
            lag(winner) OVER (PARTITION BY vendor_a, vendor_b ORDER BY end_date, bid_id) AS previous
        FROM ({_DEFEATS}) JOIN listings USING (bid_id) WHERE end_date IS NOT NULL)
    SELECT vendor_a, vendor_b, count(*) AS duels, count(*) FILTER (winner = vendor_a) AS wins_a,
        count(*) FILTER (winner = vendor_b) AS wins_b, count(*) FILTER (winner != previous) AS turns,
        {percent("turns", "count(*) - 1")}::DOUBLE AS turn_pct, 2 * wins_a * wins_b / count(*) AS expected_turns,
        (turns - expected_turns) * count(*) * sqrt(count(*) - 1)
            / nullif(sqrt(2 * wins_a * wins_b * (2 * wins_a * wins_b - count(*))), 0) AS turn_score
    FROM duels GROUP BY 1, 2 HAVING turn_score >= 3 AND least(wins_a, wins_b) >= 0.35 * count(*)"""
    )
)

COVER_BIDDERS = with_recurring(build_statement(f"""
    SELECT loser AS vendor_name, winner AS favoured_vendor, quote_count, count(*) AS losses,
        {mean("margin")}::DOUBLE AS avg_margin_pct
    FROM ({_DEFEATS}) JOIN (
        SELECT vendor_name AS loser, count(*) AS quote_count FROM quotes WHERE bid_id IS NOT NULL
        GROUP BY vendor_name HAVING NOT bool_or(won)) USING (loser)
    GROUP BY 1, 2, 3 HAVING losses >= 3 AND losses > quote_count / 2"""))

SHARED_CONTACT_BIDDERS = build_statement(
    """
    SELECT bid_id, email AS contact_email, list_sort(list(DISTINCT vendor)) AS vendor_names,
        coalesce(bool_or(awarded_flag), false) AS includes_winner
    FROM evaluations JOIN (SELECT DISTINCT lower(vendor_name) AS vendor, email FROM cleaned_profiles)
        ON lower(vendor_name) = vendor
    WHERE bid_id IS NOT NULL AND email IS NOT NULL GROUP BY bid_id, email HAVING count(DISTINCT vendor) > 1"""
)


def _name_variants_sql(relation: str) -> str:
    """Build a query for pairs of vendor names within edit distance 1 after normalization.

    DuckDB measures edit distance in bytes, so the check is implemented explicitly on code points.
    """
    return rf"""
    WITH forms AS (
        SELECT vendor_name, count(*) AS n, regexp_replace(lower(vendor_name), '[^\pL\pM\p{{Nd}}]', '', 'g') AS form
        FROM {relation} GROUP BY vendor_name HAVING length(form) >= 8
    ), ends AS (SELECT *, unnest(['<' || left(form, 3), '>' || right(form, 3)]) AS part FROM forms)
    SELECT DISTINCT a.vendor_name AS name_a, b.vendor_name AS name_b, (a.form != b.form)::INT AS distance,
        a.n AS rows_a, b.n AS rows_b
    FROM ends a JOIN ends b USING (part)
    WHERE a.vendor_name < b.vendor_name AND abs(length(a.form) - length(b.form)) <= 1
        AND list_bool_or(list_transform(range(length(a.form) + 1), lambda kept:
            left(a.form, kept) = left(b.form, kept) AND (
                substr(a.form, kept + 2) IN (substr(b.form, kept + 1), substr(b.form, kept + 2))
                OR substr(a.form, kept + 1) = substr(b.form, kept + 2))))"""


VENDOR_NAME_VARIANTS = build_statement(_name_variants_sql("cleaned_evaluations"))

MERGED_VENDOR_WIN_RATES = build_statement(f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([name_a, name_b]) AS vendor_name, unnest([name_b, name_a]) AS other
        FROM ({_name_variants_sql("evaluations")})
    ), reached AS (
        SELECT vendor_name, vendor_name AS origin FROM vendors
        UNION SELECT other, origin FROM reached JOIN links USING (vendor_name) WHERE origin < other)
    SELECT first(vendor_name ORDER BY participations DESC, vendor_name) AS vendor_name, count(*) AS spellings,
        sum(participations)::BIGINT AS participations, sum(wins)::BIGINT AS wins,
        {percent("sum(wins)", "sum(participations)")}::DOUBLE AS win_rate_pct
    FROM vendors JOIN (SELECT vendor_name, min(origin) AS origin FROM reached GROUP BY 1) USING (vendor_name)
    GROUP BY origin""")

VENDOR_IDENTITY_CLUSTERS = build_statement("""
    WITH RECURSIVE ties AS (
        SELECT seq, min(seq) OVER (PARTITION BY vendor_id) AS other FROM cleaned_profiles
        WHERE vendor_id IS NOT NULL
        UNION SELECT seq, min(seq) OVER (PARTITION BY email) FROM cleaned_profiles WHERE email IS NOT NULL
    ), links AS (SELECT seq, other FROM ties UNION SELECT other, seq FROM ties
    ), reached AS (
        SELECT seq, seq AS origin FROM cleaned_profiles
        UNION SELECT other, origin FROM reached JOIN links USING (seq) WHERE origin < other)
    SELECT seq, cluster_id, count(*) OVER cluster AS cluster_rows,
        count(DISTINCT vendor_id) OVER cluster AS cluster_vendor_ids
    FROM cleaned_profiles JOIN (SELECT seq, min(origin) AS cluster_id FROM reached GROUP BY seq) USING (seq)
    WINDOW cluster AS (PARTITION BY cluster_id)""")

SYNCHRONIZED_SUBMISSIONS = build_statement(f"""
    WITH entries AS (
        SELECT {clean("bid_id")} AS bid, {clean("seller_name")} AS name, {date("participated_on")} AS entered
        FROM (
            SELECT bid_id, seller_name, participated_on FROM technical_rows
            UNION ALL BY NAME SELECT bid_id, unnest(technical_sellers, recursive := true) FROM bid_results)
        WHERE regexp_matches(participated_on, '[0-9]:[0-9]')),
    times AS MATERIALIZED (
        SELECT {unmarked("bid")} AS bid_id, lower({unmarked("name")}) AS vendor, min(entered) AS entered
        FROM entries WHERE entered IS NOT NULL GROUP BY 1, 2)
    SELECT vendor_a, vendor_b, count(*) FILTER (gap <= 300) AS close_bids, count(*) AS shared_bids,
        min(gap) AS min_gap_seconds
    FROM (
        SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, abs(date_diff('second', a.entered, b.entered)) AS gap
        FROM times a JOIN times b ON a.bid_id = b.bid_id AND a.vendor < b.vendor)
    GROUP BY 1, 2 HAVING close_bids >= 2""")
