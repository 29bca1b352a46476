"""Reference SQL for the report sections."""

from tendermill.plans.sql.shared import mean, percent, build_statement


def _top_n_sql(
    metric: str, limit: int, label_expr: str, value_expr: str, source: str
) -> str:
    return f"""(
        SELECT '{metric}' AS metric, label, row_number() OVER (ORDER BY value DESC, label)::INT AS rank, value
        FROM (SELECT {label_expr} AS label, ({value_expr})::DOUBLE AS value FROM {source} GROUP BY ALL)
        WHERE label IS NOT NULL QUALIFY rank <= {limit})"""


def _top_winners_sql(metric: str, limit: int) -> str:
    return _top_n_sql(
        metric, limit, "vendor_name", "count(*)", "evaluations WHERE awarded_flag"
    )


def _top_participants_sql(metric: str, limit: int) -> str:
    return _top_n_sql(metric, limit, "vendor_name", "count(*)", "evaluations")


def _top_listings_sql(
    metric: str, limit: int, label_expr: str, value_expr: str = "count(*)"
) -> str:
    return _top_n_sql(metric, limit, label_expr, value_expr, "listings")


def _unpivot_metrics_sql(metrics_query: str) -> str:
    return f"""(
        SELECT metric, '' AS label, NULL::INT AS rank, value FROM (SELECT COLUMNS(*)::DOUBLE FROM ({metrics_query}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*))))"""


_CATEGORY = "left(item_category, 60)"

_SUMMARY = """
    SELECT (SELECT count(*) FROM listings) AS total_bids_analyzed,
        (SELECT count(*) FROM results) AS total_results_available,
        count(DISTINCT vendor_name) AS total_unique_vendors, count(*) AS total_vendor_evaluation_rows,
        count(*) FILTER (awarded_flag) AS total_awarded_contracts
    FROM evaluations"""

_VENDORS = f"""
    {_top_participants_sql("top_vendors_by_participation", 15)}
    UNION ALL {_top_winners_sql("top_winning_vendors", 15)}
    UNION ALL {_top_n_sql("vendors_with_anomaly_flags", 10, "vendor_name", "sum(flag_count)", "gaps WHERE flag_count > 0")}
    UNION ALL SELECT 'average_awarded_value_inr', '', NULL, {mean("quoted_price")}::DOUBLE
    FROM evaluations WHERE awarded_flag"""

_WIN_RATES = f"""
    SELECT vendor_name, participations, wins, {percent("wins", "participations")}::DOUBLE AS win_rate_pct
    FROM vendors WHERE wins > 0"""

_COMPETITION = f"""
    SELECT {mean("n")} AS avg_competition_per_bid, max(n) AS max_competition_per_bid,
        min(n) AS min_competition_per_bid
    FROM (
        SELECT count(vendor_name) AS n FROM evaluations
        WHERE financially_qualified AND bid_id IS NOT NULL GROUP BY bid_id)"""

_MINISTRIES = f"""
    {_top_listings_sql("top_ministries_by_bid_count", 10, "ministry")}
    UNION ALL {_top_listings_sql("top_departments_by_bid_count", 10, "department")}
    UNION ALL SELECT * FROM {_unpivot_metrics_sql(_COMPETITION)} WHERE value IS NOT NULL
    UNION ALL SELECT 'top_ministry_concentration_pct', '', NULL, {percent("max(n)", "sum(n)")}::DOUBLE
    FROM (SELECT count(ministry) AS n FROM listings GROUP BY ministry) HAVING sum(n) > 0"""

_PRICING = f"""
    SELECT {mean("quoted_price")}::DOUBLE AS avg_quoted_price_inr,
        max(quoted_price)::DOUBLE AS max_quoted_price_inr, min(quoted_price)::DOUBLE AS min_quoted_price_inr,
        (SELECT coalesce({mean("price_spread_pct")}, 0) FROM gaps)::DOUBLE AS avg_price_spread_pct,
        (SELECT coalesce({mean("l1_vs_vendor_pct")}, 0) FROM gaps WHERE vendor_rank = 'L2')::DOUBLE
            AS avg_l1_vs_l2_gap_pct,
        (SELECT count(*) FROM gaps WHERE price_spread_pct > 100) AS bids_with_abnormal_spread
    FROM quotes HAVING count(*) > 0"""

ANOMALY_COLUMNS = """
    count(*) FILTER (anomaly_single_vendor) AS single_vendor_bids,
    count(*) FILTER (anomaly_abnormal_spread) AS abnormal_price_spreads,
    count(*) FILTER (anomaly_missing_rank) AS missing_l1_mappings,
    count(*) FILTER (anomaly_duplicate_price) AS duplicate_quoted_prices,
    count(*) FILTER (anomaly_low_participation) AS low_participation_bids,
    coalesce(sum(flag_count), 0)::BIGINT AS total_anomaly_flags,
    CASE WHEN sum(flag_count) > 5 THEN 'HIGH' WHEN sum(flag_count) > 1 THEN 'MEDIUM' ELSE 'LOW' END
        AS anomaly_risk_level"""

_ANOMALIES = f"SELECT {ANOMALY_COLUMNS} FROM bids"

_CATEGORIES = f"""
    {_top_listings_sql("top_categories_by_bid_count", 10, _CATEGORY)}
    UNION ALL {_top_listings_sql("top_categories_by_total_quantity", 10, _CATEGORY, "coalesce(sum(quantity), 0)")}"""

SUMMARY_STATISTICS = build_statement(_SUMMARY)
VENDOR_REPORT = build_statement(_VENDORS)
VENDOR_WIN_RATES = build_statement(_WIN_RATES)
MINISTRY_REPORT = build_statement(_MINISTRIES)
PRICING_REPORT = build_statement(_PRICING)
ANOMALY_REPORT = build_statement(_ANOMALIES)
CATEGORY_REPORT = build_statement(_CATEGORIES)

TOP_WINNER_SCORECARD = build_statement(f"""
    SELECT row_number() OVER (ORDER BY wins DESC, vendor_name)::INT AS rank, vendor_name, participations, wins,
        {percent("wins", "participations")}::DOUBLE AS win_rate_pct, anomaly_flags, flagged_wins
    FROM vendors WHERE wins > 0 QUALIFY rank <= 15""")


def _ranked_labels_sql(ranked_subquery: str) -> str:
    return f"(SELECT coalesce(list(label ORDER BY rank), []) FROM {ranked_subquery})"


DASHBOARD_KPIS = build_statement(f"""
    SELECT (SELECT count(*) FROM listings) AS total_bids_analyzed, count(*) AS total_vendor_evaluation_rows,
        count(DISTINCT vendor_name) AS total_unique_vendors,
        count(*) FILTER (awarded_flag) AS total_awarded_contracts,
        (SELECT total_anomaly_flags FROM ({_ANOMALIES})) AS total_anomaly_flags,
        (SELECT anomaly_risk_level FROM ({_ANOMALIES})) AS anomaly_risk_level,
        {_ranked_labels_sql(_top_winners_sql("", 10))} AS top_winners, {_ranked_labels_sql(_top_participants_sql("", 10))} AS top_participants,
        {_ranked_labels_sql(_top_listings_sql("", 10, "ministry"))} AS top_ministries,
        {_ranked_labels_sql(_top_listings_sql("", 10, _CATEGORY))} AS top_categories
    FROM evaluations""")

EXECUTIVE_FINDINGS = build_statement(
    f"""
    SELECT metric AS finding, rank, label AS subject, value, NULL::VARCHAR AS verdict
    FROM (
        {_top_winners_sql("top_winner", 5)} UNION ALL {_top_participants_sql("top_participant", 5)}
        UNION ALL {_top_listings_sql("top_ministry", 1, "ministry")})
    UNION ALL SELECT 'competition', 1, NULL, avg_competition_per_bid::DOUBLE,
        if(avg_competition_per_bid >= 3, 'healthy', 'low') FROM ({_COMPETITION})
    UNION ALL SELECT 'pricing', 1, NULL, max(avg_price_spread_pct),
        if(max(avg_price_spread_pct) < 50, 'competitive', 'abnormal') FROM ({_PRICING})
    UNION ALL SELECT 'risk', 1, NULL, total_anomaly_flags, anomaly_risk_level FROM ({_ANOMALIES})"""
)

MASTER_REPORT = build_statement(
    f"""
    SELECT section, metric, label, value, NULL::VARCHAR AS value_text
    FROM (
        SELECT 'summary' AS section, * FROM {_unpivot_metrics_sql(_SUMMARY)}
        UNION ALL SELECT 'vendor', * FROM ({_VENDORS})
        UNION ALL SELECT 'vendor', 'vendor_win_rates_pct', vendor_name, NULL, win_rate_pct FROM ({_WIN_RATES})
        UNION ALL SELECT 'ministry', * FROM ({_MINISTRIES})
        UNION ALL SELECT 'pricing', * FROM {_unpivot_metrics_sql(_PRICING)}
        UNION ALL SELECT 'anomalies', * FROM {_unpivot_metrics_sql(f"SELECT * EXCLUDE anomaly_risk_level FROM ({_ANOMALIES})")}
        UNION ALL SELECT 'category', * FROM ({_CATEGORIES}))
    UNION ALL SELECT 'anomalies', 'anomaly_risk_level', '', NULL, anomaly_risk_level FROM ({_ANOMALIES})"""
)
