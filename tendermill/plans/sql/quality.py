"""Reference SQL for the data quality checks."""

from tendermill.plans.sql.shared import date, build_statement, strip
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS

_RELATIONS = {LISTINGS: "listings", RESULTS: "results", EVALUATIONS: "evaluations"}

_RAW_DATES = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS dataset, seq, '{column}' AS field_name, {strip(column)} AS raw_text FROM {dataset.name}"
    for dataset in _RELATIONS
    for column in dataset.dates
)

DATE_PARSE_WARNINGS = f"""
    SELECT * FROM ({_RAW_DATES})
    WHERE raw_text NOT IN ('', 'N/A', 'null', 'None') AND {date("raw_text")} IS NULL"""

_PROFILE = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS dataset, '{column}' AS field_name,
        (SELECT count(*) FROM cleaned_{relation}) AS input_rows,
        (SELECT count(*) - count({column}) FROM cleaned_{relation}) AS input_nulls,
        count(*) AS output_rows, count(*) - count({column}) AS output_nulls,
        count(DISTINCT {column}) AS distinct_values, count(*) > 0 AS table_is_valid
    FROM normalized_{relation}"""
    for dataset, relation in _RELATIONS.items()
    for column in dataset.cleaned.names
)

_ORPHAN_EVALUATIONS_QUERY = """
    SELECT seq, bid_id, vendor_name, quoted_price::DOUBLE AS quoted_price
    FROM normalized_evaluations ANTI JOIN normalized_results USING (bid_id)"""

_INCONSISTENT_WINNERS_QUERY = """
    SELECT e.seq, bid_id, vendor_name, winner_name
    FROM normalized_evaluations e JOIN normalized_results USING (bid_id)
    WHERE awarded_flag AND winner_name IS NOT NULL AND winner_name IS DISTINCT FROM vendor_name"""

_LISTINGS_WITHOUT_RESULTS_QUERY = """
    SELECT bid_id, bid_status, end_date, bid_link
    FROM normalized_listings ANTI JOIN normalized_results USING (bid_id) WHERE bid_id IS NOT NULL"""

TABLE_PROFILE = build_statement(_PROFILE)
ORPHAN_EVALUATIONS = build_statement(_ORPHAN_EVALUATIONS_QUERY)
INCONSISTENT_WINNERS = build_statement(_INCONSISTENT_WINNERS_QUERY)
LISTINGS_WITHOUT_RESULTS = build_statement(_LISTINGS_WITHOUT_RESULTS_QUERY)

DATA_QUALITY_REPORT = build_statement(f"""
    WITH profile AS ({_PROFILE}), warnings AS ({DATE_PARSE_WARNINGS}), counts AS (
        SELECT dataset, input_rows AS input_count, output_rows AS output_count,
            input_rows - output_rows AS duplicates_removed,
            (SELECT count(*) FROM warnings WHERE dataset = profile.dataset) AS normalization_warnings
        FROM profile WHERE field_name = 'bid_id')
    SELECT dataset AS section, metric, '' AS label, value
    FROM counts UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE dataset)))
    UNION ALL SELECT dataset, 'missing_field_counts', field_name, input_nulls FROM profile WHERE input_nulls > 0
    UNION ALL SELECT 'integrity', 'orphan_vendor_evaluations', '', count(*) FROM ({_ORPHAN_EVALUATIONS_QUERY})
    UNION ALL SELECT 'integrity', 'inconsistent_awarded_vendors', '', count(*) FROM ({_INCONSISTENT_WINNERS_QUERY})
    UNION ALL SELECT 'integrity', 'listings_without_results', '', count(*) FROM ({_LISTINGS_WITHOUT_RESULTS_QUERY})
    WHERE (SELECT count(bid_id) FROM normalized_results) > 0""")

CONFLICTING_REPEATS = build_statement("""
    SELECT bid_id, vendor_name, count(*) AS copies,
        count(DISTINCT (quoted_price, vendor_rank, awarded_flag)) AS versions,
        min(seq) AS kept_seq, first(quoted_price ORDER BY seq)::DOUBLE AS kept_price,
        max(seq) AS last_seq, last(quoted_price ORDER BY seq)::DOUBLE AS last_price
    FROM cleaned_evaluations WHERE bid_id IS NOT NULL AND vendor_name IS NOT NULL
    GROUP BY bid_id, vendor_name HAVING versions > 1""")

AWARD_VALUE_MISMATCHES = build_statement(
    """
    SELECT bid_id, winner_name, e.quoted_price::DOUBLE AS quoted_price, r.awarded_value::DOUBLE AS awarded_value,
        (r.awarded_value - e.quoted_price)::DOUBLE AS difference
    FROM results r JOIN evaluations e USING (bid_id)
    WHERE vendor_name = winner_name AND e.quoted_price > 0 AND e.quoted_price IS DISTINCT FROM r.awarded_value"""
)
