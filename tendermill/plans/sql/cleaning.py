"""Reference SQL for the cleaning and validation plans."""

from tendermill.plans.sql.shared import is_blank, clean, number, build_statement, strip
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS, Dataset


def _table(dataset: Dataset, relation: str) -> str:
    subquery = f"SELECT seq, {', '.join(dataset.cleaned.names)} FROM {relation}"
    return build_statement(
        f"SELECT * REPLACE ({dataset.amount}::DOUBLE AS {dataset.amount}) FROM ({subquery})"
    )


NORMALIZE_LISTINGS = _table(LISTINGS, "normalized_listings")
NORMALIZE_RESULTS = _table(RESULTS, "normalized_results")
NORMALIZE_EVALUATIONS = _table(EVALUATIONS, "normalized_evaluations")


def _control_totals_sql(dataset: Dataset, relation: str, text_column: str) -> str:
    null_count_expr = " + ".join(
        f"count(*) - count({column})" for column in dataset.cleaned.names
    )
    return f"""
        SELECT '{dataset.name}' AS dataset, unnest(['csv', 'json']) AS file_format, count(*) AS row_count,
            count(DISTINCT bid_id) AS bid_count, {null_count_expr} AS null_cells,
            coalesce(sum({dataset.amount}), 0)::DOUBLE AS amount_total,
            coalesce(sum(length({text_column})), 0)::BIGINT AS text_length
        FROM {relation}"""


EXPORT_CLEANED_TABLES = build_statement(f"""
    {_control_totals_sql(LISTINGS, "listings", "item_category")}
    UNION ALL {_control_totals_sql(RESULTS, "results", "winner_name")}
    UNION ALL {_control_totals_sql(EVALUATIONS, "evaluations", "vendor_name")}""")


def _failed_rule_codes_sql(**rules: str) -> str:
    code_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{code}' END" for code, condition in rules.items()
    )
    return f"list_filter([{code_exprs}], lambda code: code IS NOT NULL)"


def _missing_field_codes_sql(*columns: str) -> str:
    return _failed_rule_codes_sql(
        **{f"missing_{column}": is_blank(f"{column}::VARCHAR") for column in columns}
    )


_LISTING_WARNINGS = _failed_rule_codes_sql(
    repeated_bid_number="seq > first_seq",
    irregular_bid_number="NOT regexp_matches(bid_number, 'TND/[0-9]{4}/[A-Z]/[0-9]+')",
    no_items="len(items) = 0",
)

VALIDATE_LISTINGS = f"""
    WITH checked AS (
        SELECT *, {_missing_field_codes_sql("bid_number", "start_date", "end_date")} AS missing,
            {number(strip("quantity"))} AS units,
            min(seq) OVER (PARTITION BY missing, {strip("bid_number")}) AS first_seq
        FROM bid_listings
    ), judged AS (
        SELECT seq, if(len(missing) > 0, missing,
                {_failed_rule_codes_sql(bad_quantity="quantity IS NOT NULL AND units IS NULL", negative_quantity="units < 0")}
            ) AS errors,
            if(len(missing) > 0, [], {_LISTING_WARNINGS}) AS warnings
        FROM checked)
    SELECT seq, len(errors) = 0 AS is_valid, errors, warnings FROM judged"""

VALIDATE_RESULTS = f"""
    WITH judged AS (
        SELECT seq, {_missing_field_codes_sql("bid_number", "winner_name", "awarded_value")} AS missing,
            {number(strip("awarded_value"))} AS worth,
            if(len(missing) > 0, missing,
                {_failed_rule_codes_sql(bad_awarded_value="worth IS NULL", non_positive_awarded_value="worth <= 0")}) AS errors
        FROM bid_results)
    SELECT seq, len(errors) = 0 AS is_valid, errors FROM judged"""

_EVALUATION_WARNINGS = _failed_rule_codes_sql(
    odd_vendor_rank="NOT regexp_full_match(vendor_rank, 'L[0-9]+|N/A|')",
    duplicate_price="anomaly_duplicate_price",
)

VALIDATE_EVALUATIONS = build_statement(f"""
    WITH judged AS (
        SELECT seq, {_missing_field_codes_sql("bid_id", "vendor_name", "vendor_rank", "quoted_price", "evaluation_round")}
                || {_failed_rule_codes_sql(negative_quoted_price="quoted_price < 0")} AS errors,
            {_EVALUATION_WARNINGS} AS warnings
        FROM (SELECT *, {clean("bid_id")} AS bid FROM vendor_evaluations)
        LEFT JOIN (SELECT bid_id AS bid, anomaly_duplicate_price FROM bids) USING (bid))
    SELECT seq, len(errors) = 0 AS is_valid, errors, warnings FROM judged""")

_INVALID_EMAIL_CONDITION = "len(errors) = 0 AND contact_email != '' AND NOT regexp_matches(contact_email, '^[^@]+@[^@]+[.][^@]+')"

VALIDATE_VENDOR_PROFILES = f"""
    SELECT seq, len(errors) = 0 AS is_valid, errors, {_failed_rule_codes_sql(odd_contact_email=_INVALID_EMAIL_CONDITION)} AS warnings
    FROM (SELECT *, {_missing_field_codes_sql("vendor_id", "vendor_name")} AS errors FROM vendor_profiles)"""
