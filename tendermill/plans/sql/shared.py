"""SQL expression builders and CTEs shared by the reference statements."""

import re

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII = "".join(map(chr, range(0x21, 0x7F))).replace("'", "''")
_NULL_MARKERS = """'', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank(text: str) -> str:
    """Return a SQL predicate that is true for null, empty or whitespace-only text."""
    return f"(coalesce({strip(text)}, '') = '')"


def first_line(text: str) -> str:
    """Return SQL that trims the text, extracts its first line and trims the result."""
    return strip(f"split_part({strip(text)}, chr(10), 1)")


def clean(text: str) -> str:
    """Return SQL that normalizes text, keeps its first line and converts placeholder values to null.

    DuckDB has no NFKC normalization, so only the compatibility characters common on the portal are mapped.
    """
    half_width = (
        f"translate({text}, '{_FULL_WIDTH}' || chr(160) || chr(12288), '{_ASCII}  ')"
    )
    normalized = f"nfc_normalize(replace(replace(replace({half_width}, '½', '1⁄2'), 'Ⅱ', 'II'), 'ⅱ', 'ii'))"
    cleaned = first_line(rf"regexp_replace({normalized}, '[ \t]+', ' ', 'g')")
    return _let(
        "tidy",
        cleaned,
        "CASE WHEN tidy NOT IN ('', 'N/A', 'NA', 'na', 'null', 'None') THEN tidy END",
    )


def unmarked(text: str) -> str:
    """Return SQL that converts null markers such as 'N/A' and 'NaN' to null."""
    return f"CASE WHEN {text} NOT IN ({_NULL_MARKERS}) THEN {text} END"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that casts numeric text to the given type; null if invalid or at least 10^15 in magnitude."""
    is_number = r"regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    in_range = "abs(TRY_CAST(digits AS DOUBLE)) < 1e15"
    return _let(
        "digits",
        text,
        f"CASE WHEN {is_number} AND {in_range} THEN TRY_CAST(digits AS {sql_type}) END",
    )


def amount(text: str) -> str:
    """Return SQL that parses an amount as DECIMAL(18, 2), ignoring currency markers, commas and whitespace."""
    numeric_text = f"replace(replace(regexp_replace({text}, '[₹$£€`,]|{_WHITESPACE_PATTERN}', '', 'g'), 'Rs.', ''), 'INR', '')"
    return number(numeric_text, "DECIMAL(18, 2)")


def narrow_price(text: str) -> str:
    """Return SQL that parses a price using the stricter rule for bid results, defaulting to 0 if invalid."""
    numeric_text = strip(
        f"replace(replace(replace({text}, '`', ''), 'Rs.', ''), ',', '')"
    )
    return f"coalesce({number(numeric_text)}, 0)"


def count(text: str) -> str:
    """Return SQL that parses a count as BIGINT, ignoring commas and truncating any fractional part."""
    numeric_text = strip(f"replace({text}, ',', '')")
    return f"trunc({number(numeric_text)})::BIGINT"


def date(text: str) -> str:
    """Return SQL that parses a date string in any supported format as a timestamp."""
    dmy = r"\d\d?-\d\d?-\d{4}"
    ymd = r"\d{4}-\d\d?-\d\d?"
    time_part = r"\d\d?"
    formats_by_pattern = {
        dmy: "%d-%m-%Y",
        f"{dmy} {time_part}:{time_part}": "%d-%m-%Y %H:%M",
        f"{dmy} {time_part}:{time_part}:{time_part}": "%d-%m-%Y %H:%M:%S",
        f"(?i){dmy} {time_part}:{time_part} [ap]m": "%d-%m-%Y %I:%M %p",
        f"(?i){dmy} {time_part}:{time_part}:{time_part} [ap]m": "%d-%m-%Y %I:%M:%S %p",
        ymd: "%Y-%m-%d",
        f"{ymd} {time_part}:{time_part}:{time_part}": "%Y-%m-%d %H:%M:%S",
        f"{ymd}T{time_part}:{time_part}:{time_part}": "%Y-%m-%dT%H:%M:%S",
    }
    when_clauses = " ".join(
        f"WHEN regexp_full_match(moment, '{pattern}') THEN try_strptime(moment, '{date_format}')"
        for pattern, date_format in formats_by_pattern.items()
    )
    when_iso = r"WHEN regexp_matches(moment, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')"
    case_expr = f"CASE {when_iso} THEN try_strptime(left(moment, 19), '%Y-%m-%dT%H:%M:%S') {when_clauses} END"
    return _let(
        "moment",
        f"regexp_replace({strip(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')",
        case_expr,
    )


def divide_half_up(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL that divides counts or amounts with exact half-up rounding; null if the denominator is zero."""
    scaled_numerator = f"(({numerator})::DECIMAL(30, 2) * 100)::HUGEINT"
    scaled_denominator = f"nullif((({denominator})::DECIMAL(30, 2) * 100)::HUGEINT, 0)"
    scaled_quotient = f"sign({scaled_numerator}) * ((2 * abs({scaled_numerator}) * {10**places} + {scaled_denominator}) // (2 * {scaled_denominator}))"
    return f"(({scaled_quotient})::DECIMAL(30, 0) * {10**-places})"


def percent(numerator: str, denominator: str, places: int = 1) -> str:
    """Return SQL for a percentage with exact half-up rounding; 0 if the denominator is zero or null."""
    return f"coalesce({divide_half_up(f'100 * ({numerator})::DECIMAL(26, 2)', denominator, places)}, 0)"


def mean(value_expr: str) -> str:
    """Return a SQL aggregate expression for the mean, with exact half-up rounding."""
    return divide_half_up(f"sum({value_expr})", f"count({value_expr})")


def _apply_to_columns(transform, columns: str) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns.split())


def _first(relation: str, dedup_key: str) -> str:
    return f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {dedup_key} ORDER BY seq) = 1"


_LISTING_TEXT_COLUMNS = "bid_id bid_number item_category buyer_name bid_status bid_link"
_RESULT_TEXT_COLUMNS = (
    "bid_id bid_number bid_status bid_validity contract_duration ministry department organisation office "
    "winner_name"
)
_EVALUATION_TEXT_COLUMNS = (
    "bid_id vendor_name vendor_rank bid_status remarks evaluation_round"
)

# Listed in dependency order: each CTE may reference those defined above it.
_SHARED_CTES = {
    "cleaned_listings": f"""
        SELECT seq, scraped_at, {_apply_to_columns(clean, _LISTING_TEXT_COLUMNS)}, {_apply_to_columns(date, "start_date end_date")},
            coalesce(len(items), 0) AS items_count, {_apply_to_columns(count, "quantity")}, {_apply_to_columns(amount, "bid_value")},
            {strip("substr(path, strpos(path, '/') + 1)")} AS department,
            CASE WHEN contains(path, '/') THEN {strip("split_part(path, '/', 1)")} END AS ministry
        FROM (SELECT *, {clean("department")} AS path FROM bid_listings)""",
    "cleaned_results": f"""
        SELECT seq, scraped_at, {_apply_to_columns(clean, _RESULT_TEXT_COLUMNS)}, {_apply_to_columns(amount, "awarded_value")},
            {_apply_to_columns(date, "start_date end_date opening_date")},
            coalesce(len(technical_sellers), 0) AS technical_sellers_count,
            coalesce(len(financial_sellers), 0) AS financial_sellers_count
        FROM bid_results""",
    "cleaned_evaluations": f"SELECT * REPLACE ({_apply_to_columns(clean, _EVALUATION_TEXT_COLUMNS)}) FROM vendor_evaluations",
    "cleaned_profiles": f"""
        SELECT seq, {_apply_to_columns(unmarked, "vendor_id")}, vendor_name,
            CASE WHEN regexp_matches(contact_email, '^[^@]+@[^@]+[.][^@]+') THEN lower(contact_email) END AS email
        FROM (SELECT seq, {_apply_to_columns(clean, "vendor_id vendor_name contact_email")} FROM vendor_profiles)""",
    "normalized_listings": _first("cleaned_listings", "bid_id"),
    "normalized_results": _first("cleaned_results", "bid_id"),
    "normalized_evaluations": _first("cleaned_evaluations", "bid_id, vendor_name"),
    "listings": f"""
        SELECT * REPLACE ({_apply_to_columns(unmarked, _LISTING_TEXT_COLUMNS + " ministry department")}) FROM normalized_listings""",
    "results": f"SELECT * REPLACE ({_apply_to_columns(unmarked, _RESULT_TEXT_COLUMNS)}) FROM normalized_results",
    "evaluations": f"SELECT * REPLACE ({_apply_to_columns(unmarked, _EVALUATION_TEXT_COLUMNS)}) FROM normalized_evaluations",
    "awards": "SELECT * FROM results WHERE bid_id IS NOT NULL AND winner_name IS NOT NULL AND awarded_value > 0",
    "quotes": """
        SELECT *, coalesce(awarded_flag, false) AS won
        FROM evaluations WHERE financially_qualified AND quoted_price > 0""",
    "bids": f"""
        SELECT bid_id, participant_count, len(prices) AS vendor_count,
            coalesce(prices[1], 0) AS l1_price, coalesce(prices[2], l1_price) AS l2_price,
            coalesce(prices[-1], 0) AS max_quote,
            coalesce({divide_half_up("list_sum(prices)", "len(prices)")}, 0) AS avg_quote,
            {percent("l2_price - l1_price", "l1_price", 2)} AS l1_vs_l2_pct,
            {percent("max_quote - l1_price", "l1_price", 2)} AS price_spread_pct,
            vendor_count = 1 AS anomaly_single_vendor,
            list_unique(prices) < vendor_count AS anomaly_duplicate_price,
            vendor_count > 0 AND leaders = 0 AS anomaly_missing_rank,
            price_spread_pct > 100 AS anomaly_abnormal_spread,
            vendor_count IN (1, 2) AS anomaly_low_participation,
            anomaly_single_vendor::INT + anomaly_duplicate_price::INT + anomaly_missing_rank::INT
                + anomaly_abnormal_spread::INT + anomaly_low_participation::INT AS flag_count
        FROM (
            SELECT bid_id, count(*) AS participant_count, count(*) FILTER (vendor_rank = 'L1') AS leaders,
                coalesce(list_sort(list(quoted_price) FILTER (financially_qualified AND quoted_price > 0)), [])
                    AS prices
            FROM evaluations WHERE bid_id IS NOT NULL GROUP BY bid_id)""",
    "gaps": f"""
        SELECT *, if(l1_price > 0 AND quoted_price > 0, quoted_price - l1_price, 0) AS l1_vs_vendor_diff,
            {percent("l1_vs_vendor_diff", "l1_price", 2)} AS l1_vs_vendor_pct
        FROM evaluations JOIN bids USING (bid_id)""",
    "vendors": """
        SELECT vendor_name, count(*) AS participations, count(*) FILTER (awarded_flag) AS wins,
            coalesce(sum(flag_count), 0)::BIGINT AS anomaly_flags,
            count(*) FILTER (awarded_flag AND flag_count > 0) AS flagged_wins
        FROM evaluations LEFT JOIN bids USING (bid_id) WHERE vendor_name IS NOT NULL GROUP BY vendor_name""",
}


def build_statement(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs the query depends on, directly or transitively."""
    required_ctes, search_text = [], query
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", search_text):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
            search_text = f"{search_text} {definition}"
    return (
        f"WITH {', '.join(required_ctes)} SELECT * FROM ({query})"
        if required_ctes
        else query
    )


def with_recurring(statement: str) -> str:
    """Rewrite a complete statement to union in recurring listings and evaluations, ordered after the regular rows."""
    for table, recurring_table in (
        ("bid_listings", "recurring_listings"),
        ("vendor_evaluations", "recurring_evaluations"),
    ):
        selects = [
            f"SELECT * REPLACE ([{index}, seq] AS seq) FROM {name}"
            for index, name in enumerate((table, recurring_table))
        ]
        statement = statement.replace(
            f"FROM {table}", f"FROM ({' UNION ALL BY NAME '.join(selects)})"
        )
    return statement
