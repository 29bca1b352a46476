"""Validation rules for raw records: ``errors`` reject a row, ``warnings`` never do.

Values are validated before cleaning, so the placeholder ``N/A`` counts as present.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    greatest,
    isnotnull,
    size,
    when,
)

from tendermill.functions.numbers import parse_number
from tendermill.functions.text import (
    MISSING_PLACEHOLDER,
    BID_ID_PATTERN,
    EMAIL_PATTERN,
    clean_text,
    is_blank,
    strip,
)
from tendermill.operators.joins import lookup

Rules = Mapping[str, Column]


def failed_rule_codes(rules: Rules) -> Column:
    """Return the codes of the rules whose violation condition is true, in rule order."""
    codes = array(*[when(is_violated, code) for code, is_violated in rules.items()])
    return array_compact(codes.cast("array<string>"))


def _required_field_rules(*names: str) -> Rules:
    return {f"missing_{name}": is_blank(col(name).cast("string")) for name in names}


def _all_rules_pass(rules: Rules) -> Column:
    return ~greatest(*rules.values())


def _conditional_rules(condition: Column, rules: Rules) -> Rules:
    return {code: condition & is_violated for code, is_violated in rules.items()}


def _with_validation_result(df: DataFrame, errors: Rules, warnings: Rules) -> DataFrame:
    return df.withColumns(
        {"errors": failed_rule_codes(errors), "warnings": failed_rule_codes(warnings)}
    ).withColumn("is_valid", size("errors") == 0)


def validate_raw_listings(
    raw: DataFrame, id_pattern: str = BID_ID_PATTERN
) -> DataFrame:
    """Require a bid number and both dates; if all are present, also check the quantity, bid number and items."""
    required = _required_field_rules("bid_number", "start_date", "end_date")
    is_complete = _all_rules_pass(required)
    keyed = raw.withColumn("_number", when(is_complete, strip(col("bid_number"))))
    duplicates = (
        keyed.groupBy("_number")
        .agg(F.min("seq").alias("_first_seq"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    quantity = parse_number(strip(col("quantity")))
    errors = {
        "bad_quantity": isnotnull("quantity") & quantity.isNull(),
        "negative_quantity": quantity < 0,
    }
    warnings = {
        "repeated_bid_number": col("seq") > col("_first_seq"),
        "irregular_bid_number": ~col("bid_number").rlike(id_pattern),
        "no_items": array_size("items") == 0,
    }
    return _with_validation_result(
        lookup(keyed, duplicates, "_number", "left"),
        {**required, **_conditional_rules(is_complete, errors)},
        _conditional_rules(is_complete, warnings),
    ).drop("_number", "_first_seq")


def validate_raw_results(raw: DataFrame) -> DataFrame:
    """Require a bid number, a winner and an awarded value that is a plain positive number."""
    required = _required_field_rules("bid_number", "winner_name", "awarded_value")
    value = parse_number(strip(col("awarded_value").cast("string")))
    errors = {
        "bad_awarded_value": value.isNull(),
        "non_positive_awarded_value": value <= 0,
    }
    return _with_validation_result(
        raw, {**required, **_conditional_rules(_all_rules_pass(required), errors)}, {}
    )


def with_duplicate_price_flag(raw: DataFrame, bids: DataFrame) -> DataFrame:
    """Add each bid's ``anomaly_duplicate_price`` flag to the raw evaluations, joining on the cleaned bid id."""
    flagged = bids.where("anomaly_duplicate_price").selectExpr(
        "bid_id AS _bid", "anomaly_duplicate_price"
    )
    return lookup(
        raw.withColumn("_bid", clean_text(col("bid_id"))), flagged, "_bid", "left"
    ).drop("_bid")


def judge_evaluations(flagged: DataFrame) -> DataFrame:
    """Validate that evaluations have the five required fields and a non-negative price, reporting every violation."""
    errors = {
        **_required_field_rules(
            "bid_id", "vendor_name", "vendor_rank", "quoted_price", "evaluation_round"
        ),
        "negative_quoted_price": col("quoted_price") < 0,
    }
    rank = col("vendor_rank")
    warnings = {
        "odd_vendor_rank": ~rank.isin("", MISSING_PLACEHOLDER)
        & ~rank.rlike(r"\AL[0-9]+\z"),
        "duplicate_price": col("anomaly_duplicate_price"),
    }
    return _with_validation_result(flagged, errors, warnings)


def validate_raw_vendor_profiles(raw: DataFrame) -> DataFrame:
    """Require a vendor id and name; if both are present, also check the contact email."""
    required = _required_field_rules("vendor_id", "vendor_name")
    email = col("contact_email")
    warnings = {"odd_contact_email": (email != "") & ~email.rlike(EMAIL_PATTERN)}
    return _with_validation_result(
        raw, required, _conditional_rules(_all_rules_pass(required), warnings)
    )
