"""Predict a bid's participation risk, award value and winner before its prices are opened."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
    log,
    log1p,
    split,
    transform,
    zeroifnull,
)

from tendermill.functions.dates import days_between
from tendermill.functions.text import extract_words
from tendermill.models.training import (
    TRAINING_CUTOFF,
    ModelSpec,
    hashed_terms,
    is_training,
    train_and_score,
)
from tendermill.operators.joins import lookup, with_group_totals
from tendermill.operators.pricing import bid_prices
from tendermill.operators.shaping import alias_columns
from tendermill.settings import DEFAULTS
from tendermill.workspace import materialize

# Pseudo-count added to a vendor's actual and expected wins, which smooths its strength toward the average.
STRENGTH_PRIOR = 2.0

_LISTING_NUMERIC_FEATURES = (
    "log_quantity",
    "has_no_quantity",
    "log_items",
    "log_days_open",
    "has_no_start",
)
_PARTICIPATION_SPEC = ModelSpec(
    "binomial", _LISTING_NUMERIC_FEATURES, shrinkage=4.0, uses_text=True
)
_AWARD_VALUE_SPEC = ModelSpec(
    "gaussian", _LISTING_NUMERIC_FEATURES, shrinkage=1.0, uses_text=True
)
_WINNER_SPEC = ModelSpec(
    "binomial",
    ("log_strength", "log_rival_strength", "log_field", "is_alone"),
    shrinkage=1.0,
)


def listing_features(listings: DataFrame) -> DataFrame:
    """Build size, duration and hashed ``terms`` features for each listing that has an end date.

    Each category item contributes its words and the buyer terms, so a word's weight is the share of items containing it.
    """
    buyer_terms = expr(
        "array('ministry:' || ifnull(ministry, ''), 'department:' || ifnull(department, ''))"
    )
    items = split(coalesce("item_category", lit("")), ",")
    # Spark returns null where the logarithm is undefined.
    log_quantity = log("quantity")
    log_days_open = log1p(days_between(col("start_date"), col("end_date")))
    features = alias_columns(
        terms=hashed_terms(
            flatten(
                transform(
                    items, lambda item: array_union(extract_words(item), buyer_terms)
                )
            )
        ),
        log_quantity=zeroifnull(log_quantity),
        has_no_quantity=log_quantity.isNull().cast("double"),
        log_items=log1p("items_count"),
        log_days_open=zeroifnull(log_days_open),
        has_no_start=log_days_open.isNull().cast("double"),
    )
    return listings.where("end_date IS NOT NULL").select(
        "bid_id", "end_date", *features
    )


def predict_participation_risk(
    listings: DataFrame,
    evaluations: DataFrame,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual low-participation flag and its predicted probability for each bid from ``cutoff`` onward."""
    is_low_participation = col("vendor_count") < DEFAULTS.limits.min_quotes
    quoted_bids = bid_prices(evaluations).where("vendor_count > 0")
    examples = listing_features(listings).join(
        quoted_bids.select(
            "bid_id", is_low_participation.cast("double").alias("label")
        ),
        "bid_id",
    )
    scored = train_and_score(examples, _PARTICIPATION_SPEC, folder, cutoff)
    return scored.selectExpr(
        "bid_id", "label = 1 AS low_participation", "prediction AS risk_probability"
    )


def predict_award_values(
    listings: DataFrame, results: DataFrame, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual award value and the value predicted from the listing for each bid from ``cutoff`` onward."""
    labels = results.where("awarded_value > 0").selectExpr(
        "bid_id", "awarded_value", "ln(awarded_value) AS label"
    )
    scored = train_and_score(
        listing_features(listings).join(labels, "bid_id"),
        _AWARD_VALUE_SPEC,
        folder,
        cutoff,
    )
    clamped_prediction = (
        "least(greatest(exp(prediction), 0.01D), 1e15) AS predicted_value"
    )
    return scored.selectExpr("bid_id", "awarded_value", clamped_prediction)


def predict_win_probabilities(
    listings: DataFrame,
    evaluations: DataFrame,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each entry's outcome and its win probability given its competitors, for bids from ``cutoff`` onward.

    A vendor's strength is the ratio of its wins before the cutoff to the wins expected if winners were picked at random.
    Each training row's own outcome is excluded from that ratio (leave-one-out) to prevent target leakage.
    """
    entries = evaluations.where("vendor_name IS NOT NULL").selectExpr(
        "bid_id", "vendor_name", "double(awarded_flag <=> true) AS label"
    )
    participant_counts = entries.groupBy("bid_id").agg(count("*").alias("field"))
    bids = participant_counts.join(
        listings.select("bid_id", "end_date").dropna(), "bid_id"
    )
    training_mask = is_training(cutoff).cast("double")
    win_columns = {
        "known_win": training_mask * col("label"),
        "due_win": training_mask / col("field"),
    }
    history = materialize(lookup(entries, bids, "bid_id").withColumns(win_columns))
    with_vendor_totals = with_group_totals(
        history, ["vendor_name"], wins=F.sum("known_win"), due=F.sum("due_win")
    )
    strength = expr(
        f"(wins - known_win + {STRENGTH_PRIOR}) / (due - due_win + {STRENGTH_PRIOR})"
    )
    with_strength = with_group_totals(
        with_vendor_totals.withColumn("strength", strength),
        ["bid_id"],
        whole=F.sum("strength"),
    )
    examples = with_strength.selectExpr(
        *entries.columns,
        "end_date",
        "ln(strength) AS log_strength",
        "if(field = 1, 0D, ln((whole - strength) / (field - 1))) AS log_rival_strength",
        "if(field = 1, 0D, ln(field - 1)) AS log_field",
        "double(field = 1) AS is_alone",
    )
    scored = train_and_score(examples, _WINNER_SPEC, folder, cutoff)
    return scored.selectExpr(
        "bid_id", "vendor_name", "label = 1 AS won", "prediction AS win_probability"
    )
