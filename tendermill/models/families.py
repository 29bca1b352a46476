"""Infer product families from free-text categories, without a catalogue.

An item name ends in its head noun, as in "heavy duty *spanner*". Words that mostly occur in that position are treated
as product nouns. Every item contributes evidence, but longer items get less weight because they are more likely to be
descriptions than names. A maintenance service is therefore assigned to a well-supported product noun anywhere in its
text rather than to its last word, and a list of items is assigned a family by majority vote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tendermill.functions.text import extract_words
from tendermill.operators.joins import lookup, with_group_totals
from tendermill.operators.shaping import alias_columns
from tendermill.workspace import materialize

UNKNOWN_FAMILY = "(other)"

# Stop words occur in descriptions rather than names. Each adds STOP_WORD_LENGTH words to an item's effective length.
STOP_WORDS = ("and", "at", "for", "from", "in", "of", "on", "the", "to", "with")
STOP_WORD_LENGTH = 5

# Multiplier applied to a product noun's best evidence when it is not the item's last word.
MID_TEXT_SHARE = 0.2


def _phrase_families(phrases: DataFrame) -> DataFrame:
    """Return the ``family`` and its ``best_evidence`` for each distinct ``words`` list containing a product noun."""
    stop_word_count = size(F.filter("words", lambda word: word.isin(*STOP_WORDS)))
    # Use decimal weights so that sums do not depend on row order.
    weight = (
        1 / (greatest(size("words"), lit(1)) + STOP_WORD_LENGTH * stop_word_count)
    ).cast("decimal(13, 12)")
    weighted_df = phrases.select(
        "phrase_id", "words", *alias_columns(weight=weight, last=size("words") - 1)
    )
    occurrences = weighted_df.select(
        "phrase_id", "weight", "last", posexplode("words").alias("place", "word")
    )
    last_word_weight = when(col("place") == col("last"), col("weight"))
    product_nouns = (
        occurrences.groupBy("word")
        .agg(
            *alias_columns(
                best_evidence=F.max(last_word_weight),
                evidence=F.sum(last_word_weight),
                all_uses=F.sum("weight"),
            )
        )
        .where("2 * evidence > all_uses")
    )
    rank_key = struct(
        coalesce(last_word_weight, MID_TEXT_SHARE * col("best_evidence")),
        "evidence",
        "place",
    )
    family_aggs = alias_columns(
        family=max_by("word", rank_key), best_evidence=max_by("best_evidence", rank_key)
    )
    return (
        lookup(occurrences, product_nouns, "word")
        .groupBy("phrase_id")
        .agg(*family_aggs)
    )


def category_families(listings: DataFrame) -> DataFrame:
    """Return each distinct category with its ``family``, its bid count, and the family's bid and category counts."""
    by_category = listings.where("item_category IS NOT NULL").groupBy("item_category")
    categories = materialize(
        by_category.agg(*alias_columns(category_id=F.min("seq"), bid_count=count("*")))
    )
    items = categories.select(
        "category_id", posexplode(split("item_category", ",")).alias("item_no", "item")
    )
    phrases = items.withColumn("words", extract_words(col("item"))).withColumn(
        "phrase_id", xxhash64("words")
    )

    item_families = lookup(
        phrases,
        _phrase_families(phrases.select("phrase_id", "words").distinct()),
        "phrase_id",
    )
    vote = expr("struct(count(*), max(best_evidence), -min(item_no)) AS vote")
    votes = item_families.groupBy("category_id", "family").agg(vote)
    top_families = votes.groupBy("category_id").agg(
        expr("max_by(family, vote) AS family")
    )
    assigned_df = materialize(
        categories.join(top_families, "category_id", "left").fillna(
            UNKNOWN_FAMILY, ["family"]
        )
    )
    totals_df = with_group_totals(
        assigned_df,
        ["family"],
        family_bids=F.sum("bid_count"),
        family_categories=count("*"),
    )
    return totals_df.select(
        "item_category", "family", "bid_count", "family_bids", "family_categories"
    )
