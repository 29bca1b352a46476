"""Find earlier awards for similar goods to benchmark the price of unawarded bids.

Bids with the same token set form one class. The category vocabulary is small, so even the rarest tokens are too common
to use as join keys. Instead, classes are sorted in several random orders that tend to place similar sets close together
(Bawa, Condie and Ganesan's LSH forest), and each class is compared with a few neighbours in each order. Each bid then
takes only the latest few awards per similar class, so cost is linear in the number of bids, however similar they are.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    rank,
    regexp_extract_all,
    row_number,
    when,
)

from tendermill.operators.buyers import awards
from tendermill.operators.joins import lookup, skew_safe_join
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

MIN_SIMILARITY = 0.5

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


class SearchConfig(NamedTuple):
    """Search parameters: awards returned per bid, number of random sort orders, and neighbouring classes per side.

    Increasing ``orders`` or ``neighbours`` improves recall at a proportional cost.
    """

    size: int = 5
    orders: int = 32
    neighbours: int = 4


def _prepare_bids(listings: DataFrame, results: DataFrame) -> DataFrame:
    """Return unawarded (query) bids and awarded bids with a ``unit_price``, adding ``words`` and its ``class`` hash."""
    words = array_sort(
        array_distinct(
            regexp_extract_all(lower("item_category"), lit(_WORD_PATTERN), 0)
        )
    )
    tokenized = listings.select("bid_id", "end_date", "quantity", words.alias("words"))
    dated = tokenized.dropna(subset=["bid_id", "end_date"])
    with_awards = dated.join(
        awards(results).select("bid_id", "awarded_value"), "bid_id", "left"
    )
    return with_awards.where(
        "size(words) > 0 AND (awarded_value IS NULL OR quantity > 0)"
    ).selectExpr(
        "bid_id",
        "end_date",
        "words",
        "unhex(md5(array_join(words, ' '))) AS class",
        "try_divide(double(awarded_value), quantity) AS unit_price",
    )


def _summarize_classes(bids: DataFrame) -> DataFrame:
    """Return each class with its ``words`` and the end dates of its earliest award and latest query bid, if any."""
    aggregations = alias_columns(
        first_award=F.min(when(isnotnull("unit_price"), col("end_date"))),
        last_asker=F.max(when(isnull("unit_price"), col("end_date"))),
    )
    return bids.groupBy("class", "words").agg(*aggregations)


def _sorted_neighbour_candidates(classes: DataFrame, config: SearchConfig) -> DataFrame:
    """Pair each query ``class`` with the ``other`` classes that have an earlier award and are near it in any order."""
    num_partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = classes.repartition(num_partitions, "class").selectExpr(
        "*", f"explode(sequence(1, {config.orders})) AS draw"
    )
    keyed = replicated.selectExpr(
        "* EXCEPT (words)",
        "sort_array(transform(words, word -> hash(draw, word))) AS key",
    )
    scan = ordered(materialize(keyed), ["draw"], ["key", "class"])
    indexed = scan.with_preceding(
        place=running_sum(isnotnull("first_award").cast("int"))
    ).rows

    neighbour_positions = f"explode(sequence(place - {config.neighbours}, place + {config.neighbours})) AS place"
    query_classes = indexed.where("last_asker IS NOT NULL").selectExpr(
        "class", "last_asker", "draw", neighbour_positions
    )
    award_classes = indexed.where("first_award IS NOT NULL").selectExpr(
        "class AS other", "first_award", "draw", "place"
    )
    candidates = lookup(query_classes, award_classes, ["draw", "place"])
    return (
        candidates.where("first_award < last_asker").select("class", "other").distinct()
    )


def _similar_classes(classes: DataFrame, config: SearchConfig) -> DataFrame:
    """Return pairs meeting ``MIN_SIMILARITY``, with the exact Jaccard ``similarity`` and the other's ``first_award``."""
    other_classes = classes.selectExpr(
        "class AS other", "first_award", "words AS other_words"
    )
    pairs = lookup(
        lookup(
            _sorted_neighbour_candidates(classes, config),
            classes.select("class", "words"),
            "class",
        ),
        other_classes,
        "other",
    )
    intersection_size = F.size(array_intersect("words", "other_words"))
    similarity = intersection_size / (
        F.size("words") + F.size("other_words") - intersection_size
    )
    scored = pairs.select(
        "class", "other", "first_award", similarity.alias("similarity")
    )
    return scored.where(col("similarity") >= MIN_SIMILARITY)


def _latest_awards(
    query_bids: DataFrame,
    similar_classes: DataFrame,
    awarded_bids: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` earlier awards from each query bid's similar classes, with their ``rank``."""
    probes = skew_safe_join(query_bids, similar_classes, "class").where(
        "first_award < end_date"
    )
    # Every remaining class has an earlier award, so prune any class outranked by ``top_k`` more similar classes.
    similarity_rank = rank().over(
        Window.partitionBy("bid_id").orderBy(desc("similarity"))
    )
    probes = probes.withColumn("standing", similarity_rank).where(
        col("standing") <= top_k
    )

    # Sort newest first, with awards before query bids on ties, so the awards following a bid are strictly earlier.
    events = union_by_name(
        [probes.select("other", "end_date", "bid_id", "similarity"), awarded_bids]
    )
    scan = ordered(
        events,
        ["other"],
        [desc("end_date"), asc_nulls_last("comparable_bid_id"), "bid_id"],
    )
    indexed = scan.with_preceding(place=running_sum(isnull("bid_id").cast("int"))).rows
    lookup_keys = indexed.where("bid_id IS NOT NULL").selectExpr(
        "bid_id",
        "other",
        "similarity",
        f"explode(sequence(place, place + {top_k - 1})) AS place",
    )
    candidates = lookup(
        lookup_keys,
        indexed.where("bid_id IS NULL").drop("bid_id", "similarity"),
        ["other", "place"],
    )
    rank_window = Window.partitionBy("bid_id").orderBy(
        desc("similarity"), desc("end_date"), "comparable_bid_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_k
    )
    return ranked.select(
        "bid_id", "comparable_bid_id", "rank", "similarity", "unit_price"
    )


def comparable_awards(
    listings: DataFrame, results: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """For each unawarded listing, find the awards with the most similar category that closed before it.

    Similarity is the Jaccard index of the category token sets. Ties are broken by latest end date, then lowest bid ID.
    Scores are exact, and an award with an identical token set is never missed. Other matches may be missed (about 1%
    with the default config), in which case the next best match is returned.
    """
    bids = materialize(_prepare_bids(listings, results))
    similar_classes = materialize(
        _similar_classes(materialize(_summarize_classes(bids)), config)
    )
    query_bids = bids.where("unit_price IS NULL").select("bid_id", "end_date", "class")
    awarded_bids = bids.dropna().selectExpr(
        "class AS other", "end_date", "bid_id AS comparable_bid_id", "unit_price"
    )
    return _latest_awards(query_bids, similar_classes, awarded_bids, config.size)
