"""Recommend new vendors to a buying office, based on who bids at other offices that share its regular vendors.

A vendor's *market* is the set of buyers for which it is among the most typical vendors, by a TF-IDF weight: it enters
their bids often and few others. A global market contains all buyers. A vendor's score for a buyer is the largest share
of buyers it serves in any of that buyer's markets. All entries count toward those shares; no buyer pairs are generated.

A buyer belongs only to the markets of its ``MARKETS_PER_BUYER`` most typical vendors, so a candidate found only in the
markets of its other vendors gets the global score. This is a modelling choice: an occasional vendor carries little
signal about a buyer, and including its market lowers the hit rate.

Most markets are small. Each small market is collected into one row, which emits only the top new vendors for each buyer.
Larger markets are ranked across tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    inline,
    lit,
    log,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from tendermill.models.training import TRAINING_CUTOFF, is_training
from tendermill.operators.buyers import OFFICE_KEY
from tendermill.operators.joins import lookup, with_group_totals
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

NUM_SUGGESTIONS = 10
MARKETS_PER_BUYER = 8

# Pseudo-count added to the market size when computing a share, so that very small markets carry little weight.
SHARE_PRIOR = 5

# Maximum number of buyer-vendor pairs in a small market. Affects performance only, not results.
SMALL_MARKET_THRESHOLD = 16_384

# Sentinel key for the global market; no vendor has an empty name.
_ALL_BUYERS = ""
_RANK_BUCKET_SIZE = 4096


def _top_n_per_buyer(rows: DataFrame, size: int, *order: str) -> DataFrame:
    """Return the top ``size`` rows per buyer with their ``rank``. The limit is applied before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("buyer").orderBy(*map(desc, order), "vendor_name")
    )
    return rows.withColumn("rank", rank).where(col("rank") <= size)


def _select_buyer_markets(
    interactions: DataFrame,
    buyers: DataFrame,
    buyer_count: int,
    markets_per_buyer: int | None,
) -> DataFrame:
    weighted = interactions.withColumn(
        "typicality", col("entries") * log(buyer_count / col("reach"))
    )
    top_vendors = (
        weighted
        if markets_per_buyer is None
        else _top_n_per_buyer(weighted, markets_per_buyer, "typicality", "reach")
    )
    vendor_markets = top_vendors.selectExpr("buyer", "vendor_name AS market")
    markets = materialize(
        union_by_name(
            [
                vendor_markets.join(buyers, "buyer"),
                buyers.withColumn("market", lit(_ALL_BUYERS)),
            ]
        )
    )
    return materialize(
        with_group_totals(markets, ["market"], size=count("*"), load=F.sum("known"))
    )


def _vendor_score(
    buyers_served: Column, market_size: Column, reach: Column, buyer_count: int
) -> Column:
    """Return the smoothed share of a market's buyers that a vendor serves. Ties are broken by higher ``reach``."""
    return buyers_served / (market_size + SHARE_PRIOR) + 1e-6 * reach / buyer_count


def _small_market_candidates(
    interactions: DataFrame, markets: DataFrame, buyer_count: int, size: int
) -> DataFrame:
    """Return the ``vendor_name`` and ``score`` of the top new vendors for each ``buyer`` in each given market."""
    num_partitions = int(markets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member_interactions = lookup(
        interactions, markets.select("buyer").distinct(), "buyer", "left_semi"
    )
    vendor_lists = member_interactions.groupBy("buyer").agg(
        collect_list(struct("vendor_name", "reach")).alias("vendors")
    )
    vendor_lists = vendor_lists.selectExpr(
        "buyer", "vendors.vendor_name AS names", "vendors.reach AS reaches"
    )
    # Skip single-buyer markets, which cannot contain a vendor that is new to that buyer.
    memberships = lookup(
        markets.where("size > 1").select("buyer", "market"), vendor_lists, "buyer"
    ).repartition(num_partitions, "market")
    market_members = memberships.groupBy("market").agg(
        collect_list(struct("buyer", "names", "reaches")).alias("members")
    )

    # After sorting, each vendor's interactions form a contiguous run whose length is the number of buyers it serves.
    flattened = market_members.selectExpr(
        "members", "flatten(members.names) AS name", "flatten(members.reaches) AS reach"
    )
    sorted_vendors = flattened.selectExpr(
        "members", "sort_array(arrays_zip(name, reach)) AS pool"
    )
    is_run_boundary = "NOT get(pool, place - 1).name <=> get(pool, place).name"
    runs = sorted_vendors.selectExpr(
        "*", f"filter(sequence(0, size(pool)), place -> {is_run_boundary}) AS edges"
    )
    vendors, boundaries, ranked_names, scores = map(
        col, ("pool", "edges", "ranked_names", "scores")
    )

    def score_run(run_index: Column) -> Column:
        vendor = vendors[boundaries[run_index]]
        score = _vendor_score(
            boundaries[run_index + 1] - boundaries[run_index],
            F.size("members"),
            vendor["reach"],
            buyer_count,
        )
        return struct(*alias_columns(order=-score, name=vendor["name"], score=score))

    def select_candidates(member: Column) -> Column:
        def build_candidate(name: Column) -> Column:
            score = get(scores, (array_position(ranked_names, name) - 1).cast("int"))
            return struct(
                *alias_columns(buyer=member["buyer"], vendor_name=name, score=score)
            )

        top_names = F.slice(ranked_names, 1, F.size(member["names"]) + size)
        return transform(
            F.slice(array_except(top_names, member["names"]), 1, size), build_candidate
        )

    ranking = sort_array(transform(sequence(lit(0), F.size(boundaries) - 2), score_run))
    ranked = runs.select("members", ranking.alias("ranking"))
    ranked = ranked.selectExpr(
        "members", "ranking.name AS ranked_names", "ranking.score AS scores"
    )
    return ranked.select(inline(flatten(transform("members", select_candidates))))


def _rank_market_vendors(
    interactions: DataFrame, markets: DataFrame, buyer_count: int
) -> DataFrame:
    """Return each market's vendors with their ``score`` and zero-based rank (``place``)."""
    served_counts = (
        lookup(interactions, markets, "buyer")
        .groupBy("market", "size", "vendor_name", "reach")
        .count()
    )
    score = _vendor_score(col("count"), col("size"), col("reach"), buyer_count)
    scored = served_counts.select("market", "vendor_name", score.alias("score"))
    return (
        ordered(scored, ["market"], [desc("score"), "vendor_name"])
        .with_preceding(place=running_sum(lit(1)))
        .rows
    )


def _candidate_rank_ranges(markets: DataFrame, size: int) -> DataFrame:
    """List the first ``known + size`` ranks per buyer and market, which must include the buyer's top new vendors.

    Ranks are bucketed and repartitioned to avoid skew, since one buyer may already know most vendors.
    """
    max_rank = f"known + {size - 1}"
    num_partitions = int(markets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = markets.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_RANK_BUCKET_SIZE})) AS first"
    )
    ranks_expr = f"explode(sequence(first, least(first + {_RANK_BUCKET_SIZE - 1}, {max_rank}))) AS place"
    return buckets.repartition(num_partitions, "buyer", "market", "first").selectExpr(
        "buyer", "market", ranks_expr
    )


def suggest_vendors(
    results: DataFrame,
    evaluations: DataFrame,
    size: int = NUM_SUGGESTIONS,
    cutoff: date = TRAINING_CUTOFF,
    markets_per_buyer: int | None = MARKETS_PER_BUYER,
    small_market: int = SMALL_MARKET_THRESHOLD,
) -> DataFrame:
    """Return the top new vendors per buyer based on bids before ``cutoff``, and whether each ``entered_later``.

    Scores come from the global market and the markets of the buyer's ``markets_per_buyer`` most typical vendors, or of
    all its vendors if that is None.
    """
    bids = results.dropna(subset=[*OFFICE_KEY, "end_date"]).select(
        "bid_id", struct(*OFFICE_KEY).alias("buyer"), "end_date"
    )
    grouped_entries = lookup(
        evaluations.where("vendor_name IS NOT NULL"), bids, "bid_id"
    ).groupBy("buyer", "vendor_name")
    is_before_cutoff = is_training(cutoff)
    history = materialize(
        grouped_entries.agg(
            *alias_columns(
                entries=count_if(is_before_cutoff),
                entered_later=bool_or(~is_before_cutoff),
            )
        )
    )
    interactions = materialize(
        with_group_totals(
            history.where("entries > 0"), ["vendor_name"], reach=count("*")
        )
    )
    buyers = interactions.groupBy("buyer").agg(count("*").alias("known"))
    buyer_count = max(buyers.count(), 1)
    markets = _select_buyer_markets(
        interactions, buyers, buyer_count, markets_per_buyer
    )

    small_markets = markets.where(col("load") <= small_market)
    large_markets = markets.where(col("load") > small_market)
    large_candidates = lookup(
        _candidate_rank_ranges(large_markets, size),
        _rank_market_vendors(interactions, large_markets, buyer_count),
        ["market", "place"],
    )
    candidates = union_by_name(
        [
            _small_market_candidates(interactions, small_markets, buyer_count, size),
            large_candidates.drop("market", "place"),
        ]
    )
    max_scores = candidates.groupBy("buyer", "vendor_name").agg(
        F.max("score").alias("score")
    )
    new_vendors = max_scores.join(history, ["buyer", "vendor_name"], "left").where(
        "zeroifnull(entries) = 0"
    )
    return _top_n_per_buyer(new_vendors, size, "score").selectExpr(
        "buyer.*",
        "rank",
        "vendor_name",
        "score",
        "entered_later <=> true AS entered_later",
    )


def hit_rate(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of suggestions and the share whose vendor later entered one of the buyer's bids."""
    return suggestions.selectExpr(
        "count(*) AS suggestions", "avg(int(entered_later)) AS entered_later_share"
    )
