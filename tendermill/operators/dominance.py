"""Vendor dominance: PageRank on a graph with an edge from each loser of a bid to each of its winners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import total
from tendermill.operators.joins import lookup, skew_safe_join, with_group_totals
from tendermill.operators.pairs import equivalence_classes
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

DAMPING = 0.85
ITERATIONS = 20

# A bid that would need more edges than this routes scores through a relay node, if that reduces the edge count:
# the count then grows with the sum of its winners and losers instead of their product.
DIRECT_LINK_LIMIT = 10_000

_HOPS_PER_CHECKPOINT = 10

# Graph nodes are "vendor:NAME", "bid:ID" and this one, which holds the base score shared by every vendor.
_BASE_NODE = "base"


def _contested_quotes(quotes: DataFrame, direct_link_limit: int) -> DataFrame:
    """Return the quotes of bids with both winners and losers; ``relay`` is the relay node of a large bid."""
    with_counts = with_group_totals(
        quotes, ["bid_id"], winners=count_if("won"), losers=count_if(~col("won"))
    )
    needs_relay = expr(
        f"double(winners) * losers > greatest({direct_link_limit}, winners + losers)"
    )
    return with_counts.where("winners > 0 AND losers > 0").select(
        "bid_id",
        "won",
        "winners",
        "losers",
        concat(lit("vendor:"), "vendor_name").alias("node"),
        when(needs_relay, concat(lit("bid:"), "bid_id")).alias("relay"),
    )


def _transition_matrix(
    quotes: DataFrame, vendors: DataFrame, vendor_count: int, damping: float
) -> DataFrame:
    """Build the sparse transition matrix ``node, target, weight`` over the base score and each winner's surplus.

    A score is the base plus a surplus that only winners have. The base node therefore carries the combined
    outgoing weights of all vendors, and the many vendors that never win need no rows.
    """
    winners = quotes.where("won AND relay IS NULL").selectExpr(
        "bid_id", "node AS winner"
    )
    loss_counts = (
        lookup(quotes.where("NOT won"), winners, "bid_id", "left")
        .groupBy("node", coalesce("relay", "winner").alias("target"))
        .count()
    )
    loss_edges = lookup(loss_counts, vendors, "node").withColumn(
        "weight", damping * expr("count / defeats")
    )
    teleport_weight = (
        when(col("defeats") > 0, 1 - damping).otherwise(1.0) / vendor_count
    )
    edges = union_by_name(
        [
            loss_edges,
            vendors.withColumns({"target": lit(_BASE_NODE), "weight": teleport_weight}),
        ]
    )
    sources = explode(
        when(col("has_won"), array(lit(_BASE_NODE), "node")).otherwise(
            lit([_BASE_NODE])
        )
    )
    by_edge = edges.select(sources.alias("node"), "target", "weight").groupBy(
        "node", "target"
    )
    return by_edge.agg(F.sum("weight").alias("weight"))


def _relay_links(quotes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build an iteration's second hop: relays forward their value to each winner, and other nodes have self-loops."""
    relay_edges = quotes.where("won AND relay IS NOT NULL").selectExpr(
        "relay AS node", "node AS target"
    )
    base_edges = edges.where(
        (col("node") == _BASE_NODE) & ~col("target").startswith("bid:")
    )
    return union_by_name(
        [relay_edges, base_edges.selectExpr("target AS node", "target")]
    ).withColumn("weight", lit(1.0))


def _large_bid_rival_counts(
    large_bid_quotes: DataFrame, direct_pairs: DataFrame
) -> DataFrame:
    """Return partial ``rivals`` counts that sum to each winning ``node``'s distinct losers, including ``direct_pairs``.

    Winners of exactly the same large bids form an equivalence class, and so do losers. Each winner class counts all
    losers of its largest bid at once, and enumerates only the loser classes that its other bids add.
    """

    def build_classes(
        quotes: DataFrame, column_name: str
    ) -> tuple[DataFrame, DataFrame]:
        classes = materialize(
            equivalence_classes(quotes.selectExpr("relay AS group", "node AS member"))
        )
        leader_quotes = lookup(
            quotes,
            classes.where("member = leader").selectExpr("member AS node", "twins"),
            "node",
        )
        return classes.selectExpr(
            f"member AS {column_name}", f"leader AS {column_name}_class"
        ), materialize(leader_quotes)

    winner_classes, wins = build_classes(large_bid_quotes.where("won"), "node")
    loser_classes, losses = build_classes(large_bid_quotes.where("NOT won"), "rival")
    wins = with_group_totals(
        wins, ["node"], largest=F.max(struct("losers", "relay"))
    ).selectExpr(
        "node AS node_class",
        "relay",
        "largest.relay AS counted",
        "largest.losers AS rivals",
    )
    largest_bids = wins.where("relay = counted")
    losses = losses.selectExpr("relay", "node AS rival_class", "twins AS rivals")

    def exclude_counted_rivals(pairs: DataFrame) -> DataFrame:
        return lookup(
            pairs,
            losses.selectExpr("relay AS counted", "rival_class"),
            ["counted", "rival_class"],
            "anti",
        )

    class_pairs = (
        skew_safe_join(wins.where("relay != counted").drop("rivals"), losses, "relay")
        .drop("relay")
        .distinct()
    )
    extra_rivals = materialize(exclude_counted_rivals(class_pairs))
    class_counts = (
        union_by_name([largest_bids, extra_rivals])
        .groupBy("node_class")
        .agg(F.sum("rivals").alias("rivals"))
    )

    winners = lookup(
        winner_classes, largest_bids.select("node_class", "counted"), "node_class"
    )
    direct_with_classes = lookup(
        lookup(direct_pairs, winners, "node", "left"), loser_classes, "rival", "left"
    )
    direct_only = lookup(
        exclude_counted_rivals(direct_with_classes),
        extra_rivals,
        ["node_class", "rival_class"],
        "anti",
    )
    return union_by_name(
        [lookup(winner_classes, class_counts, "node_class"), direct_only]
    )


def _count_rivals_beaten(quotes: DataFrame, has_relays: bool) -> DataFrame:
    """Count the distinct losers per winner."""
    losses = quotes.where("relay IS NULL AND NOT won").selectExpr(
        "bid_id", "node AS rival"
    )
    wins = quotes.where("relay IS NULL AND won").select("bid_id", "node")
    rival_counts = (
        lookup(losses, wins, "bid_id")
        .selectExpr("node", "rival", "1L AS rivals")
        .distinct()
    )
    if has_relays:
        rival_counts = _large_bid_rival_counts(
            quotes.where("relay IS NOT NULL"), rival_counts
        )
    return rival_counts.groupBy("node").agg(F.sum("rivals").alias("rivals_beaten"))


def dominance_scores(
    quotes: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    direct_link_limit: int = DIRECT_LINK_LIMIT,
) -> DataFrame:
    """Compute ``score`` and ``rivals_beaten`` for every vendor that beat or lost to another. Scores sum to 1."""
    contested = materialize(_contested_quotes(quotes, direct_link_limit))
    out_degree = total(when(~col("won"), col("winners")))
    vendors = materialize(
        contested.groupBy("node").agg(
            *alias_columns(defeats=out_degree, has_won=bool_or("won"))
        )
    )
    vendor_count = max(vendors.count(), 1)
    edges = materialize(_transition_matrix(contested, vendors, vendor_count, damping))
    has_relays = not contested.where("relay IS NOT NULL").isEmpty()
    hops = (
        [edges, materialize(_relay_links(contested, edges))] if has_relays else [edges]
    )
    # Spark infers this filter for all hops but the last. Applying it to all lets them reuse one shuffle of the edges.
    hops = [hop.where("target IS NOT NULL") for hop in hops]

    # All scores start equal, so only the base node contributes to the first hop.
    scores = edges.where(col("node") == _BASE_NODE).selectExpr(
        "target AS node", f"weight / {vendor_count} AS value"
    )
    for hop_number, hop in enumerate((hops * iterations)[1:], 2):
        contributions = lookup(hop, scores, "node").groupBy(expr("target AS node"))
        scores = contributions.agg(expr("sum(value * weight) AS value"))
        if hop_number % _HOPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    base_score = scores.where(col("node") == _BASE_NODE).agg(F.sum("value")).scalar()
    return (
        vendors.join(scores, "node", "left")
        .join(_count_rivals_beaten(contested, has_relays), "node", "left")
        .select(
            regexp_replace("node", r"\Avendor:", "").alias("vendor_name"),
            (base_score + zeroifnull("value")).alias("score"),
            zeroifnull("rivals_beaten").alias("rivals_beaten"),
        )
    )
