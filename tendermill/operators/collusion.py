"""Collusion screens that detect vendors who may not be bidding independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    sqrt,
    struct,
    try_divide,
)

from tendermill.functions.numbers import percent, rounded_mean
from tendermill.operators.components import connected_components
from tendermill.operators.joins import lookup, skew_safe_join, with_group_totals
from tendermill.operators.ordered import with_run_numbers
from tendermill.operators.pairs import (
    symmetrize_pairs,
    find_overlaps,
    frequent_pairs,
    equivalence_classes,
)
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import materialize

MIN_SHARED_BIDS = 3
MIN_EQUAL_PRICE_BIDS = 2

ADDRESS_COUNT_THRESHOLD = 32

# Bid rotation thresholds: each vendor's minimum share of the pair's wins, and the minimum z-score of winner changes
# relative to a random order. The false positive rate is about 0.1%; pairs with under 12 head-to-head bids never qualify.
MIN_WIN_PCT = 35
MIN_ROTATION_SCORE = 3.0

# A vendor with no wins is a suspected cover bidder if it lost most of its quotes, and at least this many, to one rival.
MIN_COVER_LOSSES = 3


def co_bidders(quotes: DataFrame, min_shared: int = MIN_SHARED_BIDS) -> DataFrame:
    """Find vendor pairs that quote on the same bids, with counts of shared bids, wins and identical prices."""
    memberships = materialize(
        quotes.withColumnsRenamed({"bid_id": "group", "vendor_name": "member"})
    )
    metrics = {
        "wins_a": lambda a, b: a["won"].cast("int"),
        "wins_b": lambda a, b: b["won"].cast("int"),
        "equal_price_bids": lambda a, b: (a["quoted_price"] == b["quoted_price"]).cast(
            "int"
        ),
    }
    pairs = frequent_pairs(memberships, min_shared, metrics)
    bids_per_vendor = memberships.groupBy("member").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            bids_per_vendor.toDF(f"member_{side}", f"bids_{side}"),
            f"member_{side}",
        )
    return pairs.selectExpr(
        "least(member_a, member_b) AS vendor_a",
        "greatest(member_a, member_b) AS vendor_b",
        "shared AS shared_bids",
        "if(member_a < member_b, wins_a, wins_b) AS wins_a",
        "if(member_a < member_b, wins_b, wins_a) AS wins_b",
        "equal_price_bids",
        "shared / (bids_a + bids_b - shared) AS overlap",
    )


def price_rings(quotes: DataFrame, min_bids: int = MIN_EQUAL_PRICE_BIDS) -> DataFrame:
    """Find vendors that repeatedly quote identical prices and group them into rings (connected components)."""
    prices = materialize(
        quotes.selectExpr(
            "struct(bid_id, quoted_price) AS group", "vendor_name AS member"
        )
    )
    pairs, classes, class_pairs, _ = find_overlaps(prices, min_bids)
    direct_edges = symmetrize_pairs(
        pairs.where(col("shared_crowds") < min_bids)
    ).selectExpr("member", "partner", "1L AS partners")

    # Shared large groups link entire equivalence classes. Represent this with leader-leader and member-leader edges.
    class_edges = symmetrize_pairs(class_pairs).select("member", "partner").distinct()
    class_counts = (
        lookup(class_edges, classes.selectExpr("member AS partner", "twins"), "partner")
        .groupBy(col("member").alias("leader"))
        .agg(expr("sum(twins - int(member = partner)) AS partners"))
    )
    class_members = lookup(classes, class_counts.where("partners > 0"), "leader")
    member_edges = class_members.selectExpr("member", "leader AS partner", "partners")
    edges = materialize(
        union_by_name(
            [direct_edges, member_edges, class_edges.where("member != partner")]
        )
    )

    rings = connected_components(edges.selectExpr("member AS a", "partner AS b"))
    partner_counts = edges.groupBy(col("member").alias("node")).agg(
        F.sum("partners").alias("partner_count")
    )
    ring_members = with_group_totals(
        rings, ["component"], ring_id=F.min("node"), ring_size=count("*")
    )
    return ring_members.join(partner_counts, "node").selectExpr(
        "node AS vendor_name", "ring_id", "ring_size", "partner_count"
    )


def _losing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the losing quotes of single-winner bids, joined with the ``winner`` and ``winning_price``."""
    winners = (
        quotes.where("won")
        .groupBy("bid_id")
        .agg(
            *alias_columns(
                winners=count("*"),
                winner=F.min("vendor_name"),
                winning_price=F.min("quoted_price"),
            )
        )
    )
    return lookup(quotes.where("NOT won"), winners.where("winners = 1"), "bid_id")


def rotating_winners(
    quotes: DataFrame,
    listings: DataFrame,
    min_score: float = MIN_ROTATION_SCORE,
    min_win_pct: int = MIN_WIN_PCT,
) -> DataFrame:
    """Detect bid rotation: vendor pairs that alternate wins in ``duels``, the bids that one won against the other.

    ``turn_score`` is the Wald-Wolfowitz runs test z-score: how far the number of winner changes exceeds
    ``expected_turns``, its mean under a random order. Unlike a raw count, it does not grow just because two vendors
    compete often.
    """
    pair_cols = ["vendor_a", "vendor_b"]
    end_dates = listings.select("bid_id", "end_date").dropna()
    head_to_head = lookup(_losing_quotes(quotes), end_dates, "bid_id").selectExpr(
        "least(vendor_name, winner) AS vendor_a",
        "greatest(vendor_name, winner) AS vendor_b",
        "end_date",
        "bid_id",
        "winner < vendor_name AS a_won",
    )
    runs = with_run_numbers(
        head_to_head,
        pair_cols,
        ["end_date", "bid_id"],
        "a_won",
        lambda prev, curr: prev == curr,
    )
    pair_stats = runs.groupBy(*pair_cols).agg(
        count("*").alias("duels"),
        count_if("a_won").alias("wins_a"),
        count_if(~col("a_won")).alias("wins_b"),
        F.max("run_no").alias("turns"),
        percent(F.max("run_no"), count("*") - 1).alias("turn_pct"),
    )
    expected = expr("2D * wins_a * wins_b / duels")
    variance = try_divide(expected * (expected - 1), col("duels") - 1)
    z_score = try_divide(col("turns") - expected, sqrt(variance))
    is_balanced = 100 * least("wins_a", "wins_b") >= min_win_pct * col("duels")
    rotating_pairs = pair_stats.where(is_balanced & (z_score >= min_score))
    return rotating_pairs.withColumns(
        {"expected_turns": expected, "turn_score": z_score}
    )


def cover_bidders(quotes: DataFrame, min_losses: int = MIN_COVER_LOSSES) -> DataFrame:
    """Find vendors that never win and lose most quotes to one rival, with their mean margin over the winning price."""
    margin = percent(
        expr("quoted_price - winning_price"), col("winning_price"), places=2
    )
    losses = (
        _losing_quotes(quotes)
        .withColumn("margin_pct", margin)
        .groupBy("vendor_name", "winner")
        .agg(
            *alias_columns(
                losses=count("*"), avg_margin_pct=rounded_mean(col("margin_pct"))
            )
        )
        .where(col("losses") >= min_losses)
    )
    vendor_stats = quotes.groupBy("vendor_name").agg(
        *alias_columns(quote_count=count("*"), has_won=bool_or("won"))
    )
    candidates = lookup(losses, vendor_stats.where("NOT has_won"), "vendor_name")
    return candidates.where("2 * losses > quote_count").selectExpr(
        "vendor_name",
        "winner AS favoured_vendor",
        "quote_count",
        "losses",
        "avg_margin_pct",
    )


def _group_vendors_by_address(
    vendor_addresses: DataFrame, key: str, output_col: str
) -> DataFrame:
    return vendor_addresses.groupBy(key, "contact_email").agg(
        collect_list(struct("vendor", "won")).alias(output_col)
    )


def _multi_address_vendor_lookups(
    bidders: DataFrame, addresses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build lookup tables for bidders with many addresses, once per ``lineup`` (the set of such bidders in a bid).

    Returns each bid's lineup and its vendor with the most addresses (``richest``), the lineup's remaining vendors
    grouped by address (``others``), and the addresses shared within each lineup. The top vendor's addresses are only
    probed by key, never expanded.
    """
    classes = equivalence_classes(
        bidders.selectExpr("bid_id AS member", "struct(vendor, won) AS group")
    )
    top_vendors = bidders.groupBy("bid_id").agg(
        expr("max_by(struct(vendor, won), struct(count, vendor)) AS richest")
    )
    bid_lineups = materialize(
        classes.selectExpr("member AS bid_id", "leader AS lineup").join(
            top_vendors, "bid_id"
        )
    )
    other_bidders = lookup(
        bidders, bid_lineups.where("bid_id = lineup"), "bid_id"
    ).where("vendor != richest.vendor")
    vendor_addresses = skew_safe_join(
        other_bidders.selectExpr("struct(lineup, richest) AS bid", "vendor", "won"),
        addresses,
        "vendor",
    )
    other_vendors = materialize(
        _group_vendors_by_address(vendor_addresses, "bid", "others").select(
            "bid.*", "contact_email", "others"
        )
    )
    shared_addresses = _with_top_address_vendor(other_vendors, addresses).where(
        "size(others) + size(by_richest) > 1"
    )
    return (
        bid_lineups,
        other_vendors.drop("richest"),
        shared_addresses.select("lineup", "contact_email"),
    )


def _with_top_address_vendor(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``by_richest``, an array containing the ``richest`` vendor if it has the row's address, otherwise empty."""
    probes = df.withColumn("vendor", col("richest.vendor"))
    flagged_addresses = addresses.withColumn("is_held", lit(True))
    joined = lookup(probes, flagged_addresses, ["vendor", "contact_email"], "left")
    return joined.selectExpr(
        *df.columns, "if(is_held, array(richest), array()) AS by_richest"
    )


def shared_contacts(
    evaluations: DataFrame,
    profiles: DataFrame,
    few_addresses: int = ADDRESS_COUNT_THRESHOLD,
) -> DataFrame:
    """Find contact addresses shared by multiple vendors in the same bid; vendors are keyed by lowercase name.

    Vendors with at most ``few_addresses`` addresses are joined to them in every bid. Vendors with more are processed
    once per distinct set of such vendors, which avoids a row explosion for frequent bidders with many addresses.
    """
    grouped = evaluations.where("bid_id IS NOT NULL").groupBy(
        "bid_id", lower("vendor_name").alias("vendor")
    )
    bidders = materialize(grouped.agg(expr("bool_or(awarded_flag <=> true) AS won")))
    profile_addresses = (
        profiles.selectExpr("lower(vendor_name) AS vendor", "contact_email")
        .dropna()
        .distinct()
    )
    bidder_addresses = lookup(
        profile_addresses, bidders.select("vendor").distinct(), "vendor", "left_semi"
    )
    with_vendor_counts = with_group_totals(
        bidder_addresses, ["contact_email"], holders=count("*")
    )
    addresses = materialize(with_vendor_counts.where("holders > 1").drop("holders"))

    has_many = col("count") > few_addresses
    address_counts = addresses.groupBy("vendor").count()
    few_address_bidders = lookup(bidders, address_counts.where(~has_many), "vendor")
    matches = _group_vendors_by_address(
        lookup(few_address_bidders, addresses, "vendor"), "bid_id", "holders"
    )
    if not address_counts.where(has_many).isEmpty():
        bid_lineups, other_vendors, shared_addresses = _multi_address_vendor_lookups(
            lookup(bidders, address_counts.where(has_many), "vendor"), addresses
        )
        lineup_matches = skew_safe_join(
            bid_lineups.drop("richest"), shared_addresses, "lineup"
        ).drop("lineup")
        candidates = lookup(
            matches.join(lineup_matches, ["bid_id", "contact_email"], "full"),
            bid_lineups,
            "bid_id",
            "left",
        )
        enriched = _with_top_address_vendor(
            lookup(candidates, other_vendors, ["lineup", "contact_email"], "left"),
            addresses,
        )
        matches = enriched.withColumn(
            "holders",
            expr("flatten(array_compact(array(holders, others, by_richest)))"),
        )
    return matches.where("size(holders) > 1").selectExpr(
        "bid_id",
        "contact_email",
        "sort_array(holders.vendor) AS vendor_names",
        "array_contains(holders.won, true) AS includes_winner",
    )
