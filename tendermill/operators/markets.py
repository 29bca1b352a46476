"""Market analysis: item demand, unit prices and vendor competition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    negative,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tendermill.functions.numbers import total
from tendermill.functions.text import clean_text
from tendermill.operators.buyers import UNKNOWN_BUYER
from tendermill.operators.dedup import first_per_key
from tendermill.operators.joins import lookup
from tendermill.operators.ordered import exact_medians
from tendermill.operators.pairs import symmetrize_pairs, find_overlaps
from tendermill.operators.pricing import bid_pricing, is_priced
from tendermill.operators.reports import category_label
from tendermill.operators.shaping import labels, alias_columns, union_by_name
from tendermill.workspace import materialize

# A unit price is an outlier if it is more than OUTLIER_FACTOR times above or below the median of at least MIN_PEERS bids.
OUTLIER_FACTOR = 5
MIN_PEERS = 5

ALL_BUYERS = "(all)"


def category_competition(listings: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Compute vendor counts, price spread and L1-L2 gap per category, weighting all bids with a priced quote equally."""
    categories = listings.select("bid_id", category_label().alias("category")).where(
        "category IS NOT NULL"
    )
    quotes = materialize(lookup(evaluations.where(is_priced()), categories, "bid_id"))
    bids = materialize(bid_pricing(quotes, category=first("category")))
    category_stats = bids.groupBy("category").agg(
        count("*").alias("bid_count"),
        avg("vendor_count").alias("avg_vendor_count"),
        count_if(col("vendor_count") == 1).alias("single_vendor_bids"),
        (F.sum("price_spread_pct").cast("double") / count("*")).alias("avg_spread_pct"),
    )
    vendor_counts = quotes.groupBy("category").agg(
        count_distinct("vendor_name").alias("distinct_vendors")
    )
    median_gaps = exact_medians(
        bids.where("vendor_count > 1"), ["category"], "l1_vs_l2_pct"
    )
    return (
        category_stats.join(vendor_counts, "category")
        .join(median_gaps, "category", "left")
        .select(
            "category",
            "bid_count",
            "distinct_vendors",
            "avg_vendor_count",
            "single_vendor_bids",
            "avg_spread_pct",
            col("median").alias("median_l1_l2_pct"),
        )
    )


def unit_price_outliers(
    listings: DataFrame,
    results: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Return bids whose awarded unit price is more than ``factor`` times above or below their category median."""
    valid_listings = listings.where("item_category IS NOT NULL AND quantity > 0")
    unit_prices = materialize(
        valid_listings.join(results.where("awarded_value > 0"), "bid_id").selectExpr(
            "bid_id",
            "lower(item_category) AS category",
            "double(awarded_value) / quantity AS unit_price",
        )
    )
    category_medians = exact_medians(unit_prices, ["category"], "unit_price").where(
        col("value_count") >= min_peers
    )
    price_ratios = lookup(unit_prices, category_medians, "category").selectExpr(
        "bid_id",
        "category",
        "unit_price",
        "median AS median_unit_price",
        "value_count AS peer_count",
        "unit_price / median AS price_ratio",
    )
    return price_ratios.where(~col("price_ratio").between(1 / factor, factor))


def price_effects(listings: DataFrame, bids: DataFrame) -> DataFrame:
    """Regress the log of the lowest unit price on the log of the quote count, per ministry and overall.

    Category fixed effects ensure that only bids in the same category are compared. The regression needs only each
    category's centred sums of squares and cross-products, which can be summed in any order across partitions.
    """
    scopes_sql = f"stack(2, false, coalesce(ministry, '{UNKNOWN_BUYER}'), true, '{ALL_BUYERS}') AS (is_total, ministry)"
    priced_listings = listings.where("item_category IS NOT NULL AND quantity > 0").join(
        bids.where("vendor_count > 0"), "bid_id"
    )
    observations = priced_listings.selectExpr(
        scopes_sql,
        "lower(item_category) AS category",
        "ln(vendor_count) AS x",
        "ln(double(l1_price) / quantity) AS y",
    )
    category_stats = observations.groupBy("is_total", "ministry", "category").agg(
        *alias_columns(bids=count("*"), varies=F.min("x") < F.max("x")),
        *alias_columns(
            xx=regr_sxx("y", "x"), xy=regr_sxy("y", "x"), yy=regr_syy("y", "x")
        ),
    )
    total_placeholder = labels(
        listings.sparkSession, "ministry", [ALL_BUYERS]
    ).withColumn("is_total", lit(True))
    slope = when(bool_or("varies"), try_divide(F.sum("xy"), F.sum("xx")))
    residual_dof = total("bids") - count("category") - 1
    residual_ss = greatest(F.sum("yy") - slope * F.sum("xy"), lit(0.0))
    std_error = when(
        slope.isNotNull() & (residual_dof > 0),
        sqrt(try_divide(residual_ss, residual_dof * F.sum("xx"))),
    )
    return (
        union_by_name([category_stats, total_placeholder])
        .groupBy("is_total", "ministry")
        .agg(
            *alias_columns(bid_count=total("bids"), category_count=count("category")),
            *alias_columns(
                slope=slope,
                std_error=std_error,
                doubling_pct=100 * (F.pow(2, slope) - 1),
            ),
        )
    )


def item_sets(raw_listings: DataFrame) -> DataFrame:
    """Return each distinct sorted set of lowercase ``items`` with its ``set_id`` and number of ``bids``."""
    listings = raw_listings.select(
        "seq", clean_text(col("bid_id")).alias("bid_id"), "items"
    )
    item_names = transform("items", lambda item: lower(clean_text(item)))
    bid_items = first_per_key(listings.where("bid_id IS NOT NULL"), ["bid_id"]).select(
        "seq", sort_array(array_distinct(array_compact(item_names))).alias("items")
    )
    return bid_items.groupBy("items").agg(
        *alias_columns(set_id=F.min("seq"), bids=count("*"))
    )


def _top_co_purchased_item() -> Column:
    """Return an aggregate selecting the ``partner`` with the highest ``together`` count, breaking ties by smallest name."""
    return F.min(
        when(isnotnull("partner"), struct(negative("together"), "partner", "together"))
    ).alias("best")


def item_demand(item_sets_df: DataFrame) -> DataFrame:
    """Compute each item's bid count, single-item bid count and most frequently co-purchased item.

    Two observations limit the candidates. A co-purchased item either shares at least two distinct sets with the item,
    or shares one and cannot outrank the first other item in that set. Among items that appear in exactly the same
    large sets, only the first can rank highest based on those sets alone.
    """
    memberships = materialize(
        item_sets_df.selectExpr(
            "set_id",
            "bids",
            "get(items, 0) AS first",
            "get(items, 1) AS second",
            "explode(items) AS member",
        ).selectExpr(
            "set_id AS group",
            "member",
            "bids",
            "if(member = first, second, first) AS partner",
        )
    )
    pairs, classes, class_pairs, _ = find_overlaps(
        memberships.drop("partner"), 2, {"together": lambda a, b: a["bids"]}
    )
    inter_class = symmetrize_pairs(class_pairs.where("member_a != member_b")).groupBy(
        col("member").alias("leader")
    )
    intra_class = class_pairs.where("member_a = member_b").selectExpr(
        "member_a AS leader", "together"
    )
    member_leader_pairs = lookup(
        classes.where("member != leader"), intra_class, "leader"
    )
    candidates = [
        symmetrize_pairs(pairs.select("member_a", "member_b", "together")),
        symmetrize_pairs(
            member_leader_pairs.selectExpr(
                "member AS member_a", "leader AS member_b", "together"
            )
        ),
        lookup(classes, inter_class.agg(_top_co_purchased_item()), "leader").select(
            "member", "best.partner", "best.together"
        ),
        memberships.withColumn("together", col("bids")),
    ]
    by_item = union_by_name(candidates).groupBy(col("member").alias("item_name"))
    return by_item.agg(
        F.sum("bids").alias("bid_count"),
        total(when(isnull("partner"), col("bids"))).alias("sole_item_bids"),
        _top_co_purchased_item(),
    ).selectExpr(
        "* EXCEPT (best)",
        "best.partner AS top_companion",
        "zeroifnull(best.together) AS companion_bids",
    )
