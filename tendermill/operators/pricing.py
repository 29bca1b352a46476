"""Per-bid price competition measures and the five anomaly flags derived from them.

All measures cover *priced quotes*: financially qualified rows with a price above 0. They are computed from
prices alone; the published rank labels are validated but never used for ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    substring,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import percent, rounded_ratio
from tendermill.operators.joins import lookup
from tendermill.operators.ordered import value_ranks
from tendermill.operators.shaping import alias_columns
from tendermill.schemas import ANOMALY_FLAGS, MONEY
from tendermill.settings import DEFAULTS, AnomalyThresholds
from tendermill.workspace import materialize

WINNING_RANK = "L1"

# Evaluation columns required by the price measures and the anomaly flags, respectively.
PRICE_INPUTS = ("quoted_price", "financially_qualified")
FLAG_INPUTS = (*PRICE_INPUTS, "vendor_rank")

BID_MEASURES = ("l1_price", "avg_quote", "price_spread_pct")


def is_priced() -> Column:
    """Return whether an evaluation is a priced quote."""
    return expr("financially_qualified AND quoted_price > 0")


def priced_quote() -> Column:
    """Return the price of a priced quote, or null for other evaluations."""
    return when(is_priced(), col("quoted_price"))


def named_quotes(evaluations: DataFrame) -> DataFrame:
    """Return priced quotes with a non-null bid ID and vendor name, flagging awarded ones as ``won``."""
    valid_quotes = evaluations.where(is_priced()).where(
        "bid_id IS NOT NULL AND vendor_name IS NOT NULL"
    )
    return valid_quotes.selectExpr(
        "bid_id", "vendor_name", "quoted_price", "awarded_flag <=> true AS won"
    )


def price_aggregates() -> dict[str, Column]:
    """Return the per-bid aggregate expressions required by ``with_price_measures``."""
    price = priced_quote()
    return {
        "vendor_count": count(price),
        "min_quote": F.min(price),
        "max_quote": F.max(price),
        "quote_total": F.sum(price),
    }


def has_winning_rank() -> Column:
    """Return an aggregate that checks whether any row, priced or not, has the winning rank label."""
    return bool_or(col("vendor_rank").eqNullSafe(WINNING_RANK))


def with_price_measures(tallied: DataFrame) -> DataFrame:
    """Add the lowest price, mean and spread to rows with ``price_aggregates`` columns; all are 0 without priced quotes."""
    min_quote = col("min_quote")
    avg_quote = rounded_ratio(col("quote_total"), col("vendor_count"))
    return tallied.withColumns(
        {
            "l1_price": zeroifnull(min_quote),
            "avg_quote": zeroifnull(avg_quote).cast(MONEY),
            "price_spread_pct": percent(
                col("max_quote") - min_quote, min_quote, places=2
            ),
        }
    )


def with_anomaly_flags(
    measured: DataFrame, limits: AnomalyThresholds = DEFAULTS.limits
) -> DataFrame:
    """Add the five anomaly flags to rows that have price measures, ``has_tie`` and ``has_winning_rank``."""
    quote_count = col("vendor_count")
    return measured.withColumns(
        {
            "anomaly_single_vendor": quote_count == 1,
            "anomaly_duplicate_price": col("has_tie"),
            "anomaly_missing_rank": (quote_count > 0) & ~col("has_winning_rank"),
            "anomaly_abnormal_spread": col("price_spread_pct") > limits.max_spread_pct,
            "anomaly_low_participation": quote_count.between(1, limits.min_quotes - 1),
        }
    )


def with_flag_count(flagged: DataFrame) -> DataFrame:
    """Add ``flag_count``, the number of true anomaly flags."""
    return flagged.withColumn(
        "flag_count", expr(" + ".join(f"int({flag})" for flag in ANOMALY_FLAGS.names))
    )


def with_quote_gaps(rows: DataFrame) -> DataFrame:
    """Add each quote's absolute and percentage difference from its bid's ``l1_price``.

    Both are null if ``l1_price`` is null, and otherwise 0 unless both prices are above 0.
    """
    l1_price = col("l1_price")
    gap = expr(
        "CASE WHEN l1_price > 0 AND quoted_price > 0 THEN quoted_price - l1_price ELSE 0 END"
    )
    has_l1_price = l1_price.isNotNull()
    return rows.withColumns(
        {
            "l1_vs_vendor_diff": when(has_l1_price, gap.cast(MONEY)),
            "l1_vs_vendor_pct": when(has_l1_price, percent(gap, l1_price, places=2)),
        }
    )


def bid_prices(evaluations: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per bid with its price aggregates, price measures and any ``extra_aggregates``."""
    by_bid = evaluations.where("bid_id IS NOT NULL").groupBy("bid_id")
    return with_price_measures(
        by_bid.agg(*alias_columns(**price_aggregates(), **extra_aggregates))
    )


def bid_flags(
    evaluations: DataFrame,
    limits: AnomalyThresholds = DEFAULTS.limits,
    **extra_aggregates: Column,
) -> DataFrame:
    """Return ``bid_prices`` extended with each bid's ``participant_count``, anomaly flags and ``flag_count``."""
    measured = bid_prices(
        evaluations,
        participant_count=count("*"),
        has_tie=count_distinct(priced_quote()) < count(priced_quote()),
        has_winning_rank=has_winning_rank(),
        **extra_aggregates,
    )
    return with_flag_count(with_anomaly_flags(measured, limits))


def bid_pricing(evaluations: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per bid with all price measures. L2 equals L1 if the lowest quote is tied or is the only one."""
    # The row number limit is pushed below the shuffle, so even a skewed bid shuffles only two rows per task.
    row_number = F.row_number().over(
        Window.partitionBy("bid_id").orderBy("quoted_price")
    )
    l2_quotes = (
        evaluations.where(is_priced())
        .select(
            "bid_id", col("quoted_price").alias("l2_price"), row_number.alias("place")
        )
        .where("place = 2")
    )
    l2_price = coalesce("l2_price", "l1_price")
    gap = l2_price - col("l1_price")
    return (
        bid_prices(evaluations, **extra_aggregates)
        .join(l2_quotes, "bid_id", "left")
        .select(
            "bid_id",
            "vendor_count",
            "l1_price",
            *alias_columns(
                l2_price=l2_price,
                l1_vs_l2_diff=gap,
                l1_vs_l2_pct=percent(gap, col("l1_price"), places=2),
            ),
            "avg_quote",
            *alias_columns(
                max_quote=zeroifnull("max_quote"), min_quote=zeroifnull("min_quote")
            ),
            "price_spread_pct",
            *extra_aggregates,
        )
    )


def with_bid_prices(evaluations: DataFrame) -> DataFrame:
    """Enrich each evaluation with its bid's price measures and its gap to L1; these are null if it has no bid ID."""
    bids = bid_prices(evaluations).select("bid_id", *BID_MEASURES)
    return with_quote_gaps(lookup(evaluations, bids, "bid_id", "left"))


def with_bid_flags(
    evaluations: DataFrame, limits: AnomalyThresholds = DEFAULTS.limits
) -> DataFrame:
    """Enrich evaluations like ``with_bid_prices``, also adding the bid's anomaly flags and ``flag_count``."""
    bids = bid_flags(evaluations, limits).select(
        "bid_id", *BID_MEASURES, *ANOMALY_FLAGS.names, "flag_count"
    )
    return with_quote_gaps(lookup(evaluations, bids, "bid_id", "left"))


def misranked_quotes(evaluations: DataFrame) -> DataFrame:
    """Return priced quotes whose rank label is missing, malformed or outside the rank range implied by their price."""
    quotes = materialize(evaluations.where(is_priced()).where("bid_id IS NOT NULL"))
    rank_ranges = value_ranks(quotes, ["bid_id"], "quoted_price").selectExpr(
        "bid_id", "quoted_price", "below + 1 AS best_rank", "below + tied AS worst_rank"
    )
    rank_label = col("vendor_rank")
    parsed_rank = when(
        rank_label.rlike(r"\AL[0-9]{1,9}\z"),
        substring(rank_label, 2, 9).try_cast("long"),
    )
    finding = (
        when(parsed_rank.isNull(), "unlabelled")
        .when(parsed_rank < col("best_rank"), "ranked_too_well")
        .when(parsed_rank > col("worst_rank"), "ranked_too_badly")
    )
    return (
        lookup(quotes, rank_ranges, ["bid_id", "quoted_price"])
        .select(
            "seq",
            "bid_id",
            "vendor_name",
            "vendor_rank",
            "quoted_price",
            "best_rank",
            "worst_rank",
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
    )
