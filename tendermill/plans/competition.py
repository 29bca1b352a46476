"""Bid-level competition analysis: merged seller tables, winners, price gaps and anomaly flags."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators import buyers, evaluation, pricing
from tendermill.operators.pricing import FLAG_INPUTS, PRICE_INPUTS
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import load_curated, load_curated_bids
from tendermill.schemas import (
    ANOMALY_FLAGS,
    EVALUATIONS,
    LISTINGS,
    PRICE_MEASURES,
    RESULTS,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.tables import read_table, write_table
from tendermill.workspace import new_temp_path


def parse_quoted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured price cell with both price parsers, flagging those that a result would record as 0."""
    return cast_decimals_to_double(
        evaluation.compare_price_parsers(read_table(spark, data_dir, "financial_rows"))
    )


def merge_evaluation_rounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each capture's technical and financial rows into vendor evaluations, flagging the awarded vendor."""
    sellers = evaluation.captured_sellers(
        read_table(spark, data_dir, "technical_rows"),
        read_table(spark, data_dir, "financial_rows"),
    )
    merged = evaluation.merge_sellers(
        sellers, "capture_id", strict_status=settings.strict_status
    ).select(
        "capture_id",
        "financially_qualified",
        "row_pos",
        "bid_id",
        "vendor_name",
        "vendor_rank",
        "quoted_price",
        "technically_qualified",
        "remarks",
        "evaluation_round",
        "awarded_flag",
    )
    return cast_decimals_to_double(merged)


def pick_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and awarded value of each capture, and the rule that selected them."""
    return evaluation.captured_winners(read_table(spark, data_dir, "financial_rows"))


def bid_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's two lowest prices, the gap between them, and the mean, range and spread of its quotes."""
    return cast_decimals_to_double(
        pricing.bid_pricing(
            load_curated_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS)
        )
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation with its bid's price metrics and its gap to the lowest quote."""
    with_metrics = pricing.with_bid_prices(
        load_curated_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS)
    )
    return cast_decimals_to_double(
        with_metrics.select(
            "seq", "bid_id", "vendor_name", "quoted_price", *PRICE_MEASURES.names
        )
    )


def bid_anomaly_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return anomaly flags per bid: one or few quotes, duplicate prices, no L1 label or a spread above 100 percent."""
    bids = pricing.bid_flags(
        load_curated_bids(spark, data_dir, EVALUATIONS, *FLAG_INPUTS), settings.limits
    )
    return bids.select("bid_id", "vendor_count", *ANOMALY_FLAGS.names, "flag_count")


def rank_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose published rank is inconsistent with their price, such as an L1 that was not the cheapest."""
    return cast_decimals_to_double(
        pricing.misranked_quotes(
            load_curated(spark, data_dir, EVALUATIONS, *FLAG_INPUTS)
        )
    )


def awarded_bid_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return a denormalized fact table with one row per awarded bid, partitioned by closing month."""
    listing_columns = (
        "bid_status",
        "ministry",
        "department",
        "item_category",
        "quantity",
        "end_date",
    )
    facts = buyers.bid_facts(
        load_curated_bids(spark, data_dir, LISTINGS, *listing_columns),
        load_curated_bids(
            spark, data_dir, RESULTS, "organisation", "winner_name", "awarded_value"
        ),
        pricing.bid_flags(
            load_curated_bids(spark, data_dir, EVALUATIONS, *FLAG_INPUTS),
            settings.limits,
        ),
    )
    # Rebalance so that small partitions are written as one file and skewed ones are split across tasks.
    rebalanced = facts.hint("rebalance", "end_month")
    target_dir = output_dir or new_temp_path(spark, "facts")
    return cast_decimals_to_double(
        write_table(
            rebalanced, target_dir, "awarded_bid_facts", partition_by=["end_month"]
        )
    )
