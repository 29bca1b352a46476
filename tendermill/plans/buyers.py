"""Analytical queries on buyers and their markets."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators import buyers, comparables, contracts, markets
from tendermill.operators.buyers import BUYER_HIERARCHY, OFFICE_KEY
from tendermill.operators.pricing import (
    FLAG_INPUTS,
    PRICE_INPUTS,
    bid_flags,
    bid_prices,
    named_quotes,
)
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import load_combined_bids, load_curated, load_curated_bids
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.tables import read_table


def _load_awards(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_curated_bids(
        spark, data_dir, RESULTS, "winner_name", "awarded_value", *columns
    )


def ministry_risk_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return anomaly counts, risk level and a flagged share comparable across sizes, per ministry and month."""
    listings = load_curated_bids(spark, data_dir, LISTINGS, "ministry", "end_date")
    bids = bid_flags(
        load_curated_bids(spark, data_dir, EVALUATIONS, *FLAG_INPUTS), settings.limits
    )
    return cast_decimals_to_double(
        buyers.risk_scorecard(listings, bids, settings.risk_limits)
    )


def short_notice_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each department gives vendors under five days to quote, and the effect on quote counts."""
    listings = load_curated_bids(
        spark, data_dir, LISTINGS, "ministry", "department", "start_date", "end_date"
    )
    bids = bid_prices(load_curated_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS))
    return cast_decimals_to_double(buyers.notice_effects(listings, bids))


def buyer_vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vendor concentration of each organisation's awards."""
    return cast_decimals_to_double(
        buyers.vendor_concentration(_load_awards(spark, data_dir, "organisation"))
    )


def award_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up awards, awarded value and winners by ministry, department, organisation and office, and overall."""
    return cast_decimals_to_double(
        buyers.value_rollup(_load_awards(spark, data_dir, *BUYER_HIERARCHY))
    )


def monthly_award_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly awarded value per ministry, with its change and a rolling three-month total."""
    return cast_decimals_to_double(
        buyers.monthly_trend(_load_awards(spark, data_dir, "ministry", "end_date"))
    )


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive awards from one office to the same vendor."""
    return cast_decimals_to_double(
        buyers.winning_streaks(_load_awards(spark, data_dir, *OFFICE_KEY, "end_date"))
    )


def split_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible split purchases: three or more bids per office and category, each within a week of the last."""
    listings = load_curated_bids(
        spark, data_dir, LISTINGS, "item_category", "start_date"
    )
    return cast_decimals_to_double(
        buyers.purchase_bursts(listings, _load_awards(spark, data_dir, *OFFICE_KEY))
    )


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurring purchases, with incumbent retention and unit price drift."""
    listing_columns = (
        "ministry",
        "department",
        "buyer_name",
        "item_category",
        "quantity",
        "end_date",
    )
    quotes = named_quotes(
        load_combined_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS, "awarded_flag")
    )
    return cast_decimals_to_double(
        buyers.purchase_histories(
            load_combined_bids(spark, data_dir, LISTINGS, *listing_columns), quotes
        )
    )


def category_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure competition per category to identify markets with few bidders."""
    listings = load_curated_bids(spark, data_dir, LISTINGS, "item_category")
    evaluations = load_curated(spark, data_dir, EVALUATIONS, *PRICE_INPUTS)
    return cast_decimals_to_double(markets.category_competition(listings, evaluations))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find awards whose unit price is more than five times, or less than a fifth of, the category median."""
    return markets.unit_price_outliers(
        load_curated_bids(spark, data_dir, LISTINGS, "item_category", "quantity"),
        load_curated_bids(spark, data_dir, RESULTS, "awarded_value"),
    )


def competition_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in a category's lowest unit price when the number of quotes doubles."""
    listings = load_curated_bids(
        spark, data_dir, LISTINGS, "ministry", "item_category", "quantity"
    )
    return markets.price_effects(
        listings,
        bid_prices(load_curated_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS)),
    )


def item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid count and the most frequently co-occurring item for each item."""
    return markets.item_demand(
        markets.item_sets(read_table(spark, data_dir, LISTINGS.name))
    )


def committed_spend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed spend and upcoming renewals of active contracts per ministry and month."""
    columns = (
        "ministry",
        "end_date",
        "contract_duration",
        "winner_name",
        "awarded_value",
    )
    return cast_decimals_to_double(
        contracts.spend_calendar(load_curated_bids(spark, data_dir, RESULTS, *columns))
    )


def comparable_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar earlier awards, with unit prices, for each bid without a known award."""
    return comparables.comparable_awards(
        load_curated_bids(
            spark, data_dir, LISTINGS, "item_category", "quantity", "end_date"
        ),
        load_curated_bids(spark, data_dir, RESULTS, "winner_name", "awarded_value"),
    )
