"""Query plans that build the procurement report and its sections from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators import reports
from tendermill.operators.pricing import (
    FLAG_INPUTS,
    bid_flags,
    with_bid_flags,
    with_bid_prices,
)
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import load_curated, load_curated_bids
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS
from tendermill.settings import DEFAULTS, Settings


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts of bids, results, distinct vendors, evaluations and awards."""
    return reports.summary(
        load_curated(spark, data_dir, LISTINGS),
        load_curated(spark, data_dir, RESULTS),
        load_curated(spark, data_dir, EVALUATIONS, "awarded_flag"),
    )


def vendor_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top vendors by participation, wins and anomaly flags, plus the average awarded price."""
    evaluations_df = load_curated(
        spark, data_dir, EVALUATIONS, *FLAG_INPUTS, "awarded_flag"
    )
    return reports.vendor_section(with_bid_flags(evaluations_df, settings.limits))


def vendor_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate (wins as a percentage of participations) for each vendor with at least one win."""
    return cast_decimals_to_double(
        reports.win_rates(load_curated(spark, data_dir, EVALUATIONS, "awarded_flag"))
    )


def top_winner_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 15 vendors by wins, including how many of their wins were on flagged bids."""
    evaluations_df = load_curated(
        spark, data_dir, EVALUATIONS, *FLAG_INPUTS, "awarded_flag"
    )
    return cast_decimals_to_double(
        reports.winner_scorecard(with_bid_flags(evaluations_df, settings.limits))
    )


def ministry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ministries and departments by bid count, the top ministry's share, and vendors per bid."""
    return reports.ministry_section(
        load_curated(spark, data_dir, LISTINGS, "ministry", "department"),
        load_curated(spark, data_dir, EVALUATIONS, "financially_qualified"),
    )


def pricing_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of quoted price and spread statistics, or no rows if there are no priced quotes."""
    evaluations_df = load_curated(spark, data_dir, EVALUATIONS, *FLAG_INPUTS)
    return cast_decimals_to_double(
        reports.pricing_metrics(with_bid_prices(evaluations_df), settings)
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with the bid count for each anomaly flag and the resulting risk level."""
    bid_flags_df = bid_flags(
        load_curated_bids(spark, data_dir, EVALUATIONS, *FLAG_INPUTS), settings.limits
    )
    return reports.anomaly_metrics(bid_flags_df, risk_limits=settings.risk_limits)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top item categories by bid count and by total requested quantity."""
    return reports.category_section(
        load_curated(spark, data_dir, LISTINGS, "item_category", "quantity")
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of dashboard KPIs: totals, risk level and four top-10 lists."""
    listings_df = load_curated(spark, data_dir, LISTINGS, "ministry", "item_category")
    evaluations_df = load_curated(
        spark, data_dir, EVALUATIONS, *FLAG_INPUTS, "awarded_flag"
    )
    return reports.dashboard(listings_df, evaluations_df, settings)


def executive_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the briefing findings: top vendors, top ministry, and competition, pricing and risk assessments."""
    listings_df = load_curated(spark, data_dir, LISTINGS, "ministry")
    evaluations_df = load_curated(
        spark, data_dir, EVALUATIONS, *FLAG_INPUTS, "awarded_flag"
    )
    return reports.executive_findings(listings_df, evaluations_df, settings)
