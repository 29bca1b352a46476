"""Vendor analytics plans: track records, entity resolution and collusion screening."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators import collusion, identity, submissions, vendors
from tendermill.operators.dominance import dominance_scores
from tendermill.operators.pricing import PRICE_INPUTS, named_quotes
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import (
    cleaned,
    load_combined_bids,
    load_curated,
    load_curated_bids,
)
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS
from tendermill.sources.tables import read_table


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_quotes(
        load_curated(spark, data_dir, EVALUATIONS, *PRICE_INPUTS, "awarded_flag")
    )


def _load_combined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_quotes(
        load_combined_bids(spark, data_dir, EVALUATIONS, *PRICE_INPUTS, "awarded_flag")
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.clean_profiles(read_table(spark, data_dir, "vendor_profiles"))


def technical_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the technical rejection rate and the number of bids left with one qualified vendor, per department."""
    evaluations = load_curated(
        spark,
        data_dir,
        EVALUATIONS,
        "evaluation_round",
        "remarks",
        "technically_qualified",
    )
    listings = load_curated_bids(spark, data_dir, LISTINGS, "department")
    return cast_decimals_to_double(
        vendors.count_technical_rejections(evaluations, listings)
    )


def small_business_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entry-to-award funnel of small and local firms with that of all other firms."""
    return cast_decimals_to_double(
        vendors.aggregate_seller_class_outcomes(
            read_table(spark, data_dir, RESULTS.name)
        )
    )


def vendor_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's bids and wins in the 180 days before each bid closed, without look-ahead bias."""
    return vendors.compute_track_records(
        load_curated(spark, data_dir, EVALUATIONS, "awarded_flag"),
        load_curated_bids(spark, data_dir, LISTINGS, "end_date"),
    )


def vendor_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vendors with PageRank on the loser-to-winner graph, so wins over stronger competitors count for more."""
    return dominance_scores(_load_quotes(spark, data_dir))


def co_bidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor pairs that quoted against each other in three or more bids, to screen for collusion."""
    return collusion.co_bidders(_load_quotes(spark, data_dir))


def identical_price_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vendors linked by identical quoted prices in two or more bids."""
    return collusion.price_rings(_load_quotes(spark, data_dir))


def bid_rotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor pairs that alternate wins significantly more often than expected by chance, suggesting a cartel."""
    listings = load_combined_bids(spark, data_dir, LISTINGS, "end_date")
    return cast_decimals_to_double(
        collusion.rotating_winners(_load_combined_quotes(spark, data_dir), listings)
    )


def cover_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that never win and mostly lose to one competitor, and so may quote only to fake competition."""
    return cast_decimals_to_double(
        collusion.cover_bidders(_load_combined_quotes(spark, data_dir))
    )


def shared_contact_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bids in which multiple competing vendors are registered with the same contact email."""
    evaluations = load_curated(spark, data_dir, EVALUATIONS, "awarded_flag")
    return collusion.shared_contacts(evaluations, _load_profiles(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate vendors: pairs of names that differ only in case, punctuation or one character."""
    return identity.name_variants(
        cleaned(spark, data_dir, EVALUATIONS, "seq", "vendor_name")
    )


def merged_vendor_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates per vendor after merging spelling variants of the same name."""
    return cast_decimals_to_double(
        identity.merged_win_rates(
            load_curated(spark, data_dir, EVALUATIONS, "awarded_flag")
        )
    )


def vendor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registration to a cluster of registrations linked transitively by vendor ID or contact email."""
    return identity.registration_clusters(_load_profiles(spark, data_dir))


def synchronized_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor pairs that submitted within five minutes of each other in two or more bids."""
    tables = (
        read_table(spark, data_dir, name) for name in ("technical_rows", RESULTS.name)
    )
    return submissions.find_synchronized_pairs(
        submissions.get_submission_times(*tables)
    )
