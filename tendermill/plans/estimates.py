"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators import sketches
from tendermill.operators.pricing import PRICE_INPUTS, is_priced
from tendermill.plans.inputs import cleaned, load_curated, load_curated_bids
from tendermill.schemas import EVALUATIONS, LISTINGS
from tendermill.sources.tables import write_table
from tendermill.workspace import new_temp_path


def approx_unique_vendors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per month, and use the sketches to estimate distinct vendors and bids for any period."""
    monthly_sketches = sketches.monthly_sketches(
        cleaned(spark, data_dir, EVALUATIONS, "scraped_at", *EVALUATIONS.key)
    )
    written = write_table(
        monthly_sketches,
        output_dir or new_temp_path(spark, "sketches"),
        "monthly_sketches",
    )
    return sketches.distinct_estimates(written)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per ministry and overall. Unlike the mean, these are robust to outliers."""
    quotes = load_curated(spark, data_dir, EVALUATIONS, *PRICE_INPUTS).where(
        is_priced()
    )
    return sketches.price_quantiles(
        quotes, load_curated_bids(spark, data_dir, LISTINGS, "ministry")
    )


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors in at least 1 in 500 raw evaluations, using a single pass and a fixed number of counters."""
    return sketches.frequent_vendors(
        cleaned(spark, data_dir, EVALUATIONS, "vendor_name")
    )
