"""Approximate aggregations using mergeable, bounded-size sketches, for feeds too large to count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    month,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    year,
)

from tendermill.operators.buyers import UNKNOWN_BUYER
from tendermill.operators.joins import lookup

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

FREQUENT_SHARE = 0.002
# Per-task sketches are first merged into this many groups, so that no single task reads them all.
MERGE_GROUPS = 256


def monthly_sketches(cleaned: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of vendors and bids for each scrape month."""
    by_month = cleaned.where("scraped_at IS NOT NULL").groupBy(
        year("scraped_at").alias("year"), month("scraped_at").alias("month")
    )
    return by_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("vendor_name", HLL_PRECISION).alias("vendors"),
        hll_sketch_agg("bid_id", HLL_PRECISION).alias("bids"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors and bids per month, per year and overall (``all``), using only ``monthly_sketches``."""
    period = (
        when(isnotnull("month"), format_string("%04d-%02d", "year", "month"))
        .when(isnotnull("year"), format_string("%04d", "year"))
        .otherwise("all")
    )
    merged = sketches.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("vendors")).alias("unique_vendors"),
        hll_sketch_estimate(hll_union_agg("bids")).alias("unique_bids"),
    )
    non_empty = merged.where("row_count > 0")
    return non_empty.select(
        period.alias("period"), "row_count", "unique_vendors", "unique_bids"
    )


def price_quantiles(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per ministry, plus an overall row marked ``is_total``."""
    ministry_prices = lookup(
        quotes, listings.select("bid_id", "ministry"), "bid_id", "left"
    ).select(
        coalesce("ministry", lit(UNKNOWN_BUYER)).alias("ministry"),
        col("quoted_price").cast("double").alias("price"),
    )
    summaries = ministry_prices.rollup("ministry").agg(
        count("*").alias("quote_count"),
        percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summaries.where("quote_count > 0").selectExpr(
        "ministry IS NULL AS is_total",
        "coalesce(ministry, '') AS ministry",
        "quote_count",
        *[f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
    )


def frequent_vendors(
    cleaned: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return every vendor with at least ``min_share`` of the non-null vendor rows, and none with under half of that.

    A frequent-items sketch with m counters never undercounts, and overcounts by at most 3.5 / m of all rows.
    """
    num_counters = round(8 / min_share)
    partial_sketches = (
        cleaned.where("vendor_name IS NOT NULL")
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(vendor_name, {num_counters}) AS sketch"),
            expr("count(*) AS rows"),
        )
    )
    # Group by an always-true key: with a global aggregation, Spark fails on a partition that has no sketch.
    merged = partial_sketches.groupBy(expr("rows > 0")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (vendor_name, estimated_rows)",
        "total_rows",
    )
    return estimates.where(col("estimated_rows") / col("total_rows") >= min_share)
