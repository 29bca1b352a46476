"""Detect outlier bids by how rare each of their feature values is across all bids.

A feature's ``surprise`` is the negative log of its two-sided tail probability, and a bid's score is the sum over its
features, following ECOD (Li et al., 2022). This needs no thresholds, and each score can be traced to its top contributor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asinh,
    broadcast,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    log,
    struct,
)

from tendermill.functions.dates import days_between
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.pricing import bid_pricing
from tendermill.operators.shaping import alias_columns

# Features are binned on a log scale, with each bin about 5 percent wide. The full range of a double spans
# fewer than 30,000 bins, so the profile size is bounded regardless of the number of bids.
_BINS_PER_LOG_UNIT = 20


def bid_features(
    listings: DataFrame, results: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Return one row per evaluated bid and non-null feature (``trait``), with its ``value`` and ``bin``."""
    bids = (
        bid_pricing(evaluations, participants=count("*"))
        .join(listings.select("bid_id", "start_date", "end_date"), "bid_id", "left")
        .join(results.select("bid_id", "awarded_value"), "bid_id", "left")
    )
    features = {
        "participants": col("participants"),
        "unpriced_pct": expr("100 * (participants - vendor_count) / participants"),
        "price_spread_pct": expr("if(vendor_count > 1, price_spread_pct, NULL)"),
        "runner_up_gap_pct": expr("if(vendor_count > 1, l1_vs_l2_pct, NULL)"),
        "award_over_lowest_quote_pct": expr(
            "100 * try_divide(double(awarded_value - l1_price), l1_price)"
        ),
        "days_open": days_between(col("start_date"), col("end_date")),
    }
    wide_df = bids.select(
        "bid_id",
        *[value.cast("double").alias(name) for name, value in features.items()]
    )
    long_df = wide_df.unpivot("bid_id", list(features), "trait", "value").dropna()
    return long_df.withColumn(
        "bin", F.round(asinh("value") * _BINS_PER_LOG_UNIT).cast("int")
    )


def trait_profile(features: DataFrame) -> DataFrame:
    """Build a histogram of each feature, with the number of ``bids`` and the ``surprise`` score per bin."""
    feature_window = Window.partitionBy("trait")
    left_tail, right_tail = (
        F.sum("bids").over(feature_window.orderBy(order))
        for order in (asc("bin"), desc("bin"))
    )
    tail_probability = least(
        2 * least(left_tail, right_tail) / F.sum("bids").over(feature_window), lit(1.0)
    )
    bin_counts = features.groupBy("trait", "bin").agg(count("*").alias("bids"))
    return bin_counts.withColumn(
        "surprise", log(1 / tail_probability).cast("decimal(9,4)")
    )


def outlier_scores(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Rank bids by descending outlier score and report each bid's top contributing feature."""
    top_feature = F.max(struct("surprise", "trait", "value"))
    scores = (
        features.join(broadcast(profile), ["trait", "bin"])
        .groupBy("bid_id")
        .agg(
            *alias_columns(
                outlier_score=F.sum("surprise"),
                main_trait=top_feature["trait"],
                main_trait_value=top_feature["value"],
            )
        )
    )
    ranked = ordered(scores, [], [desc("outlier_score"), "bid_id"]).with_preceding(
        ahead=running_sum(lit(1))
    )
    return ranked.rows.selectExpr("ahead + 1 AS rank", *scores.columns)
