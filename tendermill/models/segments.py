"""Segment vendors with k-means on participation count, financial qualification rate and win rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from tendermill.models.training import repartition_deterministically
from tendermill.operators.reports import vendor_totals
from tendermill.workspace import materialize, run_concurrently

NUM_SEGMENTS = 5
MIN_PARTICIPATIONS = 5
NUM_RESTARTS = 4

_FEATURE_EXPRS = {
    "log_participations": "ln(participations)",
    "financial_share": "financial_share",
    "win_share": "win_share",
}


def vendor_behaviour(
    evaluations: DataFrame, min_participations: int = MIN_PARTICIPATIONS
) -> DataFrame:
    """Return the participation count, financial qualification rate and win rate of each vendor with enough entries."""
    totals = vendor_totals(evaluations, quoted=count_if("financially_qualified"))
    return totals.where(col("participations") >= min_participations).selectExpr(
        "vendor_name",
        "participations",
        "quoted / participations AS financial_share",
        "wins / participations AS win_share",
    )


def _with_standardized_features(vendors: DataFrame) -> DataFrame:
    """Add the standardized feature vector ``point``. Moments are rounded so summation order cannot affect the result."""
    moments = vendors.selectExpr(
        *[
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
            for expr in _FEATURE_EXPRS.values()
        ]
    ).first()
    z_scores = [
        coalesce(try_divide(F.expr(expr) - mean, lit(stddev)), lit(0.0))
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS.values(), moments)
    ]
    return vendors.withColumn("point", array(*z_scores))


def with_segments(
    behaviour: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Add each vendor's ``point`` and ``segment``, using the lowest-cost model from several seeded k-means runs.

    Most vendors share a feature vector with others, so the vectors are deduplicated and weighted by count. Their
    partitioning depends only on the data, which makes the seeded runs reproducible on any cluster.
    """
    vendors = _with_standardized_features(materialize(behaviour))
    distinct_points = materialize(vendors.groupBy("point").count())
    if distinct_points.count() < 2:
        return vendors.withColumn("segment", lit(0))
    points = repartition_deterministically(distinct_points, ["point"])
    column_params = {
        "featuresCol": "point",
        "weightCol": "count",
        "predictionCol": "segment",
    }
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, **column_params)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(vendors)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's vendor count, centroid and unstandardized feature means."""
    return segmented.groupBy("segment").agg(
        count("*").alias("vendor_count"),
        array(*[avg(col("point")[axis]) for axis in range(len(_FEATURE_EXPRS))]).alias(
            "mean_point"
        ),
        *[
            F.expr(f"avg({expr}) AS mean_{name}")
            for name, expr in _FEATURE_EXPRS.items()
        ],
    )
