"""Top-N rankings in long format: ``metric, label, rank, value``. Ties are broken by ascending label."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number


def top_labels(df: DataFrame, top_n: int) -> DataFrame:
    """Rank ``metric, label, value`` rows within each metric and keep the first ``top_n``.

    Spark applies the rank limit in every partition before the shuffle, so only the top rows are shuffled.
    """
    rank = row_number().over(
        Window.partitionBy("metric").orderBy(desc("value"), "label")
    )
    ranked = df.where("label IS NOT NULL").select(
        "metric", "label", rank.alias("rank"), "value"
    )
    return ranked.where(col("rank") <= top_n)


def most_frequent(df: DataFrame, labels: Mapping[str, Column], top_n: int) -> DataFrame:
    """Return the most frequent values of several columns in one pass; ``labels`` maps metric names to columns."""
    wide = df.select(*[label.alias(metric) for metric, label in labels.items()])
    unpivoted = wide.unpivot([], list(labels), "metric", "label")
    return top_labels(
        unpivoted.groupBy("metric", "label").agg(count("*").alias("value")), top_n
    )


def highest_totals(
    totals: DataFrame, label_col: str, metrics: Mapping[str, str], top_n: int
) -> DataFrame:
    """Return the top labels per metric, given one row per label; ``metrics`` maps metric names to column names."""
    wide = totals.select(
        col(label_col).alias("label"), *[col(c).alias(m) for m, c in metrics.items()]
    )
    return top_labels(wide.unpivot("label", list(metrics), "metric", "value"), top_n)
