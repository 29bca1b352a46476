"""A table written in numbered batches and partitioned by time, so each batch reads only the periods it needs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    explode,
    lit,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tendermill.operators.joins import prefilter_by_keys
from tendermill.schemas import DATE, INT, LONG, struct
from tendermill.sources import folders
from tendermill.sources.tables import empty_table, overwrite_partitions, table_path

BID_BUCKETS = 1024


def period_start(timestamp: Column, days: int) -> Column:
    """Return the start date of the ``days``-day period that contains ``timestamp``."""
    day = to_date(timestamp)
    return date_sub(day, pmod(unix_date(day), days))


def collect_distinct_periods(df: DataFrame, periods: Column) -> list[str]:
    """Collect the distinct dates in an array column as strings. The date range, not the row count, bounds the size."""
    return [
        period
        for (period,) in df.select(explode(periods.cast("array<string>")))
        .distinct()
        .collect()
    ]


def _bid_bucket() -> Column:
    return pmod(xxhash64("bid_id"), BID_BUCKETS).cast("int")


class PeriodPartitionedTable:
    """Bid rows in ``period=DAY/batch=N`` partitions, sorted within each file by ``bucket``, a hash of ``bid_id``.

    Writes are idempotent: a replayed batch has the same rows, so it overwrites its own partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        self.spark = spark
        self.path = table_path(folder, name)
        self.schema = struct(schema, bucket=INT, period=DATE, batch=LONG)

    def write(self, batch_id: int, df: DataFrame, period: Column) -> None:
        """Write a batch's rows, partitioned by period and batch ID."""
        output_df = df.withColumns(
            {"bucket": _bid_bucket(), "period": period, "batch": lit(batch_id)}
        )
        overwrite_partitions(
            output_df, self.schema, self.path, "period", "batch", sort_by=["bucket"]
        )

    def read_bids(self, bids: DataFrame, periods: Column, before: int) -> DataFrame:
        """Read the rows that earlier batches wrote for ``bids`` in their ``periods``. May include a few other bids.

        Predicate pushdown skips the Parquet pages that contain none of these bids' buckets.
        """
        period_buckets = bids.select(
            explode(periods.cast("array<string>")).alias("period"),
            _bid_bucket().alias("bucket"),
        )
        period_starts, buckets = period_buckets.agg(
            collect_set("period"), collect_set("bucket")
        ).first()
        df = self.read(period_starts).where(col("batch") < before)
        if len(buckets) <= BID_BUCKETS // 2:
            df = df.where(f"bucket IN ({', '.join(map(str, buckets or [-1]))})")
        return prefilter_by_keys(df, bids, ["bid_id"])

    def read(self, periods: Iterable[str]) -> DataFrame:
        """Read the given periods without listing the other partitions."""
        paths = [
            path
            for period in periods
            if folders.exists(self.spark, path := f"{self.path}/period={period}")
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
