"""Cleaned tables bucketed by ``bid_id``, so that joins and aggregations on it avoid a shuffle.

A table is a folder whose ``buckets=N`` partition holds one file per bucket, sorted by id. A bid with more rows than a
bucket's share would give one task a large part of the work. Such *skewed* bids are spread evenly in ``buckets=0``
instead and use a shuffle join. The whole folder is still readable as plain Parquet.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from tendermill.operators.joins import lookup, prefilter_by_keys
from tendermill.operators.shaping import union_by_name
from tendermill.sources import folders
from tendermill.sources.tables import (
    has_data_files,
    has_success_marker,
    writer_with_success_marker,
    read_parquet,
    table_path,
    write_table,
)
from tendermill.workspace import materialize

logger = logging.getLogger(__name__)

# A bid with fewer rows than this is never treated as skewed, regardless of bucket size.
MIN_SKEWED_ROWS = 1_000_000
_SAMPLE_ROWS_PER_THRESHOLD = 100


class BidTable(NamedTuple):
    """A table split into its bucketed and unbucketed (``loose``) rows. Either part may be None."""

    bucketed: DataFrame | None = None
    loose: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The union of the bucketed and unbucketed rows."""
        return union_by_name(part for part in self if part is not None)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "BidTable":
        """Apply a transformation that preserves partitioning, such as a projection, to each part."""
        return BidTable(*(None if part is None else func(part) for part in self))

    def joined(
        self, operator: Callable[..., DataFrame], other: "BidTable"
    ) -> DataFrame:
        """Apply ``operator(left, right, join)`` with a join suited to each part. ``other`` has one row per bid."""
        if self.bucketed is None or other.loose is not None:
            return operator(self.rows, other.rows)
        parts = [operator(self.bucketed, other.bucketed, DataFrame.join)]
        if self.loose is not None:
            parts.append(
                operator(
                    self.loose,
                    prefilter_by_keys(other.bucketed, self.loose, ["bid_id"]),
                    lookup,
                )
            )
        return union_by_name(parts)


def find_skewed_bid_ids(
    df: DataFrame, buckets: int, min_rows: int = MIN_SKEWED_ROWS
) -> list[str | None]:
    """Return the ids, including null, with more than a bucket's share of the rows. There are at most ``buckets``.

    Counts are estimated from a sample, since the result only affects the storage layout.
    """
    row_count = df.count()
    threshold = max(min_rows, row_count / buckets)
    if row_count <= threshold:
        return []
    fraction = min(1.0, _SAMPLE_ROWS_PER_THRESHOLD / threshold)
    sample_counts = df.sample(fraction, seed=0).groupBy("bid_id").count()
    return [
        row.bid_id
        for row in sample_counts.where(col("count") > fraction * threshold).take(
            buckets
        )
    ]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table leaves its files in place.
    """
    name = f"tendermill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, folder: str, name: str, buckets: int, skewed_ids: list[str | None]
) -> None:
    """Write ``df`` as the bucketed table ``name``. Tables that will be joined need the same number of ``buckets``.

    An existing table is overwritten only after ``df`` is materialized, so it survives a failed computation and can be
    the source of ``df``. If the write itself is interrupted, ``read_bucketed`` rejects the table until it is rewritten.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    logger.info("writing %s", path)
    non_null_ids = [bid_id for bid_id in skewed_ids if bid_id is not None]
    is_skewed = when(isnull("bid_id"), None in skewed_ids).otherwise(
        col("bid_id").isin(non_null_ids)
    )
    if skewed_ids or folders.exists(spark, path):
        df = materialize(df)
        write_table(
            df.where(is_skewed).withColumn("buckets", lit(0)),
            folder,
            name,
            partition_by=["buckets"],
        )
        df = df.where(~is_skewed)
    writer = (
        writer_with_success_marker(df.repartition(buckets, "bid_id"))
        .bucketBy(buckets, "bid_id")
        .sortBy("bid_id")
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(
            table, "parquet", path=folders.qualified(spark, f"{path}/buckets={buckets}")
        )


def read_bucketed(
    spark: SparkSession, schema: StructType, folder: str, name: str
) -> BidTable:
    """Read a table written by ``write_bucketed`` in any session. A plain Parquet table is read as unbucketed."""
    path = folders.qualified(spark, table_path(folder, name))
    bucket_counts = folders.list_partition_numbers(spark, path, "buckets")
    if not bucket_counts and has_data_files(spark, path):
        return BidTable(loose=read_parquet(spark, schema, path))
    if not any(bucket_counts) or not has_success_marker(
        spark, f"{path}/buckets={bucket_counts[-1]}"
    ):
        raise ValueError(f"{path} has not been written to its end")
    layout = f"USING parquet CLUSTERED BY (bid_id) SORTED BY (bid_id) INTO {bucket_counts[-1]} BUCKETS OPTIONS (path :path)"
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) {layout}",
            {"path": f"{path}/buckets={bucket_counts[-1]}"},
        )
        bucketed = spark.table(table)
    return BidTable(
        bucketed,
        None if bucket_counts[0] else read_parquet(spark, schema, f"{path}/buckets=0"),
    )
