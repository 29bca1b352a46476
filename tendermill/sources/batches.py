"""Append-only Parquet tables partitioned by batch ID that stay consistent when a batch is interrupted or replayed.

Each batch reads only the partitions of earlier batches and overwrites only its own, so reruns are
idempotent. Readers skip a partition that has no success marker yet.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermill.operators.shaping import conform_to_schema
from tendermill.sources import folders
from tendermill.sources.logged import LOG_FOLDER
from tendermill.sources.tables import (
    has_success_marker,
    writer_with_success_marker,
    read_parquet,
    table_path,
)

logger = logging.getLogger(__name__)


class AppendTable:
    """An append-only table with one partition per batch, readable as plain Parquet once the last batch is committed."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        self.spark = spark
        self.path = table_path(folder, name)
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those less than ``before``."""
        partition_ids = folders.list_partition_numbers(self.spark, self.path, "batch")
        if partition_ids and not has_success_marker(
            self.spark, self._folder(partition_ids[-1])
        ):
            partition_ids.pop()
        return [
            batch_id
            for batch_id in partition_ids
            if before is None or batch_id < before
        ]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows appended by the given batches."""
        return read_parquet(self.spark, self.schema, *map(self._folder, batch_ids))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the full table, or its snapshot prior to batch ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_latest(self, before: int) -> DataFrame:
        """Read the most recent batches prior to ``before``, doubling the lookback window until it contains rows."""
        lookback_dfs = (
            self.read_batches(range(before)[-(1 << exponent) :])
            for exponent in range(before.bit_length() + 1)
        )
        return next(
            (df for df in lookback_dfs if not df.isEmpty()), self.read_batches([])
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's partition, overwriting any previous attempt, and return the rows read back from storage."""
        has_log = folders.exists(self.spark, f"{self.path}/{LOG_FOLDER}")
        if has_log or has_success_marker(self.spark, self._folder(batch_id + 1)):
            raise ValueError(
                f"{self.path} is past batch {batch_id}; it belongs to another job or a lost checkpoint"
            )
        logger.info("writing %s", self._folder(batch_id))
        writer_with_success_marker(conform_to_schema(df, self.schema)).parquet(
            self._folder(batch_id), mode="overwrite"
        )
        return self.read_batches([batch_id])
