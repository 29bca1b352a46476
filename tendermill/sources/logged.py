"""Parquet tables that streams append to through Spark's file sink.

A batch is committed once the sink records its files in the table's metadata log, which Spark compacts as it grows.
Spark readers use that log instead of listing data folders, so they never see files from an interrupted batch. This also
lets one streaming query read a table that another is still writing.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, negative
from pyspark.sql.types import StructType

from tendermill.operators.dedup import first_per_key
from tendermill.operators.shaping import conform_to_schema, union_by_name
from tendermill.schemas import BOOLEAN, LONG, struct
from tendermill.sources import folders
from tendermill.sources.tables import read_parquet, table_path

logger = logging.getLogger(__name__)

LOG_FOLDER = "_spark_metadata"
FIRST_SNAPSHOT_BATCH = 16


@contextmanager
def _with_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the thread's active session, which the sink plans with and a streaming query would have set."""
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


class LoggedTable:
    """An append-only table with exactly-once writes of batches numbered consecutively from 0."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        *partition_by: str,
    ):
        self.spark = spark
        self.path = table_path(folder, name)
        self.schema = schema
        self._partition_by = list(partition_by)
        self._written = None

    def _sink(self):
        """Create the sink behind ``writeStream.format("parquet")``.

        It is used directly because ``writeStream`` allows only one output table per query, and rejects the aggregations
        without a watermark that distinguish a key's first row from its duplicates.
        """
        execution = self.spark._jvm.org.apache.spark.sql.execution
        python_utils = self.spark._jvm.PythonUtils
        parquet_format = execution.datasources.parquet.ParquetFileFormat()
        sink_args = (
            parquet_format,
            python_utils.toSeq(self._partition_by),
            python_utils.toScalaMap({}),
        )
        return execution.streaming.sinks.FileStreamSink(
            self.spark._jsparkSession, self.path, *sink_args
        )

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        entries = [
            name.removesuffix(".compact")
            for name in folders.names(self.spark, f"{self.path}/{LOG_FOLDER}")
        ]
        return max((int(entry) for entry in entries if entry.isdigit()), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        expected_batch_id = (
            self.next_batch() if self._written is None else self._written + 1
        )
        if batch_id < expected_batch_id - 1 or folders.exists(
            self.spark, f"{self.path}/batch=0"
        ):
            raise ValueError(
                f"{self.path} is past batch {batch_id}; it belongs to another job or a lost checkpoint"
            )
        if batch_id < expected_batch_id:
            # A replayed batch must still be evaluated, since that is what updates the query's state.
            df.write.save(format="noop", mode="overwrite")
        else:
            logger.info("writing batch %d of %s", batch_id, self.path)
            with _with_active_session(df.sparkSession):
                self._sink().addBatch(batch_id, conform_to_schema(df, self.schema)._jdf)
        self._written = batch_id

    def read(self) -> DataFrame:
        """Return the rows of all batches committed so far."""
        has_log = folders.exists(self.spark, f"{self.path}/{LOG_FOLDER}")
        return read_parquet(self.spark, self.schema, *([self.path] if has_log else []))

    def follow(self) -> DataFrame:
        """Return a stream of existing and future committed rows. A batch is never split across micro-batches."""
        folders.ensure_folder(self.spark, f"{self.path}/{LOG_FOLDER}")
        return self.spark.readStream.schema(self.schema).parquet(self.path)


class KeyedTable:
    """A table with one current row per key, stored as a changelog in which each batch writes only changed rows.

    From ``first_snapshot`` on, a batch whose id is a power of two writes a full snapshot to a new partition. Readers
    therefore skip at least half of the batches, and all snapshots together cost at most twice as much as the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        *keys: str,
        first_snapshot: int = FIRST_SNAPSHOT_BATCH,
    ):
        self.schema = schema
        self.keys = keys
        self.first_snapshot = first_snapshot
        changelog_schema = struct(
            schema, changed_in=LONG, is_removed=BOOLEAN, snapshot=LONG
        )
        self._changes = LoggedTable(spark, folder, name, changelog_schema, "snapshot")

    def _last_snapshot(self, batch_id: int) -> int:
        power_of_two = 1 << max(batch_id, 0).bit_length() >> 1
        return power_of_two if power_of_two >= self.first_snapshot else 0

    def _changes_before(self, batch_id: int) -> DataFrame:
        return self._changes.read().where(
            col("snapshot") == self._last_snapshot(batch_id - 1)
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            changes.withColumn("age", negative("changed_in")), self.keys, ["age"]
        )
        return latest_df.where("NOT is_removed")

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        return self._changes.next_batch()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, optionally filtered by key with ``key_filter`` before the shuffle."""
        return self._current(
            key_filter(self._changes_before(self.next_batch()))
        ).select(*self.schema.names)

    def write(
        self, batch_id: int, df: DataFrame, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df`` by key. Rows matching ``remove_if`` delete their key instead."""
        is_removed = lit(False) if remove_if is None else remove_if
        snapshot = self._last_snapshot(batch_id)
        versioned_df = df.withColumns(
            {"changed_in": lit(batch_id), "is_removed": is_removed}
        )
        changes = conform_to_schema(versioned_df, self._changes.schema)
        if 0 < batch_id == snapshot:
            changes = self._current(
                union_by_name([changes, self._changes_before(batch_id)])
            )
        self._changes.write(batch_id, changes.withColumn("snapshot", lit(snapshot)))


class StagingTable(LoggedTable):
    """A table that passes several kinds of rows between job steps atomically, with one struct column per kind."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, **schemas_by_kind: StructType
    ):
        super().__init__(spark, folder, name, struct(**schemas_by_kind))

    def write_kinds(self, batch_id: int, **dfs_by_kind: DataFrame) -> None:
        """Append one batch containing the rows of each kind."""
        conformed = {
            kind: conform_to_schema(df, self.schema[kind].dataType)
            for kind, df in dfs_by_kind.items()
        }
        self.write(
            batch_id,
            union_by_name(wrap_in_struct(df, kind) for kind, df in conformed.items()),
        )


def wrap_in_struct(df: DataFrame, kind: str) -> DataFrame:
    """Nest all columns in one struct column named ``kind``, so the rows can be unioned with other kinds."""
    return df.select(F.struct("*").alias(kind))


def unwrap_struct(df: DataFrame, kind: str) -> DataFrame:
    """Select the rows of one kind and flatten their struct back into columns."""
    return df.where(isnotnull(kind)).select(f"{kind}.*")
