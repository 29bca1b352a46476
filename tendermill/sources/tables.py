"""Read and write Parquet tables with explicit schemas."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tendermill.operators.shaping import conform_to_schema
from tendermill.schemas import TABLES
from tendermill.sources import folders

logger = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``; it may be a single file or a directory of files."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the columns in ``schema`` from Parquet paths, or return an empty DataFrame if there are no paths."""
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, TABLES[name], table_path(data_dir, name))


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``folder``."""
    return folders.exists(spark, table_path(folder, name))


def read_table_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else empty_table(spark, TABLES[name])
    )


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker on commit, even if the cluster config disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` through ``writer_with_success_marker`` has completed."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything besides the hidden and metadata entries that Spark ignores."""
    return any(not entry.startswith(("_", ".")) for entry in folders.names(spark, path))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` with ``rows`` and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    logger.info("writing %s", path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, rows.schema, path)


def overwrite_partitions(
    rows: DataFrame,
    schema: StructType,
    path: str,
    *partition_by: str,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    logger.info("updating %s", path)
    sorted_df = (
        conform_to_schema(rows, schema)
        .hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *sort_by)
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_columns).where(lit(False))


def scan_tasks(scan: DataFrame) -> int:
    """Return the number of tasks Spark uses to scan a DataFrame that has not been shuffled."""
    return scan.rdd.getNumPartitions()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive parsing. Large scans and streams are left unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * scan_tasks(df) > parallelism
        else df.repartition(parallelism)
    )
