"""Streaming file sources for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermill.streaming.steps import StepRunner, drain


@dataclass(frozen=True)
class Feed:
    """A landing folder for one table's Parquet files, and the runner (``run``) that executes jobs on it.

    Older rows are expected to arrive in older files.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_batch: int | None = 1000
    run: StepRunner = drain

    def stream(self) -> DataFrame:
        """Stream all existing and new files, reading at most ``files_per_batch`` files per micro-batch."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)
