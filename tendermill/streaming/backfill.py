"""Backfill a streaming job's output by replaying historical tables through it."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tendermill.sources import folders
from tendermill.sources.tables import scan_tasks
from tendermill.streaming.feeds import Feed
from tendermill.workspace import run_concurrently

MIN_BATCHES = 3
SCAN_TASKS_PER_BATCH = 10_000
# Each batch contains only some of the table's files. Small row groups let all cores read them in parallel.
_ROW_GROUP_BYTES = 4 << 20


def _stage_batches(table: DataFrame, folder: str, batches: int) -> Feed:
    """Split a table into similarly sized batches by ranges of its first column, once and without a shuffle."""
    # Each ``delivery`` partition is one micro-batch. Its files are unordered, so the stream must not split it further.
    feed = Feed(
        table.sparkSession, f"{folder}/feed", table.schema, files_per_batch=None
    )
    if not folders.exists(feed.spark, feed.folder):
        order_column = table.columns[0]
        boundaries = table.approxQuantile(
            order_column, [i / batches for i in range(1, batches)], 0.1 / batches
        )
        batch_no = sum(
            (
                (col(order_column) > math.floor(boundary)).cast("int")
                for boundary in boundaries
            ),
            lit(0),
        )
        writer = table.withColumn("delivery", batch_no).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(folder, mode="overwrite", partitionBy="delivery")
        folders.ensure_folder(feed.spark, feed.folder)
    return feed


def replay(
    job: Callable[..., DataFrame], tables: Sequence[DataFrame], output_dir: str
) -> DataFrame:
    """Replay each table in batches ordered by its first column, and return the job's result after the last batch.

    ``job`` takes one ``Feed`` per table and ``output_dir``. It resumes from its checkpoint for each batch, as does
    an interrupted replay when it is restarted.
    """
    spark = tables[0].sparkSession
    batches = max(
        MIN_BATCHES, math.ceil(sum(map(scan_tasks, tables)) / SCAN_TASKS_PER_BATCH)
    )
    staging_dirs = [f"{output_dir}/_replay/{i}" for i in range(len(tables))]
    feeds = run_concurrently(
        spark,
        [
            partial(_stage_batches, table, folder, batches)
            for table, folder in zip(tables, staging_dirs)
        ],
    )

    search_dirs = [*staging_dirs, *[feed.folder for feed in feeds]]
    batch_numbers = {
        batch_no
        for path in search_dirs
        for batch_no in folders.list_partition_numbers(spark, path, "delivery")
    }
    for partition in [
        f"delivery={batch_no}" for batch_no in sorted(batch_numbers) or [0]
    ]:
        for folder, feed in zip(staging_dirs, feeds):
            if folders.exists(spark, f"{folder}/{partition}"):
                folders.move(
                    spark, f"{folder}/{partition}", f"{feed.folder}/{partition}"
                )
        result = job(*feeds, output_dir=output_dir)
    return result
