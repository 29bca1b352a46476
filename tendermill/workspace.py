"""The shared directory where jobs store checkpoints and, by default, their outputs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_Result = TypeVar("_Result")
_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tendermill-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics. The first call
    also enables shuffle file cleanup after each query for the rest of the session.
    """
    spark = rows.sparkSession
    path = new_temp_path(rows.sparkSession, purpose)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so that short ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Call ``materialize`` on several DataFrames concurrently."""
    dfs = list(dfs)
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
