"""Runners for streaming job steps, either sequentially over the available input or concurrently and continuously.

Downstream steps read the committed files of upstream ones, so both modes produce the same tables and share checkpoints.
"""

from collections.abc import Callable
from datetime import timedelta
from itertools import cycle
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tendermill.streaming.progress import BatchLogListener

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingStep(NamedTuple):
    """A stream and its ``foreachBatch`` handler, with a name that is unique within the job.

    A batch is checkpointed only after ``process`` returns, so it may be replayed with the same batch id.
    """

    stream: DataFrame
    process: Callable[[DataFrame, int], object]
    name: str = "main"


# Runs a step, storing its checkpoint under the given output directory.
StepRunner = Callable[[StreamingStep, str], None]


def checkpoint_path(output_dir: str, step: str) -> str:
    """Return the checkpoint location that holds a step's offsets and state."""
    return f"{output_dir}/_checkpoint/{step}"


def _start_query(
    step: StreamingStep, output_dir: str, **trigger: object
) -> tuple[StreamingQuery, BatchLogListener]:
    """Start a step's query and listener. The state store defaults to RocksDB, so state can exceed executor memory."""
    spark = step.stream.sparkSession
    for name, value in _STATE_STORE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    listener = BatchLogListener(spark, output_dir, step.name)
    session_aqe = spark.conf.get(_AQE_ENABLED_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE in a stateful query's own session. Restore it for the batch handler, which does not affect
        # the state and whose joins need AQE to split skewed keys.
        conf = batch.sparkSession.conf
        stream_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, session_aqe)
        try:
            step.process(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe)

    writer = (
        step.stream.writeStream.queryName(listener.query_name)
        .outputMode("update")
        .trigger(**trigger)
    )
    writer = writer.option(
        "checkpointLocation", checkpoint_path(output_dir, step.name)
    ).foreachBatch(process_batch)
    spark.streams.addListener(listener)
    try:
        return writer.start(), listener
    except Exception:
        spark.streams.removeListener(listener)
        raise


def drain(step: StreamingStep, output_dir: str) -> None:
    """Process all data that has arrived since the step's checkpoint, then stop."""
    query, listener = _start_query(step, output_dir, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
        listener.close()


class ContinuousRunner:
    """A runner that keeps its steps running, each polling for new files once per ``interval``.

    Use it as a context manager. All steps are stopped on exit.
    """

    def __init__(self, interval: timedelta = timedelta(minutes=1)):
        self._interval, self._logs = interval, []
        self.queries: list[StreamingQuery] = []

    def __call__(self, step: StreamingStep, output_dir: str) -> None:
        interval_ms = self._interval // timedelta(milliseconds=1)
        query, listener = _start_query(
            step, output_dir, processingTime=f"{interval_ms} milliseconds"
        )
        self.queries.append(query)
        self._logs.append(listener)

    def catch_up(self) -> None:
        """Block until every step has processed all available data."""
        for query in self.queries:
            # The first call may return based on a file listing that started just before the latest files arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any step terminates, raising its exception if it failed."""
        for query in cycle(self.queries):
            if query.awaitTermination(1):
                return

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query, listener in zip(self.queries, self._logs):
            query.stop()
            listener.close()
