"""Per-batch progress logging for streaming jobs, based on the metrics that Spark collects during each batch."""

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import MapType

from tendermill.schemas import DOUBLE, LONG, STRING, struct
from tendermill.sources import folders
from tendermill.sources.flat_files import flat_path, read_flat

_BATCH_LOG_TABLE = "batch_log"
_BATCH_LOG_SCHEMA = struct(
    step=STRING,
    batch_id=LONG,
    started_at=STRING,
    seconds=DOUBLE,
    state_rows_updated=LONG,
    state_rows_removed=LONG,
    counts=MapType(STRING, LONG),
)
_LAST_EVENT_TIMEOUT_SECONDS = 30


class BatchLogListener(StreamingQueryListener):
    """Writes a JSON log record for each batch of the query named ``query_name``.

    Spark reports progress after committing a batch, so a crash in between loses that record. Metrics that must
    reconcile are written by the batches themselves.
    """

    def __init__(self, spark: SparkSession, output_dir: str, step: str):
        self._session = spark
        self._folder = flat_path(output_dir, _BATCH_LOG_TABLE, "json")
        self._step = step
        self._run_id = None
        self._has_ended = threading.Event()
        self.query_name = f"{step}-{uuid.uuid4().hex}"

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        record = {
            "step": self._step,
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "seconds": progress.batchDuration / 1000,
            "state_rows_updated": sum(
                operator.numRowsUpdated for operator in progress.stateOperators
            ),
            "state_rows_removed": sum(
                operator.numRowsRemoved for operator in progress.stateOperators
            ),
            "counts": {
                name: value or 0
                for row in progress.observedMetrics.values()
                for name, value in row.asDict().items()
            },
        }
        folders.write_text(
            self._session,
            f"{self._folder}/{self._step}-{progress.batchId}.json",
            json.dumps(record) + "\n",
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._has_ended.set()

    def close(self) -> None:
        """Wait, with a timeout, for the terminated query's final events, then remove this listener."""
        self._has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        self._session.streams.removeListener(self)


def read_batch_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a job's timings, state store changes and observed metrics (``counts``) per step and batch."""
    return read_flat(spark, _BATCH_LOG_SCHEMA, output_dir, _BATCH_LOG_TABLE, "json")
