"""Apply a Python reader function to a column of documents in Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2048
# Bytes of documents a worker holds as Python objects at once. The parsed output takes several times as much memory.
_CHUNK_BYTES = 1 << 20
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_BYTES = 4 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _chunk_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group consecutive rows into lists, yielding each as soon as it reaches ``_CHUNK_BYTES``."""
    rows, size_bytes = [], 0
    for batch in batches:
        for cells in zip(*batch.columns):
            rows.append(tuple(cell.as_py() for cell in cells))
            size_bytes += sum(map(sys.getsizeof, rows[-1]))
            if size_bytes >= _CHUNK_BYTES:
                yield rows
                rows, size_bytes = [], 0
    if rows:
        yield rows


def read_documents(
    documents: DataFrame,
    reader: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``reader`` to all rows. It is called once per chunk of rows and yields rows matching ``schema``.

    Chunking makes worker memory scale with the largest document rather than the partition size. For the same reason,
    the first call lowers the Arrow batch size for the rest of the session, unless it is already configured.
    """
    row_type = pa.struct(to_arrow_schema(schema))
    conf = documents.sparkSession.conf
    conf.set(
        _ARROW_MAX_BYTES_KEY, conf.get(_ARROW_MAX_BYTES_KEY, str(_ARROW_MAX_BYTES))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_rows(batches):
            for output_rows in batched(reader(iter(rows)), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return documents.mapInArrow(read_partition, schema)
