"""Shared helpers for document operators: row keys, filtering by key, and processing text in small slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tendermill.operators.joins import broadcast_if_small

# Bytes of text that a task converts to arrays at once. The arrays need tens of times as much memory as the text.
SLICE_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key() -> Column:
    """Return the ``key`` column: a non-null 128-bit hash that identifies a row by its ``doc_id`` and ``text``."""
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    ).alias("key")


def to_keyed_records(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``key``, with the row nested in a ``record`` struct to avoid column name collisions."""
    return docs_df.select(document_key(), struct("*").alias("record"))


def filter_by_key(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the documents whose key is present in (``semi``) or absent from (``anti``) a materialized table."""
    return (
        to_keyed_records(docs_df)
        .join(broadcast_if_small(keys_df.select("key")), "key", how)
        .select("record.*")
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose sizes each sum to about ``limit``. An oversized item ends its slice."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return contiguous slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def group_into_blocks(
    parts: Iterable[pa.Array | pa.RecordBatch], block_bytes: int
) -> Iterator[list]:
    """Group consecutive parts into blocks, yielding each block as soon as it reaches ``block_bytes``."""
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += part.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def map_texts(
    mapper_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    text: str = "text",
    *extra_columns: str
) -> Column:
    """Map each text to one value. Each task calls ``mapper_factory`` once and applies the mapper to column slices."""

    def map_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            columns = batch if extra_columns else (batch,)
            for row_slice in slice_texts(columns[0]):
                yield mapper(*(column[row_slice] for column in columns))
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(map_slices, result_type)(sanitize_text(text), *extra_columns)
