"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each chunk is placed so as to minimize the
sum of all N(g) squared. This keeps gaps of many sizes available, so that later chunks can find an exact fit.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tendermill.llm.corpus import map_texts
from tendermill.llm.vocabularies import Vocabulary
from tendermill.llm.words import Lists
from tendermill.operators.joins import lookup_null_safe
from tendermill.workspace import stage

_CHUNK_KEY_COLUMNS = ["doc_id", "piece", "length", "ids_crc32"]
_CHUNK_FIELDS = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


def _split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per chunk of token ids."""
    fields = _CHUNK_FIELDS | ({"ids": "array<int>"} if with_ids else {})

    def make_chunker() -> Callable[[pa.Array], pa.Array]:
        encoder = vocabulary.encoder()

        def chunk_batch(texts: pa.Array) -> pa.Array:
            encoded = encoder.text_ids(texts)
            token_ids = np.insert(encoded.values, encoded.bounds[1:], end_id).astype(
                "<i4"
            )
            chunk_counts = encoded.lengths // capacity + 1
            doc_lengths = Lists.of_lengths(
                np.repeat(encoded.lengths + 1, chunk_counts), chunk_counts
            )
            starts = doc_lengths.places() * capacity
            chunks = Lists.of_lengths(
                token_ids, np.minimum(doc_lengths.values - starts, capacity)
            )
            checksums = [
                zlib.crc32(chunk) for chunk in np.split(token_ids, chunks.bounds[1:-1])
            ]
            columns = [
                doc_lengths.places().astype(np.int32),
                starts,
                chunks.lengths,
                checksums,
                chunks.to_arrow(),
            ]
            return Lists(
                pa.StructArray.from_arrays(columns[: len(fields)], list(fields)),
                doc_lengths.bounds,
            ).to_arrow()

        return chunk_batch

    chunk_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in fields.items()
    )
    return docs.select(
        "doc_id",
        inline_outer(map_texts(make_chunker, f"array<struct<{chunk_schema}>>")),
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the sequence index and offset for each length, in input order.

    The sum-of-squares rule chooses among the open sequences, breaking ties by tightest fit. A new sequence is opened
    only if none has room: spare gaps that would benefit an unbounded stream are wasted at the end of a finite one.
    """
    open_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_count = 0
    for length in lengths:
        gaps = np.flatnonzero(open_counts[length:]) + length
        if len(gaps):
            cost_deltas = np.where(
                gaps > length, 2 * open_counts[gaps - length] + 1, 0
            ) - (2 * open_counts[gaps] - 1)
            gap = int(gaps[cost_deltas.argmin()])
            sequence = sequences_by_gap[gap].pop()
            open_counts[gap] -= 1
        else:
            gap = capacity
            sequence = sequence_count
            sequence_count = sequence_count + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            open_counts[gap - length] += 1
        yield sequence, capacity - gap


def plan_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    group_pieces: int = 50_000,
) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most ``capacity`` tokens.

    A document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds ``capacity``, into
    full chunks and a remainder. Returns one row per chunk: ``doc_id``, ``piece`` (the chunk index), ``start`` within
    the document, ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``sequence_id`` and ``offset`` within that
    sequence. Chunks are hashed into groups of about ``group_pieces``, and each group is packed longest first, so the
    plan does not depend on how the input is partitioned. Token ids are never shuffled.

    A null or empty text yields a chunk of just ``end_id``. Null ids pass through, and duplicate rows are all packed.
    Chunks of equal length are ordered by id. Other columns are ignored, and empty input returns no rows.
    """
    chunks = stage(
        _split_into_chunks(docs, vocabulary, capacity, end_id, with_ids=False), "pieces"
    )
    group_count = max(1, math.ceil(chunks.count() / group_pieces))
    # Salt duplicate rows with a copy number to spread them across groups.
    duplicate_counts = chunks.groupBy(chunks.columns).count()
    salted = duplicate_counts.select(
        *chunks.columns, explode(F.sequence(lit(1), "count")).alias("copy")
    )
    grouped = salted.select(
        *chunks.columns,
        pmod(xxhash64(*_CHUNK_KEY_COLUMNS, "copy"), group_count).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _CHUNK_KEY_COLUMNS),
            ]
        )
        local_ids, offsets = np.array(
            list(pack_by_sum_of_squares(group["length"].to_pylist(), capacity))
        ).T
        sequence_ids = local_ids * group_count + group["group"].to_numpy()
        return (
            group.drop_columns("group")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    return grouped.groupBy("group").applyInArrow(
        pack_group, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    )


def fill_sequences(
    plan: DataFrame, docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Build the planned sequences, returning ``sequence_id``, ``input_ids`` and the chunks' ``offsets``.

    ``plan`` must have been created with the same arguments. Every planned chunk is filled, including those from
    duplicate rows and null ids, and a null or empty text is just ``end_id``. Other columns of ``docs`` are ignored,
    regardless of name, and an empty plan returns no rows.
    """
    chunks = (
        _split_into_chunks(docs, vocabulary, capacity, end_id, with_ids=True)
        .drop("start")
        .dropDuplicates(_CHUNK_KEY_COLUMNS)
    )
    joined = lookup_null_safe(plan, chunks, _CHUNK_KEY_COLUMNS, "inner")
    sequences = joined.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS input_ids", "parts.offset AS offsets"
    )
