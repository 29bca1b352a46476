"""Exact substring deduplication of a corpus using fixed-block anchors (Bentley and McIlroy).

Each text is split into blocks of half the minimum repeat length, so every repeat contains a full block of its own text.

1. The blocks are indexed, and every rolling window of the same length probes the index. A probe is a four-byte hash
   with no source position: it only matters whether a block is hit, and false positives only cost time.
2. Each hit is extended to every window of the minimum repeat length that contains it. Extensions with equal
   fingerprints are confirmed repeats, and overlapping ones are merged into maximal repeats.

Pairs of occurrences are never materialized. Each task deduplicates hashes per slice of text before the shuffle, like a
partial aggregation, which limits bucket skew even when a passage appears in a third of all documents.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    octet_length,
    struct,
    when,
)

from tendermill.llm.corpus import document_key, map_texts, sanitize_text, slice_texts
from tendermill.llm.words import (
    Lists,
    Words,
    window_coverage_mask,
    is_first,
    is_repeated,
    is_whitespace,
    rolling_hashes,
    split_words,
    text_bytes,
)
from tendermill.operators.shaping import alias_columns
from tendermill.workspace import stage

# Input text per hash bucket. At about a million words, four-byte hashes have a false positive rate of 1 in 3,000.
BUCKET_TEXT_BYTES = 8 << 20
MAX_FAN_OUT = 4096
# Approximate maximum number of buckets' worth of hashes or text that a task reads after a shuffle.
BUCKETS_PER_TASK = 8

# Temporary column names, with random suffixes to avoid collisions with input columns.
_KEY, _HITS, _UNCONFIRMED = (
    f"{name}_{uuid.uuid4().hex}" for name in ("key", "hits", "unconfirmed")
)

_POSITION_DTYPE = np.dtype([("id_hash", "<i8"), ("text_hash", "<i8"), ("word", "<i4")])
_PACKET_SCHEMA = (
    "bucket long, asked binary, places binary, probes binary, settled binary"
)

# Maps a slice of rows and its words to window start indexes, window hashes and a mask of the windows to look up.
_WindowSource = Callable[
    [pa.RecordBatch, Words], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _factorize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a hash matrix, assigning integer ids in order of first appearance."""
    row_type = pa.binary(hashes.shape[1] * hashes.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(hashes), [None, pa.py_buffer(hashes.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


class _Mail(NamedTuple):
    """Shuffle payload: query hashes (``asked``) and their positions (``places``), hashes without positions
    (``probes``), and positions already resolved locally (``settled``). A hash's first four bytes determine its bucket.
    """

    asked: np.ndarray
    places: np.ndarray
    probes: np.ndarray
    settled: np.ndarray

    @classmethod
    def of_packets(cls, packets: pa.Table, hash_bytes: int) -> "_Mail":
        queries, positions, probes, resolved = (
            text_bytes(packets[name].combine_chunks()).values for name in cls._fields
        )
        queries, probes = (
            hashes.view(np.uint32).reshape(-1, hash_bytes // 4)
            for hashes in (queries, probes)
        )
        return cls(
            queries,
            positions.view(_POSITION_DTYPE),
            probes,
            resolved.view(_POSITION_DTYPE),
        )

    def to_packets(
        self, buckets: int, first_bucket: int = 0, keeps_address: bool = False
    ) -> pa.RecordBatch:
        """Serialize to one row per bucket. ``settled`` is partitioned by position to avoid skew from hot hashes."""
        position_keys = self.settled["id_hash"] + self.settled["word"]
        partition_keys = (
            self.asked[:, 0],
            self.asked[:, 0],
            self.probes[:, 0],
            position_keys,
        )
        bucket_ids = [
            (keys % buckets).astype(np.min_scalar_type(buckets))
            for keys in partition_keys
        ]
        used = np.unique(np.concatenate(bucket_ids))
        payload = (
            self
            if keeps_address
            else self._replace(asked=self.asked[:, 1:], probes=self.probes[:, 1:])
        )
        columns = [
            first_bucket + used.astype(np.int64),
            *map(_serialize_by_bucket, payload, bucket_ids, repeat(used)),
        ]
        return pa.record_batch(columns, names=["bucket", *self._fields])


def _serialize_by_bucket(
    items: np.ndarray, buckets: np.ndarray, used: np.ndarray
) -> pa.Array:
    """Pack the items into one binary value for each bucket in ``used``."""
    order = np.argsort(buckets, kind="stable")
    end_offsets = np.searchsorted(buckets[order], used, side="right") * items[:1].nbytes
    buffers = [
        None,
        pa.py_buffer(np.concatenate([[0], end_offsets]).astype(np.int32)),
        pa.py_buffer(items[order].tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(used), buffers)


def _build_shuffle_payload(
    rows: pa.RecordBatch, window_fn: _WindowSource, repeated: bool
) -> _Mail:
    """Build a slice's payload with deduplicated hashes. Repeats within the slice are resolved without a lookup."""
    words = split_words(rows["text"])
    starts, hashes, is_query = window_fn(rows, words)

    def get_positions(mask: np.ndarray) -> np.ndarray:
        row_indexes = (
            np.searchsorted(words.codes.bounds, starts[mask], side="right") - 1
        )
        key_fields = [field.to_numpy()[row_indexes] for field in rows["key"].flatten()]
        return np.rec.fromarrays(
            [*key_fields, starts[mask] - words.codes.bounds[row_indexes]],
            _POSITION_DTYPE,
        )

    hash_ids = _factorize_hashes(hashes)
    hashes = hashes.view(np.uint32)
    needs_lookup = is_query & ~is_repeated(hash_ids)
    is_probe = is_first(hash_ids) & ~needs_lookup
    is_resolved = is_query & ~needs_lookup & repeated
    return _Mail(
        hashes[needs_lookup],
        get_positions(needs_lookup),
        hashes[is_probe],
        get_positions(is_resolved),
    )


def _repartition_if_needed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition by ``key`` before a group-by or join if the session has too few shuffle partitions for the corpus."""
    num_partitions = math.ceil(buckets / BUCKETS_PER_TASK)
    needs_repartition = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) < num_partitions
    )
    return rows.repartition(num_partitions, key) if needs_repartition else rows


def _match_windows(
    rows: DataFrame,
    window_fn: _WindowSource,
    hash_bytes: int,
    buckets: int,
    repeated: bool,
) -> DataFrame:
    """Return, per ``key``, the start indexes (``words``) of query windows whose hash is ``repeated`` (unique if false).

    With more than ``MAX_FAN_OUT`` buckets, a slice would send only a few hashes to each, so the shuffle runs in two
    stages. Hashes first go to coarse, salted buckets, where they are merged across slices, and then to their final bucket.
    """
    fan_out = min(buckets, MAX_FAN_OUT)
    num_salts = math.ceil(buckets / MAX_FAN_OUT)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            salt = sum(chunk["key"][0].as_py().values()) % num_salts
            yield _build_shuffle_payload(chunk, window_fn, repeated).to_packets(
                fan_out, salt * fan_out, keeps_address=num_salts > 1
            )

    def rebucket_packets(packets: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_Mail.of_packets(packets, hash_bytes).to_packets(num_salts * fan_out)]
        )

    def resolve_queries(packets: pa.Table) -> pa.Table:
        payload = _Mail.of_packets(packets, hash_bytes - 4)
        is_duplicate = is_repeated(
            _factorize_hashes(np.concatenate([payload.asked, payload.probes]))
        )[: len(payload.asked)]
        positions = np.concatenate(
            [payload.places[is_duplicate == repeated], payload.settled]
        )
        return pa.table(
            {name: positions[name].copy() for name in _POSITION_DTYPE.names}
        )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return _repartition_if_needed(packets, "bucket", buckets).groupBy("bucket")

    # Sort so that task retries produce the same slices. Otherwise a bucket could miss data that the first attempt
    # sent to a different bucket.
    packets = rows.sortWithinPartitions("key").mapInArrow(emit_packets, _PACKET_SCHEMA)
    if num_salts > 1:
        packets = group_by_bucket(packets).applyInArrow(
            rebucket_packets, _PACKET_SCHEMA
        )
    matches = group_by_bucket(packets).applyInArrow(
        resolve_queries, "id_hash long, text_hash long, word int"
    )
    return matches.groupBy(struct("id_hash", "text_hash").alias("key")).agg(
        collect_set("word").alias("words")
    )


def _find_extension_starts(
    codes: Lists, hits: pa.ListArray, block: int, width: int
) -> np.ndarray:
    """Return the start indexes of all ``width``-word windows that contain a block in ``hits``."""
    max_offset = width - block
    contains_hit = window_coverage_mask(
        _to_flat_indexes(codes, hits), max_offset + 1, len(codes.values) + max_offset
    )[max_offset:]
    starts = codes.window_starts(width)
    return starts[contains_hit[starts]]


def _to_flat_indexes(codes: Lists, word_indexes: pa.ListArray) -> np.ndarray:
    indexes = Lists.of_arrow(word_indexes)
    return codes.bounds[indexes.owners()] + indexes.values


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    """Remove the words flagged in ``is_removed`` from the texts, along with their trailing whitespace."""
    content = text_bytes(texts)
    is_space = is_whitespace(content.values)
    is_text_start = np.bincount(content.bounds, minlength=len(is_space) + 1)[:-1] > 0
    segment_starts = np.flatnonzero(is_text_start | (~is_space & np.roll(is_space, 1)))
    keep_mask = is_space[segment_starts]
    keep_mask[~keep_mask] = ~is_removed
    filtered = content.where(
        np.repeat(keep_mask, np.diff(segment_starts, append=len(is_space)))
    )
    buffers = [
        None,
        pa.py_buffer(filtered.bounds.astype(np.int32)),
        pa.py_buffer(filtered.values),
    ]
    return pa.Array.from_buffers(pa.string(), len(texts), buffers)


def _find_word_spans(codes: Lists, mask: np.ndarray) -> pa.Array:
    """Return, per text, the ``first_word`` and ``n_words`` of each maximal run of words selected by ``mask``."""
    positions = codes.places()
    continues_span = mask & np.roll(mask, 1) & (positions > 0)
    starts = np.flatnonzero(mask & ~continues_span)
    ends = np.flatnonzero(mask & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [positions[starts], ends - starts + 1], ["first_word", "n_words"]
    )
    return Lists(spans, np.searchsorted(starts, codes.bounds)).to_arrow()


def remove_repeated_passages(
    docs: DataFrame, min_words: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs elsewhere, even in the same text.

    Repeats are detected on the original input, and all occurrences are removed. Adds ``n_words`` (before removal),
    ``n_removed``, and ``removed_spans`` with the zero-based ``first_word`` and ``n_words`` of each maximal removed span.
    Words are compared exactly, ignoring the whitespace between them, using fingerprints of at least 96 bits.

    A null text stays null and has no words, and texts shorter than ``min_words`` are unchanged. Long texts are never
    truncated. Null ids pass through, and a duplicate row counts as another occurrence of its text. Existing columns
    with the three added names are overwritten, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    block = (min_words + 1) // 2
    buckets = max(
        1,
        math.ceil(
            (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / bucket_text_bytes
        ),
    )

    def hash_anchor_windows(
        _: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = words.codes.window_starts(block)
        return (
            starts,
            rolling_hashes(words.hashes(), block)[starts, None],
            words.codes.places()[starts] % block == 0,
        )

    def hash_extension_windows(
        rows: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = _find_extension_starts(words.codes, rows["hits"], block, min_words)
        hashes_by_seed = [
            rolling_hashes(words.hashes(seed), min_words)[starts] for seed in (1, 2)
        ]
        return starts, np.stack(hashes_by_seed, axis=1), np.ones(len(starts), bool)

    def remove_repeats(
        texts: pa.Array, hits: pa.ListArray, unconfirmed: pa.ListArray
    ) -> pa.Array:
        codes = split_words(texts).codes
        repeat_starts = np.setdiff1d(
            _find_extension_starts(codes, hits, block, min_words),
            _to_flat_indexes(codes, unconfirmed),
            True,
        )
        is_removed = window_coverage_mask(repeat_starts, min_words, len(codes.values))
        columns = [
            _remove_words(texts, is_removed),
            codes.lengths,
            codes.totals(is_removed),
            _find_word_spans(codes, is_removed),
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "removed_spans"]
        )

    texts = docs.select(document_key(), sanitize_text().alias("text"))
    hits = stage(
        _match_windows(texts, hash_anchor_windows, 8, buckets, repeated=True),
        "anchor-hits",
    )
    # Cast the join key to its staged type up front. An implicit cast in the join would shuffle the texts again.
    keyed = docs.withColumn(_KEY, document_key().cast(hits.schema["key"].dataType))
    docs_with_hits = _repartition_if_needed(keyed, _KEY, buckets).join(
        hits.toDF(_KEY, _HITS), _KEY, "left"
    )

    # Selecting doc_id lets this branch and the final one reuse the same shuffle of the texts. Nearly all extensions
    # of a hit are confirmed, so only the unconfirmed ones are returned.
    columns = alias_columns(key=col(_KEY), text=sanitize_text(), hits=col(_HITS))
    candidates = docs_with_hits.where(isnotnull(_HITS)).select("doc_id", *columns)
    unconfirmed = _match_windows(
        candidates, hash_extension_windows, 16, buckets, repeated=False
    ).toDF(_KEY, _UNCONFIRMED)

    result_schema = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"
    result = map_texts(
        lambda: remove_repeats, result_schema, "text", _HITS, _UNCONFIRMED
    )
    added_columns = {
        name: result[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    output_columns = added_columns | {"text": when(isnotnull("text"), result["text"])}
    return (
        docs_with_hits.join(unconfirmed, _KEY, "left")
        .withColumns(output_columns)
        .drop(_KEY, _HITS, _UNCONFIRMED)
    )
