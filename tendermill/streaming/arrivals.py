"""Stateful stream deduplication that handles arbitrarily late duplicates without reading the output tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    current_timestamp,
    lit,
    min_by,
    struct,
    to_json,
)

from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.sources.logged import unwrap_struct
from tendermill.streaming.steps import StreamingStep
from tendermill.workspace import materialize


class KeyedStream(NamedTuple):
    """A stream with its key columns (compared null-safely) and the integer columns that order its rows."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str] = ("seq",)


def _tag_stream(kind: str, stream: KeyedStream) -> DataFrame:
    key = to_json(struct(lit(kind).alias("kind"), *stream.key))
    position = array(*stream.order).cast("array<long>")
    return stream.rows.select(
        *alias_columns(key=key, position=position), struct("*").alias(kind)
    )


def deduplicate_streams(
    streams: Mapping[str, KeyedStream], process_batch: Callable[..., object]
) -> StreamingStep:
    """Build a step that passes the first row of each new key to ``process_batch``.

    The callback receives the batch ID and one DataFrame per stream, as a keyword argument named after the stream.

    The state store holds only a count per key, so a key is new if its count in the batch equals its running total.
    Unlike ``dropDuplicates``, this keeps the first row rather than an arbitrary one, and hot keys are partially
    aggregated before the shuffle. There is deliberately no watermark: an expired key would be emitted again.
    """
    tagged_df = union_by_name(
        _tag_stream(kind, stream) for kind, stream in streams.items()
    )

    def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        first_row = min_by(struct(*streams), "position")
        is_new = count("position") == F.max("count")
        new_df = (
            batch_df.groupBy("key")
            .agg(*alias_columns(first=first_row, is_new=is_new))
            .where("is_new")
            .select("first.*")
        )
        new_df = materialize(new_df) if len(streams) > 1 else new_df
        process_batch(
            batch_id, **{kind: unwrap_struct(new_df, kind) for kind in streams}
        )

    return StreamingStep(
        union_by_name([tagged_df, tagged_df.groupBy("key").count()]),
        process_new_keys,
        "arrivals",
    )


def track_first_positions(streams: Mapping[str, KeyedStream]) -> DataFrame:
    """Return a stream that emits each key's ``kind`` and minimum ``position`` in the batch where the key first appears.

    Use it in steps that keep duplicates and flag the first rows by position, which avoids skew from hot keys. In a
    stream, ``current_timestamp`` is the batch timestamp, even on replay, so a key is new while it has only one timestamp.
    """
    keys = union_by_name(
        _tag_stream(kind, stream).selectExpr("key", "position", f"'{kind}' AS kind")
        for kind, stream in streams.items()
    )
    aggregates = alias_columns(
        position=F.min("position"), is_new=F.min("arrived") == F.max("arrived")
    )
    key_state = (
        keys.withColumn("arrived", current_timestamp())
        .groupBy("kind", "key")
        .agg(*aggregates)
    )
    return key_state.where("is_new").select("kind", "position")
