"""Deduplication by key and insert-only merges. Key comparisons are null-safe."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tendermill.operators.joins import lookup_null_safe, prefilter_by_keys
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import alias_columns


def _aggregate_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Select one row per key by aggregation, so any number of duplicates is combined before the shuffle.

    Non-key columns are packed into one struct. Every consumer of the result then needs the same shuffle, so
    Spark reuses the exchange and runs the upstream cleaning only once.
    """
    row_agg = agg_func(struct(*[name for name in columns if name not in keys]))
    if len(keys) == 1:
        deduplicated = rows.groupBy(*keys).agg(
            *alias_columns(_row=row_agg, **aggregates)
        )
    else:
        # Composite keys sort faster when prefixed with their hash. Making them depend on the selected row stops
        # a downstream filter on a key from being pushed below the shuffle, which would prevent exchange reuse.
        grouped = rows.groupBy(xxhash64(*keys), *keys).agg(
            *alias_columns(_row=row_agg, **aggregates)
        )
        deduplicated = grouped.withColumns(
            {key: when(isnotnull("_row"), grouped[key]) for key in keys}
        )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in columns], *aggregates
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` (default: all) of each key's first row by ``order``, plus ``aggregates`` over all its rows."""
    sort_key = order[0] if len(order) == 1 else struct(*order)
    return _aggregate_one_per_key(
        rows,
        keys,
        lambda row: min_by(row, sort_key),
        columns or rows.columns,
        aggregates,
    )


def drop_exact_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with equal keys are identical."""
    return _aggregate_one_per_key(rows, keys, first, rows.columns, {})


def _candidate_stored_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct stored keys that may match an incoming key. The rest are filtered out at the scan."""
    return prefilter_by_keys(stored.select(*keys), incoming, keys).distinct()


def _exclude_stored(
    deduplicated: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is already stored. Both sides are unique by key, so a plain anti join has no key skew."""
    join_key = struct(*keys).alias("_key")
    stored_keys = _candidate_stored_keys(stored, deduplicated, keys).select(join_key)
    return (
        deduplicated.select("*", join_key)
        .join(stored_keys, "_key", "left_anti")
        .drop("_key")
    )


def with_is_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_stored``: whether a stored row has the same key."""
    stored_keys = _candidate_stored_keys(stored, incoming, keys).withColumn(
        "is_stored", lit(True)
    )
    return lookup_null_safe(incoming, stored_keys, keys, "left").fillna(
        False, ["is_stored"]
    )


def new_records(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-only merge would add: the first incoming row for each key not yet stored."""
    return _exclude_stored(first_per_key(incoming, keys, order), stored, keys)


def with_merge_action(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each incoming row's ``action`` in an insert-only merge: already_stored, inserted or repeat."""
    sort_key = struct(*order)
    first_occurrences = incoming.groupBy(*keys).agg(F.min(sort_key).alias("_first"))
    new_keys = _exclude_stored(first_occurrences, stored, keys)
    min_sort_key = col("_first")
    action = (
        when(min_sort_key.isNull(), "already_stored")
        .when(min_sort_key == sort_key, "inserted")
        .otherwise("repeat")
    )
    return (
        lookup_null_safe(incoming, new_keys, keys, "left")
        .withColumn("action", action)
        .drop("_first")
    )


def with_seq_from(
    rows: DataFrame, first_seq: Column | int, order: Sequence[str]
) -> DataFrame:
    """Add consecutive ``seq`` numbers starting at ``first_seq``, sorted by ``order``, which must be unique."""
    numbered = ordered(rows, [], order).with_preceding(seq=running_sum(lit(1))).rows
    return numbered.withColumn("seq", first_seq + col("seq"))


def with_seq_after(
    rows: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Like ``with_seq_from``, but continue after the highest stored ``seq``."""
    return with_seq_from(rows, stored.agg(zeroifnull(F.max("seq")) + 1).scalar(), order)
