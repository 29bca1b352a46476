"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tendermill.operators.shaping import alias_columns, union_by_name

CATALOGUE_ROW_LIMIT = 10_000
BROADCAST_KEY_LIMIT = 250_000
BLOCK_ROWS = 256

# Maximum Bloom filter size in 64-bit words. The false positive rate stays under 4% for up to 16 million keys.
SIEVE_WORDS = 1 << 21
_FILTER_HASH_SHIFTS = (32, 40, 48, 56)

# Signature of ``lookup`` and ``DataFrame.join``: two DataFrames, the join key and the join type.
Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join potentially skewed rows to a table that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on that partitioning. The join key is therefore prefixed with a hash of the key and the
    table's column names, which no adjacent aggregation or join shares. The hash also lets the sort compare numbers
    instead of IDs with a common prefix.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(lit(" ".join(table.columns)), *keys)
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint that the table's next join must be a sort-merge join, regardless of the planner's size estimates.

    The planner uses compressed file sizes, counts an array as one element and ignores the rows added by an explode. It
    can therefore estimate tens of millions of rows at a few megabytes and collect them on the driver for broadcast.
    """
    return table.hint("merge")


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``lookup``, using null-safe key equality."""
    key = struct(*keys)
    keyed_table = table.withColumn("_key", key).drop(*keys)
    return lookup(rows.withColumn("_key", key), keyed_table, "_key", how).drop("_key")


def prefilter_by_keys(
    rows: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``target_keys`` (null-safe), plus a few false positives, without shuffling them.

    Applied before an exact join, this makes the join's shuffle scale with the target keys instead of the whole table.
    It uses a blocked Bloom filter that stores all bits of a key in one word. Only non-empty words are broadcast, so the
    filter is tiny for a few keys and never exceeds ``SIEVE_WORDS`` rows. Spark's built-in runtime filters do not apply
    to anti-joins.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {SIEVE_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in _FILTER_HASH_SHIFTS
        )
    )
    # Align the key types, because equal numbers of different widths hash differently.
    cast_keys = target_keys.select(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def skew_safe_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner equi-join two tables that may both be skewed on the same key.

    Such a join produces a large output from small inputs, which AQE does not detect. Each key's rows are therefore
    salted into blocks on both sides, and the block pairs are distributed across all partitions.
    """
    tagged_keys = union_by_name(
        [left.selectExpr(on, "true AS _left"), right.selectExpr(on, "true AS _right")]
    )
    block_counts = tagged_keys.groupBy(on).agg(
        *[ceil(count(side) / BLOCK_ROWS).alias(side) for side in ("_left", "_right")]
    )
    salted_keys = [on, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, own_salt: str, other_salt: str
    ) -> DataFrame:
        salts = {
            own_salt: pmod(xxhash64(*rows.columns), own_salt),
            other_salt: explode(sequence(lit(0), col(other_salt) - 1)),
        }
        salted = lookup(
            rows, block_counts.where("_left > 0 AND _right > 0"), on
        ).select(*rows.columns, *alias_columns(**salts))
        return salted.repartition(num_partitions, *salted_keys)

    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), salted_keys)
        .drop("_left", "_right")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never loads a whole group into one task."""
    return lookup(
        rows, rows.groupBy(*keys).agg(*alias_columns(**aggregates)), keys, "left"
    )


def collect_catalogue(
    catalogue: DataFrame, limit: int = CATALOGUE_ROW_LIMIT
) -> list[Row]:
    """Collect a manually maintained config table, raising ``ValueError`` if it is too large to broadcast."""
    rows = catalogue.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"a catalogue of {', '.join(catalogue.columns)} may hold at most {limit} rows"
        )
    return rows


def broadcast_catalogue(catalogue: DataFrame) -> DataFrame:
    """Validate the size of a config table and mark it for broadcast."""
    collect_catalogue(catalogue)
    return broadcast(catalogue)


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Broadcast a materialized table of fixed-width keys if it has at most ``limit`` rows, else force a shuffle join."""
    return broadcast(keys) if keys.count() <= limit else force_shuffle_join(keys)
