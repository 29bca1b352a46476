"""Running aggregates, run numbering and medians for groups too large for one task.

A window partitioned by vendor, office or bid sends each whole group to one task. This module instead
range-partitions the table into evenly sized slices, regardless of group boundaries. Each slice is scanned
independently and then merged with the aggregates of the preceding slices (a parallel prefix scan).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tendermill.operators.joins import lookup
from tendermill.workspace import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 before the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum that is null before the first value."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum that is null before the first value."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into slices by their keys and sort order. Create instances with ``ordered``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @property
    def rows(self) -> DataFrame:
        """The rows with all added aggregates and without the internal helper columns."""
        return self.sliced.drop("_slice", "_all")

    def with_preceding(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add aggregates over the rows with the same key that strictly precede each row."""
        frame = (Window.unboundedPreceding, -1)
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy("_slice").rowsBetween(*frame)
        )
        preceding_rows = (
            Window.partitionBy("_slice", *self.keys)
            .orderBy(*self.order)
            .rowsBetween(*frame)
        )
        join_key = struct("_slice", *self.keys)

        slice_totals = self.sliced.groupBy("_slice", *self.keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carry_columns = [
            agg.aggregate(name).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_totals = slice_totals.select(
            join_key.alias("_part"),
            struct(*carry_columns).alias("_carry"),
            count("*").over(preceding_slices).alias("_earlier"),
        ).where("_earlier > 0")

        # Only a slice's first key can continue from an earlier slice, so at most one row per slice is broadcast.
        joined = self.sliced.join(
            broadcast(carry_totals), join_key == col("_part"), "left"
        )
        merged_columns = {
            name: agg.merge(
                col(f"_carry.{name}"), agg.aggregate(agg.value).over(preceding_rows)
            )
            for name, agg in aggregates.items()
        }
        sliced = joined.withColumns(merged_columns).drop("_part", "_carry", "_earlier")
        return OrderedRows(sliced, self.keys, self.order)


def ordered(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedRows:
    """Range-partition rows by ``keys`` and ``order``. Without keys, the whole table is treated as one group.

    Range boundaries are sampled, so the result is materialized to give every downstream consumer the same slices.
    """
    sliced = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    if not keys:
        sliced = sliced.withColumn("_all", lit(True))
        keys = ["_all"]
    return OrderedRows(materialize(sliced), keys, order)


def with_run_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    is_same_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``run_no``, which stays constant while ``is_same_run(previous, current)`` holds for ``value_column``."""
    current = col(value_column)
    new_run_flag = when(~is_same_run(col("_previous.value"), current), 1).otherwise(0)
    numbered = (
        ordered(rows, keys, order)
        .with_preceding(_previous=running_max(struct(*order, current.alias("value"))))
        .with_preceding(run_no=running_sum(new_run_flag))
    )
    return numbered.rows.withColumn("run_no", col("run_no") + new_run_flag).drop(
        "_previous"
    )


def value_ranks(rows: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each key's distinct non-null values, with the number of rows ``tied`` at and ``below`` each value."""
    value_counts = (
        rows.where(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("tied"))
    )
    return (
        ordered(value_counts, keys, [value_column])
        .with_preceding(below=running_sum("tied"))
        .rows
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` and the ``value_count`` of each key's non-null values.

    Spark's built-in ``median`` is avoided because it holds all distinct values of a group in one task's memory.
    """
    ranks = value_ranks(rows, keys, value_column)
    group_sizes = ranks.groupBy(*keys).agg(F.sum("tied").alias("value_count"))
    middle_values = lookup(ranks, group_sizes, keys).where(
        "value_count BETWEEN 2 * below AND 2 * (below + tied)"
    )
    return middle_values.groupBy(*keys, "value_count").agg(
        avg(value_column).alias("median")
    )
