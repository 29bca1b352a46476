"""DataFrame reshaping helpers shared by the operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, first, lit
from pyspark.sql.types import DecimalType, StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def labels(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create one row per value. Union it with data before grouping so that empty groups still get a row."""
    values_array = lit(list(values)).cast("array<string>")
    return spark.range(0, 1, numPartitions=1).select(explode(values_array).alias(name))


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Cast and order columns to match ``schema``, adding missing ones as null; ``keep_extra`` appends the rest."""
    current_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (
            col(field.name) if field.name in current_types else lit(None)
        ).cast(field.dataType)
        for field in schema
        if current_types.get(field.name) != field.dataType
    }
    extra_cols = [
        name for name in current_types if keep_extra and name not in schema.names
    ]
    return df.withColumns(casts).select(*schema.names, *extra_cols)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the library's output type for amounts and percentages."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("double") for name in decimal_cols})
