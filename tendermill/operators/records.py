"""Parse loosely typed JSON elements into typed records, and report rejects and schema drift."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_keys,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tendermill.functions.numbers import size_or_zero, parse_amount, total
from tendermill.functions.text import parse_flag
from tendermill.operators.joins import lookup
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.schemas import DATASETS, BOOLEAN, MONEY, STRING_ARRAY, Dataset
from tendermill.workspace import materialize

POSITION_COLUMNS = ("file_id", "record_no")
JSON_KINDS = ("null", "string", "number", "boolean", "array", "object")


def _json_field(name: str, *kinds: str) -> Column:
    """Return a field's text if its JSON type is one of ``kinds``, otherwise null."""
    allowed_kinds = ", ".join(f"'{kind}'" for kind in kinds)
    return expr(
        f"CASE WHEN fields['{name}'].kind IN ({allowed_kinds}) THEN fields['{name}'].text END"
    )


def _entries(name: str) -> Column:
    """Return a field's array entries, or null if it is not an array."""
    return col("fields")[name]["entries"]


def _parse_typed_list(entries: Column, element_schema: StructType) -> Column:
    """Parse each entry separately, so an invalid value becomes null without nulling or shortening the array."""

    def parse_entry(fields: Column) -> Column:
        typed_fields = [
            fields[field.name].try_cast(field.dataType).alias(field.name)
            for field in element_schema
        ]
        return when(fields.isNotNull(), struct(*typed_fields))

    return transform(entries["fields"], parse_entry)


@cache
def _raw_column(dataset: Dataset, name: str) -> Column:
    data_type = dataset.record[name].dataType
    scalar = _json_field(name, "string", "number", "boolean")
    if name in dataset.dates:
        # Keep arrays and objects in date fields so that they are reported as unparseable dates.
        return _json_field(name, *JSON_KINDS)
    if data_type == MONEY:
        return parse_amount(scalar)
    if data_type == BOOLEAN:
        return coalesce(
            _json_field(name, "number").rlike(r"\A[^eE]*[1-9]"), parse_flag(scalar)
        )
    if data_type == STRING_ARRAY:
        return _entries(name)["text"]
    if isinstance(data_type, ArrayType):
        return _parse_typed_list(_entries(name), data_type.elementType)
    return scalar


def filter_dataset_records(
    elements: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Keep the elements that are JSON objects and belong to one of ``datasets``."""
    return elements.where("kind = 'object'").where(
        col("dataset").isin([dataset.name for dataset in datasets])
    )


def raw_records(elements: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's records with its raw table columns added; values of the wrong type become null.

    Each array also gets a ``_count`` column, so cleaning, which only needs the length, can skip reading the entries.
    """
    columns = {name: _raw_column(dataset, name) for name in dataset.record.names}
    array_fields = [
        field.name for field in dataset.record if isinstance(field.dataType, ArrayType)
    ]
    counts = {f"{name}_count": size_or_zero(_entries(name)) for name in array_fields}
    return filter_dataset_records(elements, [dataset]).withColumns(columns | counts)


def with_string_keys(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Set key fields that are not JSON strings to null, matching how the keys of stored rows are compared."""
    return records.withColumns(
        {name: _json_field(name, "string") for name in dataset.key}
    )


def extra_fields(dataset: Dataset) -> Column:
    """Return the sorted names of a record's fields that are not in the dataset's schema."""
    return sort_array(array_except(map_keys("fields"), lit(dataset.record.names)))


def rejects(elements: DataFrame) -> DataFrame:
    """Return unreadable files and non-object elements, each with its rejection ``reason``."""
    return elements.where("file_state != 'ok' OR kind != 'object'").selectExpr(
        *POSITION_COLUMNS,
        "dataset",
        "if(file_state = 'ok', 'not_object', file_state) AS reason",
        "text",
    )


def file_summary(elements: DataFrame) -> DataFrame:
    """Return each file's state and its counts of total, object and malformed elements."""
    return elements.groupBy("file_id", "dataset", "file_state").agg(
        count("record_no").alias("record_count"),
        expr("count_if(kind = 'object') AS object_count"),
        expr("count_if(kind != 'object') AS malformed_count"),
    )


def schema_drift(
    elements: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """For each dataset's expected or observed fields, count the records where it is absent or has each JSON type."""
    # Append a null sentinel entry to each record so that records and fields are counted in the same pass.
    entries = filter_dataset_records(elements, datasets).selectExpr(
        "dataset", "inline(array_append(map_entries(fields), NULL))"
    )
    counts = entries.groupBy(
        "dataset", col("key").alias("field_name"), "value.kind"
    ).count()
    expected_rows = [
        f"('{dataset.name}', '{name}', true)"
        for dataset in datasets
        for name in dataset.record.names
    ]
    expected = elements.sparkSession.sql(
        f"VALUES {', '.join(expected_rows)} AS t(dataset, field_name, is_expected)"
    )

    kind_counts = {
        f"{kind}_count": total(expr(f"if(kind = '{kind}', count, 0)"))
        for kind in JSON_KINDS
    }
    agg_exprs = alias_columns(
        is_expected=count("is_expected") > 0, present=total("count"), **kind_counts
    )
    field_stats = materialize(
        union_by_name([counts, expected])
        .groupBy("dataset", "field_name")
        .agg(*agg_exprs)
    )
    record_counts = field_stats.where("field_name IS NULL").selectExpr(
        "dataset", "present AS records"
    )
    return lookup(
        field_stats.where("field_name IS NOT NULL"), record_counts, "dataset", "left"
    ).selectExpr(
        "dataset",
        "field_name",
        "is_expected",
        "zeroifnull(records) - present AS absent_count",
        *kind_counts,
    )
