"""Transform raw records into report-ready rows in three stages.

*Cleaned* rows have their text standardized and their dates, counts and amounts parsed; an unparseable value
becomes null and never drops its row. *Normalized* rows are cleaned rows deduplicated to the first per record key.
*Curated* rows are normalized rows with missing-value markers also replaced by null.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tendermill.functions.dates import parse_datetime
from tendermill.functions.numbers import size_or_zero, parse_amount, parse_count
from tendermill.functions.text import NA_VALUES, clean_text, null_if_in, split_hierarchy
from tendermill.operators.dedup import first_per_key
from tendermill.schemas import (
    LISTINGS,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP,
    Dataset,
    columns_of_type,
)

TEXT_PARSERS = {
    STRING: clean_text,
    TIMESTAMP: parse_datetime,
    LONG: parse_count,
    MONEY: parse_amount,
}

# Counting a single field of a seller list lets the scan prune the other nested fields.
_LIST_COUNT_COLUMNS = {
    "items_count": "items",
    "technical_sellers_count": "technical_sellers.s_no",
    "financial_sellers_count": "financial_sellers.s_no",
}
_HIERARCHY = ("ministry", "department")


@cache
def _parse_text_column(name: str, kind: DataType) -> Column:
    return TEXT_PARSERS[kind](col(name)).alias(name)


@cache
def _nullify_missing_markers(name: str) -> Column:
    return null_if_in(col(name), NA_VALUES)


def _cleaned_column(
    raw: DataFrame, dataset: Dataset, name: str, amount_places: int
) -> Column | str:
    if name == dataset.amount and amount_places != MONEY.scale:
        return (
            parse_amount(col(name).cast("string"), amount_places)
            .cast(MONEY)
            .alias(name)
        )
    if name in _LIST_COUNT_COLUMNS and name not in raw.columns:
        return size_or_zero(col(_LIST_COUNT_COLUMNS[name])).alias(name)
    if name in columns_of_type(dataset.record, STRING):
        return _parse_text_column(name, dataset.cleaned[name].dataType)
    return name


def clean(
    raw: DataFrame,
    dataset: Dataset,
    columns: Sequence[str],
    amount_places: int = MONEY.scale,
) -> DataFrame:
    """Select and clean the given columns of every raw row. Columns that need no cleaning pass through unchanged."""
    if dataset is not LISTINGS or not set(_HIERARCHY) & set(columns):
        return raw.select(
            *[_cleaned_column(raw, dataset, name, amount_places) for name in columns]
        )
    source_columns = [name for name in columns if name not in _HIERARCHY] + [
        "department"
    ]
    cleaned = raw.select(
        *[_cleaned_column(raw, dataset, name, amount_places) for name in source_columns]
    )
    return cleaned.withColumns(
        dict(zip(_HIERARCHY, split_hierarchy(col("department"))))
    ).select(*columns)


def output_columns(
    dataset: Dataset, columns: Sequence[str] | None, order: Sequence[str]
) -> list[str]:
    """Return the order and key columns followed by ``columns``, or by all cleaned columns if it is None."""
    return list(
        dict.fromkeys(
            [
                *order,
                *dataset.key,
                *(dataset.cleaned.names if columns is None else columns),
            ]
        )
    )


def normalize(
    raw: DataFrame,
    dataset: Dataset,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = ("seq",),
    amount_places: int = MONEY.scale,
) -> DataFrame:
    """Clean and deduplicate raw rows, returning the ``output_columns`` of the first row per record key.

    Deduplication selects whole rows, so unused columns are pruned from the scan only if left out of ``columns``.
    """
    return first_per_key(
        clean(raw, dataset, output_columns(dataset, columns, order), amount_places),
        dataset.key,
        order,
    )


def curate(normalized: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all string columns."""
    string_columns = columns_of_type(normalized.schema, STRING)
    return normalized.withColumns(
        {name: _nullify_missing_markers(name) for name in string_columns}
    )


def curate_bids(normalized: DataFrame) -> DataFrame:
    """Return the curated rows that have a ``bid_id``.

    ``bid_id`` is filtered rather than rewritten, so a join on it can reuse the existing partitioning.
    """
    string_columns = [
        name for name in columns_of_type(normalized.schema, STRING) if name != "bid_id"
    ]
    valid_rows = normalized.where(_nullify_missing_markers("bid_id").isNotNull())
    return valid_rows.withColumns(
        {name: _nullify_missing_markers(name) for name in string_columns}
    )
