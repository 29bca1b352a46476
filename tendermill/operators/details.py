"""Extract bid attributes, results and vendor evaluations from parsed detail pages.

Results read the seller tables by column position and keep them nested. Evaluations read them by header,
so they tolerate reordered columns.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_substr,
    row_number,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tendermill.functions.numbers import parse_quote, parse_result_price
from tendermill.functions.text import (
    MISSING_PLACEHOLDER,
    BID_ID_PATTERN,
    first_line,
    null_if_in,
    fill_missing_text,
    strip,
    remove_substrings,
)
from tendermill.operators import pricing
from tendermill.operators.evaluation import (
    choose_winner,
    merge_sellers,
    is_qualified_status,
)
from tendermill.operators.joins import collect_catalogue
from tendermill.operators.shaping import alias_columns
from tendermill.operators.validate import judge_evaluations, validate_raw_results
from tendermill.schemas import MEASURED_EVALUATIONS
from tendermill.settings import DEFAULTS, Settings

# The label of each bid attribute on a detail page, and the heading that precedes the bid id.
FACT_LABELS = {
    "bid_status": "Bid Status",
    "bid_validity": "Bid Validity",
    "start_date": "Bid Start Date",
    "end_date": "Bid End Date",
    "opening_date": "Bid Opening Date",
    "contract_duration": "Contract Duration",
    "ministry": "Ministry",
    "department": "Department",
    "organisation": "Organisation",
    "office": "Office",
}
DETAILS_HEADING = "1. BID DETAILS -"

# Table rows with fewer cells are notices, not sellers.
MIN_SELLER_CELLS = 4

_HEADER_COLUMNS = (
    "page_id",
    "panel",
    "pos + 1 AS column_no",
    "col AS header",
    "fields[pos] AS field_name",
)


def _extract_fact(name: str) -> Column:
    values = expr(
        f"filter(labelled, fact -> contains(fact.label, '{FACT_LABELS[name]}')).value"
    )
    return fill_missing_text(get(values, 0)).alias(name)


def _result_bid_id(id_pattern: str) -> Column:
    heading = coalesce(
        *[
            null_if_in(get("id_places", index), ("", MISSING_PLACEHOLDER))
            for index in (0, 1)
        ]
    )
    matched_id = regexp_substr(heading, lit(id_pattern))
    return coalesce(
        matched_id,
        strip(remove_substrings(heading, DETAILS_HEADING)),
        lit(MISSING_PLACEHOLDER),
    )


def _evaluation_bid_id(id_pattern: str) -> Column:
    return fill_missing_text(
        regexp_extract(array_join("id_places", "\n"), id_pattern, 0)
    )


def bid_details(detail_pages: DataFrame, id_pattern: str = BID_ID_PATTERN) -> DataFrame:
    """Extract each page's attributes, result bid id and evaluation bid id; the latter must match ``id_pattern``."""
    id_columns = alias_columns(
        bid_id=_result_bid_id(id_pattern),
        evaluation_bid_id=_evaluation_bid_id(id_pattern),
    )
    return detail_pages.select("page_id", *id_columns, *map(_extract_fact, FACT_LABELS))


def _seller_cells(panel: str) -> Column:
    rows_sql = f"flatten(filter(panels, found -> found.panel = '{panel}').rows)"
    return expr(f"filter({rows_sql}, cells -> size(cells) >= {MIN_SELLER_CELLS})")


def _seller(cells: Column, **extra_fields: Column) -> Column:
    serial_no = when(
        cells[0].rlike(r"\A[0-9]{1,18}\z"), cells[0].cast("long")
    ).otherwise(0)
    return struct(
        *alias_columns(s_no=serial_no, seller_name=first_line(cells[1]), **extra_fields)
    )


def _technical_seller(cells: Column) -> Column:
    status = coalesce(get(cells, 4), lit(MISSING_PLACEHOLDER))
    return _seller(
        cells, participated_on=cells[2], mse_mii_status=cells[3], status=status
    )


def _financial_seller(cells: Column, price_marks: Sequence[str] | None) -> Column:
    rank = coalesce(first_line(get(cells, 4)), lit(MISSING_PLACEHOLDER))
    return _seller(
        cells,
        offered_item=cells[2],
        total_price=parse_result_price(cells[3], price_marks),
        rank=rank,
    )


def extract_page_results(
    detail_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract and validate one nested raw result per page."""

    def parse_financial_seller(cells: Column) -> Column:
        return _financial_seller(cells, settings.result_price_marks)

    extracted = detail_pages.select(
        "page_id",
        "captured_at",
        _result_bid_id(settings.id_pattern).alias("bid_id"),
        *map(_extract_fact, FACT_LABELS),
        transform(_seller_cells("technical"), _technical_seller).alias(
            "technical_sellers"
        ),
        transform(_seller_cells("financial"), parse_financial_seller).alias(
            "financial_sellers"
        ),
    )
    sellers = col("financial_sellers")
    winner = choose_winner(
        try_element_at(
            F.filter(sellers, lambda seller: seller["rank"] == pricing.WINNING_RANK),
            lit(-1),
        ),
        get(
            F.filter(
                sellers, lambda seller: seller["rank"].contains(pricing.WINNING_RANK)
            ),
            0,
        ),
        get(sellers, 0),
    )
    results = extracted.withColumn("winner", winner).selectExpr(
        "* EXCEPT (winner)",
        "coalesce(winner.seller_name, '') AS winner_name",
        "zeroifnull(winner.total_price) AS awarded_value",
        "bid_id AS bid_number",
    )
    return validate_raw_results(results)


def _map_table_headers(
    detail_pages: DataFrame, synonyms: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per panel, with ``fields`` holding the field name mapped to each of its ``headers``.

    From left to right, each header maps to the first unassigned field with a synonym that the header contains.
    """
    sorted_synonyms = sorted(
        collect_catalogue(synonyms),
        key=lambda synonym: (synonym.field_order, synonym.synonym_id),
    )
    catalogue = from_json(
        lit(json.dumps([synonym.asDict() for synonym in sorted_synonyms])),
        "array<struct<panel: string, fragment: string, field_name: string>>",
    )

    def assign_field(assigned: Column, header: Column) -> Column:
        def is_match(synonym: Column) -> Column:
            is_unassigned = array_position(assigned, synonym["field_name"]) == 0
            return (
                (synonym["panel"] == col("panel"))
                & header.contains(synonym["fragment"])
                & is_unassigned
            )

        return array_append(
            assigned, get(F.filter(catalogue, is_match), 0)["field_name"]
        )

    tables = detail_pages.select("page_id", *extra_columns, "panels").selectExpr(
        "* EXCEPT (panels)", "inline(panels)"
    )
    return tables.withColumn(
        "headers", transform("headers", lambda header: lower(header))
    ).withColumn(
        "fields", F.aggregate("headers", array().cast("array<string>"), assign_field)
    )


def header_fields(detail_pages: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Return one row per table header with its mapped field, or null if no unassigned field matches."""
    headers = _map_table_headers(detail_pages, synonyms).select(
        "page_id", "panel", "fields", posexplode("headers")
    )
    return headers.selectExpr(*_HEADER_COLUMNS)


def table_columns(detail_pages: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Like ``header_fields``, adding ``captured_at`` and each column's non-empty ``cells``; omits empty columns."""
    headers = _map_table_headers(detail_pages, synonyms, "captured_at").select(
        "*", posexplode("headers")
    )
    return headers.selectExpr(
        *_HEADER_COLUMNS,
        "captured_at",
        "filter(transform(rows, row -> get(row, pos)), cell -> cell != '') AS cells",
    ).where("size(cells) > 0")


def seller_rows(
    detail_pages: DataFrame,
    synonyms: DataFrame,
    *extra_columns: Column | str,
    strict_status: bool = False,
) -> DataFrame:
    """Return one row per named seller in each panel, read by header. ``extra_columns`` adds page-level columns."""

    def get_cell(field: str, cells: Column | str = "cells") -> Column:
        return fill_missing_text(
            get(cells, expr(f"int(array_position(fields, '{field}')) - 1"))
        )

    tables = _map_table_headers(detail_pages, synonyms, *extra_columns).drop("headers")
    named_rows = F.filter(
        "rows", lambda cells: get_cell("seller_name", cells) != MISSING_PLACEHOLDER
    )
    rows = tables.select("*", posexplode(named_rows).alias("pos", "cells"))
    is_technical = col("panel") == "technical"
    columns = {
        "row_pos": col("pos") + 1,
        "seller_name": first_line(get_cell("seller_name")),
        "participated_on": when(is_technical, get_cell("participated_on")),
        "mse_mii_status": when(is_technical, get_cell("mse_mii_status")),
        "tech_status": when(is_technical, get_cell("tech_status")),
        "technically_qualified": when(
            is_technical, is_qualified_status(get_cell("tech_status"), strict_status)
        ),
        "offered_item": when(~is_technical, get_cell("offered_item")),
        "quoted_price": when(~is_technical, parse_quote(col("price_text"))),
        "rank": when(~is_technical, first_line(get_cell("rank"))),
    }
    with_price_text = rows.withColumn("price_text", get_cell("quoted_price"))
    return with_price_text.withColumns(columns).drop(
        "rows", "fields", "pos", "cells", "price_text"
    )


def _with_page_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates. A window is safe and needs no shuffle, as a page's rows all come from one input row."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def page_evaluations(
    detail_pages: DataFrame, synonyms: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each page's merged and validated evaluations with price metrics, numbered by ``row_no``.

    Each page is treated as a separate bid, so two captures of a bid are never mistaken for duplicate prices.
    """
    bid_columns = (
        _evaluation_bid_id(settings.id_pattern).alias("bid_id"),
        _extract_fact("bid_status"),
        "captured_at",
    )
    sellers = seller_rows(detail_pages, synonyms, *bid_columns).withColumn(
        "financially_qualified", col("panel") == "financial"
    )
    with_price_stats = _with_page_totals(
        merge_sellers(sellers, "page_id", _with_page_totals, settings.strict_status),
        ["page_id"],
        **pricing.price_aggregates(),
        prices=collect_set(pricing.priced_quote()),
        has_winning_rank=pricing.has_winning_rank(),
    ).withColumn("has_tie", size("prices") < col("vendor_count"))
    page_window = Window.partitionBy("page_id").orderBy(
        desc("financially_qualified"), "row_pos"
    )
    return (
        with_price_stats.withColumn("row_no", row_number().over(page_window))
        .transform(pricing.with_price_measures)
        .transform(pricing.with_anomaly_flags, settings.limits)
        .transform(pricing.with_quote_gaps)
        .select("page_id", "row_no", "captured_at", *MEASURED_EVALUATIONS.record.names)
        .transform(judge_evaluations)
    )
