"""Derive a bid's vendor evaluations and winner from its technical and financial seller tables.

There are two winner rules. Evaluations award the *first* seller ranked L1, while results use the *last*.
The two disagree when L1 is tied, which the integrity checks report.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import parse_quote, parse_result_price
from tendermill.functions.text import (
    MISSING_PLACEHOLDER,
    first_line,
    fill_missing_text,
    strip,
)
from tendermill.operators.dedup import drop_exact_duplicates
from tendermill.operators.joins import with_group_totals
from tendermill.operators.pricing import WINNING_RANK
from tendermill.operators.shaping import alias_columns, union_by_name

ROW_KEY = ("capture_id", "row_pos")


def is_qualified_status(status: Column, strict: bool = False) -> Column:
    """Return whether a technical status counts as qualified.

    The default substring match, used for the stored ``technically_qualified``, also accepts "Disqualified" and
    "Not Qualified". With ``strict`` the whole status must equal "qualified", ignoring case.
    """
    status_lower = lower(status)
    return status_lower == "qualified" if strict else status_lower.contains("qualified")


def captured_sellers(technical_rows: DataFrame, financial_rows: DataFrame) -> DataFrame:
    """Union and deduplicate the named rows of both captured tables, in the schema that ``merge_sellers`` expects."""
    common_columns = (*ROW_KEY, "bid_id", "seller_name")
    raw_rows = union_by_name(
        [
            technical_rows.selectExpr(
                *common_columns, "false AS financially_qualified", "tech_status"
            ),
            financial_rows.selectExpr(
                *common_columns,
                "true AS financially_qualified",
                "price_text",
                "rank_text",
            ),
        ]
    )
    name = col("seller_name")
    sellers = raw_rows.where(~strip(name).isin("", MISSING_PLACEHOLDER)).select(
        *ROW_KEY,
        "financially_qualified",
        "bid_id",
        first_line(name).alias("seller_name"),
        fill_missing_text(strip(col("tech_status"))).alias("tech_status"),
        parse_quote(col("price_text")).alias("quoted_price"),
        fill_missing_text(first_line(col("rank_text"))).alias("rank"),
    )
    return drop_exact_duplicates(sellers, [*ROW_KEY, "financially_qualified"])


def merge_sellers(
    sellers: DataFrame,
    bid_key: str,
    with_aggregates: Callable[..., DataFrame] = with_group_totals,
    strict_status: bool = False,
) -> DataFrame:
    """Return one evaluation per financial row, and one per technical row whose seller has no financial row.

    ``sellers`` holds the rows of both tables, distinguished by ``financially_qualified`` and ordered by
    ``row_pos``. Names match case-insensitively, and a financial row takes the status of its last technical match.
    ``with_aggregates`` adds group aggregates to each row; the default handles groups of any size.
    """
    is_financial = col("financially_qualified")
    position = col("row_pos")
    keyed = sellers.withColumn("_seller", lower("seller_name"))
    l1_position = when(is_financial & (col("rank") == WINNING_RANK), position)
    with_winner = with_aggregates(
        keyed, [bid_key], _winner=min_by("_seller", l1_position)
    )
    matched = with_aggregates(
        with_winner,
        [bid_key, "_seller"],
        _status=max_by("tech_status", when(~is_financial, position)),
        _has_quote=bool_or(is_financial),
    )
    remarks = when(
        is_financial, coalesce("_status", lit(MISSING_PLACEHOLDER))
    ).otherwise(col("tech_status"))
    evaluation_round = (
        when(~is_financial, "Technical")
        .when(isnull("_status"), "Financial")
        .otherwise("Both")
    )
    evaluations = matched.where("financially_qualified OR NOT _has_quote").withColumns(
        {
            "vendor_name": col("seller_name"),
            "vendor_rank": coalesce("rank", lit(MISSING_PLACEHOLDER)),
            "quoted_price": zeroifnull("quoted_price"),
            "technically_qualified": is_qualified_status(remarks, strict_status),
            "remarks": remarks,
            "evaluation_round": evaluation_round,
            "awarded_flag": expr("financially_qualified AND _seller <=> _winner"),
        }
    )
    return evaluations.drop(
        "_seller",
        "_winner",
        "_status",
        "_has_quote",
        "seller_name",
        "rank",
        "tech_status",
    )


def choose_winner(last_l1: Column, first_with_l1: Column, first_row: Column) -> Column:
    """Return the winning seller of a result, with the ``winner_rule`` that selected it.

    The candidates are structs with a ``seller_name``. In priority order: the last row ranked exactly L1, if its
    name is not empty; the first row whose rank contains L1, which also matches L10; and the first row overall.
    """
    return coalesce(
        when(last_l1["seller_name"] != "", last_l1).withField(
            "winner_rule", lit("last_l1")
        ),
        first_with_l1.withField("winner_rule", lit("contains_l1")),
        first_row.withField("winner_rule", lit("first_row")),
    )


def captured_winners(financial_rows: DataFrame) -> DataFrame:
    """Return the winning row and awarded value of each capture. Prices do not affect which row wins."""
    position, rank = col("row_pos"), col("rank")
    name = coalesce(first_line(col("seller_name")), lit("")).alias("seller_name")
    sellers = financial_rows.select(
        *ROW_KEY,
        first_line(col("rank_text")).alias("rank"),
        struct("row_pos", "bid_id", name, "price_text").alias("seller"),
    )
    winner = choose_winner(
        max_by("seller", when(rank == WINNING_RANK, position)),
        min_by("seller", when(rank.contains(WINNING_RANK), position)),
        min_by("seller", position),
    )
    winners = (
        sellers.groupBy("capture_id")
        .agg(winner.alias("winner"))
        .select("capture_id", "winner.*")
    )
    price = parse_result_price(col("price_text"))
    return winners.select(
        *ROW_KEY,
        "bid_id",
        *alias_columns(winner_name=col("seller_name"), awarded_value=price),
        "winner_rule",
    )


def compare_price_parsers(financial_rows: DataFrame) -> DataFrame:
    """Parse each price with the evaluation and result parsers, flagging positive prices the latter reads as zero."""
    price_text = col("price_text")
    prices = financial_rows.select(
        *ROW_KEY,
        *alias_columns(
            quoted_price=parse_quote(price_text),
            narrow_price=parse_result_price(price_text),
        ),
    )
    return prices.distinct().withColumn(
        "is_lost", expr("quoted_price > 0 AND narrow_price = 0")
    )
