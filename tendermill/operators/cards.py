"""Extract raw listings (one per card) and crawl pagination state from parsed listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    replace,
    when,
    zeroifnull,
)

from tendermill.functions.numbers import extract_digits
from tendermill.functions.text import (
    MISSING_PLACEHOLDER,
    buyer_of,
    split_and_trim,
    strip,
    remove_substrings,
)
from tendermill.operators.ordered import running_max, running_min, ordered, running_sum
from tendermill.operators.shaping import alias_columns, union_by_name

CARD_ORDER = ("page_id", "card_no")
PAGES_PER_BATCH = 3


def _coalesce_or_absent(*cols: Column | str) -> Column:
    return coalesce(*cols, lit(MISSING_PLACEHOLDER))


def _strip_label(col_name: str, label: str) -> Column:
    return strip(remove_substrings(col(col_name), label))


def extract_card_listings(listing_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one raw listing per card.

    Each row includes the card's nullable ``result_url`` and its page's run ID, capture time and ``extra_cols``.
    """
    page_cols = ("run_id", "captured_at", *extra_cols)
    cards = listing_pages.select("page_id", *page_cols, posexplode("cards")).selectExpr(
        "page_id", "pos + 1 AS card_no", *page_cols, "col.*"
    )
    tooltip = nullif("items_tooltip", lit(""))
    category = strip(
        _coalesce_or_absent(
            tooltip, "items_anchor", _strip_label("items_line", "Items:")
        )
    )
    address = _coalesce_or_absent(
        "address", _strip_label("address_column", "Department Name And Address:")
    )
    department = replace(address, lit("\n"), lit(" / "))
    listing_cols = alias_columns(
        bid_id=_coalesce_or_absent("bid_id"),
        bid_link=_coalesce_or_absent("bid_link"),
        item_category=category,
        items=split_and_trim(category, ","),
        quantity=zeroifnull(extract_digits(col("quantity_line")).try_cast("long")),
        department=department,
        buyer_name=buyer_of(department),
        start_date=_coalesce_or_absent("start_date"),
        end_date=_coalesce_or_absent("end_date"),
        bid_status=_coalesce_or_absent(
            _strip_label("status_line", "Status:"), "status_badge"
        ),
    )
    return cards.select(*CARD_ORDER, *listing_cols, "result_url", *page_cols)


def extract_card_ids(pages: DataFrame, cards: Column) -> DataFrame:
    """Return only the ``page_id``, ``card_no`` and ``bid_id`` columns of ``extract_card_listings``.

    The outer explode stops Spark from pushing down a filter on the pages, so other consumers can reuse the upstream
    computation.
    """
    exploded = pages.select("page_id", posexplode_outer(cards["bid_id"])).where(
        "pos IS NOT NULL"
    )
    return exploded.select(
        "page_id",
        *alias_columns(card_no=col("pos") + 1, bid_id=_coalesce_or_absent("col")),
    )


def extract_card_links(pages: DataFrame, cards: Column) -> DataFrame:
    """Like ``extract_card_ids``, but return ``result_url`` instead of ``bid_id`` and drop cards without one."""
    exploded = pages.select("page_id", posexplode_outer(cards["result_url"])).where(
        "col IS NOT NULL"
    )
    return exploded.selectExpr("page_id", "pos + 1 AS card_no", "col AS result_url")


def pages_without_cards(listing_pages: DataFrame) -> DataFrame:
    """Return listing pages with no cards in any known layout, which indicates a failed capture."""
    failed = listing_pages.where("size(cards) = 0")
    return failed.selectExpr(
        "page_id", "run_id", "captured_at", "array('no_cards') AS errors"
    )


def with_detail_pages(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``detail_page_id`` (the next capture of each card's ``result_url``) and ``link_state``.

    Cards and captures are unioned and scanned per URL from newest to oldest. This avoids the row explosion that a
    join would cause for a URL that is both listed and captured many times.
    """
    captures = (
        pages.where("page_kind = 'detail'")
        .selectExpr("url AS result_url", "page_id")
        .distinct()
    )
    events = union_by_name([cards, captures.withColumn("capture_id", col("page_id"))])
    newest_first = ordered(events, ["result_url"], [desc("page_id")])
    linked = newest_first.with_preceding(
        detail_page_id=running_min("capture_id")
    ).rows.where("capture_id IS NULL")
    link_state = when(isnull("result_url"), "no_link").when(
        isnull("detail_page_id"), "not_captured"
    )
    return linked.drop("capture_id").withColumn(
        "link_state", link_state.otherwise("linked")
    )


def page_states(listing_pages: DataFrame) -> DataFrame:
    """Return each listing page's page number, card count, next-page flag and load status."""

    def parse_page_number(col_name: str) -> Column:
        digits = extract_digits(col(col_name))
        return when(length(digits).between(1, 9), digits.cast("int"))

    return listing_pages.select("page_id", "run_id", "controls.*").select(
        "page_id",
        "run_id",
        coalesce(
            parse_page_number("current_page"), parse_page_number("active_page"), lit(1)
        ).alias("page_no"),
        "card_count",
        expr(
            "size(next_classes) > 0 AND NOT contains(array_join(next_classes, ' '), 'disabled') AS has_next"
        ),
        expr("has_logo AND has_filters AS is_ready"),
        expr("contains(coalesce(title, ''), 'Bid') AS title_ok"),
    )


def assign_page_batches(
    states: DataFrame, max_pages: int = PAGES_PER_BATCH
) -> DataFrame:
    """Batch each run's pages in order, skipping those at or below the highest page number seen so far."""
    is_skipped = col("page_no") <= zeroifnull("resume_page")
    scan = (
        ordered(states.select("page_id", "run_id", "page_no"), ["run_id"], ["page_id"])
        .with_preceding(resume_page=running_max("page_no"))
        .with_preceding(pages_taken=running_sum((~is_skipped).cast("int")))
    )
    batch_no = when(~is_skipped, floor(col("pages_taken") / max_pages) + 1).cast("int")
    return scan.rows.select(
        "page_id",
        "run_id",
        "page_no",
        *alias_columns(
            resume_page=zeroifnull("resume_page"),
            is_skipped=is_skipped,
            batch_no=batch_no,
        ),
    )
