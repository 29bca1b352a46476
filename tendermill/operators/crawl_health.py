"""Crawl health monitoring: per-run metrics and match statistics for the selector catalogue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    zeroifnull,
)

from tendermill.functions.dates import truncate_to_month
from tendermill.functions.numbers import percent, rounded_ratio, total
from tendermill.operators.joins import broadcast_catalogue, lookup
from tendermill.operators.pricing import with_flag_count
from tendermill.operators.shaping import conform_to_schema, alias_columns, union_by_name
from tendermill.schemas import LONG, PERCENT, STRING, struct

SAMPLE_COUNT = 5
SAMPLE_LENGTH = 50

_TARGET_KEY = ("page_kind", "target_name")
_RUN_FIELDS = struct(run_id=LONG, listing_pages=LONG, new_bids=LONG)
_DETAIL_COUNT_FIELDS = struct(vendor_rows=LONG, malformed_rows=LONG, anomaly_flags=LONG)

RUN_COUNTS_SCHEMA = struct(
    _RUN_FIELDS, struct(cards=LONG, failures=LONG), _DETAIL_COUNT_FIELDS
)
RUN_METRICS_SCHEMA = struct(
    _RUN_FIELDS,
    struct(duplicates_skipped=LONG, failures=LONG),
    _DETAIL_COUNT_FIELDS,
    success_pct=PERCENT,
)
LEDGER_SCHEMA = struct(
    run_id=LONG, dataset=STRING, fate=STRING, record_count=LONG, page_count=LONG
)


def sum_run_counts(*partial_counts: DataFrame) -> DataFrame:
    """Sum counts into one ``RUN_COUNTS_SCHEMA`` row per run. They are additive, so each batch can store its own."""
    counts = conform_to_schema(union_by_name(partial_counts), RUN_COUNTS_SCHEMA)
    return counts.groupBy("run_id").agg(
        *[total(name).alias(name) for name in counts.columns[1:]]
    )


def listing_page_counts(listing_pages: DataFrame, new_cards: DataFrame) -> DataFrame:
    """Return run counts for listing pages. A new card's link is a failure until ``detail_page_counts`` offsets it."""
    page_counts = listing_pages.selectExpr(
        "run_id",
        "1 AS listing_pages",
        "size(cards) AS cards",
        "int(size(cards) = 0) AS failures",
    )
    card_counts = new_cards.selectExpr(
        "run_id", "1 AS new_bids", "int(result_url IS NOT NULL) AS failures"
    )
    return union_by_name([page_counts, card_counts])


def detail_page_counts(links: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Attribute detail page counts to the runs that linked to them; ``links`` has ``new_cards`` per run and page."""
    by_page = with_flag_count(evaluations).groupBy(
        col("page_id").alias("detail_page_id")
    )
    page_counts = by_page.agg(
        count_if("is_valid").alias("vendor_rows"),
        count_if(~col("is_valid")).alias("malformed_rows"),
        F.max("flag_count").alias("anomaly_flags"),
    )
    followed = lookup(
        links.where("detail_page_id IS NOT NULL AND new_cards > 0"),
        page_counts,
        "detail_page_id",
        "left",
    )
    return followed.selectExpr(
        "run_id",
        "-new_cards AS failures",
        *[f"new_cards * {n} AS {n}" for n in _DETAIL_COUNT_FIELDS.names],
    )


def run_figures(*partial_counts: DataFrame) -> DataFrame:
    """Compute per-run metrics: pages, new and skipped cards, failures, and detail page counts for the new cards."""
    success_pct = rounded_ratio(
        col("new_bids"), expr("new_bids + failures"), factor=100
    )
    return sum_run_counts(*partial_counts).select(
        "run_id",
        "listing_pages",
        "new_bids",
        expr("cards - new_bids AS duplicates_skipped"),
        "failures",
        *_DETAIL_COUNT_FIELDS.names,
        coalesce(success_pct, lit(100)).alias("success_pct"),
    )


def run_metrics(
    listing_pages: DataFrame, new_cards: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Compute ``run_figures`` in a single batch. ``new_cards`` must include ``detail_page_id``."""
    links = new_cards.withColumn("new_cards", lit(1))
    return run_figures(
        listing_page_counts(listing_pages, new_cards),
        detail_page_counts(links, evaluations),
    )


def ledger_entries(records: DataFrame, dataset: str) -> DataFrame:
    """Aggregate records by run and ``fate`` into ``LEDGER_SCHEMA`` rows. Entries for different pages are additive."""
    grouped = records.groupBy("run_id", lit(dataset).alias("dataset"), "fate")
    return grouped.agg(
        *alias_columns(record_count=count("*"), page_count=count_distinct("page_id"))
    )


def links_to_recrawl(
    cards: DataFrame, pages: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the result links with no valid result in any capture, whether taken before or after their cards."""
    detail_urls = (
        pages.where("page_kind = 'detail'")
        .selectExpr("page_id", "url AS result_url")
        .distinct()
    )
    captures = detail_urls.join(
        results.select("page_id", "is_valid", "errors"), "page_id"
    )
    listed_urls = cards.where("result_url IS NOT NULL").select(
        "result_url", "captured_at"
    )
    links = (
        union_by_name([listed_urls, captures])
        .groupBy("result_url")
        .agg(
            count("captured_at").alias("times_listed"),
            F.min("captured_at").alias("first_listed"),
            count("page_id").alias("times_captured"),
            coalesce(max_by("errors", "page_id"), lit(["not_captured"])).alias(
                "errors"
            ),
            count_if("is_valid").alias("successes"),
        )
    )
    return links.where("times_listed > 0 AND successes = 0").drop("successes")


def _selector_matches(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return one row per matching element and selector pair."""
    attributes = pages.select(
        "page_id", "page_kind", "captured_at", inline("attributes")
    )
    match_condition = r"""contains(value, attr_value) AND CASE match_kind
        WHEN 'equals' THEN value = attr_value
        WHEN 'word' THEN array_contains(regexp_extract_all(value, r'\S+', 0), attr_value)
        WHEN 'contains' THEN true
    END"""
    return attributes.join(
        broadcast_catalogue(selectors), ["page_kind", "tag_name", "attr_name"]
    ).where(match_condition)


def _page_count() -> Column:
    """Count all pages in a group. Counting a parsed column reuses the parse, which ``count(*)`` would run again."""
    return count("attributes")


def selector_hits(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Count pages tested, pages matched and elements matched per selector, with its first matches as samples."""
    matches = _selector_matches(pages, selectors)
    page_counts = pages.groupBy("page_kind").agg(_page_count().alias("pages_tested"))
    match_counts = matches.groupBy("selector_id").agg(
        *alias_columns(pages_matched=count_distinct("page_id"), match_count=count("*"))
    )
    # The row number limit is pushed below the shuffle, so each task emits at most five rows per selector.
    row_number = F.row_number().over(
        Window.partitionBy("selector_id").orderBy("page_id", "element_no")
    )
    samples = (
        matches.select("selector_id", "sample", row_number.alias("place"))
        .where(col("place") <= SAMPLE_COUNT)
        .groupBy("selector_id")
        .agg(expr("sort_array(collect_list(struct(place, sample))).sample AS samples"))
    )
    joined = selectors.join(page_counts, "page_kind", "left").join(
        match_counts, "selector_id", "left"
    )
    return joined.join(samples, "selector_id", "left").select(
        "selector_id",
        "target_name",
        *[
            zeroifnull(name).alias(name)
            for name in ("pages_tested", "pages_matched", "match_count")
        ],
        coalesce("samples", array()).alias("samples"),
    )


def layout_drift(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Count the pages matched by the first-choice selector, only by a fallback, or by none, per target and month."""
    is_first_choice = col("try_order") == F.min("try_order").over(
        Window.partitionBy(*_TARGET_KEY)
    )
    month = truncate_to_month("captured_at").alias("month")
    match_counts = (
        _selector_matches(pages, selectors.withColumn("first_choice", is_first_choice))
        .groupBy("page_id", *_TARGET_KEY, month)
        .agg(bool_or("first_choice").alias("first_choice"))
        .groupBy(*_TARGET_KEY, "month")
        .agg(
            *alias_columns(
                first_choice_pages=count_if("first_choice"), matched=count("*")
            )
        )
    )
    page_counts = pages.groupBy("page_kind", month).agg(_page_count().alias("pages"))
    targets = page_counts.join(selectors.select(*_TARGET_KEY).distinct(), "page_kind")
    return (
        targets.join(match_counts, [*_TARGET_KEY, "month"], "left")
        .fillna(0)
        .select(
            *_TARGET_KEY,
            "month",
            "pages",
            "first_choice_pages",
            expr("matched - first_choice_pages AS fallback_pages"),
            expr("pages - matched AS unmatched_pages"),
            percent(expr("pages - first_choice_pages"), col("pages")).alias(
                "drift_pct"
            ),
        )
    )
