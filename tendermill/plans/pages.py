"""Data extraction from captured pages, and crawl health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.jobs.ingest import parse_linked_detail_pages, new_cards
from tendermill.operators import cards, crawl_health, details
from tendermill.operators.joins import collect_catalogue
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.schemas import LISTINGS
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.pages import (
    CONTROLS_EXTRACTOR,
    DETAIL_EXTRACTORS,
    ID_CANDIDATES_EXTRACTOR,
    LABELLED_VALUES_EXTRACTOR,
    PANELS_EXTRACTOR,
    PageExtractor,
    build_attributes_extractor,
    build_cards_extractor,
    filter_pages_by_kind,
    parse_pages,
)
from tendermill.sources.tables import read_table, spread, write_table
from tendermill.workspace import materialize, new_temp_path


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portal_pages")


def _synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "header_synonyms")


def _load_parsed_pages(
    spark: SparkSession, data_dir: str, kind: str, *extractors: PageExtractor
) -> DataFrame:
    return parse_pages(
        filter_pages_by_kind(_load_pages(spark, data_dir), kind), *extractors
    )


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract a raw listing from each card on the listing pages, and quarantine pages without cards."""
    pages = materialize(
        _load_parsed_pages(
            spark, data_dir, "listing", build_cards_extractor(settings.origin)
        )
    )
    write_table(
        cards.pages_without_cards(pages),
        output_dir or new_temp_path(spark, "extracted"),
        "quarantined_pages",
    )
    return cards.extract_card_listings(pages).drop(
        "result_url", "run_id", "captured_at"
    )


def link_detail_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each card to the captured page for its result link, or give the reason there is no match."""
    listings = cards.extract_card_listings(
        _load_parsed_pages(
            spark, data_dir, "listing", build_cards_extractor(settings.origin)
        )
    )
    links = listings.select(*cards.CARD_ORDER, "bid_id", "result_url")
    return cards.with_detail_pages(links, _load_pages(spark, data_dir))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's number and card count, whether it has a next page and whether it had loaded."""
    return cards.page_states(
        _load_parsed_pages(spark, data_dir, "listing", CONTROLS_EXTRACTOR)
    )


def plan_page_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's listing pages into batches of three with resume points, skipping already processed pages."""
    return cards.assign_page_batches(page_metadata(spark, data_dir))


def extract_bid_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the bid id and the raw labelled status, dates and buyer from each detail page."""
    return details.bid_details(
        _load_parsed_pages(
            spark,
            data_dir,
            "detail",
            ID_CANDIDATES_EXTRACTOR,
            LABELLED_VALUES_EXTRACTOR,
        ),
        settings.id_pattern,
    )


def extract_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract both seller lists, the winner and the awarded value from each detail page, with a validity flag."""
    return details.extract_page_results(
        _load_parsed_pages(spark, data_dir, "detail", *DETAIL_EXTRACTORS), settings
    ).select(
        "page_id",
        "bid_id",
        "technical_sellers",
        "financial_sellers",
        "winner_name",
        "awarded_value",
        "is_valid",
    )


def map_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each seller table header to its field. A null field means the header needs a synonym."""
    return details.header_fields(
        _load_parsed_pages(spark, data_dir, "detail", PANELS_EXTRACTOR),
        _synonyms(spark, data_dir),
    )


def extract_seller_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the technical and financial table rows that have a seller name, mapping cells to fields by header."""
    pages = _load_parsed_pages(spark, data_dir, "detail", PANELS_EXTRACTOR)
    return cast_decimals_to_double(
        details.seller_rows(
            pages, _synonyms(spark, data_dir), strict_status=settings.strict_status
        )
    )


def extract_evaluations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract vendor evaluations from each detail page, with award flag, price gaps, anomaly flags and validity."""
    pages = _load_parsed_pages(spark, data_dir, "detail", *DETAIL_EXTRACTORS)
    evaluations = details.page_evaluations(pages, _synonyms(spark, data_dir), settings)
    return cast_decimals_to_double(
        evaluations.drop("captured_at", "errors", "warnings")
    )


def ingest_run_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the records each crawl run would add to the stored tables, along with its duplicates and failures."""
    pages = _load_pages(spark, data_dir)
    listing_pages = materialize(
        _load_parsed_pages(
            spark, data_dir, "listing", build_cards_extractor(settings.origin)
        )
    )
    new_listings = new_cards(listing_pages, read_table(spark, data_dir, LISTINGS.name))
    linked = materialize(
        cards.with_detail_pages(
            new_listings.select("page_id", "run_id", "result_url"), pages
        )
    )
    evaluations = details.page_evaluations(
        parse_linked_detail_pages(pages, linked), _synonyms(spark, data_dir), settings
    )
    return cast_decimals_to_double(
        crawl_health.run_metrics(listing_pages, linked, evaluations)
    )


def recrawl_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return result links to recrawl because they have no usable capture, with the latest failure reason."""
    listings = cards.extract_card_listings(
        _load_parsed_pages(
            spark, data_dir, "listing", build_cards_extractor(settings.origin)
        )
    )
    results = details.extract_page_results(
        _load_parsed_pages(spark, data_dir, "detail", *DETAIL_EXTRACTORS), settings
    )
    return crawl_health.links_to_recrawl(
        listings, _load_pages(spark, data_dir), results
    )


def _load_audit_inputs(
    spark: SparkSession, data_dir: str, sample_length: int
) -> tuple[DataFrame, DataFrame]:
    selectors = read_table(spark, data_dir, "page_selectors")
    selector_rows = collect_catalogue(
        selectors.select("tag_name", "attr_name", "attr_value")
    )
    return (
        parse_pages(
            spread(_load_pages(spark, data_dir)),
            build_attributes_extractor(selector_rows, sample_length),
        ),
        selectors,
    )


def selector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per catalogued selector, with sample text, to identify stale or overly broad selectors."""
    return crawl_health.selector_hits(
        *_load_audit_inputs(spark, data_dir, crawl_health.SAMPLE_LENGTH)
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of pages where a target's usual selector failed, to detect site redesigns early."""
    return cast_decimals_to_double(
        crawl_health.layout_drift(*_load_audit_inputs(spark, data_dir, sample_length=0))
    )
