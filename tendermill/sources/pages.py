"""Parse captured portal pages into rows of raw text fields.

Python only locates the elements on a page, in each of the portal's known layouts. Parsing, mapping and casting
the extracted values is left to Spark, in ``operators.cards`` and ``operators.details``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructType

from tendermill.operators.dedup import drop_exact_duplicates
from tendermill.schemas import (
    BOOLEAN,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    struct,
)
from tendermill.sources.documents import read_documents, register_pickle_by_value
from tendermill.sources.markup import Element, parse_html
from tendermill.sources.tables import spread

register_pickle_by_value(__name__)

# The portal's href fragments and detail page panel IDs.
DOCUMENT_LINKS = ("showbidDocument", "showBidDocument")
RESULT_LINKS = ("getBidResultView", "getSinglePacketResultView")
PANEL_IDS = {"technical": "collapseTwo", "financial": "collapseThree"}


class PageExtractor(NamedTuple):
    """An output column's name and data type, and the function that extracts it from a page's root element."""

    name: str
    kind: DataType
    read: Callable[[Element], object]


def _find_by_class(scope: Element, tag: str, *class_names: str) -> list[Element]:
    return [
        element
        for element in scope.below(tag)
        if set(class_names) <= set(element.attrs.get("class", "").split())
    ]


def _find_by_attribute(
    scope: Element, tag: str, attribute: str, *fragments: str
) -> list[Element]:
    candidates = scope.below(tag)
    return [
        element
        for element in candidates
        if any(fragment in element.attrs.get(attribute, "") for fragment in fragments)
    ]


def _find_descendants(scopes: Iterable[Element], tag: str) -> list[Element]:
    return [element for scope in scopes for element in scope.below(tag)]


def _first_text(elements: Iterable[Element]) -> str | None:
    return next((element.text for element in elements), None)


def _resolve_link(anchors: list[Element], base_url: str) -> str | None:
    if not anchors:
        return None
    href = anchors[0].attrs.get("href", "")
    try:
        return urljoin(base_url, href)
    except ValueError:
        return href


def _find_cards(page: Element) -> list[Element]:
    return (
        _find_by_class(page, "div", "card")
        or _find_by_class(page, "div", "bid_card")
        or _find_by_attribute(page, "div", "class", "card")
        or _find_by_class(page, "div", "block_bid")
    )


def _extract_card_fields(card: Element, base_url: str) -> dict[str, str | None]:
    labels = [(label.text, label.parent) for label in card.below("strong")]

    def find_label_parents(label_text: str) -> list[Element]:
        return [parent for text, parent in labels if label_text in text]

    def extract_date(class_name: str) -> str | None:
        return _first_text(
            _find_by_class(card, "span", class_name)
            or _find_by_attribute(card, "span", "class", class_name)
        )

    anchors = _find_by_class(card, "a", "bid_no_hover") or _find_by_attribute(
        card, "a", "href", *DOCUMENT_LINKS
    )
    item_anchors = _find_descendants(find_label_parents("Items")[:1], "a")
    addresses = (
        div
        for heading in find_label_parents("Department Name And Address")
        for div in heading.later_siblings("div")
    )
    return {
        "bid_id": _first_text(anchors),
        "bid_link": _resolve_link(anchors, base_url),
        "result_url": _resolve_link(
            _find_by_attribute(card, "a", "href", *RESULT_LINKS), base_url
        ),
        "items_tooltip": (
            item_anchors[0].attrs.get("data-content") if item_anchors else None
        ),
        "items_anchor": _first_text(item_anchors),
        "items_line": _first_text(find_label_parents("Items")),
        "quantity_line": _first_text(find_label_parents("Quantity")),
        "address": _first_text(addresses),
        "address_column": _first_text(_find_by_class(card, "div", "col-md-5")),
        "start_date": extract_date("start_date"),
        "end_date": extract_date("end_date"),
        "status_line": _first_text(
            _find_by_attribute(card, "p", "class", "pull-right")
        ),
        "status_badge": _first_text(_find_by_class(card, "span", "text-success")),
    }


def _extract_controls(page: Element) -> dict[str, object]:
    anchors = page.below("a")
    next_links = (
        _find_by_class(page, "a", "page-link", "next")
        or _find_by_class(page, "a", "next")
        or _find_descendants(_find_by_class(page, "li", "next"), "a")
        or [anchor for anchor in anchors if "Next" in anchor.text]
        or [anchor for anchor in anchors if anchor.attrs.get("rel") == "next"]
    )
    logo_containers = _find_by_class(page, "a", "logo") + page.below("header")
    has_filter_section = any(
        element.attrs.get("id") == "filter_section" for element in page.below()
    )
    return {
        "title": _first_text(page.below("title")),
        "current_page": _first_text(_find_by_class(page, "span", "current")),
        "active_page": _first_text(
            _find_descendants(_find_by_class(page, "li", "active"), "a")
        ),
        "next_classes": [
            element.attrs.get("class", "")
            for link in next_links[:1]
            for element in (link, link.parent)
        ],
        "card_count": len(_find_cards(page)),
        "has_logo": bool(
            _find_descendants(logo_containers, "img")
            or _find_by_attribute(page, "img", "src", "logo")
        ),
        "has_filters": has_filter_section
        or bool(_find_by_attribute(page, "div", "class", "filter")),
    }


def _extract_id_candidates(page: Element) -> list[str | None]:
    bid_numbers = _find_descendants(
        _find_by_attribute(page, "div", "class", "block_bid_no"), "b"
    )
    return [
        _first_text(element for element in bid_numbers if element.parent.tag == "span"),
        _first_text(_find_by_attribute(page, "a", "href", "collapseOne")),
        _first_text(
            _find_descendants(
                _find_by_attribute(page, "h4", "class", "panel-title"), "a"
            )
        ),
    ]


def _extract_labelled_values(page: Element) -> list[tuple[str, str]]:
    pairs = [
        (label.text, _first_text(label.later_siblings("span")))
        for label in page.below("strong")
    ]
    return [(label, value) for label, value in pairs if value is not None]


def _extract_panels(page: Element) -> list[tuple]:
    first_div_by_id = {div.attrs.get("id"): div for div in reversed(page.below("div"))}
    tables = []
    for name, panel_id in PANEL_IDS.items():
        if panel := first_div_by_id.get(panel_id):
            headers = panel.below("th") or _find_descendants(panel.below("thead"), "td")
            rows = [
                row.below("td")
                for row in panel.below("tr")
                if row.parent.tag == "tbody"
            ]
            tables.append(
                (
                    name,
                    [cell.text for cell in headers],
                    [[cell.text for cell in row] for row in rows],
                )
            )
    return tables


def build_cards_extractor(base_url: str) -> PageExtractor:
    """Build an extractor for the raw fields of every card on a listing page, resolving links against ``base_url``."""
    card_schema = struct(
        **dict.fromkeys(_extract_card_fields(parse_html(""), base_url), STRING)
    )
    return PageExtractor(
        "cards",
        ArrayType(card_schema),
        lambda page: [
            _extract_card_fields(card, base_url) for card in _find_cards(page)
        ],
    )


_CONTROLS_SCHEMA = struct(
    title=STRING,
    current_page=STRING,
    active_page=STRING,
    next_classes=STRING_ARRAY,
    card_count=INT,
    has_logo=BOOLEAN,
    has_filters=BOOLEAN,
)

CONTROLS_EXTRACTOR = PageExtractor("controls", _CONTROLS_SCHEMA, _extract_controls)
ID_CANDIDATES_EXTRACTOR = PageExtractor(
    "id_places", STRING_ARRAY, _extract_id_candidates
)
LABELLED_VALUES_EXTRACTOR = PageExtractor(
    "labelled", ArrayType(struct(label=STRING, value=STRING)), _extract_labelled_values
)
PANELS_EXTRACTOR = PageExtractor(
    "panels",
    ArrayType(struct(panel=STRING, headers=STRING_ARRAY, rows=ArrayType(STRING_ARRAY))),
    _extract_panels,
)
DETAIL_EXTRACTORS = (
    ID_CANDIDATES_EXTRACTOR,
    LABELLED_VALUES_EXTRACTOR,
    PANELS_EXTRACTOR,
)


def build_attributes_extractor(
    patterns: Iterable[tuple[str, str, str]], sample_length: int = 0
) -> PageExtractor:
    """Build an extractor for attributes matching a ``(tag, attribute, fragment)`` pattern, with sample element text."""
    fragments = defaultdict(list)
    for tag, attribute, fragment in patterns:
        fragments[tag, attribute].append(fragment)

    def extract_attributes(page: Element) -> list[tuple]:
        return [
            (
                element.index,
                element.tag,
                name,
                value,
                element.leading_text(sample_length) if sample_length else "",
            )
            for element in page.below()
            for name, value in element.attrs.items()
            if any(
                fragment in value for fragment in fragments.get((element.tag, name), ())
            )
        ]

    match_schema = struct(
        element_no=INT, tag_name=STRING, attr_name=STRING, value=STRING, sample=STRING
    )
    return PageExtractor("attributes", ArrayType(match_schema), extract_attributes)


def filter_pages_by_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    """Filter pages by kind (listing or detail), repartitioning if needed to parse them in parallel."""
    return spread(pages.where(col("page_kind").isin(*kinds)))


def build_parsed_schema(*extractors: PageExtractor) -> StructType:
    """Build the schema of a parsed page: the capture metadata plus one column per extractor."""
    metadata_schema = struct(
        page_id=LONG, run_id=LONG, captured_at=TIMESTAMP, page_kind=STRING
    )
    return struct(
        metadata_schema, **{extractor.name: extractor.kind for extractor in extractors}
    )


def apply_extractors(pages: DataFrame, *extractors: PageExtractor) -> DataFrame:
    """Replace the HTML of batch or streaming pages with one column per extractor. Some duplicates may remain."""
    extract_fns = [extractor.read for extractor in extractors]

    def parse_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen_ids = set()
        for page_id, *metadata, html in rows:
            if page_id not in seen_ids:
                seen_ids.add(page_id)
                root = parse_html(html)
                values = [extract(root) for extract in extract_fns]
                root.release()
                yield page_id, *metadata, *values

    return read_documents(
        pages.select(*build_parsed_schema().names, "html"),
        parse_rows,
        build_parsed_schema(*extractors),
    )


def parse_pages(pages: DataFrame, *extractors: PageExtractor) -> DataFrame:
    """Run ``apply_extractors`` and deduplicate by ``page_id``. Only extracted values are shuffled, not the HTML."""
    return drop_exact_duplicates(apply_extractors(pages, *extractors), ["page_id"])
