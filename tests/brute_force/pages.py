"""Reference implementations of the HTML extraction jobs, processing one page at a time."""

import re
from fractions import Fraction
from functools import cache
from urllib.parse import urljoin

from tests.brute_force.dom import parse_html
from tests.brute_force.values import (
    amount,
    firsts,
    group_by,
    round_half_up,
    number,
    select_columns,
    table,
    convert_fractions_to_floats,
)

ORIGIN = "https://bids.portal.example"
BID_ID_PATTERN = re.compile("TND/[0-9]{4}/[A-Z]/[0-9]+")
CARD_SELECTORS = ("div.card", "div.bid_card", "div[class*=card]", "div.block_bid")
PANEL_SELECTORS = {
    "technical": "div[id=collapseTwo]",
    "financial": "div[id=collapseThree]",
}
DETAIL_LABELS = (
    "Bid Status",
    "Bid Validity",
    "Bid Start Date",
    "Bid End Date",
    "Bid Opening Date",
    "Contract Duration",
    "Ministry",
    "Department",
    "Organisation",
    "Office",
)


@cache
def pages_of(data_dir, kind):
    unique_pages = firsts(table(data_dir, "portal_pages"), lambda page: page["page_id"])
    return [
        page | {"root": parse_html(page["html"])}
        for page in unique_pages
        if page["page_kind"] == kind
    ]


def get_node_text(node, default="N/A"):
    return node.text() if node else default


def labels(scope, label_text):
    return [label for label in scope.select("strong") if label_text in label.text()]


def find_anchor(card, pattern):
    return next(
        (anchor for anchor in card.select("a") if re.search(pattern, anchor["href"])),
        None,
    )


def pieces(text, separator):
    return [part.strip() for part in text.split(separator) if part.strip()]


def parse_category(card):
    for label in labels(card, "Items"):
        if anchor := label.parent.first("a"):
            return (anchor["data-content"] or anchor.text()).strip()
        return label.parent.text().replace("Items:", "").strip()
    return "N/A"


def parse_card(card):
    bid_anchor = card.first("a.bid_no_hover") or find_anchor(card, "show[bB]idDocument")
    result_anchor = find_anchor(card, "get(Bid|SinglePacket)ResultView")
    digits = "".join(
        re.sub("[^0-9]", "", label.parent.text())
        for label in labels(card, "Quantity")[:1]
    )
    siblings = [
        label.parent.next_sibling("div")
        for label in labels(card, "Department Name And Address")
    ]
    fallback_department = (
        get_node_text(card.first("div.col-md-5"))
        .replace("Department Name And Address:", "")
        .strip()
    )
    department = get_node_text(
        next(filter(None, siblings), None), fallback_department
    ).replace("\n", " / ")
    status = card.first("p[class*=pull-right]")
    badge = card.first("span.text-success")
    return {
        "bid_id": get_node_text(bid_anchor),
        "bid_link": urljoin(ORIGIN, bid_anchor["href"]) if bid_anchor else "N/A",
        "item_category": parse_category(card),
        "items": pieces(parse_category(card), ","),
        "quantity": int(digits) if digits and int(digits) < 2**63 else 0,
        "department": department,
        "buyer_name": (
            "N/A" if department == "N/A" else ["N/A", *pieces(department, "/")][-1]
        ),
        **{
            name: get_node_text(card.first(f"span.{name}", f"span[class*={name}]"))
            for name in ("start_date", "end_date")
        },
        "bid_status": (
            status.text().replace("Status:", "").strip()
            if status
            else get_node_text(badge)
        ),
        "result_url": urljoin(ORIGIN, result_anchor["href"]) if result_anchor else None,
    }


@cache
def linked_cards(data_dir):
    details_by_url = group_by(pages_of(data_dir, "detail"), "url")
    cards = []
    for page in pages_of(data_dir, "listing"):
        for card_no, node in enumerate(page["root"].select(*CARD_SELECTORS), 1):
            card = (
                select_columns(page, "page_id", "run_id")
                | {"card_no": card_no}
                | parse_card(node)
            )
            later_ids = [
                detail["page_id"]
                for detail in details_by_url[card["result_url"]]
                if detail["page_id"] > page["page_id"]
            ]
            state = (
                "linked"
                if later_ids
                else "not_captured" if card["result_url"] else "no_link"
            )
            cards.append(
                card
                | {"detail_page_id": min(later_ids, default=None), "link_state": state}
            )
    return cards


def extract_listings(data_dir):
    excluded_columns = ("run_id", "result_url", "detail_page_id", "link_state")
    return [
        {name: value for name, value in card.items() if name not in excluded_columns}
        for card in linked_cards(data_dir)
    ]


def link_detail_pages(data_dir):
    output_columns = (
        "page_id",
        "card_no",
        "bid_id",
        "result_url",
        "detail_page_id",
        "link_state",
    )
    return [select_columns(card, *output_columns) for card in linked_cards(data_dir)]


def page_metadata(data_dir):
    rows = []
    for page in pages_of(data_dir, "listing"):
        root = page["root"]
        page_numbers = [
            re.sub("[^0-9]", "", get_node_text(root.first(selector)))
            for selector in ("span.current", "li.active a")
        ]
        next_by_text = next(
            (anchor for anchor in root.select("a") if "Next" in anchor.text()), None
        )
        next_link = (
            root.first("a.page-link.next", "a.next", "li.next a")
            or next_by_text
            or root.first("a[rel=next]")
        )
        logo = root.first("a.logo img", "header img", "img[src*=logo]")
        metadata = {
            "page_no": next(
                (int(digits) for digits in page_numbers if 0 < len(digits) < 10), 1
            ),
            "card_count": len(root.select(*CARD_SELECTORS)),
            "has_next": bool(next_link)
            and "disabled" not in f"{next_link['class']} {next_link.parent['class']}",
            "is_ready": bool(
                logo and root.first("[id=filter_section]", "div[class*=filter]")
            ),
            "title_ok": "Bid" in get_node_text(root.first("title")),
        }
        rows.append(select_columns(page, "page_id", "run_id") | metadata)
    return rows


def plan_page_batches(data_dir):
    rows = []
    for run_pages in group_by(page_metadata(data_dir), "run_id").values():
        max_page_no = batched_count = 0
        for page in run_pages:
            skipped = page["page_no"] <= max_page_no
            batch_fields = {
                "resume_page": max_page_no,
                "is_skipped": skipped,
                "batch_no": None if skipped else batched_count // 3 + 1,
            }
            rows.append(
                select_columns(page, "page_id", "run_id", "page_no") | batch_fields
            )
            max_page_no = max(max_page_no, page["page_no"])
            batched_count = batched_count + (not skipped)
    return rows


def parse_details(root):
    bid_no_node = next(
        (
            node
            for node in root.select("div[class*=block_bid_no] b")
            if node.parent.tag == "span"
        ),
        None,
    )
    fallback_nodes = [
        root.first(selector)
        for selector in ("a[href*=collapseOne]", "h4[class*=panel-title] a")
    ]
    texts = [get_node_text(node, "") for node in (bid_no_node, *fallback_nodes)]
    heading = next((text for text in texts[:2] if text not in ("", "N/A")), "N/A")
    details = {
        "bid_id": [
            *BID_ID_PATTERN.findall(heading),
            heading.replace("1. BID DETAILS -", "").strip(),
        ][0],
        "evaluation_bid_id": next(
            (bid_id for text in texts for bid_id in BID_ID_PATTERN.findall(text)), "N/A"
        ),
    }
    for label_text in DETAIL_LABELS:
        span = next(
            filter(
                None, (label.next_sibling("span") for label in labels(root, label_text))
            ),
            None,
        )
        name = (
            (label_text.removeprefix("Bid ") if "Date" in label_text else label_text)
            .lower()
            .replace(" ", "_")
        )
        details[name] = get_node_text(span) or "N/A"
    return details


def extract_bid_details(data_dir):
    return [
        select_columns(page, "page_id") | parse_details(page["root"])
        for page in pages_of(data_dir, "detail")
    ]


def extract_table_rows(root, panel):
    node = root.first(PANEL_SELECTORS[panel])
    return (
        [[cell.text() for cell in row.select("td")] for row in node.select("tbody tr")]
        if node
        else []
    )


def first_line(text):
    return text.partition("\n")[0]


def parse_result(page):
    def iter_sellers(panel):
        for cells in extract_table_rows(page["root"], panel):
            if len(cells) >= 4:
                serial_no = (
                    int(cells[0]) if re.fullmatch("[0-9]{1,18}", cells[0]) else 0
                )
                yield {"s_no": serial_no, "seller_name": first_line(cells[1])}, *[
                    *cells,
                    "N/A",
                ][2:5]

    def parse_price(text):
        return float(
            number(text.replace("`", "").replace("Rs.", "").replace(",", "").strip())
            or 0
        )

    technical = [
        seller
        | {
            "participated_on": participated_on,
            "mse_mii_status": mse_mii_status,
            "status": status,
        }
        for seller, participated_on, mse_mii_status, status in iter_sellers("technical")
    ]
    financial = [
        seller
        | {
            "offered_item": item,
            "total_price": parse_price(price_text),
            "rank": first_line(rank),
        }
        for seller, item, price_text, rank in iter_sellers("financial")
    ]
    last_exact_l1 = [seller for seller in financial if seller["rank"] == "L1"][-1:]
    winner = [
        *[seller for seller in last_exact_l1 if seller["seller_name"]],
        *[seller for seller in financial if "L1" in seller["rank"]],
        *financial,
        {"seller_name": "", "total_price": 0.0},
    ][0]
    bid_id = parse_details(page["root"])["bid_id"]
    return {
        "page_id": page["page_id"],
        "bid_id": bid_id,
        "technical_sellers": technical,
        "financial_sellers": financial,
        "winner_name": winner["seller_name"],
        "awarded_value": winner["total_price"],
        "is_valid": bool(
            bid_id and winner["seller_name"] and winner["total_price"] > 0
        ),
    }


@cache
def extract_results(data_dir):
    return [parse_result(page) for page in pages_of(data_dir, "detail")]


@cache
def map_table_headers(data_dir):
    synonyms = sorted(
        table(data_dir, "header_synonyms"),
        key=lambda row: (row["field_order"], row["synonym_id"]),
    )
    rows = []
    for page in pages_of(data_dir, "detail"):
        for panel, selector in PANEL_SELECTORS.items():
            node, candidates = (
                page["root"].first(selector),
                group_by(synonyms, "panel")[panel],
            )
            for column_no, cell in enumerate(
                node.select("th", "thead td") if node else [], 1
            ):
                header = cell.text().lower()
                field = next(
                    (
                        synonym["field_name"]
                        for synonym in candidates
                        if synonym["fragment"] in header
                    ),
                    None,
                )
                candidates = [
                    synonym for synonym in candidates if synonym["field_name"] != field
                ]
                mapping = {
                    "panel": panel,
                    "column_no": column_no,
                    "header": header,
                    "field_name": field,
                }
                rows.append(select_columns(page, "page_id") | mapping)
    return rows


@cache
def seller_rows(data_dir):
    headers_by_page = group_by(map_table_headers(data_dir), "page_id")
    rows = []
    technical_fields = ("participated_on", "mse_mii_status", "tech_status")
    null_defaults = dict.fromkeys(
        (
            *technical_fields,
            "technically_qualified",
            "offered_item",
            "quoted_price",
            "rank",
        )
    )
    for page in pages_of(data_dir, "detail"):
        for panel in PANEL_SELECTORS:
            fields = [
                header["field_name"]
                for header in headers_by_page[page["page_id"]]
                if header["panel"] == panel
            ]
            table_rows = extract_table_rows(page["root"], panel)
            records = [
                {name: text for name, text in zip(fields, cells) if text}
                for cells in table_rows
            ]
            for row_pos, cells in enumerate(
                [row for row in records if row.get("seller_name", "N/A") != "N/A"], 1
            ):
                if panel == "technical":
                    panel_values = {
                        name: cells.get(name, "N/A") for name in technical_fields
                    }
                    panel_values["technically_qualified"] = (
                        "qualified" in panel_values["tech_status"].lower()
                    )
                else:
                    panel_values = {
                        "offered_item": cells.get("offered_item", "N/A"),
                        "rank": first_line(cells.get("rank", "N/A")),
                    }
                    panel_values["quoted_price"] = amount(
                        cells.get("quoted_price")
                    ) or Fraction(0)
                seller = {
                    "panel": panel,
                    "row_pos": row_pos,
                    "seller_name": first_line(cells["seller_name"]),
                }
                rows.append(
                    select_columns(page, "page_id")
                    | seller
                    | null_defaults
                    | panel_values
                )
    return rows


def extract_seller_rows(data_dir):
    return convert_fractions_to_floats(seller_rows(data_dir))


def parse_evaluations(page, sellers):
    details = parse_details(page["root"])
    panels = group_by(sellers, "panel")
    tech_statuses = {
        seller["seller_name"].lower(): seller["tech_status"]
        for seller in panels["technical"]
    }
    quoted_names = {seller["seller_name"].lower() for seller in panels["financial"]}
    l1_names = [
        seller["seller_name"].lower()
        for seller in panels["financial"]
        if seller["rank"] == "L1"
    ]
    prices = [
        seller["quoted_price"]
        for seller in panels["financial"]
        if seller["quoted_price"] > 0
    ]
    min_price = min(prices, default=0)
    spread_pct = (
        round_half_up(100 * (max(prices) - min_price) / min_price) if prices else 0
    )
    technical_only = [
        seller
        for seller in panels["technical"]
        if seller["seller_name"].lower() not in quoted_names
    ]
    for row_no, seller in enumerate(panels["financial"] + technical_only, 1):
        key = seller["seller_name"].lower()
        has_quote = seller["panel"] == "financial"
        price = seller["quoted_price"] or 0
        remarks = tech_statuses.get(key, "N/A") if has_quote else seller["tech_status"]
        price_diff = price - min_price if price > 0 else 0
        yield {
            "page_id": page["page_id"],
            "row_no": row_no,
            "bid_id": details["evaluation_bid_id"],
            "vendor_name": seller["seller_name"],
            "vendor_rank": seller["rank"] or "N/A",
            "quoted_price": price,
            "technically_qualified": "qualified" in remarks.lower(),
            "financially_qualified": has_quote,
            "bid_status": details["bid_status"],
            "remarks": remarks,
            "evaluation_round": (
                "Technical"
                if not has_quote
                else "Both" if key in tech_statuses else "Financial"
            ),
            "awarded_flag": has_quote and [key] == l1_names[:1],
            "l1_price": min_price,
            "l1_vs_vendor_diff": price_diff,
            "l1_vs_vendor_pct": (
                round_half_up(100 * price_diff / min_price) if price_diff else 0
            ),
            "avg_quote": round_half_up(sum(prices) / len(prices)) if prices else 0,
            "price_spread_pct": spread_pct,
            "anomaly_single_vendor": len(prices) == 1,
            "anomaly_duplicate_price": len(set(prices)) < len(prices),
            "anomaly_missing_rank": bool(prices) and not l1_names,
            "anomaly_abnormal_spread": spread_pct > 100,
            "anomaly_low_participation": len(prices) in (1, 2),
            "is_valid": price >= 0,
        }


@cache
def evaluations(data_dir):
    sellers_by_page = group_by(seller_rows(data_dir), "page_id")
    return [
        row
        for page in pages_of(data_dir, "detail")
        for row in parse_evaluations(page, sellers_by_page[page["page_id"]])
    ]


def extract_evaluations(data_dir):
    return convert_fractions_to_floats(evaluations(data_dir))


def recrawl_queue(data_dir):
    listed_at = {
        page["page_id"]: page["captured_at"] for page in pages_of(data_dir, "listing")
    }
    details_by_url = group_by(pages_of(data_dir, "detail"), "url")
    rows = []
    for url, cards in group_by(linked_cards(data_dir), "result_url").items():
        results = [parse_result(page) for page in details_by_url[url]]
        if url and not any(result["is_valid"] for result in results):
            required_fields = {
                "missing_bid_number": "bid_id",
                "missing_winner_name": "winner_name",
            }
            error_codes = [
                code
                for latest in results[-1:]
                for code, name in required_fields.items()
                if not latest[name]
            ]
            rows.append(
                {
                    "result_url": url,
                    "times_listed": len(cards),
                    "first_listed": min(listed_at[card["page_id"]] for card in cards),
                    "times_captured": len(results),
                    "errors": error_codes
                    or ["non_positive_awarded_value" if results else "not_captured"],
                }
            )
    return rows


def select_nodes(page, selector):
    attr_value = selector["attr_value"]

    def matches(value):
        match_by_kind = {
            "equals": value == attr_value,
            "word": attr_value in value.split(),
            "contains": attr_value in value,
        }
        return match_by_kind.get(selector["match_kind"])

    attr_name = selector["attr_name"]
    candidates = [
        node for node in page["root"].walk() if node.tag == selector["tag_name"]
    ]
    return [
        node
        for node in candidates
        if attr_name in node.attributes and matches(node[attr_name])
    ]


def selector_audit(data_dir):
    rows = []
    for selector in table(data_dir, "page_selectors"):
        nodes_per_page = [
            select_nodes(page, selector)
            for page in pages_of(data_dir, selector["page_kind"])
        ]
        nodes = [node for page_nodes in nodes_per_page for node in page_nodes]
        counts = {
            "pages_tested": len(nodes_per_page),
            "pages_matched": sum(map(bool, nodes_per_page)),
            "match_count": len(nodes),
        }
        samples = [node.text()[:50] for node in nodes[:5]]
        rows.append(
            select_columns(selector, "selector_id", "target_name")
            | counts
            | {"samples": samples}
        )
    return rows


def layout_drift(data_dir):
    rows = []
    for kind, kind_selectors in group_by(
        table(data_dir, "page_selectors"), "page_kind"
    ).items():
        pages_with_month = [
            page | {"month": page["captured_at"].date().replace(day=1)}
            for page in pages_of(data_dir, kind)
        ]
        for target, selectors in group_by(kind_selectors, "target_name").items():
            primary_order = min(selector["try_order"] for selector in selectors)
            for month, pages in group_by(pages_with_month, "month").items():
                matched_orders = [
                    [
                        selector["try_order"]
                        for selector in selectors
                        if select_nodes(page, selector)
                    ]
                    for page in pages
                ]
                primary_count = sum(
                    primary_order in orders for orders in matched_orders
                )
                unmatched_count = matched_orders.count([])
                rows.append(
                    {
                        "page_kind": kind,
                        "target_name": target,
                        "month": month,
                        "pages": len(pages),
                    }
                    | {
                        "first_choice_pages": primary_count,
                        "fallback_pages": len(pages) - primary_count - unmatched_count,
                    }
                    | {
                        "unmatched_pages": unmatched_count,
                        "drift_pct": round_half_up(
                            100 - Fraction(100 * primary_count, len(pages)), 1
                        ),
                    }
                )
    return convert_fractions_to_floats(rows)
