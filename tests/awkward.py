"""Small synthetic input tables for the tests, with deliberately malformed text and skewed keys.

A single hot key for each of bid, vendor, office, category, capture, link and address accounts for about a third of
its table's rows.
"""

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal

from tendermill.schemas import LISTINGS, TABLES
from tests.made_up import (
    START_TIME,
    bid_id,
    page,
    make_seller_table_html,
    make_synonym_rows,
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\u00a0",
    "N/A",
    "NA",
    "n/a",
    "null",
    "NaN",
    "#N/A",
    "\u200b",
    'a "b", c\\',
    "x\ry",
)
EDGE_CASE_DATES = (
    None,
    "",
    "N/A",
    "NA",
    "soon",
    "31-02-2025",
    "07/03/2025",
    "1-1-2025 13:00 PM",
    "2025-13-01T00:00:00",
    "10-3-2024 2:30 AM",
    " 7-3-2025  12:05:09 am ",
    "2025-3-7T1:2:3",
    "2025-03-07T10:00:00.5+05:30",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "N/A",
    "0",
    "-12.9",
    "1,200",
    " 7 ",
    "12 pcs",
    "5.",
    ".5",
    "1e3",
    "1e15",
    "nan",
    "１２",
    "1d",
    "₹ 1,23,456.50",
    "Rs. 500",
    "Rs 500",
    "INR 75",
    "` 2.675",
    "1.005",
)
EDGE_CASE_JSON = (
    "12.50",
    "1e2",
    "-0",
    "0.0",
    "2",
    "true",
    "null",
    '["x", null]',
    '{"a": 1}',
    '" YES "',
    '"2"',
    '"\\u00e9"',
)
PRICES = ("100", "100", "100.01", "150.5", "200", "200.01", "9000")
VENDORS = (
    *(
        f"{stem} Traders"
        for stem in (
            "Alder",
            "Birch",
            "Cedar",
            "Damson",
            "Elder",
            "Fir",
            "Gorse",
            "Hazel",
        )
    ),
    "ALDER TRADERS",
    "Alder Trader",
    "Alder-Traders",
    "Élder Traders",
    "Short",
    "Shirt",
    *(f"Works number {number}" for number in range(30)),
)
ITEMS = (
    "Brass gasket",
    "brass  GASKET",
    "Ｌａｄｌｅ",
    "½ size easel",
    "N/A",
    "",
    *(f"part {n}" for n in range(25)),
)
DEPARTMENTS = (
    "Ministry of Salt / Pans",
    "Ministry of Salt / NA",
    "Ropeways",
    " / Stores",
    "A / B / C",
)
RANKS = (
    "L1",
    "L1",
    "L2",
    "L2",
    "L3",
    "L10",
    "l1",
    "L0",
    "L1\nconfirmed",
    " L1 ",
    "L1234567890",
    "N/A",
    "",
    None,
)
STATUSES = (
    "Qualified",
    "Qualified",
    "QUALIFIED",
    "Disqualified",
    "Not Qualified",
    "Rejected",
    "",
    None,
)

ADDRESS_LABEL = "<div><strong>Department Name And Address:</strong></div>"

# Cards and listing pages are built by picking one variant of each part.
CARD_PARTS = (
    (
        '<a class="bid_no_hover" href="{origin}showbidDocument/{link}">{bid}</a>',
        "<A HREF='/showBidDocument/{link}'> <b>{bid}</b></A>",
        '<a class="x bid_no_hover">{bid}</a>',
        '<a class="bid_no_hover"></a>',
        "",
    ),
    (
        '<div><strong>Items:</strong> <a data-content=" 12&quot; bolt, nut,, &lt;a> ">12...</a></div>',
        '<div><strong>Items:</strong><a data-content="">Ladle</a></div>',
        "<div><strong>Items:</strong>&nbsp;Brass  gasket</div>",
        "",
    ),
    [
        f"<div><strong>Quantity:</strong> {text}</div>"
        for text in ("1,200", "2.5", "none", "9" * 19)
    ],
    (
        f'<div class="col-md-5">{ADDRESS_LABEL}<div><p>Ministry of Salt</p>Pans<br> / </div></div>',
        f'<div class="col-md-5">{ADDRESS_LABEL}Ropeways<br>Stores</div>',
        "",
    ),
    (
        '<span class="start_date">7-3-2025 4:05 PM</span>',
        '<span class="bid_end_date_v2"> soon </span>',
    ),
    (
        '<p class="pull-right-sm">Status: <i>Bid Award</i></p>',
        '<span class="text-success">Open</span>',
        "",
    ),
    (
        *['<a href="{origin}getBidResultView/{link}">See</a>'] * 4,
        '<a href="/getSinglePacketResultView/1"></a>',
        "",
    ),
)
LISTING_PAGE_PARTS = (
    ("<title>Bid Listing</title>", "<title>bids</title>", ""),
    (
        '<header><img src="crest.png"></header>',
        '<img src="logo.png">',
        '<a class="logo"></a>',
    ),
    ('<form id="filter_section"></form>', '<div class="side-filters"></div>', ""),
    (
        """<script>let old = '<div class="card">';</script><!-- <div class="card"> -->""",
        "",
    ),
    ("{cards}",),
    (
        '<span class="current">{number}</span>',
        '<ul><li class="active"><a>Page {number}</a></li></ul>',
    ),
    (
        '<a class="next"></a>',
        '<li class="next disabled"><a></a></li>',
        "<a>Next</a>",
        '<a rel="next"></a>',
        "",
    ),
)
DETAIL_FIELDS_HTML = """<p><strong>Bid Status:</strong> <i>now</i> <span>Bid Award</span></p>
    <p><strong>Office</strong><span></span></p>"""
DURATIONS = (
    "1 Year",
    "2 YEARS 1 month 3 Days",
    "1 month 1 months",
    "31 day",
    "1 day",
    "0 days",
    "1000 days",
    "1 week",
    "1year",
    "1.5 years",
    "１２  Months\nfixed",
    "N/A",
    None,
)
ENTRY_TIMES = (
    "9-3-2025 23:58",
    "2025-3-10 0:3:0",
    "10-3-2025 12:03:01 am",
    "2025-03-10T00:00:00",
    "10-03-2025",
    "9-3-2025 2:30",
    "9-3-2025 3:30",
    "32-3-2025 0:00",
    None,
)
TECHNICAL_HEADERS = ("S.No. Seller Date MSE Status", "# VENDOR EMD-Status Notes Result")
FINANCIAL_HEADERS = (
    *["S.No. Seller Item Price Rank"] * 3,
    "Item-Name Seller-Name L1-Price Rank",
    "",
)

SELECTORS = (
    ("listing", "card", 1, "div", "class", "word", "card"),
    ("listing", "card", 2, "div", "class", "contains", "card"),
    ("listing", "card", 2, "div", "class", "resembles", "card"),
    ("listing", "next", 4, "a", "rel", "equals", "next"),
    ("listing", "next", 4, "a", "class", "word", "next"),
    ("detail", "panel", 1, "div", "id", "equals", "collapsethree"),
    ("detail", "panel", 2, "div", "id", "contains", "collapse"),
    ("archive", "title", 1, "h1", "id", "equals", "top"),
)


class RandomValueGenerator(random.Random):
    """Generates random field values for test records."""

    def crowded(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def either(self, default, edge_cases=(None,), share=0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def noisy(self, text):
        full_width = "".join(
            chr(ord(char) + 0xFEE0) if "!" <= char <= "~" else char for char in text
        )
        return self.either(
            self.either(text, (f" {text}\t", f"\n{text}\r\nbadge", full_width)),
            EDGE_CASE_TEXTS,
            0.08,
        )

    def bid(self):
        return self.noisy(bid_id(self.crowded(range(90))))

    def vendor(self):
        return self.noisy(self.crowded(self.choice((VENDORS[:6], VENDORS))))

    def day(self):
        timestamp = START_TIME + timedelta(
            days=self.choice((0, 7, 14, 22, 180, 181, 500))
        )
        return self.either(f"{timestamp:%d-%m-%Y %H:%M}", EDGE_CASE_DATES)

    def price(self):
        return self.either(self.choice(PRICES), EDGE_CASE_NUMBERS, 0.25)

    def rank(self):
        return self.choice(RANKS)

    def status(self):
        return self.choice(STATUSES)

    def flag(self, share):
        return self.either(self.random() < share, share=0.05)

    def some(self, factory, size_limit):
        return self.either(
            [
                self.either(factory(), share=0.1)
                for _ in range(self.randrange(size_limit))
            ],
            share=0.05,
        )

    def with_copies(self, rows):
        rows_with_duplicates = rows + rows[:1] * (len(rows) // 2) + rows[::9]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def listing(draw):
    return {
        "bid_id": draw.bid(),
        "bid_number": draw.bid(),
        "bid_link": draw.noisy("https://portal.example"),
        "bid_status": draw.noisy("Bid Award"),
        "item_category": draw.noisy(
            draw.crowded((*ITEMS[:4], "long " * 12 + "a", "long " * 12 + "b"))
        ),
        "items": draw.some(lambda: draw.choice(ITEMS), draw.choice((3, 5, 40))),
        "department": draw.noisy(draw.crowded(DEPARTMENTS)),
        "buyer_name": draw.noisy("Pans"),
        "quantity": draw.either("3", EDGE_CASE_NUMBERS, 0.3),
        "bid_value": draw.price(),
        "start_date": draw.day(),
        "end_date": draw.day(),
    }


def result(draw):
    def make_technical_seller():
        mse_mii_status = draw.choice(("MSE", "mse", "MII", "N/A", None))
        return {
            "seller_name": draw.vendor(),
            "mse_mii_status": mse_mii_status,
            "status": draw.status(),
        }

    return {
        "bid_id": draw.bid(),
        "bid_number": draw.bid(),
        "bid_status": draw.noisy("Bid Award"),
        **{name: draw.day() for name in ("start_date", "end_date", "opening_date")},
        **{
            level: draw.noisy(draw.crowded(("North", "South")))
            for level in ("ministry", "department", "organisation")
        },
        "office": draw.noisy("Head Depot"),
        "technical_sellers": draw.some(make_technical_seller, 6),
        "financial_sellers": draw.some(
            lambda: {"s_no": 1, "seller_name": draw.vendor(), "total_price": 1.5}, 4
        ),
        "winner_name": draw.noisy(draw.crowded(VENDORS[:2])),
        "awarded_value": draw.price(),
    }


def evaluation(draw):
    edge_case_prices = (
        None,
        *map(Decimal, ("0", "0", "-5", "0.01", "99999999999999.99")),
    )
    return {
        "bid_id": draw.bid(),
        "vendor_name": draw.vendor(),
        "vendor_rank": draw.rank(),
        "quoted_price": draw.either(
            Decimal(draw.choice(PRICES)), edge_case_prices, 0.25
        ),
        "technically_qualified": draw.flag(0.8),
        "financially_qualified": draw.flag(0.8),
        "bid_status": draw.noisy("Bid Award"),
        "remarks": draw.status(),
        "evaluation_round": draw.noisy(draw.choice(("Both", "Technical", "Financial"))),
        "awarded_flag": draw.flag(0.3),
    }


def make_cartel_rows():
    """Return evaluations in which two vendors alternate wins and a third always loses to the first."""
    return [
        {
            "bid_id": bid_id(bid_index),
            "vendor_name": name,
            "quoted_price": Decimal(bid_index + vendor_index),
        }
        | {"financially_qualified": True, "awarded_flag": vendor_index == bid_index % 2}
        for bid_index in range(300, 314)
        for vendor_index, name in enumerate(
            ["Even", "Odd", "Cover"][: 3 - bid_index % 2]
        )
    ]


def profile(draw):
    email = draw.either(
        f"desk{draw.crowded(range(120))}@mail.example",
        ("DESK1@MAIL.EXAMPLE", "desk@mail", "@a.b"),
    )
    vendor_id = draw.noisy(f"V{draw.randrange(120)}")
    return {
        "vendor_id": vendor_id,
        "vendor_name": draw.vendor(),
        "contact_email": draw.noisy(email),
    }


def arrivals(draw, records):
    """Add a sequence number and scrape timestamp to each record and return the rows shuffled."""

    def random_scraped_at():
        delay = timedelta(
            hours=draw.choice((0, 0, 1, 23, 24, 25, -1, -30, 900)),
            microseconds=draw.choice((0, 0, 1)),
        )
        return draw.either(START_TIME + delay, share=0.05)

    rows = [
        record | {"seq": 7 * index, "scraped_at": random_scraped_at()}
        for index, record in enumerate(records)
    ]
    return draw.sample(rows, len(rows))


def make_seller_rows(draw, **extra_factories):
    factories = {
        "capture_id": lambda: draw.crowded(range(40)),
        "bid_id": draw.bid,
        "seller_name": draw.vendor,
        **extra_factories,
    }
    return draw.with_copies(
        [
            {"row_pos": pos} | {name: factory() for name, factory in factories.items()}
            for pos in range(160)
        ]
    )


def make_listing_page(draw):
    def make_card():
        link = draw.crowded(range(40))
        origin = draw.choice(("/", "", "//bids.portal.example/"))
        return "".join(map(draw.choice, CARD_PARTS)).format(
            bid=bid_id(draw.randrange(200)), link=link, origin=origin
        )

    card_class = draw.choice(
        ("card", "bid_card wide", "tender-card-v2", "block_bid", "other")
    )
    cards = "\n".join(
        f'<div class="{card_class}">{make_card()}</div>'
        for _ in range(draw.randrange(8))
    )
    page_number = draw.choice((*range(9), "x", "1234567890"))
    return "".join(map(draw.choice, LISTING_PAGE_PARTS)).format(
        cards=cards, number=page_number
    )


def make_detail_page(draw):
    def make_table(panel_id, headers, *cell_factories):
        def make_row(index):
            values = (
                draw.either(index, ("1.", "9" * 19)),
                draw.vendor(),
                *(factory() for factory in cell_factories),
            )
            return [str(value or "").replace("\n", "<br>") for value in values][
                : draw.either(5, (0, 3, 4))
            ]

        markup = make_seller_table_html(
            panel_id,
            draw.choice(headers).split(),
            map(make_row, range(draw.randrange(7))),
        )
        return draw.either(
            markup, ("", markup.replace("<th>", "<td>").replace("</th>", "</td>")), 0.2
        )

    bid = bid_id(draw.randrange(70, 130))
    bid_number = draw.either(bid, ("N/A", "", "draft"), 0.4)
    headings = (
        f'<div class="x block_bid_no"><b>No.</b><span><b>{bid_number}</b></span></div>',
        f'<a href="#collapseOne">1. BID DETAILS - {draw.either(bid, ("", "old/7"), 0.3)}</a>',
        f'<h4 class="panel-title"><a>{bid}</a></h4>',
    )
    markup = (
        "".join(draw.sample(headings, draw.randrange(4)))
        + draw.either(DETAIL_FIELDS_HTML, ("",))
        + make_table(
            "collapseTwo", TECHNICAL_HEADERS, draw.day, lambda: "MSE", draw.status
        )
        + make_table(
            "collapseThree", FINANCIAL_HEADERS, lambda: "bolt", draw.price, draw.rank
        )
    )
    return draw.either(markup, (markup.rpartition("\n")[0],))


def make_captured_page(draw, page_id):
    link = None if draw.random() < 0.35 else draw.crowded(range(30))
    html = make_listing_page(draw) if link is None else make_detail_page(draw)
    return page(
        page_id,
        draw.either(html, (None, ""), 0.06),
        link,
        run_id=draw.crowded(range(3)),
    )


def make_json_body(draw, record_factory):
    extra_fields = [
        ("bid_id", f'"{bid_id(500)}"'),
        ("retry", "1"),
        ("Bid_Id", '"x"'),
        ("", "0"),
    ]

    def make_element():
        fields = [
            (name, draw.either(json.dumps(value, default=float), EDGE_CASE_JSON))
            for name, value in record_factory(draw).items()
        ]
        fields += draw.sample(extra_fields, draw.either(0, (1, 2)))
        sampled_fields = [
            f'"{name}": {text}' for name, text in fields if draw.random() > 0.05
        ]
        return draw.either(
            f"{{{', '.join(sampled_fields)}}}", ("null", "3", '"{}"', "[{}]", "{}"), 0.1
        )

    body = f"[{', '.join(make_element() for _ in range(draw.randrange(25)))}]"
    return draw.either(
        body,
        (None, "", body[:-2], f"{body} []", "[NaN]", '{"records": []}', " [ ] "),
        0.3,
    )


def make_csv_body(draw):
    buffer = io.StringIO()
    quoting = draw.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    writer = csv.writer(
        buffer, lineterminator=draw.choice(("\n", "\r\n")), quoting=quoting
    )
    writer.writerow(LISTINGS.cleaned.names)
    for _ in range(draw.randrange(15)):
        writer.writerow(
            draw.choices(
                (*EDGE_CASE_TEXTS[:-1], *EDGE_CASE_DATES, *EDGE_CASE_NUMBERS),
                k=draw.either(13, (0, 12, 14)),
            )
        )
    last_line = draw.choice(("", "," * 12 + '"open', '12" pipe' + "," * 12))
    return draw.choice(("", "\ufeff")) + buffer.getvalue() + last_line


def export_files(draw):
    factories = [
        ("bid_listings", listing),
        ("bid_results", result),
        ("vendor_evaluations", evaluation),
    ] * 9
    files = [
        (name, "json", make_json_body(draw, factory))
        for name, factory in [*factories, ("notes", profile)]
    ]
    files += [
        (name, "csv", make_csv_body(draw))
        for name in ["bid_listings"] * 8 + ["bid_results"]
    ]
    return [
        dict(zip(TABLES["export_files"].names, (3 * index, START_TIME, *file)))
        for index, file in enumerate(files)
    ]


def add_timing_fields(draw, tables):
    """Add contract durations, and participation times about five minutes apart, to the tables in place."""
    for row in tables["bid_results"]:
        row["contract_duration"] = draw.choice(DURATIONS)
    technical_sellers = [
        seller
        for row in tables["bid_results"]
        for seller in row["technical_sellers"] or ()
        if seller
    ]
    for seller in technical_sellers:
        seller["participated_on"] = draw.choice(ENTRY_TIMES)
    for row in tables["technical_rows"]:
        row["participated_on"] = ENTRY_TIMES[row["row_pos"] % len(ENTRY_TIMES)]
    return tables


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    draw = RandomValueGenerator(seed)
    cartel_listings = [
        {"bid_id": row["bid_id"], "end_date": "1-1-2025"} for row in make_cartel_rows()
    ]
    tables = {
        "bid_listings": arrivals(
            draw, [listing(draw) for _ in range(240)] + cartel_listings[:15]
        ),
        "bid_results": arrivals(draw, [result(draw) for _ in range(240)]),
        "vendor_evaluations": arrivals(
            draw, [evaluation(draw) for _ in range(900)] + make_cartel_rows()[:15]
        ),
        "vendor_profiles": arrivals(draw, [profile(draw) for _ in range(150)]),
        "technical_rows": make_seller_rows(draw, tech_status=draw.status),
        "financial_rows": make_seller_rows(
            draw, price_text=lambda: draw.choice(EDGE_CASE_NUMBERS), rank_text=draw.rank
        ),
        "portal_pages": draw.with_copies(
            [make_captured_page(draw, page_id) for page_id in range(150)]
        ),
        "export_files": export_files(draw),
        "recurring_listings": arrivals(
            draw, [listing(draw) for _ in range(20)] + cartel_listings
        ),
        "recurring_evaluations": arrivals(
            draw, [evaluation(draw) for _ in range(60)] + make_cartel_rows()
        ),
        "header_synonyms": make_synonym_rows(),
        "page_selectors": [
            dict(zip(TABLES["page_selectors"].names, (n, *row)))
            for n, row in enumerate(SELECTORS)
        ],
    }
    return add_timing_fields(draw, tables)
