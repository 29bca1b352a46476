"""Row-by-row reference implementations of the jobs that consolidate bids across tables or snapshots."""

from decimal import Decimal
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from statistics import linear_regression
from tempfile import TemporaryDirectory

from tendermill.plans.sql.reports import MASTER_REPORT
from tendermill.plans.sql.shared import build_statement, with_recurring
from tendermill.schemas import DATASETS, EVALUATIONS, LISTINGS, STRING, columns_of_type
from tests.brute_force import files, pages
from tests.brute_force.values import (
    clean,
    count,
    firsts,
    group_by,
    round_half_up,
    moment,
    select_columns,
    table,
    unmarked,
)
from tests.comparing import query_duckdb
from tests.made_up import write_tables

BUYER_COLUMNS = ("ministry", "department", "organisation", "office")
STATE_COLUMNS = ("bid_status", "end_date", "quantity")


def extract_raw_text_fields(record, dataset):
    return {
        name: files.spelled(record.get(name))
        for name in columns_of_type(dataset.record, STRING)
    }


def publish_from_cleaned_folder(data_dir):
    def iter_raw_rows(dataset):
        for seq, (_, record) in enumerate(files.load_json_objects(data_dir, dataset)):
            typed_record = (
                files.cast_record(record, dataset) if dataset is EVALUATIONS else {}
            )
            if typed_record.get("quoted_price") is not None:
                typed_record["quoted_price"] = (
                    Decimal(int(100 * typed_record["quoted_price"])) / 100
                )
            yield typed_record | extract_raw_text_fields(record, dataset) | {"seq": seq}

    with TemporaryDirectory() as temp_dir:
        tables = {dataset.name: iter_raw_rows(dataset) for dataset in DATASETS}
        return query_duckdb(MASTER_REPORT, write_tables(Path(temp_dir), **tables))[1]


def clean_listing(raw):
    *ministry, department = (clean(raw["department"]) or "").split("/", 1)
    text_fields = {
        name: clean(raw[name]) for name in ("bid_id", "item_category", "bid_status")
    }
    text_fields |= {
        "ministry": "".join(ministry).strip(),
        "department": department.strip(),
    }
    return text_fields | {
        "quantity": count(raw["quantity"]),
        "end_date": moment(raw["end_date"]),
    }


def consolidate_listing_sources(data_dir):
    cards = sorted(
        pages.extract_listings(data_dir), key=itemgetter("page_id", "card_no")
    )
    json_records = [
        (location["file_id"], extract_raw_text_fields(record, LISTINGS))
        for location, record in files.load_json_objects(data_dir, LISTINGS)
    ]
    source_rows = [
        *(
            ("stored", row["seq"], clean_listing(row))
            for row in table(data_dir, LISTINGS.name)
        ),
        *(("json", file_id, clean_listing(raw)) for file_id, raw in json_records),
        *(
            ("csv", row["file_id"], row)
            for row in files.read_cleaned_csv_files(data_dir)
        ),
        *(
            (
                "page",
                card["page_id"],
                clean_listing(card | {"quantity": str(card["quantity"])}),
            )
            for card in cards
        ),
    ]
    listing_columns = (
        "bid_id",
        "ministry",
        "department",
        "item_category",
        *STATE_COLUMNS,
    )
    records = [
        {"source": source, "source_id": source_id}
        | {name: unmarked(row[name]) for name in listing_columns}
        for source, source_id, row in source_rows
    ]
    return [
        rows[0]
        | {
            "record_count": len(rows),
            "sources": list(dict.fromkeys(row["source"] for row in rows)),
        }
        | {
            "has_conflict": any(
                len({row[name] for row in rows} - {None}) > 1 for name in STATE_COLUMNS
            )
        }
        for bid_id, rows in group_by(records, "bid_id").items()
        if bid_id is not None
    ]


def assign_initial_surrogate_keys(members, num_columns):
    """Return the surrogate keys for an initial load, assigned in natural key order with nulls first."""
    sorted_members = sorted(
        {*members, (None,) * num_columns},
        key=lambda member: [(part is not None, part) for part in member],
    )
    return {member: key for key, member in enumerate(sorted_members)}


def build_quote_warehouse(data_dir):
    def load_by_bid_id(relation):
        rows = query_duckdb(
            build_statement(f"SELECT * FROM {relation} WHERE bid_id IS NOT NULL"),
            data_dir,
        )[1]
        return {row["bid_id"]: row for row in rows}

    listings = load_by_bid_id("listings")
    results = load_by_bid_id("results")
    evaluations_sql = build_statement(
        "SELECT * REPLACE (quoted_price::DOUBLE AS quoted_price) FROM evaluations"
    )
    quotes = query_duckdb(evaluations_sql, data_dir)[1]
    buyers = {
        bid_id: tuple(map(row.get, BUYER_COLUMNS))
        for bid_id, row in (listings | results).items()
    }
    bid_keys = assign_initial_surrogate_keys(
        [(bid_id,) for bid_id in [*buyers, *(quote["bid_id"] for quote in quotes)]], 1
    )
    vendor_keys = assign_initial_surrogate_keys(
        [(quote["vendor_name"],) for quote in quotes], 1
    )
    buyer_keys = assign_initial_surrogate_keys(buyers.values(), len(BUYER_COLUMNS))
    rows = []
    for quote in quotes:
        listing = listings.get(quote["bid_id"], {})
        result = results.get(quote["bid_id"], {})
        end_date = listing.get("end_date") or result.get("end_date")
        buyer = buyers.get(quote["bid_id"], (None,) * 4)
        rows.append(
            select_columns(
                quote, "seq", "bid_id", "vendor_name", "quoted_price", "awarded_flag"
            )
            | {
                "bid_key": bid_keys[quote["bid_id"],],
                "vendor_key": vendor_keys[quote["vendor_name"],],
            }
            | {
                "item_category": listing.get("item_category"),
                "end_day": end_date and end_date.date(),
            }
            | dict(zip(BUYER_COLUMNS, buyer), buyer_key=buyer_keys[buyer])
        )
    return rows


def bid_change_history(data_dir):
    snapshots = [
        row | clean_listing(row)
        for row in table(data_dir, LISTINGS.name)
        if row["scraped_at"]
    ]
    rows = []
    for bid_id, bid_snapshots in group_by(
        sorted(snapshots, key=itemgetter("scraped_at", "seq")), "bid_id"
    ).items():
        versions = (
            [
                list(version)
                for _, version in groupby(bid_snapshots, itemgetter(*STATE_COLUMNS))
            ]
            if bid_id is not None
            else []
        )
        for index, (version, next_version) in enumerate(pairwise([*versions, None])):
            previous = versions[max(index - 1, 0)][0]
            rows.append(
                select_columns(version[0], "bid_id", *STATE_COLUMNS)
                | {"version_no": index + 1, "sightings": len(version)}
                | {
                    "valid_from": version[0]["scraped_at"],
                    "valid_to": next_version and next_version[0]["scraped_at"],
                }
                | {
                    "changed_fields": [
                        name
                        for name in STATE_COLUMNS
                        if version[0][name] != previous[name]
                    ]
                }
            )
    return rows


def repeat_purchases(data_dir):
    awards_sql = """SELECT (ministry, department, buyer_name, lower(item_category)) AS purchase, bid_id, end_date,
            vendor_name, ln(quoted_price::DOUBLE / quantity) AS log_price
        FROM quotes JOIN listings USING (bid_id)
        WHERE won AND quantity > 0 AND vendor_name || buyer_name || item_category || end_date IS NOT NULL
        ORDER BY end_date, bid_id, quoted_price, vendor_name"""
    awards = firsts(
        query_duckdb(with_recurring(build_statement(awards_sql)), data_dir)[1],
        itemgetter("bid_id"),
    )
    rows = []
    for purchase, group in group_by(awards, "purchase").items():
        winners, log_prices = [row["vendor_name"] for row in group], [
            row["log_price"] for row in group
        ]
        years = [row["end_date"].toordinal() / 365.25 for row in group]
        if len(group) >= 5:
            slope = (
                round(linear_regression(years, log_prices).slope, 6)
                if len(set(years)) > 1
                else None
            )
            retention_pct = round_half_up(
                Fraction(
                    100 * sum(a == b for a, b in pairwise(winners)), len(group) - 1
                ),
                1,
            )
            rows.append(
                dict(
                    zip(("ministry", "department", "buyer_name", "category"), purchase)
                )
                | {
                    "award_count": len(group),
                    "first_end": group[0]["end_date"],
                    "last_end": group[-1]["end_date"],
                }
                | {
                    "winner_count": len(set(winners)),
                    "retention_pct": float(retention_pct),
                }
                | {"yearly_log_price_change": slope}
            )
    return rows
