"""Row-by-row reference implementations of page ingestion, iterating over listing cards."""

from collections import Counter, defaultdict
from fractions import Fraction
from operator import itemgetter
from pathlib import Path
from tempfile import TemporaryDirectory

from tendermill.schemas import ANOMALY_FLAGS, DATASETS
from tests.brute_force.pages import (
    evaluations,
    extract_results,
    linked_cards,
    page_metadata,
)
from tests.brute_force.values import (
    clean,
    firsts,
    group_by,
    round_half_up,
    table,
    unmarked,
    convert_fractions_to_floats,
)
from tests.made_up import write_tables

KEY_GETTERS = {dataset.name: itemgetter(*dataset.key) for dataset in DATASETS}


def ingest_pages(data_dir, into_stored):
    def filter_new_records(name, rows):
        return firsts(
            rows,
            KEY_GETTERS[name],
            map(KEY_GETTERS[name], table(data_dir, name)) if into_stored else (),
        )

    cards = filter_new_records("bid_listings", linked_cards(data_dir))
    visited_page_ids = {card["detail_page_id"] for card in cards}
    extracted = {
        "bid_results": extract_results(data_dir),
        "vendor_evaluations": evaluations(data_dir),
    }
    return {"bid_listings": cards} | {
        name: filter_new_records(
            name,
            [
                row
                for row in rows
                if row["page_id"] in visited_page_ids and row["is_valid"]
            ],
        )
        for name, rows in extracted.items()
    }


def get_added_records(data_dir, into_stored):
    return convert_fractions_to_floats(
        {
            "dataset": name,
            "page_id": row["page_id"],
            "row_no": row.get("card_no", row.get("row_no", 1)),
            "bid_id": row["bid_id"],
            "vendor_name": row.get("winner_name", row.get("vendor_name")),
            "amount": row.get("awarded_value", row.get("quoted_price")),
        }
        for name, rows in ingest_pages(data_dir, into_stored).items()
        for row in rows
    )


def ingest_captured_pages(data_dir):
    return get_added_records(data_dir, into_stored=True)


def stream_ingest_pages(data_dir):
    return get_added_records(data_dir, into_stored=False)


def ingest_run_metrics(data_dir):
    new_cards_by_run = group_by(
        ingest_pages(data_dir, into_stored=True)["bid_listings"], "run_id"
    )
    evaluations_by_page = group_by(evaluations(data_dir), "page_id")
    rows = []
    for run_id, pages in group_by(page_metadata(data_dir), "run_id").items():
        cards, card_counts = new_cards_by_run[run_id], [
            page["card_count"] for page in pages
        ]
        evaluation_groups = [
            evaluations_by_page[card["detail_page_id"]] for card in cards
        ]
        failures = card_counts.count(0) + sum(
            card["link_state"] == "not_captured" for card in cards
        )
        rows.append(
            {
                "run_id": run_id,
                "listing_pages": len(pages),
                "new_bids": len(cards),
                "duplicates_skipped": sum(card_counts) - len(cards),
                "failures": failures,
                "vendor_rows": sum(
                    row["is_valid"] for group in evaluation_groups for row in group
                ),
                "malformed_rows": sum(
                    not row["is_valid"] for group in evaluation_groups for row in group
                ),
                "anomaly_flags": sum(
                    group[0][flag]
                    for group in evaluation_groups
                    if group
                    for flag in ANOMALY_FLAGS.names
                ),
                "success_pct": (
                    round_half_up(Fraction(100 * len(cards), len(cards) + failures))
                    if failures
                    else 100
                ),
            }
        )
    return convert_fractions_to_floats(rows)


def reconcile_ingest_runs(data_dir):
    added = ingest_pages(data_dir, into_stored=True)
    cards = linked_cards(data_dir)
    linked_page_ids, visited_page_ids = (
        {card["detail_page_id"] for card in group}
        for group in (cards, added["bid_listings"])
    )
    run_id_by_page = {
        page["page_id"]: page["run_id"] for page in table(data_dir, "portal_pages")
    }
    pages_by_outcome = defaultdict(list)
    for name, records in zip(
        KEY_GETTERS, (cards, extract_results(data_dir), evaluations(data_dir))
    ):
        stored_keys = set(map(KEY_GETTERS[name], table(data_dir, name)))
        added_object_ids = set(map(id, added[name]))
        for record in records:
            conditions = {
                "unlinked": records is not cards
                and record["page_id"] not in linked_page_ids,
                "skipped": records is not cards
                and record["page_id"] not in visited_page_ids,
                "invalid": records is not cards and not record["is_valid"],
                "already_stored": KEY_GETTERS[name](record) in stored_keys,
                "added": id(record) in added_object_ids,
                "repeat": True,
            }
            pages_by_outcome[
                run_id_by_page[record["page_id"]],
                name,
                next(filter(conditions.get, conditions)),
            ].append(record["page_id"])
    columns = ("run_id", "dataset", "fate", "record_count", "page_count")
    return [
        dict(zip(columns, (*key, len(page_ids), len(set(page_ids)))))
        for key, page_ids in pages_by_outcome.items()
    ]


def get_archived_rows(data_dir):
    get_key = itemgetter("page_id", "vendor_name")
    deduplicated_rows = firsts(
        [row for row in evaluations(data_dir) if row["is_valid"]], get_key
    )
    return {
        get_key(row): {name: row[name] for name in row.keys() - {"row_no", "is_valid"}}
        for row in deduplicated_rows
    }


def reprocess_archived_pages(data_dir):
    new_synonyms = [
        "technical seller_name party",
        "financial seller_name party",
        "technical tech_status verdict",
    ]
    new_synonyms += ["financial quoted_price cost", "financial rank place"]
    synonyms = [
        row for row in table(data_dir, "header_synonyms") if row["fragment"] != "name"
    ] + [
        dict(
            zip(("panel", "field_name", "fragment"), spec.split()),
            synonym_id=index,
            field_order=index,
        )
        for index, spec in enumerate(new_synonyms, 10_000)
    ]
    with TemporaryDirectory() as tmp_dir:
        revised_dir = write_tables(
            Path(tmp_dir),
            portal_pages=table(data_dir, "portal_pages"),
            header_synonyms=synonyms,
        )
        before = get_archived_rows(data_dir)
        after = get_archived_rows(revised_dir)
    versions = [
        (key, before.get(key, {}), after.get(key, {})) for key in before | after
    ]
    return convert_fractions_to_floats(
        {
            "page_id": page_id,
            "vendor_name": vendor_name,
            "action": "changed" if old and new else "removed" if old else "added",
            "changed_fields": sorted(
                name for name in old.keys() & new.keys() if old[name] != new[name]
            ),
            "old_price": old.get("quoted_price"),
            "new_price": new.get("quoted_price"),
            "old_rank": old.get("vendor_rank"),
            "new_rank": new.get("vendor_rank"),
        }
        for (page_id, vendor_name), old, new in versions
        if old != new
    )


def pages_to_reports(data_dir):
    def clean_and_deduplicate(name, rows):
        keys = ("bid_id", "vendor_name")
        deduplicated_rows = firsts(
            [row | {key: clean(row.get(key)) for key in keys} for row in rows],
            KEY_GETTERS[name],
        )
        return [
            row | {key: unmarked(row[key]) for key in keys} for row in deduplicated_rows
        ]

    listings, results, evaluation_rows = (
        clean_and_deduplicate(*item)
        for item in ingest_pages(data_dir, into_stored=False).items()
    )
    result_bid_ids = {result["bid_id"] for result in results} - {None}
    flag_count = sum(
        len({row["bid_id"] for row in evaluation_rows if row[flag]} - {None})
        for flag in ANOMALY_FLAGS.names
    )
    win_counts = Counter(
        row["vendor_name"]
        for row in evaluation_rows
        if row["awarded_flag"] and row["vendor_name"]
    )
    avg_spread = Fraction(
        sum(row["price_spread_pct"] for row in evaluation_rows),
        len(evaluation_rows) or 1,
    )
    return [
        {
            "total_bids_analyzed": len(listings),
            "total_results_available": len(results),
            "total_vendor_evaluation_rows": len(evaluation_rows),
            "total_unique_vendors": len(
                {row["vendor_name"] for row in evaluation_rows} - {None}
            ),
            "total_awarded_contracts": sum(
                row["awarded_flag"] for row in evaluation_rows
            ),
            "orphan_vendor_evaluations": sum(
                row["bid_id"] not in result_bid_ids for row in evaluation_rows
            ),
            "avg_price_spread_pct": float(round_half_up(avg_spread)),
            "total_anomaly_flags": flag_count,
            "anomaly_risk_level": (
                "HIGH" if flag_count > 5 else "MEDIUM" if flag_count > 1 else "LOW"
            ),
            "top_winner": min(
                win_counts, key=lambda name: (-win_counts[name], name), default=None
            ),
        }
    ]
