"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tendermill import cli
from tendermill.jobs.publishing import (
    NO_DATA_NOTE,
    REPORT_NAMES,
    check_report,
    publish_cleaned,
)
from tendermill.jobs.warehouse import check_referential_integrity
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans import cleaning, competition, deliveries, pages, quality, stages
from tendermill.plans.reports import vendor_win_rates
from tendermill.sources.tables import read_table
from tests.brute_force.ingest import ingest_run_metrics
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    read_json_rows,
    get_current_release_path,
    collect_rows,
)
from tests.made_up import (
    bid_id,
    card,
    make_result_html,
    page,
    make_seller_table_html,
    inject_write_failure,
    make_synonym_rows,
    write_tables,
)

NOON = datetime(2025, 1, 2, 12)
CRAWLED_PAGES = [
    page(1, card(1) + card(2) + card(3) + card(4)),
    page(2, "<h1>Please try again later</h1>"),
    page(3, make_result_html(1, ("Known", "5", "L1")), result_of=1),
    page(
        4,
        make_result_html(2, ("Acme", "Rs. 1,250.00", "L1"), ("Bolt", "-3", "L2")),
        result_of=2,
    ),
    page(5, make_result_html(3, ("Acme", "₹100", "L1")), result_of=3),
]


def read_csv_rows(folder):
    return [
        row
        for part_file in sorted(folder.glob("part-*"))
        for row in csv.DictReader(part_file.open(newline=""))
    ]


def stored(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(str(path)).select(*columns).collect()))


@pytest.fixture
def crawl_dir(tmp_path):
    existing_listings = [
        {"seq": 40, "bid_id": bid_id(1)},
        {"seq": 50, "bid_id": bid_id(1), "quantity": "a stored repeat"},
    ]
    return write_tables(
        tmp_path / "in",
        portal_pages=CRAWLED_PAGES,
        header_synonyms=make_synonym_rows(),
        bid_listings=existing_listings,
    )


def test_ingest_recovers_from_write_failure_and_resolves_late_results(
    spark, crawl_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "bid_results", batch_id=1, completes=False)
        stages.ingest_captured_pages(spark, crawl_dir, str(output_dir))

    added_df = stages.ingest_captured_pages(spark, crawl_dir, str(output_dir))
    assert sorted(
        (row.dataset, row.page_id, row.row_no, row.amount) for row in added_df.collect()
    ) == [
        *[("bid_listings", 1, card_no, None) for card_no in (2, 3, 4)],
        ("bid_results", 4, 1, 1250),
        ("vendor_evaluations", 4, 1, 1250),
        ("vendor_evaluations", 5, 1, 100),
    ]
    metrics_df = spark.read.parquet(str(output_dir / "run_figures.parquet" / "batch=1"))
    assert_same_rows(cast_decimals_to_double(metrics_df), ingest_run_metrics(crawl_dir))

    late_page = page(6, make_result_html(4, ("Late", "7", "L1")), result_of=4)
    extended_crawl_dir = write_tables(
        tmp_path / "later",
        portal_pages=[*CRAWLED_PAGES, late_page],
        header_synonyms=make_synonym_rows(),
    )
    assert [
        row.page_id
        for row in stages.ingest_captured_pages(
            spark, extended_crawl_dir, str(output_dir)
        ).collect()
    ] == [6, 6]
    assert stored(
        spark, output_dir / "progress.parquet", "batch", "page_id", "is_resolved"
    ) == [(1, 1, False), (2, 1, True)]

    listings = collect_rows(
        read_table(spark, str(output_dir), "bid_listings").orderBy("seq")
    )
    assert listings[:2] == collect_rows(
        read_table(spark, crawl_dir, "bid_listings").orderBy("seq")
    )
    assert [row["bid_number"] for row in listings[2:]] == [
        bid_id(2),
        bid_id(3),
        bid_id(4),
    ]
    assert stored(
        spark, output_dir / "bid_results.parquet", "financial_sellers.rank"
    ) == [(["L1"],), (["L1", "L2"],)]
    assert stored(
        spark, output_dir / "quarantine.parquet", "dataset", "page_id", "errors"
    ) == [
        ("bid_results", 5, ["non_positive_awarded_value"]),
        ("portal_pages", 2, ["no_cards"]),
        ("vendor_evaluations", 4, ["negative_quoted_price"]),
    ]


def test_missing_input_dir_fails_without_creating_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stages.ingest_captured_pages(
            spark, str(tmp_path / "typo"), str(tmp_path / "out")
        )
    assert list(tmp_path.iterdir()) == []


def test_end_to_end_job_writes_all_stages_and_is_idempotent(spark, crawl_dir, tmp_path):
    output_dir, runs = tmp_path / "out", []
    for _ in range(2):
        summary_rows = collect_rows(
            stages.pages_to_reports(spark, crawl_dir, str(output_dir), NOON)
        )
        json_dirs = [
            *output_dir.glob("cleaned/*.json"),
            *get_current_release_path(spark, output_dir / "reports").glob("*.json"),
        ]
        runs.append(
            (
                summary_rows,
                {
                    folder.stem: sorted(map(str, read_json_rows(folder)))
                    for folder in json_dirs
                },
            )
        )
    assert runs[0] == runs[1]
    assert (summary_rows[0]["total_bids_analyzed"], summary_rows[0]["top_winner"]) == (
        4,
        "Acme",
    )
    assert {*REPORT_NAMES.values(), "cleaned_bid_results", "data_quality_report"} < set(
        runs[0][1]
    )
    assert (
        read_csv_rows(output_dir / "cleaned" / "cleaned_vendor_evaluations.csv")[0][
            "anomaly_single_vendor"
        ]
        == "true"
    )


@pytest.fixture
def files_dir(tmp_path):
    result = {
        "bid_id": "B",
        "awarded_value": 1.5,
        "financial_sellers": [{"seller_name": "Acme", "total_price": "2"}],
    }
    # The malformed files are synthetic.
    file_specs = [
        (
            "bid_listings",
            "json",
            '[{"bid_id": "A"}, 7, {"bid_id": "C", "end_date": "soon"}, {"bid_id": "B"}]',
        ),
        ("bid_listings", "json", '[{"bid_id": "cut off'),
        ("bid_results", "json", json.dumps([result, {"bid_id": "B"}])),
        ("bid_listings", "csv", 'header\nshort\n\n"open'),
    ]
    files = [
        dict(zip(("file_id", "dataset", "file_format", "body"), (file_id, *spec)))
        for file_id, spec in enumerate(file_specs)
    ]
    return write_tables(
        tmp_path / "in", export_files=files, bid_listings=[{"seq": 9, "bid_id": "A"}]
    )


def test_merge_appends_after_existing_records_and_is_idempotent(
    spark, files_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    stages.append_new_records(spark, files_dir, output_dir)
    assert {
        row.action
        for row in stages.append_new_records(spark, files_dir, output_dir).collect()
    } == {"already_stored"}
    assert [
        row.bid_id
        for row in read_table(spark, output_dir, "bid_listings")
        .orderBy("seq")
        .collect()
    ] == ["A", "C", "B"]
    [result] = read_table(spark, output_dir, "bid_results").collect()
    assert (result.awarded_value, result.financial_sellers[0].total_price) == (
        "1.5",
        2.0,
    )


def test_normalize_raw_files_writes_tables_and_warnings_and_skips_empty_tables(
    spark, files_dir, tmp_path
):
    output_dir = tmp_path / "out"
    stages.normalize_raw_files(spark, files_dir, str(output_dir), NOON)
    assert sorted(
        row["bid_id"] for row in read_csv_rows(output_dir / "cleaned_bid_listings.csv")
    ) == ["A", "B", "C"]
    [result] = read_json_rows(output_dir / "cleaned_bid_results.json")
    assert (result["awarded_value"], result["office"]) == (1.5, None)
    assert not list(output_dir.glob("cleaned_vendor_evaluations.*"))
    assert [
        (row["record_no"], row["raw_text"])
        for row in read_json_rows(output_dir / "date_warnings.json")
    ] == [(3, "soon")]


def test_invalid_files_elements_lines_and_pages_are_quarantined(
    spark, files_dir, tmp_path
):
    output_dir = tmp_path / "out"
    deliveries.read_raw_json_files(spark, files_dir, str(output_dir))
    deliveries.read_cleaned_csv_files(spark, files_dir, str(output_dir))
    pages.extract_listings(
        spark,
        write_tables(tmp_path / "crawl", portal_pages=CRAWLED_PAGES),
        str(output_dir),
    )
    landed_records = stored(
        spark, output_dir / "landed_records.parquet", "file_id", "record_no"
    )
    assert landed_records == [(0, 1), (0, 3), (0, 4), (2, 1), (2, 2)]
    quarantined_records = stored(
        spark,
        output_dir / "quarantined_records.parquet",
        "file_id",
        "record_no",
        "reason",
    )
    assert quarantined_records == [(0, 2, "not_object"), (1, None, "malformed")]
    quarantined_lines = stored(
        spark, output_dir / "quarantined_lines.parquet", "file_id", "line_no", "reason"
    )
    assert quarantined_lines == [(3, 2, "wrong_field_count"), (3, 4, "broken_quotes")]
    assert stored(spark, output_dir / "quarantined_pages.parquet", "page_id") == [(2,)]


def test_quality_report_samples_smallest_ids_and_includes_timestamp(spark, tmp_path):
    evaluations = [
        {"seq": -seq, "bid_id": bid, "vendor_name": str(seq)}
        for seq, bid in enumerate("GAAFBECDR")
    ]
    evaluations[-1]["awarded_flag"] = True
    results = [{"seq": 1, "bid_id": "R", "winner_name": "Other"}]
    data_dir = write_tables(
        tmp_path / "in", vendor_evaluations=evaluations, bid_results=results
    )
    quality.data_quality_report(spark, data_dir, str(tmp_path), NOON)
    report = read_json_rows(tmp_path / "data_quality_report.json")
    [orphan_metric] = [
        row for row in report if row["metric"] == "orphan_vendor_evaluations"
    ]
    assert (orphan_metric["value"], orphan_metric["sample_ids"]) == (8, list("ABCDE"))
    assert {row["generated_at"] for row in report} == {"2025-01-02T12:00:00"}
    inconsistent_winners = read_json_rows(tmp_path / "inconsistent_winners.json")
    assert inconsistent_winners == [
        {"bid_id": "R", "vendor_name": "8", "winner_name": "Other"}
    ]


def test_published_files_match_returned_metrics_and_are_replaced_on_rerun(
    spark, tmp_path
):
    quote = {
        "seq": 1,
        "bid_id": "B",
        "vendor_name": "Acme",
        "vendor_rank": "L1",
        "quoted_price": Decimal(5),
    }
    listing = {"seq": 1, "bid_id": "B", "item_category": "Bolt"}
    evaluations = [quote | {"financially_qualified": True}]
    data_dir = write_tables(
        tmp_path / "in", bid_listings=[listing], vendor_evaluations=evaluations
    )

    returned_df = stages.publish_reports(
        spark, data_dir, str(tmp_path / "out"), NOON
    ).where("section != 'summary'")
    release_dir = get_current_release_path(spark, tmp_path / "out" / "reports")
    written_rows = [
        row
        for name in REPORT_NAMES.values()
        for row in read_json_rows(release_dir / f"{name}.json")
    ]
    assert_same_rows(
        returned_df,
        [{name: row[name] for name in returned_df.columns} for row in written_rows],
    )
    anomalies = {
        row["anomaly_type"]: row["count"]
        for row in read_csv_rows(release_dir / "anomaly_report.csv")
    }
    assert (
        len(anomalies),
        anomalies["total_anomaly_flags"],
        anomalies["anomaly_risk_level"],
    ) == (7, "2", "MEDIUM")

    stages.publish_reports(
        spark, str(tmp_path / "no tables here"), str(tmp_path / "out"), NOON
    )
    release_dir = get_current_release_path(spark, tmp_path / "out" / "reports")
    sections_with_notes = {
        row["section"]
        for row in read_json_rows(release_dir / "master_report.json")
        if row["metric"] == "note"
    }
    assert sections_with_notes == set(REPORT_NAMES)
    assert [
        row["value_text"] for row in read_csv_rows(release_dir / "pricing_report.csv")
    ] == [NO_DATA_NOTE]


def test_publish_needs_only_cleaned_dir_and_does_not_modify_it(
    spark, files_dir, tmp_path
):
    def snapshot_cleaned_dir():
        return {
            path: path.read_bytes()
            for path in (tmp_path / "cleaned").rglob("*")
            if path.is_file()
        }

    stages.normalize_raw_files(spark, files_dir, str(tmp_path / "cleaned"))
    before = snapshot_cleaned_dir()
    cli.main(
        [
            "publish",
            "--input",
            str(tmp_path / "cleaned"),
            "--output",
            str(tmp_path / "reports"),
        ]
    )
    report = read_json_rows(
        get_current_release_path(spark, tmp_path / "reports") / "master_report.json"
    )
    metrics = {
        row["metric"]: row["value"] for row in report if row["section"] == "summary"
    }
    assert (metrics["total_bids_analyzed"], metrics["total_results_available"]) == (
        3,
        1,
    )
    assert {"vendor", "pricing", "anomalies"} <= {
        row["section"] for row in report if row["metric"] == "note"
    }
    assert snapshot_cleaned_dir() == before


def test_report_reuses_cleaned_table_without_recomputing_it(
    spark, awkward_dir, tmp_path
):
    cleaning.normalize_evaluations(spark, awkward_dir, str(tmp_path))
    report_df = vendor_win_rates(spark, str(tmp_path))
    assert_same_rows(report_df, collect_rows(vendor_win_rates(spark, awkward_dir)))
    assert "min_by" not in get_executed_plan(report_df)


def test_portal_settings_control_parsing_and_anomaly_thresholds(
    spark, tmp_path, capsys
):
    status_table_html = make_seller_table_html(
        "collapseTwo",
        ("Seller", "Status"),
        [("Acme", "Qualified"), ("Bolt", "Disqualified")],
    )
    crawled_pages = [
        page(1, card(1) + card(2)),
        page(
            2,
            make_result_html(
                1, ("Acme", "₹100.4", "L1"), ("Bolt", "160", "L2"), ("Cog", "130", "L3")
            )
            + status_table_html,
            1,
        ),
        page(3, make_result_html(2, ("Acme", "₹5", "L1")), result_of=2),
    ]
    for crawled_page in crawled_pages:
        crawled_page["url"] = crawled_page["url"].replace("bids.portal", "buy.other")
        crawled_page["html"] = crawled_page["html"].replace("TND/", "RFQ-")
    settings = {
        "origin": "https://buy.other.example",
        "id_pattern": "RFQ-[0-9/A-Z]+",
        "limits": {"min_quotes": 4, "max_spread_pct": 50},
        "risk_limits": [4, 10],
        "strict_status": True,
        "result_price_marks": ["₹"],
        "amount_places": 0,
        "spread_per_bid": True,
    }
    data_dir = write_tables(
        tmp_path / "in", portal_pages=crawled_pages, header_synonyms=make_synonym_rows()
    )
    output_dir = tmp_path / "out"
    portals = [
        {"name": "own", "input": data_dir, "settings": settings},
        {"name": "usual", "input": data_dir},
    ]
    cli.main(["portals", json.dumps(portals), "--output", str(output_dir)])

    def read_metrics(portal):
        report = read_json_rows(
            get_current_release_path(spark, output_dir / portal / "reports")
            / "master_report.json"
        )
        metrics = {row["metric"]: row["value_text"] or row["value"] for row in report}
        metric_names = (
            "total_results_available",
            "total_anomaly_flags",
            "anomaly_risk_level",
            "avg_price_spread_pct",
        )
        return [metrics.get(name) for name in metric_names]

    assert (read_metrics("own"), read_metrics("usual")) == (
        [2, 4, "LOW", 29.68],
        [0, 0, "LOW", None],
    )
    evaluations = read_csv_rows(
        output_dir / "own" / "cleaned" / "cleaned_vendor_evaluations.csv"
    )
    qualified_quotes = [
        (row["bid_id"], row["quoted_price"])
        for row in evaluations
        if row["technically_qualified"] == "true"
    ]
    assert qualified_quotes == [("RFQ-2025/B/1", "100.00")]
    assert "qualified_rows" in capsys.readouterr().out
    republished_df = publish_cleaned(
        spark, str(output_dir / "own" / "cleaned"), str(tmp_path / "again")
    )
    assert (
        republished_df.where("metric = 'total_vendor_evaluation_rows'").first().value
        == 4
    )


def test_bid_register_quarantines_records_without_bid_id(spark, tmp_path):
    listings = [
        {"seq": 1, "bid_id": "n/a"},
        {"seq": 2, "bid_id": bid_id(1), "quantity": "5", "bid_value": "7"},
    ]
    data_dir = write_tables(
        tmp_path / "in", bid_listings=listings, portal_pages=[page(1, card(1))] * 2
    )
    stages.consolidate_listing_sources(spark, data_dir, str(tmp_path))
    columns = ("bid_value", "record_count", "sources", "has_conflict")
    assert stored(spark, tmp_path / "bid_register.parquet", *columns) == [
        (7, 2, ["stored", "page"], True)
    ]
    assert stored(
        spark, tmp_path / "quarantined_listings.parquet", "source", "source_id"
    ) == [("stored", 1)]


def test_warehouse_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    def load_warehouse(*names):
        evaluations = [
            {"seq": seq, "bid_id": name, "vendor_name": name}
            for seq, name in enumerate(names)
        ]
        tables = {
            "vendor_evaluations": evaluations,
            "bid_listings": [{"seq": 1, "bid_id": "Z", "department": "Works"}],
        }
        facts_df = stages.build_quote_warehouse(
            spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
        )
        return [
            (row.bid_key, row.vendor_key) for row in facts_df.orderBy("seq").collect()
        ]

    assert load_warehouse("M", None) == [(1, 1), (0, 0)]
    assert (
        load_warehouse("M", None, "A")
        == load_warehouse("M", None, "A")
        == [(1, 1), (0, 0), (3, 2)]
    )
    assert stored(spark, tmp_path / "out" / "dim_bid.parquet", "bid_key", "bid_id")[
        2
    ] == (2, "Z")
    assert len(list(tmp_path.glob("out/vendor_keys.parquet/batch=*"))) == 3
    with pytest.raises(ValueError, match="bid_key"):
        check_referential_integrity(
            spark.range(3).toDF("bid_key"), {"bid": spark.range(2).toDF("bid_key")}
        )


@pytest.mark.parametrize(
    "row", [("vendor", "noon"), ("summary", "dawn"), ("summary", None)]
)
def test_check_report_rejects_missing_summary_or_wrong_timestamp(spark, row):
    with pytest.raises(ValueError, match="master report"):
        check_report(
            spark.createDataFrame([row], "section string, generated_at string"), "noon"
        )


def test_validation_partitions_full_rows_by_verdict(spark, tmp_path):
    profiles = [
        {"seq": 1, "vendor_id": "V", "vendor_name": "Acme", "contact_email": "odd"},
        {"seq": 2, "vendor_id": "W"},
    ]
    cleaning.validate_vendor_profiles(
        spark, write_tables(tmp_path / "in", vendor_profiles=profiles), str(tmp_path)
    )
    table_path = tmp_path / "validated_vendor_profiles.parquet"
    assert stored(spark, table_path / "verdict=accepted", "vendor_id", "warnings") == [
        ("V", ["odd_contact_email"])
    ]
    assert stored(spark, table_path / "verdict=quarantined", "vendor_id", "errors") == [
        ("W", ["missing_vendor_name"])
    ]


def test_facts_are_partitioned_by_month_and_rerun_removes_stale_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for month in ("01", "02"):
        listing = {
            "seq": 1,
            "bid_id": "B",
            "bid_status": "Bid Award",
            "end_date": f"9-{month}-2025",
        }
        competition.awarded_bid_facts(
            spark, write_tables(tmp_path / month, bid_listings=[listing]), str(tmp_path)
        )
    assert [
        partition.name
        for partition in tmp_path.glob("awarded_bid_facts.parquet/end_month=*")
    ] == ["end_month=2025-02-01"]


def test_cli_imports_files_and_runs_plan(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "vendor_evaluations.json").write_text(
        '[{"bid_id": " B ", "quoted_price": "Rs. 5"}]'
    )
    tables_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "out"
    cli.main(["import-files", "--input", str(tmp_path / "raw"), "--output", tables_dir])
    cli.main(
        [
            "run",
            "load_evaluation_records",
            "--input",
            tables_dir,
            "--output",
            str(output_dir),
        ]
    )
    assert stored(
        spark,
        output_dir / "results" / "load_evaluation_records.parquet",
        "bid_id",
        "quoted_price",
    ) == [("B", 5)]
    cli.main(["list"])
    assert "  pages_to_reports: Ingest, clean and publish" in capsys.readouterr().out
