"""Test that reports, briefings and repairs are published atomically."""

from datetime import date, datetime

import pytest

from tendermill import cli
from tendermill.jobs import briefings, publishing
from tendermill.jobs.reprocessing import EvaluationArchive
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans import stages
from tendermill.plans.sql.reports import DASHBOARD_KPIS, EXECUTIVE_FINDINGS
from tendermill.schemas import LISTINGS
from tendermill.sources.flat_files import read_flat, write_empty_flat, write_flat
from tendermill.sources.releases import get_current_release, new_release
from tests.brute_force.ingest import get_archived_rows
from tests.brute_force.values import select_columns, convert_fractions_to_floats
from tests.comparing import (
    assert_same_rows,
    read_json_rows,
    get_current_release_path,
    collect_rows,
    shown,
    query_duckdb,
)
from tests.made_up import (
    make_df,
    make_result_html,
    page,
    make_seller_table_html,
    inject_write_failure,
    make_synonym_rows,
    write_tables,
)

NOON = datetime(2025, 1, 2, 12)


def test_release_becomes_current_only_after_run_completes(spark, tmp_path, capsys):
    with new_release(spark, str(tmp_path)) as first_release, pytest.raises(
        FileNotFoundError
    ):
        get_current_release(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), new_release(spark, str(tmp_path)):
        raise KeyboardInterrupt
    with new_release(spark, str(tmp_path)) as third_release:
        assert get_current_release(spark, str(tmp_path)) == first_release
    cli.main(["current", str(tmp_path)])
    assert capsys.readouterr().out.strip() == third_release == f"{tmp_path}/release=3"


def test_reports_include_dashboard_and_findings_and_survive_failed_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_release_files():
        return {
            path: path.read_bytes()
            for path in get_current_release_path(spark, tmp_path / "reports").rglob(
                "part-*"
            )
        }

    def check_with_wrong_timestamp(
        published, timestamp, original_check=publishing.check_report
    ):
        original_check(
            published, NOON.isoformat() if timestamp.startswith("1999") else timestamp
        )

    stages.publish_reports(spark, awkward_dir, str(tmp_path), NOON)
    for name, statement in (
        ("dashboard", DASHBOARD_KPIS),
        ("executive_findings", EXECUTIVE_FINDINGS),
    ):
        expected = [
            row | {"generated_at": NOON.isoformat()}
            for row in query_duckdb(statement, awkward_dir)[1]
        ]
        assert_same_rows(
            read_json_rows(
                get_current_release_path(spark, tmp_path / "reports") / f"{name}.json"
            ),
            expected,
        )

    files_before = read_release_files()
    monkeypatch.setattr(publishing, "check_report", check_with_wrong_timestamp)
    with pytest.raises(ValueError, match="master report"):
        publishing.publish_cleaned(
            spark,
            str(tmp_path / "nothing"),
            str(tmp_path / "reports"),
            datetime(1999, 1, 1),
        )
    assert read_release_files() == files_before


def test_cleaned_table_is_not_published_as_empty_after_failed_write(spark, tmp_path):
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('unreadable row'), string(id)) AS bid_id"
    )
    with pytest.raises(Exception, match="unreadable row"):
        write_flat(failing_df, str(tmp_path), LISTINGS.cleaned_name, "csv")
    with pytest.raises(ValueError, match="not been written to its end"):
        publishing.publish_cleaned(spark, str(tmp_path), str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_read_flat_accepts_truncated_and_manual_tables_but_rejects_incomplete_writes(
    spark, tmp_path
):
    bids = spark.range(1).selectExpr("'A' AS bid_id")

    def read_bid_ids(name):
        return shown(
            read_flat(spark, bids.schema, str(tmp_path), name, "csv"), "bid_id"
        )

    write_flat(bids, str(tmp_path), "emptied", "csv")
    write_empty_flat(spark, str(tmp_path), "emptied", "csv")
    (tmp_path / "folder.csv").mkdir()
    for path in ("file.csv", "folder.csv/bids.csv"):
        (tmp_path / path).write_text("bid_id\nA\n")
    assert (read_bid_ids("emptied"), read_bid_ids("file"), read_bid_ids("folder")) == (
        [],
        [("A",)],
        [("A",)],
    )
    (tmp_path / "folder.csv" / "_temporary").mkdir()
    with pytest.raises(ValueError, match="not been written to its end"):
        read_bid_ids("folder")


def test_latest_edition_dashboard_covers_all_rows(spark, awkward_dir, tmp_path):
    def read_published(name):
        return read_json_rows(
            get_current_release_path(spark, tmp_path / "briefings") / f"{name}.json"
        )

    stages.publish_weekly_briefings(spark, awkward_dir, str(tmp_path))
    dashboards = read_published(briefings.DASHBOARDS)
    findings = read_published(briefings.FINDINGS)
    columns, expected = query_duckdb(DASHBOARD_KPIS, awkward_dir)
    assert [
        select_columns(max(dashboards, key=lambda row: row["week"]), *columns)
    ] == expected and len(dashboards) > 1

    cli.main(
        [
            "brief",
            "--input",
            str(tmp_path / "cleaned"),
            "--output",
            str(tmp_path / "briefings"),
        ]
    )
    assert get_current_release_path(spark, tmp_path / "briefings").name == "release=2"
    assert_same_rows(read_published(briefings.DASHBOARDS), dashboards)
    assert_same_rows(read_published(briefings.FINDINGS), findings)


@pytest.mark.parametrize(("dashboards", "verdicts"), [(0, 3), (2, 3), (1, 2)])
def test_incomplete_edition_fails_validation(spark, dashboards, verdicts):
    def make_week_df(row_count, column):
        return spark.range(row_count).selectExpr(
            f"DATE '{date(2025, 1, 6)}' AS week", f"'LOW' AS {column}"
        )

    with pytest.raises(ValueError, match="2025-01-06"):
        briefings.validate_editions(
            make_week_df(1, "other"),
            make_week_df(dashboards, "anomaly_risk_level"),
            make_week_df(verdicts, "verdict"),
        )


def test_repair_inserts_updates_and_deletes_atomically_and_idempotently(
    spark, tmp_path, monkeypatch
):
    def make_detail_page(page_id, headers, *rows):
        return page(
            page_id,
            make_seller_table_html("collapseThree", headers, rows),
            result_of=page_id,
        )

    page_rows = [
        make_detail_page(1, ("Item Name", "Seller", "Price"), ("bolt", "Acme", "5")),
        make_detail_page(
            2, ("Seller", "Cost", "Place"), ("Acme", "7", "L1"), ("Acme", "9", "L2")
        ),
        page(3, make_result_html(3, ("Bolt", "5", "L1")), result_of=3),
    ]
    pages = make_df(spark, "portal_pages", page_rows)
    original_synonyms = make_df(spark, "header_synonyms", make_synonym_rows())
    archive = EvaluationArchive(spark, str(tmp_path))
    revised_synonyms = stages.REVISED_SYNONYMS.applied_to(original_synonyms)
    with pytest.raises(ValueError, match="no store"):
        archive.repair(pages, revised_synonyms)
    archive.build(pages, original_synonyms)
    rows_before = collect_rows(archive.rows())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "page_evaluations", batch_id=1, completes=False)
        archive.repair(pages, revised_synonyms)
    assert_same_rows(archive.rows(), rows_before)
    assert archive.changes().count() == 0

    assert shown(
        archive.repair(pages.where("page_id = 1"), revised_synonyms), "action"
    ) == [("added",), ("removed",)]
    revised_dir = write_tables(
        tmp_path / "in",
        portal_pages=page_rows,
        header_synonyms=collect_rows(revised_synonyms),
    )
    for _ in range(2):
        cli.main(["repair", "--input", revised_dir, "--output", str(tmp_path)])
    assert_same_rows(
        cast_decimals_to_double(archive.rows()),
        convert_fractions_to_floats(get_archived_rows(revised_dir).values()),
    )
    assert shown(
        archive.changes(),
        "repair",
        "vendor_name",
        "action",
        "old.quoted_price",
        "new.avg_quote",
    ) == [
        (1, "Acme", "added", None, 5),
        (1, "bolt", "removed", 5, None),
        (2, "Acme", "changed", 0, 8),
    ]
    assert (
        len(list(tmp_path.glob("page_evaluations.parquet/_spark_metadata/[0-9]"))) == 3
    )
