"""End-to-end jobs from an input directory to an output directory. Each can be interrupted and rerun in place."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tendermill.jobs.briefings import publish_briefings
from tendermill.jobs.cleaning import RawTable, clean_tables, store_normalized
from tendermill.jobs.ingest import (
    RawStore,
    ingest_pages,
    merge_files,
    union_page_records,
)
from tendermill.jobs.portals import run_portal_pipeline
from tendermill.jobs.publishing import publish_cleaned
from tendermill.jobs.register import collect_source_records, write_register
from tendermill.jobs.reprocessing import EvaluationArchive, SynonymChange
from tendermill.jobs.warehouse import MEASURES, load_warehouse
from tendermill.operators import quality, records
from tendermill.operators.buyers import BUYER_HIERARCHY
from tendermill.operators.normalize import normalize
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import load_curated, load_curated_bids
from tendermill.schemas import DATASETS, EVALUATIONS, LISTINGS, RESULTS, Dataset
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.flat_files import write_empty_flat, write_flat
from tendermill.sources.json_files import json_elements
from tendermill.sources.tables import read_table, read_table_if_present
from tendermill.streaming.backfill import replay
from tendermill.streaming.ingest import PageIngest
from tendermill.workspace import materialize, new_temp_path, run_concurrently

# The fragment "name" wrongly maps "item name" to the seller, and four headers in newer layouts have no synonym.
REVISED_SYNONYMS = SynonymChange(
    withdrawn=("name",),
    added=(
        ("technical", "seller_name", "party"),
        ("financial", "seller_name", "party"),
        ("technical", "tech_status", "verdict"),
        ("financial", "quoted_price", "cost"),
        ("financial", "rank", "place"),
    ),
)


def _copy_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RawStore:
    store = RawStore(spark, output_dir or new_temp_path(spark, "raw"))
    store.seed(
        read_table_if_present(spark, data_dir, dataset.name) for dataset in DATASETS
    )
    return store


def ingest_captured_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append new bids from the captured pages to a copy of the three raw tables and return the appended records."""
    pages, synonyms = (
        read_table(spark, data_dir, name)
        for name in ("portal_pages", "header_synonyms")
    )
    store = _copy_raw_tables(spark, data_dir, output_dir)
    batch_id = store.next_batch()
    ingest_pages(store, batch_id, pages, synonyms, settings)
    return union_page_records(
        {name: table.read_batches([batch_id]) for name, table in store.tables.items()}
    )


def reconcile_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest pages in batches into a copy of the raw tables and reconcile record counts by run and outcome."""
    pages, synonyms = (
        read_table(spark, data_dir, name)
        for name in ("portal_pages", "header_synonyms")
    )
    existing_tables = {
        dataset.name: read_table_if_present(spark, data_dir, dataset.name)
        for dataset in DATASETS
    }
    ingest = PageIngest(
        synonyms,
        output_dir or new_temp_path(spark, "reconciled"),
        settings,
        existing_tables,
    )
    replay(lambda feed, output_dir: ingest.take_in(feed), [pages], ingest.folder)
    ingest.check_growth()
    return ingest.ledger()


def append_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new records from the JSON files to a copy of the three raw tables and return each record's outcome."""
    files = read_table(spark, data_dir, "export_files")
    store = _copy_raw_tables(spark, data_dir, output_dir)
    return merge_files(store, store.next_batch(), files)


def normalize_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write cleaned tables and a data quality report from the JSON files, and return the counts per dataset."""
    elements = materialize(json_elements(read_table(spark, data_dir, "export_files")))

    def build_raw_table(dataset: Dataset) -> RawTable:
        malformed = elements.where(col("dataset") == dataset.name).where(
            "kind != 'object'"
        )
        return RawTable(
            dataset,
            records.raw_records(elements, dataset),
            records.POSITION_COLUMNS,
            malformed,
        )

    raw_tables = [build_raw_table(dataset) for dataset in DATASETS]
    report = clean_tables(
        raw_tables,
        output_dir or new_temp_path(spark, "cleaned"),
        generated_at,
        settings,
    )
    return quality.counts_by_dataset(report)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the cleaned tables as CSV, publish all reports from those, and return the master report."""
    base_dir = output_dir or new_temp_path(spark, "published")

    def write_cleaned(dataset: Dataset) -> None:
        raw_df = read_table_if_present(spark, data_dir, dataset.name)
        target = (f"{base_dir}/cleaned", dataset.cleaned_name)
        if raw_df.isEmpty():
            write_empty_flat(spark, *target, "csv")
        else:
            normalized_df = normalize(
                raw_df, dataset, amount_places=settings.amount_places
            )
            write_flat(normalized_df.select(dataset.cleaned.names), *target, "csv")

    run_concurrently(spark, [partial(write_cleaned, dataset) for dataset in DATASETS])
    return publish_cleaned(
        spark, f"{base_dir}/cleaned", f"{base_dir}/reports", generated_at, settings
    )


def publish_from_cleaned_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the JSON files into a folder, publish all reports from that folder alone, and return the master report."""
    base_dir = output_dir or new_temp_path(spark, "published")
    normalize_raw_files(spark, data_dir, f"{base_dir}/cleaned", generated_at, settings)
    return publish_cleaned(
        spark, f"{base_dir}/cleaned", f"{base_dir}/reports", generated_at, settings
    )


def publish_weekly_briefings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cleaned tables, publish a dashboard row and findings as of each week, and return the findings."""
    base_dir = output_dir or new_temp_path(spark, "briefings")
    raw_tables = {
        dataset: read_table_if_present(spark, data_dir, dataset.name)
        for dataset in (LISTINGS, EVALUATIONS)
    }
    write_cleaned = partial(
        store_normalized, folder=f"{base_dir}/cleaned", settings=settings
    )
    run_concurrently(
        spark,
        [partial(write_cleaned, df, dataset) for dataset, df in raw_tables.items()],
    )
    return publish_briefings(
        spark, f"{base_dir}/cleaned", f"{base_dir}/briefings", settings
    )


def reprocess_archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    change: SynonymChange = REVISED_SYNONYMS,
) -> DataFrame:
    """Archive the vendor rows of all pages, reprocess them with the updated header synonyms, and return the diff."""
    pages, synonyms = (
        read_table(spark, data_dir, name)
        for name in ("portal_pages", "header_synonyms")
    )
    archive = EvaluationArchive(
        spark, output_dir or new_temp_path(spark, "archive"), settings
    )
    archive.build(pages, synonyms)
    return archive.repair(pages, change.applied_to(synonyms)).selectExpr(
        *("page_id", "vendor_name", "action", "changed_fields"),
        *[f"double({side}.quoted_price) AS {side}_price" for side in ("old", "new")],
        *[f"{side}.vendor_rank AS {side}_rank" for side in ("old", "new")],
    )


def pages_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest, clean and publish in turn, each stage from the last one's files; return the headline figures."""
    summary_df = run_portal_pipeline(
        spark,
        data_dir,
        output_dir or new_temp_path(spark, "run"),
        settings,
        generated_at,
    )
    return summary_df.drop("qualified_rows")


def consolidate_listing_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate bids from the raw table, JSON files, CSV archives and pages into one register with source lineage."""
    tables = [
        read_table_if_present(spark, data_dir, name)
        for name in (LISTINGS.name, "export_files", "portal_pages")
    ]
    register = write_register(
        collect_source_records(*tables, settings),
        output_dir or new_temp_path(spark, "register"),
    )
    attribute_columns = (
        "ministry",
        "department",
        "item_category",
        "quantity",
        "bid_status",
        "end_date",
    )
    return register.select(
        "bid_id",
        "source",
        "source_id",
        *attribute_columns,
        "record_count",
        "sources",
        "has_conflict",
    )


def build_quote_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a fact table of vendor entries with bid, vendor and buyer dimensions whose keys are stable across loads."""
    facts = load_warehouse(
        load_curated_bids(
            spark,
            data_dir,
            LISTINGS,
            "item_category",
            "end_date",
            "ministry",
            "department",
        ),
        load_curated_bids(spark, data_dir, RESULTS, "end_date", *BUYER_HIERARCHY),
        load_curated(spark, data_dir, EVALUATIONS, *MEASURES),
        output_dir or new_temp_path(spark, "warehouse"),
    )
    return cast_decimals_to_double(facts)
