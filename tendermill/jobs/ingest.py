"""Ingestion stage: load scraped pages and delivered files into the three raw tables.

Both merges are insert-only: existing rows are kept, and the first incoming record for each new key is inserted.
Keys are compared as raw strings.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tendermill.operators import records
from tendermill.operators.cards import (
    CARD_ORDER,
    extract_card_listings,
    pages_without_cards,
    with_detail_pages,
)
from tendermill.operators.crawl_health import RUN_METRICS_SCHEMA, run_metrics
from tendermill.operators.dedup import new_records, with_merge_action, with_seq_after
from tendermill.operators.details import page_evaluations, extract_page_results
from tendermill.operators.joins import prefilter_by_keys
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import (
    DATASETS,
    EXTRACTED_DATASETS,
    BOOLEAN,
    INT,
    LISTINGS,
    LONG,
    MEASURED_EVALUATIONS,
    RESULTS,
    STRING,
    STRING_ARRAY,
    Dataset,
    struct,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.batches import AppendTable
from tendermill.sources.json_files import json_elements
from tendermill.sources.pages import (
    DETAIL_EXTRACTORS,
    build_cards_extractor,
    filter_pages_by_kind,
    parse_pages,
)
from tendermill.sources.tables import empty_table
from tendermill.workspace import materialize, materialize_all, run_concurrently

PAGE_ROW_SCHEMA = struct(page_id=LONG, row_no=INT)
QUARANTINE_SCHEMA = struct(
    struct(dataset=STRING), PAGE_ROW_SCHEMA, errors=STRING_ARRAY, record=STRING
)

_PAGES_TABLE = "portal_pages"
_LINK_COLUMNS = ("result_url", "page_id")
_LINK_CHANGE_SCHEMA = struct(result_url=STRING, page_id=LONG, is_resolved=BOOLEAN)


class RawStore:
    """The three raw tables in a directory, plus the quarantine table, per-batch run metrics and commit log.

    A batch is committed by its final write, to ``progress``, which lists the result links that became pending or were
    resolved in that batch. Until then, a retry reuses the batch id and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            dataset.name: AppendTable(
                spark, folder, dataset.name, struct(dataset.stored, PAGE_ROW_SCHEMA)
            )
            for dataset in EXTRACTED_DATASETS
        }
        self.quarantine = AppendTable(spark, folder, "quarantine", QUARANTINE_SCHEMA)
        self.run_figures = AppendTable(spark, folder, "run_figures", RUN_METRICS_SCHEMA)
        self.progress = AppendTable(spark, folder, "progress", _LINK_CHANGE_SCHEMA)

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        return max(self.progress.batch_ids(), default=-1) + 1

    def awaited_links(self, batch_id: int, captured_urls: DataFrame) -> DataFrame:
        """Return the links still pending a detail page at the start of the batch, prefiltered by ``captured_urls``."""
        link_changes = prefilter_by_keys(
            self.progress.read(before=batch_id), captured_urls, ["result_url"]
        )
        return (
            link_changes.groupBy(*_LINK_COLUMNS)
            .agg(count_if("is_resolved").alias("ends"))
            .where("ends = 0")
            .drop("ends")
        )

    def finish(self, batch_id: int, link_changes: DataFrame | None = None) -> None:
        """Commit a batch by writing its ``progress`` entry."""
        self.progress.write(
            batch_id,
            (
                empty_table(self.spark, _LINK_CHANGE_SCHEMA)
                if link_changes is None
                else link_changes
            ),
        )

    def seed(self, seed_dfs: Iterable[DataFrame]) -> None:
        """Initialize the store with exact copies of the three tables. Do nothing if a batch is already committed."""
        if self.next_batch() == 0:
            table_df_pairs = zip(self.tables.values(), seed_dfs, strict=True)
            run_concurrently(
                self.spark,
                [partial(table.write, 0, df) for table, df in table_df_pairs],
            )
            self.finish(0)

    def append(
        self,
        batch_id: int,
        name: str,
        df: DataFrame,
        order_by: Sequence[str] = tuple(PAGE_ROW_SCHEMA.names),
    ) -> None:
        """Append records to the named table, continuing its ``seq`` numbering in ``order_by`` order."""
        table = self.tables[name]
        table.write(
            batch_id, with_seq_after(df, table.read_latest(before=batch_id), order_by)
        )


def union_page_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three tables, keyed by name, into one row per record with its dataset, source position, key and amount."""
    extra_columns = {
        LISTINGS.name: (),
        RESULTS.name: ("winner_name AS vendor_name", "double(awarded_value) AS amount"),
        MEASURED_EVALUATIONS.name: ("vendor_name", "double(quoted_price) AS amount"),
    }
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS dataset",
            *PAGE_ROW_SCHEMA.names,
            "bid_id",
            *extra_columns[name],
        )
        for name, df in tables.items()
    )


def new_cards(listing_pages: DataFrame, existing_listings: DataFrame) -> DataFrame:
    """Return the first card for each bid that is not already in ``existing_listings``."""
    return new_records(
        extract_card_listings(listing_pages),
        existing_listings,
        LISTINGS.key,
        CARD_ORDER,
    )


def parse_linked_detail_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Parse only the detail pages referenced by ``links``."""
    linked_page_ids = links.selectExpr("detail_page_id AS page_id").distinct()
    return parse_pages(
        filter_pages_by_kind(pages, "detail").join(
            linked_page_ids, "page_id", "left_semi"
        ),
        *DETAIL_EXTRACTORS,
    )


def to_quarantine_records(df: DataFrame, dataset: str) -> DataFrame:
    """Convert rows with an ``errors`` column to the quarantine schema."""
    record_expr = "to_json(struct(* EXCEPT (errors))) AS record"
    return df.selectExpr(
        f"'{dataset}' AS dataset", *PAGE_ROW_SCHEMA.names, "errors", record_expr
    )


def quarantined_pages(listing_pages: DataFrame) -> DataFrame:
    """Return quarantine records for listing pages that have no cards."""
    return to_quarantine_records(
        pages_without_cards(listing_pages).withColumn("row_no", lit(0)), _PAGES_TABLE
    )


def build_listing_records(cards: DataFrame) -> DataFrame:
    """Add the remaining raw listing columns to cards. Cards never include a bid value, so it defaults to 0."""
    columns = {
        "bid_number": col("bid_id"),
        "bid_value": lit("0.0"),
        "quantity": col("quantity").cast("string"),
    }
    return cards.withColumns(
        columns | {"row_no": col("card_no"), "scraped_at": col("captured_at")}
    )


def build_detail_records(
    detail_pages: DataFrame, synonyms: DataFrame, settings: Settings
) -> dict[Dataset, DataFrame]:
    """Extract results and evaluations from parsed detail pages with all raw table columns, including invalid rows."""
    detail_records = {
        RESULTS: extract_page_results(detail_pages, settings).withColumn(
            "row_no", lit(1)
        ),
        MEASURED_EVALUATIONS: page_evaluations(detail_pages, synonyms, settings),
    }
    return {
        dataset: df.withColumnRenamed("captured_at", "scraped_at")
        for dataset, df in detail_records.items()
    }


def ingest_pages(
    store: RawStore,
    batch_id: int,
    pages: DataFrame,
    synonyms: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Insert a listing for each new card, along with the valid result and evaluations from its detail page.

    The detail page may arrive in this batch or any later one. Crawl run metrics are computed from the already parsed
    pages and stored with the batch.
    """

    def append_new_records(dataset: Dataset, df: DataFrame) -> None:
        existing = store.tables[dataset.name].read(before=batch_id)
        store.append(
            batch_id,
            dataset.name,
            new_records(
                df.where("is_valid"), existing, dataset.key, PAGE_ROW_SCHEMA.names
            ),
        )

    listing_pages = materialize(
        parse_pages(
            filter_pages_by_kind(pages, "listing"),
            build_cards_extractor(settings.origin),
        )
    )
    cards = materialize(
        new_cards(listing_pages, store.tables[LISTINGS.name].read(before=batch_id))
    )
    pending_links = store.awaited_links(
        batch_id, pages.where("page_kind = 'detail'").selectExpr("url AS result_url")
    )
    links = with_detail_pages(
        union_by_name(
            [
                cards.selectExpr(*_LINK_COLUMNS, "run_id", "true AS is_own"),
                pending_links,
            ]
        ),
        pages,
    )
    is_current_batch = isnotnull("is_own")
    is_resolved = isnotnull("detail_page_id")

    detail_records = build_detail_records(
        materialize(parse_linked_detail_pages(pages, links)), synonyms, settings
    )
    detail_records = dict(zip(detail_records, materialize_all(detail_records.values())))
    quarantined_page_ids = (
        store.quarantine.read(before=batch_id)
        .where(col("dataset") == _PAGES_TABLE)
        .select("page_id")
    )
    rejected_dfs = [
        to_quarantine_records(df.where("NOT is_valid"), dataset.name)
        for dataset, df in detail_records.items()
    ]
    rejected_dfs.append(
        quarantined_pages(listing_pages).join(
            quarantined_page_ids, "page_id", "left_anti"
        )
    )
    metrics = run_metrics(
        listing_pages,
        links.where(is_current_batch),
        detail_records[MEASURED_EVALUATIONS],
    )
    write_tasks = [
        partial(store.append, batch_id, LISTINGS.name, build_listing_records(cards)),
        *[
            partial(append_new_records, dataset, df)
            for dataset, df in detail_records.items()
        ],
        partial(store.quarantine.write, batch_id, union_by_name(rejected_dfs)),
        partial(store.run_figures.write, batch_id, metrics),
    ]
    run_concurrently(store.spark, write_tasks)
    link_changes = links.where(
        isnotnull("result_url") & (is_current_batch != is_resolved)
    )
    store.finish(batch_id, link_changes.withColumn("is_resolved", is_resolved))


def merge_files(store: RawStore, batch_id: int, files: DataFrame) -> DataFrame:
    """Insert new records from delivered JSON files and return the merge ``action`` for each record."""
    elements = materialize(records.filter_dataset_records(json_elements(files)))

    def merge_dataset(dataset: Dataset) -> DataFrame:
        existing = store.tables[dataset.name].read(before=batch_id)
        incoming = records.with_string_keys(
            records.raw_records(elements, dataset), dataset
        ).selectExpr(
            *records.POSITION_COLUMNS,
            "dataset",
            "written_at AS scraped_at",
            *dataset.record.names,
        )
        classified = materialize(
            with_merge_action(incoming, existing, dataset.key, records.POSITION_COLUMNS)
        )
        store.append(
            batch_id,
            dataset.name,
            classified.where("action = 'inserted'"),
            records.POSITION_COLUMNS,
        )
        return classified.select(
            *records.POSITION_COLUMNS, "dataset", *dataset.key, "action"
        )

    actions = union_by_name(
        run_concurrently(
            store.spark, [partial(merge_dataset, dataset) for dataset in DATASETS]
        )
    )
    store.finish(batch_id)
    return actions.select(
        *records.POSITION_COLUMNS, "dataset", "bid_id", "vendor_name", "action"
    )
