"""Streaming ingestion of captured pages, with an audit ledger that accounts for every extracted record.

The pipeline has three steps. Each maintains one kind of state and passes rows downstream through committed files:

1. ``pages`` parses every page once, tracks the pages, bids and links seen so far, and appends new listings.
2. ``links`` tracks pending result links, builds records from detail pages, and quarantines invalid records.
3. ``records`` deduplicates results and evaluations by key, and appends the new ones.

No step rereads the output of an earlier batch, so the cost of a batch is proportional to its size.

A record's status (the ``fate`` column) is the first of these that applies: ``unlinked`` if no card links to its page,
``skipped`` if no new card does, ``invalid``, ``already_stored`` if its key existed before the first batch, ``added``,
or otherwise ``repeat``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    lit,
    size,
    when,
)

from tendermill.jobs.ingest import (
    PAGE_ROW_SCHEMA,
    QUARANTINE_SCHEMA,
    build_detail_records,
    build_listing_records,
    union_page_records,
    to_quarantine_records,
    quarantined_pages,
)
from tendermill.operators import crawl_health
from tendermill.operators.cards import (
    CARD_ORDER,
    extract_card_ids,
    extract_card_links,
    extract_card_listings,
)
from tendermill.operators.crawl_health import (
    LEDGER_SCHEMA,
    RUN_COUNTS_SCHEMA,
    ledger_entries,
)
from tendermill.operators.dedup import with_is_stored, with_seq_from
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.schemas import (
    EXTRACTED_DATASETS,
    LISTINGS,
    LONG,
    MEASURED_EVALUATIONS,
    RESULTS,
    Dataset,
    struct,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources import folders
from tendermill.sources.logged import (
    LoggedTable,
    StagingTable,
    wrap_in_struct,
    unwrap_struct,
)
from tendermill.sources.pages import (
    DETAIL_EXTRACTORS,
    build_cards_extractor,
    filter_pages_by_kind,
    build_parsed_schema,
    apply_extractors,
)
from tendermill.sources.tables import empty_table
from tendermill.streaming import links
from tendermill.streaming.arrivals import KeyedStream, track_first_positions
from tendermill.streaming.feeds import Feed
from tendermill.streaming.steps import StreamingStep, checkpoint_path
from tendermill.workspace import materialize, materialize_all, run_concurrently

# Each batch reserves this many ``seq`` values, so it does not need to look up the previous batch's maximum.
_SEQS_PER_BATCH = 1 << 36
_DETAIL_PAGE_DATASETS = (RESULTS, MEASURED_EVALUATIONS)


def _dedup_status(is_first: Column) -> Column:
    return when(is_first, "added").otherwise("repeat")


def _link_sentinel(card_no: Column) -> Column:
    """Encode a card's link (or, for 0, the page's own URL) as a negative number that no real ``card_no`` can equal."""
    return -1 - card_no


class PageIngest:
    """Incrementally loads a page stream into a folder's three raw tables, plus their quarantine and audit tables.

    The raw tables are seeded from ``stored``, keyed by table name, or start empty. Pass the same ``stored`` tables on
    every restart.
    """

    def __init__(
        self,
        synonyms: DataFrame,
        folder: str,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = synonyms.sparkSession
        self.folder = folder
        self._synonyms = synonyms
        self._settings = settings
        logged_table = partial(LoggedTable, self.spark, folder)
        staging_table = partial(StagingTable, self.spark, folder)
        self.tables = {
            dataset.name: logged_table(
                dataset.name, struct(dataset.stored, PAGE_ROW_SCHEMA)
            )
            for dataset in EXTRACTED_DATASETS
        }
        self.quarantine = logged_table("quarantine", QUARANTINE_SCHEMA)
        self._tallies = logged_table("run_tallies", RUN_COUNTS_SCHEMA)
        self._entries = logged_table("ledger", LEDGER_SCHEMA)
        self._sightings = staging_table(
            "sightings",
            detail=build_parsed_schema(*DETAIL_EXTRACTORS),
            link=links.LINK_SCHEMA,
            capture=links.CAPTURE_SCHEMA,
            rejected=QUARANTINE_SCHEMA,
            tally=RUN_COUNTS_SCHEMA,
            entry=LEDGER_SCHEMA,
        )
        candidate_schemas = {
            dataset.name: struct(self.tables[dataset.name].schema, run_id=LONG)
            for dataset in _DETAIL_PAGE_DATASETS
        }
        self._readings = staging_table(
            "readings", **candidate_schemas, entry=LEDGER_SCHEMA
        )
        self._knows_all_links = checkpoint_path(folder, "pages-with-links")

        stored = stored or {}
        self._stored = {
            name: empty_table(self.spark, table.schema)
            for name, table in self.tables.items()
        } | stored
        self._stored_seqs = {
            name: df.agg(F.max("seq")).first()[0] for name, df in stored.items()
        }

    def take_in(self, pages: Feed) -> None:
        """Run the three steps on a page feed ordered by ``page_id``, resuming from their checkpoints."""
        unseeded = [
            name for name, table in self.tables.items() if table.next_batch() == 0
        ]
        run_concurrently(
            self.spark,
            [
                partial(self.tables[name].write, 0, self._stored[name])
                for name in unseeded
            ],
        )
        # Only mark fresh checkpoints: one that has not tracked links from the start would treat pending links as new.
        if not folders.exists(self.spark, checkpoint_path(self.folder, "pages")):
            folders.ensure_folder(self.spark, self._knows_all_links)
        pages.run(
            StreamingStep(self._parsed_pages(pages.stream()), self._list_bids, "pages"),
            self.folder,
        )

        staged_pages = self._sightings.follow()
        late_links = links.resolve_late_links(
            unwrap_struct(staged_pages, "link"), unwrap_struct(staged_pages, "capture")
        )
        pages.run(
            StreamingStep(
                union_by_name([staged_pages, wrap_in_struct(late_links, "late")]),
                self._read_details,
                "links",
            ),
            self.folder,
        )

        staged_records = self._readings.follow()
        keyed_streams = {
            dataset.name: KeyedStream(
                unwrap_struct(staged_records, dataset.name),
                dataset.key,
                PAGE_ROW_SCHEMA.names,
            )
            for dataset in _DETAIL_PAGE_DATASETS
        }
        pages.run(
            StreamingStep(
                union_by_name([staged_records, track_first_positions(keyed_streams)]),
                self._keep_new,
                "records",
            ),
            self.folder,
        )

    def _parsed_pages(self, stream: DataFrame) -> DataFrame:
        """Return rows keyed by ``page_id``, each with a parsed ``listing`` or ``detail``, a ``url``, or a ``card_no``.

        A ``card_no`` marks the first occurrence of a card, of a page (0), or of a link (its ``_link_sentinel``).
        """
        parsed = apply_extractors(
            filter_pages_by_kind(stream, "listing"),
            build_cards_extractor(self._settings.origin),
        )
        parsed = parsed.observe(
            "listing",
            *alias_columns(listing_pages=count("*"), cards=F.sum(size("cards"))),
        )
        # Both consumers read the full listing struct from the same shuffle, so Spark reuses it and parses only once.
        wrapped = parsed.select(
            when(isnotnull("page_id"), F.struct("*")).alias("listing")
        )
        listing = wrapped.repartition("listing.page_id").selectExpr(
            "listing", "listing.page_id"
        )
        cards_col = when(isnotnull("listing"), col("listing.cards"))
        detail_urls = filter_pages_by_kind(stream, "detail").selectExpr(
            "page_id", "0 AS card_no", "url AS result_url"
        )
        cards = extract_card_ids(listing, cards_col)
        link_refs = union_by_name([extract_card_links(listing, cards_col), detail_urls])

        details = apply_extractors(
            filter_pages_by_kind(stream, "detail"), *DETAIL_EXTRACTORS
        )
        details = details.observe("detail", count("*").alias("detail_pages"))
        keyed_streams = {
            "page": KeyedStream(
                stream.selectExpr("page_id", "0 AS card_no"), ["page_id"], CARD_ORDER
            ),
            "card": KeyedStream(cards, LISTINGS.key, CARD_ORDER),
            "link": KeyedStream(
                link_refs.withColumn("card_no", _link_sentinel(col("card_no"))),
                ["result_url"],
                CARD_ORDER,
            ),
        }
        output_streams = [
            listing,
            details.select("page_id", F.struct("*").alias("detail")),
            filter_pages_by_kind(stream, "detail").select("page_id", "url"),
            track_first_positions(keyed_streams).selectExpr(
                "position[0] AS page_id", "position[1] AS card_no"
            ),
        ]
        return union_by_name(output_streams)

    def _append(self, batch_id: int, dataset: Dataset, classified: DataFrame) -> None:
        first_seq = (
            (self._stored_seqs.get(dataset.name) or 0) + 1 + batch_id * _SEQS_PER_BATCH
        )
        added = with_seq_from(
            classified.where("fate = 'added'"), first_seq, PAGE_ROW_SCHEMA.names
        )
        self.tables[dataset.name].write(batch_id + 1, added)

    def _awaitable(
        self, captures: DataFrame, pages: DataFrame, cards: DataFrame
    ) -> DataFrame:
        """Filter ``CAPTURE_SCHEMA`` rows to links seen in an earlier batch, as only those can have pending state."""
        if not folders.exists(self.spark, self._knows_all_links):
            return captures
        new_detail_urls = pages.where(
            array_contains("firsts", _link_sentinel(lit(0)))
        ).selectExpr("url AS result_url")
        new_links = union_by_name(
            [new_detail_urls, cards.where("has_new_link").select("result_url")]
        )
        return captures.join(new_links, "result_url", "left_anti")

    def _list_bids(self, batch: DataFrame, batch_id: int) -> None:
        first_values = {
            name: first(name, ignorenulls=True) for name in ("listing", "detail", "url")
        }
        merged = batch.groupBy("page_id").agg(
            *alias_columns(**first_values, firsts=collect_list("card_no"))
        )
        pages = materialize(merged.where("array_contains(firsts, 0)"))
        listing_pages = unwrap_struct(pages, "listing")
        captures = pages.where("url IS NOT NULL").select("url", "page_id")

        cards = extract_card_listings(pages.select("listing.*", "firsts"), "firsts")
        dedup_status = _dedup_status(array_contains("firsts", col("card_no")))
        status = when(col("is_stored"), "already_stored").otherwise(dedup_status)
        cards = with_is_stored(
            cards, self._stored[LISTINGS.name], LISTINGS.key
        ).withColumn("fate", status)
        cards = cards.withColumn(
            "has_new_link", array_contains("firsts", _link_sentinel(col("card_no")))
        )
        cards = materialize(
            cards.withColumn("is_new", col("fate") == "added").drop("firsts")
        )

        def write_staging() -> None:
            self._sightings.write_kinds(
                batch_id,
                detail=unwrap_struct(pages, "detail"),
                link=links.resolve_batch_links(cards, captures),
                capture=self._awaitable(
                    links.get_first_captures(captures), pages, cards
                ),
                rejected=quarantined_pages(listing_pages),
                tally=crawl_health.sum_run_counts(
                    crawl_health.listing_page_counts(
                        listing_pages, cards.where("is_new")
                    )
                ),
                entry=ledger_entries(cards, LISTINGS.name),
            )

        run_concurrently(
            self.spark,
            [
                write_staging,
                partial(self._append, batch_id, LISTINGS, build_listing_records(cards)),
            ],
        )

    def _read_details(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        details = unwrap_struct(batch, "detail")
        result_links = union_by_name(
            [unwrap_struct(batch, "link"), unwrap_struct(batch, "late")]
        )
        page_refs = [
            details.select("page_id", "run_id"),
            result_links.selectExpr("detail_page_id AS page_id", "new_cards"),
        ]
        pages = (
            union_by_name(page_refs)
            .groupBy("page_id")
            .agg(*alias_columns(run_id=F.max("run_id"), new_cards=F.sum("new_cards")))
        )
        status = expr(
            """CASE WHEN new_cards IS NULL THEN 'unlinked' WHEN new_cards = 0 THEN 'skipped'
                WHEN NOT is_valid THEN 'invalid' WHEN is_stored THEN 'already_stored' END"""
        )

        def classify_records(dataset: Dataset, records: DataFrame) -> DataFrame:
            checked = with_is_stored(
                records.join(pages, "page_id"), self._stored[dataset.name], dataset.key
            )
            return checked.withColumn("fate", status).drop("new_cards", "is_stored")

        detail_records = build_detail_records(details, self._synonyms, self._settings)
        classified = dict(
            zip(
                [dataset.name for dataset in detail_records],
                materialize_all(
                    map(classify_records, detail_records, detail_records.values())
                ),
            )
        )
        invalid = [
            to_quarantine_records(df.where("fate = 'invalid'").drop("fate"), name)
            for name, df in classified.items()
        ]
        entries = [
            ledger_entries(df.where("fate IS NOT NULL"), name)
            for name, df in classified.items()
        ]
        detail_counts = crawl_health.detail_page_counts(
            result_links, classified[MEASURED_EVALUATIONS.name]
        )
        candidates = {name: df.where("fate IS NULL") for name, df in classified.items()}
        writes = [
            partial(
                self.quarantine.write,
                batch_id,
                union_by_name([unwrap_struct(batch, "rejected"), *invalid]),
            ),
            partial(
                self._tallies.write,
                batch_id,
                crawl_health.sum_run_counts(
                    unwrap_struct(batch, "tally"), detail_counts
                ),
            ),
            partial(
                self._readings.write_kinds,
                batch_id,
                **candidates,
                entry=union_by_name([unwrap_struct(batch, "entry"), *entries]),
            ),
        ]
        run_concurrently(self.spark, writes)

    def _keep_new(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        writes = []
        entries = [unwrap_struct(batch, "entry")]
        for dataset in _DETAIL_PAGE_DATASETS:
            first_positions = batch.where(col("kind") == dataset.name)
            first_positions = first_positions.selectExpr(
                "position[0] AS page_id",
                "int(position[1]) AS row_no",
                "true AS is_first",
            )
            flagged = unwrap_struct(batch, dataset.name).join(
                first_positions, PAGE_ROW_SCHEMA.names, "left"
            )
            classified = flagged.withColumn("fate", _dedup_status(col("is_first")))
            writes.append(partial(self._append, batch_id, dataset, classified))
            entries.append(ledger_entries(classified, dataset.name))
        run_concurrently(
            self.spark,
            [*writes, partial(self._entries.write, batch_id, union_by_name(entries))],
        )

    def ledger(self) -> DataFrame:
        """Return cumulative record and source page counts per crawl run, dataset and ``fate``."""
        sums = alias_columns(
            record_count=F.sum("record_count"), page_count=F.sum("page_count")
        )
        return self._entries.read().groupBy("run_id", "dataset", "fate").agg(*sums)

    def run_figures(self) -> DataFrame:
        """Return health metrics for every crawl run so far. Pending links count as failures."""
        return crawl_health.run_figures(self._tallies.read())

    def waiting_links(self) -> DataFrame:
        """Return result links with no detail page as of the last batch, for use as the crawler's work queue."""
        return links.waiting_links(self.spark, checkpoint_path(self.folder, "links"))

    def check_growth(self) -> None:
        """Raise if a table's row count growth differs from its ``added`` count. Call once all steps have caught up."""
        added = (
            self._entries.read()
            .where("fate = 'added'")
            .selectExpr("dataset", "-record_count AS rows")
        )
        current = [
            table.read().selectExpr(f"'{name}' AS dataset", "1L AS rows")
            for name, table in self.tables.items()
        ]
        initial = [
            df.selectExpr(f"'{name}' AS dataset", "-1L AS rows")
            for name, df in self._stored.items()
        ]
        count_diffs = (
            union_by_name([added, *current, *initial])
            .groupBy("dataset")
            .agg(F.sum("rows").alias("rows"))
        )
        if mismatches := dict(count_diffs.where("rows != 0").collect()):
            raise ValueError(
                f"the tables in {self.folder} differ from their ledger by these rows: {mismatches}"
            )


def ingest_page_stream(
    pages: Feed, synonyms: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest captured pages into three initially empty raw tables, and return one row per stored record."""
    ingest = PageIngest(synonyms, output_dir, settings)
    ingest.take_in(pages)
    return union_page_records(
        {name: table.read() for name, table in ingest.tables.items()}
    )
