"""Consolidate listings from all source types into a single deduplicated bid register."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    collect_set,
    count,
    greatest,
    lit,
)

from tendermill.jobs.ingest import build_listing_records
from tendermill.operators import records
from tendermill.operators.archives import split_csv_lines, parse_csv_records
from tendermill.operators.cards import extract_card_listings
from tendermill.operators.dedup import first_per_key
from tendermill.operators.normalize import clean, curate
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import LISTINGS
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.json_files import json_elements
from tendermill.sources.pages import (
    build_cards_extractor,
    filter_pages_by_kind,
    parse_pages,
)
from tendermill.sources.tables import write_table
from tendermill.workspace import materialize, run_concurrently

# In priority order, most trusted first.
SOURCES = ("stored", "json", "csv", "page")
CONFLICT_COLUMNS = ("quantity", "bid_status", "end_date")


def collect_source_records(
    stored_df: DataFrame,
    files_df: DataFrame,
    pages_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all cleaned listing records with their ``source``, source row, file or page id, and position within it."""

    def clean_with_lineage(
        raw_df: DataFrame, source_id_expr: str, position_expr: str
    ) -> DataFrame:
        columns = ["source_id", "place", *LISTINGS.cleaned.names]
        lineage_df = raw_df.selectExpr(
            "*", f"{source_id_expr} AS source_id", f"{position_expr} AS place"
        )
        return clean(lineage_df, LISTINGS, columns, settings.amount_places)

    json_df = json_elements(files_df.where(col("dataset") == LISTINGS.name))
    cards_df = extract_card_listings(
        parse_pages(
            filter_pages_by_kind(pages_df, "listing"),
            build_cards_extractor(settings.origin),
        )
    )
    csv_df = parse_csv_records(split_csv_lines(files_df, LISTINGS), LISTINGS)
    source_dfs = [
        clean_with_lineage(stored_df, "seq", "0"),
        clean_with_lineage(
            records.raw_records(json_df, LISTINGS), *records.POSITION_COLUMNS
        ),
        csv_df.withColumnsRenamed({"file_id": "source_id", "line_no": "place"}),
        clean_with_lineage(build_listing_records(cards_df), "page_id", "card_no"),
    ]
    return curate(
        union_by_name(
            df.withColumn("source", lit(source))
            for source, df in zip(SOURCES, source_dfs)
        )
    )


def bid_register(listings_df: DataFrame) -> DataFrame:
    """Deduplicate bids by source priority, adding each bid's record count, sources and conflict flag."""
    source_priority = array_position(lit(list(SOURCES)), col("source"))
    conflict_flags = [~F.min(name).eqNullSafe(F.max(name)) for name in CONFLICT_COLUMNS]
    return first_per_key(
        listings_df.where("bid_id IS NOT NULL").withColumn("trust", source_priority),
        ["bid_id"],
        ["trust", "source_id", "place"],
        [*LISTINGS.cleaned.names, "source", "source_id"],
        record_count=count("*"),
        sources=array_intersect(lit(list(SOURCES)), collect_set("source")),
        has_conflict=greatest(*conflict_flags),
    )


def write_register(listings_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``bid_register`` and ``quarantined_listings`` (records with no bid id), and return the register."""
    listings_df = materialize(listings_df)
    outputs = {
        "bid_register": bid_register(listings_df),
        "quarantined_listings": listings_df.where("bid_id IS NULL"),
    }
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in outputs.items()
    ]
    return run_concurrently(listings_df.sparkSession, write_tasks)[0]
