"""Streaming jobs that write to insert-only tables, keeping only the first record for each key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tendermill.operators import records
from tendermill.operators.normalize import clean
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import DATASETS, INT, LISTINGS, LONG, STRING, Dataset, struct
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.json_files import json_elements
from tendermill.sources.logged import LoggedTable
from tendermill.streaming.arrivals import KeyedStream, deduplicate_streams
from tendermill.streaming.feeds import Feed
from tendermill.workspace import run_concurrently

_FILE_POSITION_SCHEMA = struct(file_id=LONG, record_no=INT)
_REJECTED_SCHEMA = struct(
    _FILE_POSITION_SCHEMA, dataset=STRING, reason=STRING, text=STRING
)


def emit_bids_once(listings: Feed, output_dir: str) -> DataFrame:
    """Append the first listing for each raw bid ID to ``first_listings``, and return that table."""
    table = LoggedTable(listings.spark, output_dir, "first_listings", listings.schema)
    listings.run(
        deduplicate_streams(
            {"rows": KeyedStream(listings.stream(), LISTINGS.key)}, table.write
        ),
        output_dir,
    )
    return table.read()


def normalize_file_stream(
    files: Feed, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest incoming JSON files into the three cleaned tables, and return one row per stored record."""
    spark, stream = files.spark, files.stream()
    tables = {
        dataset.name: LoggedTable(
            spark,
            output_dir,
            dataset.cleaned_name,
            struct(_FILE_POSITION_SCHEMA, dataset.cleaned),
        )
        for dataset in DATASETS
    }
    tables["rejects"] = LoggedTable(
        spark, output_dir, "quarantined_records", _REJECTED_SCHEMA
    )

    def build_cleaned_stream(dataset: Dataset) -> KeyedStream:
        raw_df = records.raw_records(
            json_elements(stream.where(col("dataset") == dataset.name)), dataset
        )
        cleaned_df = clean(
            raw_df, dataset, tables[dataset.name].schema.names, settings.amount_places
        )
        return KeyedStream(cleaned_df, dataset.key, records.POSITION_COLUMNS)

    def append_batch(batch_id: int, **new_records: DataFrame) -> None:
        run_concurrently(
            spark,
            [
                partial(tables[name].write, batch_id, df)
                for name, df in new_records.items()
            ],
        )

    keyed_streams = {
        dataset.name: build_cleaned_stream(dataset) for dataset in DATASETS
    }
    keyed_streams["rejects"] = KeyedStream(
        records.rejects(json_elements(stream)),
        records.POSITION_COLUMNS,
        records.POSITION_COLUMNS,
    )
    files.run(deduplicate_streams(keyed_streams, append_batch), output_dir)
    stored_df = union_by_name(
        tables[dataset.name]
        .read()
        .selectExpr("*", f"'{dataset.name}' AS dataset", f"{dataset.amount} AS amount")
        for dataset in DATASETS
    )
    return stored_df.select(
        *records.POSITION_COLUMNS, "dataset", "bid_id", "vendor_name", "amount"
    )
