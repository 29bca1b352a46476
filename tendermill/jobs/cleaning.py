"""Cleaning stage: normalize raw records into CSV and JSON tables and write a data quality report.

Tables must be passed in this order: listings, results, evaluations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tendermill.operators import quality
from tendermill.operators.normalize import clean, normalize
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import INGEST_METADATA, Dataset, struct
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.buckets import (
    BidTable,
    find_skewed_bid_ids,
    read_bucketed,
    write_bucketed,
)
from tendermill.sources.flat_files import FORMATS, write_flat, write_flat_unless_empty
from tendermill.workspace import materialize, materialize_all, run_concurrently


@dataclass(frozen=True)
class RawTable:
    """A dataset's raw records, their ordering columns, and any malformed input."""

    dataset: Dataset
    rows: DataFrame
    order: Sequence[str] = ("seq",)
    malformed: DataFrame | None = None

    def examined(
        self, columns: Sequence[str] | None = None, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Return the normalized rows and date warnings produced by ``quality.normalize_with_warnings``."""
        return quality.normalize_with_warnings(
            self.rows, self.dataset, columns, self.order, settings.amount_places
        )


def _filter_normalized(examined: DataFrame) -> DataFrame:
    return examined.where("warning IS NULL")


def format_report_timestamp(timestamp: datetime | None) -> str:
    """Format a report's ``generated_at`` as ISO 8601 with second precision, defaulting to the current UTC time."""
    return (timestamp or datetime.now(UTC).replace(tzinfo=None)).isoformat(
        timespec="seconds"
    )


def store_normalized(
    raw: DataFrame, dataset: Dataset, folder: str, settings: Settings = DEFAULTS
) -> None:
    """Write the normalized rows and their ingest metadata to a bucketed table, one bucket per shuffle partition."""
    num_buckets = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only evaluations have multiple rows per bid, so only they can be skewed.
    skewed_bid_ids = (
        find_skewed_bid_ids(clean(raw, dataset, ["bid_id"]), num_buckets)
        if len(dataset.key) > 1
        else []
    )
    df = normalize(
        raw,
        dataset,
        [*dataset.cleaned.names, "scraped_at"],
        amount_places=settings.amount_places,
    )
    write_bucketed(df, folder, dataset.cleaned_name, num_buckets, skewed_bid_ids)


def read_normalized(spark: SparkSession, folder: str, dataset: Dataset) -> BidTable:
    """Read the bucketed table written by ``store_normalized``."""
    return read_bucketed(
        spark, struct(INGEST_METADATA, dataset.cleaned), folder, dataset.cleaned_name
    )


def write_cleaned(
    normalized: DataFrame,
    dataset: Dataset,
    folder: str,
    formats: Sequence[str] = FORMATS,
) -> None:
    """Write the cleaned columns of a materialized DataFrame in schema order. No files are written if it is empty."""
    df = normalized.select(*dataset.cleaned.names)
    write_tasks = [
        partial(write_flat_unless_empty, df, folder, dataset.cleaned_name, fmt)
        for fmt in formats
    ]
    run_concurrently(df.sparkSession, write_tasks)


def write_quality_report(
    raw: Sequence[RawTable],
    examined: Sequence[DataFrame],
    folder: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write and return the data quality report. Also write all date warnings and inconsistent winners.

    Report rows contain ``section, metric, label, value``; integrity rows also list the lowest affected bid ids.
    """
    normalized_dfs = [_filter_normalized(df) for df in examined]
    dfs_with_dates = [df for table, df in zip(raw, examined) if table.dataset.dates]
    warnings = union_by_name(
        df.where("warning IS NOT NULL").select("warning.*") for df in dfs_with_dates
    )
    findings = materialize(quality.integrity_findings(*normalized_dfs))
    sections = [
        quality.dataset_section(df, table.dataset, warnings, table.malformed)
        for table, df in zip(raw, normalized_dfs)
    ]
    metrics = union_by_name([*sections, quality.integrity_section(findings)])
    report = materialize(
        metrics.withColumn(
            "generated_at", lit(format_report_timestamp(generated_at))
        ).hint("rebalance")
    )
    outputs = {
        "data_quality_report": report,
        "date_warnings": warnings,
        "inconsistent_winners": findings.where(
            col("metric") == quality.INCONSISTENT_WINNERS_CHECK
        ).drop("metric", "count"),
    }
    write_tasks = [
        partial(write_flat, df, folder, name, "json") for name, df in outputs.items()
    ]
    run_concurrently(report.sparkSession, write_tasks)
    return report


def clean_tables(
    raw: Sequence[RawTable],
    folder: str,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cleaned tables and data quality report, overwriting previous output, and return the report."""
    examined = materialize_all(table.examined(settings=settings) for table in raw)
    write_tasks = [
        partial(write_cleaned, _filter_normalized(df), table.dataset, folder)
        for table, df in zip(raw, examined)
    ]
    report_task = partial(write_quality_report, raw, examined, folder, generated_at)
    return run_concurrently(examined[0].sparkSession, [report_task, *write_tasks])[0]
