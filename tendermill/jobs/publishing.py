"""Reporting stage: build a release of reports, the dashboard row and the findings from cleaned CSV tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tendermill.jobs.cleaning import format_report_timestamp
from tendermill.operators.briefings import dashboard_rows, finding_rows
from tendermill.operators.normalize import curate
from tendermill.operators.pricing import FLAG_INPUTS, with_bid_flags, with_flag_count
from tendermill.operators.reports import master_report
from tendermill.operators.shaping import labels, union_by_name
from tendermill.schemas import (
    ANOMALY_FLAGS,
    EVALUATIONS,
    LISTINGS,
    MEASURED_EVALUATIONS,
    PRICE_MEASURES,
    RESULTS,
    Dataset,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.flat_files import read_flat, write_flat
from tendermill.sources.releases import new_release
from tendermill.workspace import materialize, materialize_all, run_concurrently

REPORT_NAMES = {
    "vendor": "vendor_report",
    "ministry": "ministry_report",
    "pricing": "pricing_report",
    "anomalies": "anomaly_report",
    "category": "category_report",
}
MASTER_REPORT = "master_report"
NO_DATA_NOTE = "There is no data for this section."

# These sections produce rows even when there are no evaluations, but those rows are not meaningful.
_REPORTS_REQUIRING_EVALUATIONS = ("vendor", "anomalies")


def load_report_inputs(
    spark: SparkSession,
    folder: str,
    evaluations: Dataset,
    settings: Settings = DEFAULTS,
) -> list[DataFrame]:
    """Load curated listings, results and evaluations with their measures from cleaned CSV files.

    Stored evaluation measures are reused when available and computed otherwise. Listings and evaluations are
    checkpointed because several sections read them; results are only counted, so they are not.
    """

    def load_curated(dataset: Dataset, *columns: str) -> DataFrame:
        df = read_flat(spark, dataset.cleaned, folder, dataset.cleaned_name, "csv")
        return curate(df.select(*dataset.key, *columns))

    if evaluations is MEASURED_EVALUATIONS:
        stored_columns = (
            "seq",
            "technically_qualified",
            *PRICE_MEASURES.names,
            *ANOMALY_FLAGS.names,
        )
        evaluations_df = with_flag_count(
            load_curated(evaluations, *FLAG_INPUTS, "awarded_flag", *stored_columns)
        )
    else:
        evaluations_df = with_bid_flags(
            load_curated(evaluations, *FLAG_INPUTS, "awarded_flag"), settings.limits
        )
    listings_df = load_curated(
        LISTINGS, "ministry", "department", "item_category", "quantity"
    )
    listings_df, evaluations_df = materialize_all([listings_df, evaluations_df])
    return [listings_df, load_curated(RESULTS), evaluations_df]


def _build_no_data_notes(report_df: DataFrame) -> DataFrame:
    """Return a placeholder note row for each section that has no data."""
    populated_sections, evaluation_count = report_df.selectExpr(
        "collect_set(section)",
        "max(value) FILTER (WHERE metric = 'total_vendor_evaluation_rows')",
    ).first()
    empty_sections = [
        section
        for section in REPORT_NAMES
        if section not in populated_sections
        or (section in _REPORTS_REQUIRING_EVALUATIONS and not evaluation_count)
    ]
    sections_df = labels(report_df.sparkSession, "section", empty_sections)
    return sections_df.selectExpr(
        "*", "'note' AS metric", "'' AS label", f"'{NO_DATA_NOTE}' AS value_text"
    )


def _format_section_for_csv(section: str, rows: DataFrame) -> DataFrame:
    if section != "anomalies":
        return rows
    return rows.selectExpr(
        "metric AS anomaly_type", "coalesce(value_text, string(bigint(value))) AS count"
    )


def check_report(published: DataFrame, stamp: str) -> None:
    """Refuse a master report that has no summary or does not carry its time stamp throughout."""
    summary_count, mismatch_count = published.agg(
        count_if(col("section") == "summary"),
        count_if(~col("generated_at").eqNullSafe(stamp)),
    ).first()
    if mismatch_count or not summary_count:
        raise ValueError(
            f"the master report lacks its summary or its time stamp {stamp}"
        )


def publish(
    listings: DataFrame,
    results: DataFrame,
    measured_evaluations: DataFrame,
    folder: str,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a release and return the report metrics.

    The release contains the master report, each of the five sections as JSON and CSV, and the dashboard row and
    executive findings derived from the report. It is visible to readers only after the written master report passes
    validation.
    """
    spark = listings.sparkSession
    stamp = format_report_timestamp(generated_at)
    sort_columns = ("section", "metric", "rank", "label")
    metrics_df = master_report(listings, results, measured_evaluations, settings)
    report_df = materialize(
        metrics_df.hint("rebalance").sortWithinPartitions(*sort_columns)
    )
    output_df = union_by_name([report_df, _build_no_data_notes(report_df)]).withColumn(
        "generated_at", lit(stamp)
    )

    json_reports = {
        MASTER_REPORT: output_df,
        "dashboard": dashboard_rows(report_df),
        "executive_findings": finding_rows(report_df),
    }
    outputs = [
        (df.withColumn("generated_at", lit(stamp)), name, "json")
        for name, df in json_reports.items()
    ]
    for section, name in REPORT_NAMES.items():
        section_df = output_df.where(col("section") == section)
        outputs += [
            (section_df, name, "json"),
            (_format_section_for_csv(section, section_df), name, "csv"),
        ]
    with new_release(spark, folder) as release:
        run_concurrently(
            spark,
            [partial(write_flat, df, release, name, fmt) for df, name, fmt in outputs],
        )
        check_report(
            read_flat(spark, output_df.schema, release, MASTER_REPORT, "json"), stamp
        )
    return report_df


def publish_cleaned(
    spark: SparkSession,
    cleaned_dir: str,
    output_dir: str,
    generated_at: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all reports from the cleaned CSV tables of a folder, which is only read; return the master report."""
    inputs = load_report_inputs(spark, cleaned_dir, EVALUATIONS, settings)
    return publish(*inputs, output_dir, generated_at, settings).drop("rank")
