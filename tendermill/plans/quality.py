"""Data quality checks on the stored tables: data dropped during cleaning and cross-table inconsistencies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendermill.jobs.cleaning import RawTable, write_quality_report
from tendermill.operators import quality
from tendermill.operators.shaping import union_by_name, cast_decimals_to_double
from tendermill.plans.inputs import cleaned, load_curated, load_normalized_table
from tendermill.schemas import DATASETS, EVALUATIONS, LISTINGS, RESULTS
from tendermill.sources.tables import read_table
from tendermill.workspace import materialize_all, new_temp_path


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write the detailed data quality report, and return its metrics in long format."""
    checked_columns = {
        LISTINGS: (),
        RESULTS: ("winner_name",),
        EVALUATIONS: ("awarded_flag",),
    }
    raw_tables = [
        RawTable(dataset, read_table(spark, data_dir, dataset.name))
        for dataset in DATASETS
    ]
    checked_tables = materialize_all(
        table.examined(checked_columns[table.dataset]) for table in raw_tables
    )
    report = write_quality_report(
        raw_tables,
        checked_tables,
        output_dir or new_temp_path(spark, "quality"),
        generated_at,
    )
    return report.select("section", "metric", "label", "value")


def date_parse_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates in raw listings and results that match no known format, with their row and field."""
    return union_by_name(
        quality.date_warnings(read_table(spark, data_dir, dataset.name), dataset)
        for dataset in (LISTINGS, RESULTS)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the cleaned tables: null counts before and after deduplication, and distinct counts."""
    return union_by_name(
        quality.profile_columns(
            quality.normalize_with_counts(
                read_table(spark, data_dir, dataset.name), dataset
            ),
            dataset,
        )
        for dataset in DATASETS
    )


def orphan_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluations that have no bid id or no matching result."""
    evaluations = load_normalized_table(spark, data_dir, EVALUATIONS, "quoted_price")
    return cast_decimals_to_double(
        evaluations.joined(
            quality.orphan_evaluations, load_normalized_table(spark, data_dir, RESULTS)
        )
    )


def inconsistent_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find awarded vendors that do not match the winner named in their bid's result."""
    evaluations = load_normalized_table(spark, data_dir, EVALUATIONS, "awarded_flag")
    results = load_normalized_table(spark, data_dir, RESULTS, "winner_name")
    mismatches = evaluations.joined(quality.inconsistent_winners, results)
    return mismatches.select("seq", "bid_id", "vendor_name", "winner_name")


def award_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose awarded value differs from the winner's quote, due to a missing price or a post-bid change."""
    evaluations = load_curated(spark, data_dir, EVALUATIONS, "quoted_price")
    results = load_curated(spark, data_dir, RESULTS, "winner_name", "awarded_value")
    return cast_decimals_to_double(quality.mismatched_awards(evaluations, results))


def listings_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed bids that have no result yet. These form the backlog for the next crawl."""
    listings = load_normalized_table(
        spark, data_dir, LISTINGS, "bid_status", "end_date", "bid_link"
    )
    return listings.joined(
        quality.listings_without_results,
        load_normalized_table(spark, data_dir, RESULTS),
    ).drop("seq")


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vendor entries that differ in price, rank or award, which keep-first deduplication hides."""
    columns = (
        "seq",
        "bid_id",
        "vendor_name",
        "quoted_price",
        "vendor_rank",
        "awarded_flag",
    )
    return cast_decimals_to_double(
        quality.conflicting_duplicates(cleaned(spark, data_dir, EVALUATIONS, *columns))
    )
