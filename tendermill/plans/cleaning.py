"""Cleaning and validation plans. Output goes to ``output_dir``, or to the shared directory by default."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, length, lit

from tendermill.functions.numbers import total
from tendermill.jobs.cleaning import store_normalized, write_cleaned
from tendermill.operators import validate
from tendermill.operators.normalize import curate, normalize
from tendermill.operators.pricing import FLAG_INPUTS, bid_flags
from tendermill.operators.shaping import (
    alias_columns,
    union_by_name,
    cast_decimals_to_double,
)
from tendermill.plans.inputs import load_curated
from tendermill.schemas import (
    DATASETS,
    EVALUATIONS,
    LISTINGS,
    LONG,
    RESULTS,
    Dataset,
    struct,
)
from tendermill.settings import DEFAULTS, Settings
from tendermill.sources.flat_files import FORMATS, read_flat
from tendermill.sources.tables import read_parquet, read_table, table_path, write_table
from tendermill.workspace import materialize, new_temp_path, run_concurrently

# Free-text column per dataset whose total length is used to detect characters lost during export.
_CONTROL_TEXT_COLUMNS = {
    LISTINGS: "item_category",
    RESULTS: "winner_name",
    EVALUATIONS: "vendor_name",
}


def _write_normalized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: Dataset,
    settings: Settings,
) -> DataFrame:
    target_dir = output_dir or new_temp_path(spark, "cleaned")
    store_normalized(
        read_table(spark, data_dir, dataset.name), dataset, target_dir, settings
    )
    normalized = read_parquet(
        spark,
        struct(struct(seq=LONG), dataset.cleaned),
        table_path(target_dir, dataset.cleaned_name),
    )
    return cast_decimals_to_double(normalized)


def normalize_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the first listing per bid, with typed columns and ministry split from department."""
    return _write_normalized(spark, data_dir, output_dir, LISTINGS, settings)


def normalize_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the first result per bid, with typed columns and seller lists reduced to counts."""
    return _write_normalized(spark, data_dir, output_dir, RESULTS, settings)


def normalize_evaluations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the first evaluation per bid and vendor. This is the fact table for all reports."""
    return _write_normalized(spark, data_dir, output_dir, EVALUATIONS, settings)


def export_cleaned_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three cleaned tables as CSV and JSON, and return control totals read back from the files."""
    target_dir = output_dir or new_temp_path(spark, "export")

    def export_dataset(dataset: Dataset) -> None:
        write_cleaned(
            materialize(normalize(read_table(spark, data_dir, dataset.name), dataset)),
            dataset,
            target_dir,
        )

    def compute_control_totals(dataset: Dataset, file_format: str) -> DataFrame:
        df = curate(
            read_flat(
                spark, dataset.cleaned, target_dir, dataset.cleaned_name, file_format
            )
        )
        null_cells = expr(" + ".join(f"int({name} IS NULL)" for name in df.columns))
        return df.agg(
            *alias_columns(dataset=lit(dataset.name), file_format=lit(file_format)),
            *alias_columns(
                row_count=count("*"),
                bid_count=count_distinct("bid_id"),
                null_cells=total(null_cells),
            ),
            *alias_columns(
                amount_total=total(dataset.amount),
                text_length=total(length(_CONTROL_TEXT_COLUMNS[dataset])),
            ),
        )

    run_concurrently(spark, [partial(export_dataset, dataset) for dataset in DATASETS])
    return cast_decimals_to_double(
        union_by_name(
            compute_control_totals(dataset, fmt)
            for dataset in DATASETS
            for fmt in FORMATS
        )
    )


def _write_validation_results(
    validated: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Write whole rows with their codes, in one pass, to ``verdict=accepted`` and ``verdict=quarantined``."""
    with_verdict = validated.withColumn(
        "verdict", expr("if(is_valid, 'accepted', 'quarantined')")
    )
    target_dir = output_dir or new_temp_path(validated.sparkSession, "validated")
    written = write_table(
        with_verdict, target_dir, f"validated_{table_name}", partition_by=["verdict"]
    )
    return written.select("seq", "is_valid", "errors", "warnings")


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each raw listing, and return its error and warning codes."""
    validated = validate.validate_raw_listings(
        read_table(spark, data_dir, LISTINGS.name)
    )
    return _write_validation_results(validated, output_dir, LISTINGS.name)


def validate_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each raw result, and return its error codes."""
    validated = validate.validate_raw_results(read_table(spark, data_dir, RESULTS.name))
    return _write_validation_results(validated, output_dir, RESULTS.name).drop(
        "warnings"
    )


def validate_evaluations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each raw evaluation, and return its error and warning codes."""
    bids = bid_flags(load_curated(spark, data_dir, EVALUATIONS, *FLAG_INPUTS))
    flagged = validate.with_duplicate_price_flag(
        read_table(spark, data_dir, EVALUATIONS.name), bids
    )
    return _write_validation_results(
        validate.judge_evaluations(flagged), output_dir, EVALUATIONS.name
    )


def validate_vendor_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each vendor profile, and return its error and warning codes."""
    validated = validate.validate_raw_vendor_profiles(
        read_table(spark, data_dir, "vendor_profiles")
    )
    return _write_validation_results(validated, output_dir, "vendor_profiles")
