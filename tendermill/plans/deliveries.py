"""Ingestion of files delivered by other crawlers: JSON arrays of raw records and CSV archives of cleaned listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tendermill.operators import records
from tendermill.operators.archives import split_csv_lines, parse_csv_records
from tendermill.operators.normalize import clean
from tendermill.operators.records import POSITION_COLUMNS
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.schemas import EVALUATIONS, LISTINGS
from tendermill.sources.json_files import json_elements
from tendermill.sources.tables import read_table, write_table
from tendermill.workspace import materialize, new_temp_path, run_concurrently


def read_raw_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON records to the landing table, quarantine invalid content, and return a summary per file."""
    target_dir = output_dir or new_temp_path(spark, "landing")
    elements = materialize(json_elements(read_table(spark, data_dir, "export_files")))
    outputs = {
        "landed_records": elements.where("kind = 'object'").select(
            *POSITION_COLUMNS, "dataset", "written_at", "fields"
        ),
        "quarantined_records": records.rejects(elements),
    }
    run_concurrently(
        spark,
        [partial(write_table, df, target_dir, name) for name, df in outputs.items()],
    )
    return records.file_summary(elements)


def load_evaluation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered evaluation with cleaned, typed values and the names of any unexpected fields."""
    files = read_table(spark, data_dir, "export_files").where(
        col("dataset") == EVALUATIONS.name
    )
    raw = records.raw_records(json_elements(files), EVALUATIONS)
    with_extras = raw.withColumn("extra_fields", records.extra_fields(EVALUATIONS))
    return cast_decimals_to_double(
        clean(
            with_extras,
            EVALUATIONS,
            [*POSITION_COLUMNS, *EVALUATIONS.cleaned.names, "extra_fields"],
        )
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and occurrences of each JSON type in delivered records, per dataset and field."""
    return records.schema_drift(
        json_elements(read_table(spark, data_dir, "export_files"))
    )


def read_cleaned_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV archives into typed listings, writing malformed lines to a quarantine table."""
    lines = split_csv_lines(read_table(spark, data_dir, "export_files"), LISTINGS)
    rejected = lines.where("reason IS NOT NULL")
    write_table(
        rejected, output_dir or new_temp_path(spark, "landing"), "quarantined_lines"
    )
    return cast_decimals_to_double(parse_csv_records(lines, LISTINGS))
