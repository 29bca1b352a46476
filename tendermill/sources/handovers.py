"""Read a folder of JSON and CSV files delivered by a crawler as rows of the ``export_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_substr,
    substring_index,
)

from tendermill.operators.joins import lookup
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import conform_to_schema, alias_columns, union_by_name
from tendermill.schemas import DATASETS, TABLES
from tendermill.sources.large_json import split_json_files

MAX_WHOLE_FILE_BYTES = 1 << 20


def read_delivered_files(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Recursively read the non-empty files whose name contains a dataset name, numbering them oldest first.

    Each file becomes one row, except that a JSON array larger than ``whole_file_bytes`` is split into several rows with
    the same ``file_id``. Each holds a smaller array and its ``records_before`` offset, so downstream jobs never have to
    load the whole file either.
    """

    def load_files(pattern: str) -> DataFrame:
        return spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )

    file_name = substring_index("path", "/", -1)
    dataset = regexp_substr(
        file_name, lit("|".join(dataset.name for dataset in DATASETS))
    )
    files = load_files("*.{json,csv}").where(dataset.isNotNull())
    is_large = col("length") > whole_file_bytes
    columns = alias_columns(
        written_at=convert_timezone(None, lit("UTC"), "modificationTime"),
        dataset=dataset,
        file_format=substring_index(file_name, ".", -1),
    )
    oldest_first = ordered(files.select("path", *columns), [], ["written_at", "path"])
    # A filter is only pushed down, and applied before a file is loaded, if it references nothing but the length.
    whole_files = union_by_name(
        [load_files("*.json").where(~is_large), load_files("*.csv")]
    )
    bodies = [
        whole_files.selectExpr("path", "make_valid_utf8(string(content)) AS body")
    ]
    if not load_files("*.json").where(is_large).isEmpty():
        bodies.append(split_json_files(spark, folder, whole_file_bytes))
    numbered_files = oldest_first.with_preceding(file_id=running_sum(lit(1))).rows
    return conform_to_schema(
        lookup(union_by_name(bodies).hint("merge"), numbered_files, "path"),
        TABLES["export_files"],
    )
