"""Read and write UTF-8 CSV and JSON Lines for external tools, with options that round-trip the data unchanged."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermill.sources import folders
from tendermill.sources.tables import empty_table

logger = logging.getLogger(__name__)

FORMATS = ("csv", "json")

# The marker left in a table's folder by a failed write, and Spark's staging folder for uncommitted output.
_FAILED_MARKER = "_FAILED"
_WORKING_FOLDER = "_temporary"
_ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
# Quotes are escaped by doubling and backslashes are literal, as spreadsheets expect.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {"csv": _CSV_DIALECT, "json": {}}


def flat_path(folder: str, name: str, file_format: str) -> str:
    """Return the folder that holds a table's part files in the given format."""
    return f"{folder}/{name}.{file_format}"


def write_flat(rows: DataFrame, folder: str, name: str, file_format: str) -> None:
    """Write rows as CSV with a header or as JSON with null fields kept, overwriting any existing output."""
    path = flat_path(folder, name, file_format)
    logger.info("writing %s", path)
    writer = rows.write.options(
        timestampNTZFormat=_ISO_SECONDS, **_WRITE_OPTIONS[file_format]
    )
    try:
        writer.save(path, format=file_format, mode="overwrite")
    except Exception:
        # On failure Spark leaves an empty folder, which would otherwise be read as an empty table.
        folders.write_text(rows.sparkSession, f"{path}/{_FAILED_MARKER}", "")
        raise


def write_empty_flat(
    spark: SparkSession, folder: str, name: str, file_format: str
) -> None:
    """Write an empty table: create no files, but overwrite any existing output as a normal write would."""
    path = flat_path(folder, name, file_format)
    if folders.exists(spark, path):
        # Only a partitioned write produces no part file for an empty DataFrame.
        writer = (
            spark.range(0)
            .selectExpr("id", "id AS part")
            .write.option("partitionOverwriteMode", "static")
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.save(path, format=file_format, mode="overwrite", partitionBy="part")


def write_flat_unless_empty(
    rows: DataFrame, folder: str, name: str, file_format: str
) -> None:
    """Like ``write_flat``, but write no files for an empty table. The check evaluates ``rows`` an extra time."""
    if rows.isEmpty():
        write_empty_flat(rows.sparkSession, folder, name, file_format)
    else:
        write_flat(rows, folder, name, file_format)


def read_flat(
    spark: SparkSession, schema: StructType, folder: str, name: str, file_format: str
) -> DataFrame:
    """Read a table written by ``write_flat``. A missing table is read as empty; an incomplete write raises an error.

    CSV is read line by line to keep large files splittable. This is safe because cleaned text has no line feeds.
    """
    path = flat_path(folder, name, file_format)
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    if any(
        folders.exists(spark, f"{path}/{marker}")
        for marker in (_FAILED_MARKER, _WORKING_FOLDER)
    ):
        raise ValueError(f"{path} has not been written to its end")
    return spark.read.load(
        path, file_format, schema, mode="FAILFAST", **_READ_OPTIONS[file_format]
    )
