"""File system helpers for jobs, supporting any Hadoop-compatible path."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as the catalog requires."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the sorted values of the ``column=NUMBER`` partitions, or an empty list if the folder is missing."""
    parts = [entry.partition("=") for entry in names(spark, folder)]
    return sorted(int(number) for prefix, _, number in parts if prefix == column)


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write a small text file, creating parent folders as needed. Fail if it exists and ``overwrite`` is false."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, overwrite)) as file:
        file.write(text.encode())


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, source_path = _resolve_path(spark, source)
    if not file_system.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
