"""Atomic publishing of a set of outputs as a versioned release.

Every run writes a new ``release=N`` folder. The publish marker is written only after the outputs have been validated,
and readers use the highest-numbered release that has one. Creating that single file commits the release, so no atomic
rename is needed, and a run that stops or fails at any point leaves the previous release current.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tendermill.sources import folders

PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new release, and publish it if the ``with`` block exits without an error."""
    path = f"{folder}/release={max(folders.list_partition_numbers(spark, folder, 'release'), default=0) + 1}"
    # If two concurrent runs pick the same release number, the second fails here.
    folders.write_text(spark, f"{path}/_CLAIMED", "", overwrite=False)
    yield path
    folders.write_text(spark, f"{path}/{PUBLISHED_MARKER}", "")


def get_current_release(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published release. Releases are immutable, so long-running reads are safe."""
    for release_no in reversed(
        folders.list_partition_numbers(spark, folder, "release")
    ):
        if folders.exists(spark, f"{folder}/release={release_no}/{PUBLISHED_MARKER}"):
            return f"{folder}/release={release_no}"
    raise FileNotFoundError(f"nothing has been published in {folder}")
