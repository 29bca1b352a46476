"""Table loaders for plans, projecting to the requested columns plus ``seq`` and the record key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tendermill.jobs.cleaning import read_normalized
from tendermill.operators.normalize import (
    clean,
    curate,
    curate_bids,
    output_columns,
    normalize,
)
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import RECURRING_TABLES, Dataset
from tendermill.sources.buckets import BidTable
from tendermill.sources.tables import has_table, read_table, read_table_if_present


def cleaned(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Load and clean exactly the given columns of the raw table, without deduplicating."""
    return clean(read_table(spark, data_dir, dataset.name), dataset, columns)


def load_normalized_table(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> BidTable:
    """Load the first cleaned row per record key.

    If the raw table is missing, fall back to the bucketed table written by the ``normalize_*`` plans, if present.
    """
    if not has_table(spark, data_dir, dataset.name) and has_table(
        spark, data_dir, dataset.cleaned_name
    ):
        selected_columns = output_columns(dataset, columns, ["seq"])
        return read_normalized(spark, data_dir, dataset).transform(
            lambda df: df.select(*selected_columns)
        )
    return BidTable(
        loose=normalize(read_table(spark, data_dir, dataset.name), dataset, columns)
    )


def load_normalized(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Return all rows of ``load_normalized_table`` as a DataFrame."""
    return load_normalized_table(spark, data_dir, dataset, *columns).rows


def load_curated(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Load normalized rows, replacing missing-value placeholders with null."""
    return curate(load_normalized(spark, data_dir, dataset, *columns))


def load_curated_bids(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Load curated rows that have a bid id."""
    return curate_bids(load_normalized(spark, data_dir, dataset, *columns))


def load_combined_bids(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Like ``load_curated_bids``, but also include the recurring purchases table if it exists."""
    source_dfs = read_table(spark, data_dir, dataset.name), read_table_if_present(
        spark, data_dir, RECURRING_TABLES[dataset]
    )
    raw = union_by_name(
        df.withColumn("part", lit(index)) for index, df in enumerate(source_dfs)
    )
    return curate_bids(normalize(raw, dataset, columns, order=("part", "seq")))
