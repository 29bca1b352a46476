"""A star schema for SQL and BI tools: ``fact_entries`` with ``dim_bid``, ``dim_vendor`` and ``dim_buyer``.

Every load overwrites all four tables. Surrogate keys are stored in separate append-only tables, so they are stable
across loads. Key 0 is reserved for the unknown member.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tendermill.operators.buyers import BUYER_HIERARCHY
from tendermill.operators.dedup import with_seq_after
from tendermill.operators.joins import lookup, lookup_null_safe
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import LONG, struct
from tendermill.sources.batches import AppendTable
from tendermill.sources.tables import write_table
from tendermill.workspace import materialize, run_concurrently

DIMENSIONS = {"bid": ("bid_id",), "vendor": ("vendor_name",), "buyer": BUYER_HIERARCHY}
BID_ATTRIBUTES = ("item_category", "end_day")
MEASURES = ("quoted_price", "awarded_flag")


def _collect_bids(
    listings_df: DataFrame, results_df: DataFrame, evaluations_df: DataFrame
) -> DataFrame:
    """Return every bid in any input with its attributes and buyer, preferring the result's buyer to the listing's."""
    listing_structs_df = listings_df.selectExpr(
        "bid_id",
        "struct(*, string(NULL) AS organisation, string(NULL) AS office) AS listing",
    )
    result_structs_df = results_df.selectExpr("bid_id", "struct(*) AS result")
    evaluated_ids_df = evaluations_df.select("bid_id").dropna().distinct()
    return (
        evaluated_ids_df.join(listing_structs_df, "bid_id", "full")
        .join(result_structs_df, "bid_id", "full")
        .selectExpr(
            "bid_id",
            "listing.item_category",
            "date(coalesce(listing.end_date, result.end_date)) AS end_day",
            *[
                f"if(result IS NULL, listing.{level}, result.{level}) AS {level}"
                for level in BUYER_HIERARCHY
            ],
        )
    )


def _assign_surrogate_keys(df: DataFrame, dimension: str, folder: str) -> DataFrame:
    """Assign sequential surrogate keys to new dimension members and return the key mapping across all loads."""
    members_df = df.select(*DIMENSIONS[dimension]).distinct()
    key_table = AppendTable(
        df.sparkSession,
        folder,
        f"{dimension}_keys",
        struct(members_df.schema, seq=LONG),
    )
    if not key_table.batch_ids():
        key_table.write(0, df.sparkSession.range(0, 1, numPartitions=1).toDF("seq"))
    existing_df = key_table.read()
    new_members_df = materialize(
        lookup_null_safe(members_df, existing_df, members_df.columns, "left_anti")
    )
    if not new_members_df.isEmpty():
        key_table.write(
            max(key_table.batch_ids()) + 1,
            with_seq_after(new_members_df, existing_df, members_df.columns),
        )
    return key_table.read().selectExpr(f"seq AS {dimension}_key", *members_df.columns)


def check_referential_integrity(
    facts_df: DataFrame, dimensions: dict[str, DataFrame]
) -> None:
    """Raise ``ValueError`` if a foreign key has no matching dimension row or a dimension has duplicate keys."""
    for name, dim_df in dimensions.items():
        key = f"{name}_key"
        grouped_by_key = union_by_name(
            [facts_df.select(key), dim_df.select(key, lit(1).alias("member"))]
        ).groupBy(key)
        if (
            not grouped_by_key.agg(count("member").alias("members"))
            .where("members != 1")
            .isEmpty()
        ):
            raise ValueError(f"some {key} has no row, or several, in its dimension")


def load_warehouse(
    listings_df: DataFrame,
    results_df: DataFrame,
    evaluations_df: DataFrame,
    folder: str,
) -> DataFrame:
    """Load curated tables into the star schema, validate the output, and return the facts joined to the dimensions."""
    spark, evaluations_df = evaluations_df.sparkSession, materialize(evaluations_df)
    bids_df = materialize(_collect_bids(listings_df, results_df, evaluations_df))

    def write_dimension(name: str) -> DataFrame:
        dim_df = _assign_surrogate_keys(
            evaluations_df if name == "vendor" else bids_df, name, folder
        )
        if name == "bid":
            dim_df = dim_df.join(bids_df, "bid_id", "left").select(
                *dim_df.columns, *BID_ATTRIBUTES
            )
        return write_table(dim_df, folder, f"dim_{name}")

    dimensions = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, [partial(write_dimension, name) for name in DIMENSIONS]
            ),
        )
    )
    keyed_bids_df = dimensions["bid"].join(
        bids_df.drop(*BID_ATTRIBUTES), "bid_id", "left"
    )
    bid_keys_df = lookup_null_safe(
        keyed_bids_df, dimensions["buyer"], BUYER_HIERARCHY, "left"
    )
    entries_df = lookup_null_safe(
        evaluations_df,
        bid_keys_df.select("bid_id", "bid_key", "buyer_key"),
        ["bid_id"],
        "left",
    )
    entries_df = lookup_null_safe(
        entries_df, dimensions["vendor"], ["vendor_name"], "left"
    )
    foreign_keys = [f"{name}_key" for name in DIMENSIONS]
    facts_df = write_table(
        entries_df.select("seq", *foreign_keys, *MEASURES), folder, "fact_entries"
    )

    check_referential_integrity(facts_df, dimensions)
    for key, dim_df in zip(foreign_keys, dimensions.values()):
        facts_df = lookup(facts_df, dim_df, key)
    return facts_df.select(
        "seq",
        *foreign_keys,
        "bid_id",
        *BID_ATTRIBUTES,
        "vendor_name",
        *BUYER_HIERARCHY,
        *MEASURES,
    )
