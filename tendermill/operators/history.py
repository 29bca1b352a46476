"""Bid version history (SCD Type 2), built from scraped snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, when

from tendermill.operators.joins import lookup
from tendermill.operators.ordered import with_run_numbers
from tendermill.operators.shaping import alias_columns, union_by_name

STATE_COLUMNS = ("bid_status", "quantity", "end_date")


def build_bid_versions(snapshots: DataFrame) -> DataFrame:
    """Return one version per run of consecutive snapshots of a bid with the same state, in scrape order."""
    states = snapshots.select(
        "bid_id", "scraped_at", "seq", struct(*STATE_COLUMNS).alias("state")
    )
    runs = with_run_numbers(
        states,
        ["bid_id"],
        ["scraped_at", "seq"],
        "state",
        lambda prev, curr: prev == curr,
    )
    version = struct(
        *alias_columns(
            state=F.min("state"), valid_from=F.min("scraped_at"), sightings=count("*")
        )
    )
    versions = runs.groupBy("bid_id", "run_no").agg(version.alias("version"))

    # Emulate lag/lead by copying each version to its neighbours. A window would put a bid's versions in one task.
    exploded = versions.withColumn("distance", explode(lit([-1, 0, 1])))
    offsets = {"later": -1, "own": 0, "earlier": 1}
    with_neighbours = exploded.groupBy(
        "bid_id", expr("int(run_no + distance + 1) AS version_no")
    ).agg(
        *[
            F.max(when(col("distance") == offset, col("version"))).alias(name)
            for name, offset in offsets.items()
        ]
    )
    change_exprs = [
        f"if(earlier IS NULL OR own.state.{name} <=> earlier.state.{name}, NULL, '{name}')"
        for name in sorted(STATE_COLUMNS)
    ]
    return with_neighbours.where("own IS NOT NULL").selectExpr(
        "bid_id",
        "version_no",
        "own.state.*",
        "own.valid_from",
        "later.valid_from AS valid_to",
        "own.sightings",
        f"array_compact(array({', '.join(change_exprs)})) AS changed_fields",
    )


def extend_bid_versions(open_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Run ``build_bid_versions`` incrementally. Snapshots must follow all those in their bid's open version, if any.

    The open version represents the bid's history. It is returned again, extended or closed; earlier versions are not.
    """
    seed_rows = open_versions.select(
        "bid_id", col("valid_from").alias("scraped_at"), *STATE_COLUMNS
    )
    open_metadata = open_versions.select(
        "bid_id", struct("version_no", "sightings", "changed_fields").alias("open")
    )
    is_continuation = "version_no = 1 AND open IS NOT NULL"
    updates = {
        "version_no": expr("version_no + zeroifnull(open.version_no - 1)"),
        "sightings": expr(
            f"if({is_continuation}, sightings + open.sightings - 1, sightings)"
        ),
        "changed_fields": expr(
            f"if({is_continuation}, open.changed_fields, changed_fields)"
        ),
    }
    return (
        lookup(
            build_bid_versions(union_by_name([seed_rows, snapshots])),
            open_metadata,
            "bid_id",
            "left",
        )
        .withColumns(updates)
        .drop("open")
    )
