"""Tests for storage optimizations: the sink commit log, key prefiltering before a merge, and bucketing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tendermill.operators import joins
from tendermill.operators.dedup import new_records, with_merge_action
from tendermill.operators.quality import orphan_evaluations
from tendermill.plans import cleaning, competition, quality
from tendermill.plans.sql import get_all_statements
from tendermill.schemas import LONG, STRING, struct
from tendermill.sources.batches import AppendTable
from tendermill.sources.buckets import (
    find_skewed_bid_ids,
    read_bucketed,
    write_bucketed,
)
from tendermill.sources.logged import LoggedTable
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    shown,
    get_shuffle_write_bytes,
    query_duckdb,
)

ID_SCHEMA = struct(id=LONG)


def test_logged_table_reads_only_committed_batches_exactly_once(spark, tmp_path):
    def open_table():
        return LoggedTable(spark, str(tmp_path), "log", ID_SCHEMA)

    assert open_table().read().count() == 0
    for batch_id in (*range(11), 10):
        open_table().write(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    # Simulate an orphan file from a failed batch, and corrupt the log entries that readers should not need after compaction.
    for name in (
        "part-99999.parquet",
        *(f"_spark_metadata/{batch_id}" for batch_id in range(9)),
    ):
        (tmp_path / "log.parquet" / name).write_text("garbled")
    assert (
        shown(open_table().read(), "id")
        == shown(spark.read.parquet(open_table().path), "id")
        == [(n,) for n in range(11)]
    )
    with pytest.raises(ValueError, match="past batch 9"):
        open_table().write(9, spark.range(1))


@pytest.mark.parametrize(
    "kinds", [(AppendTable, LoggedTable), (LoggedTable, AppendTable)]
)
def test_streaming_and_batch_jobs_cannot_append_to_same_table(spark, tmp_path, kinds):
    first_writer, second_writer = (
        table_cls(spark, str(tmp_path), "log", ID_SCHEMA) for table_cls in kinds
    )
    first_writer.write(0, spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        second_writer.write(0, spark.range(1))


def test_merge_shuffle_size_does_not_scale_with_target_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    key_exprs = (
        "nullif(string(id div 3), '0') AS bid_id",
        "string(nullif(id % 3, 1)) AS vendor_name",
    )
    incoming_df = spark.range(-300, 300).selectExpr("id", *key_exprs)

    def apply_merge(merge_fn, target_row_count):
        return merge_fn(
            incoming_df,
            spark.range(target_row_count).selectExpr(*key_exprs),
            ["bid_id", "vendor_name"],
            ["id"],
        )

    assert shown(apply_merge(new_records, 1_000_000), "id") == [
        (row_id,) for row_id in range(-300, 0)
    ]
    for merge_fn in (new_records, with_merge_action):
        assert (
            0
            < get_shuffle_write_bytes(apply_merge(merge_fn, 1_000_000))
            < 1.2 * get_shuffle_write_bytes(apply_merge(merge_fn, 1000))
        )


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 128)
    retained_ids = {
        row_id
        for (row_id,) in shown(
            joins.prefilter_by_keys(spark.range(50_000), spark.range(1024), ["id"]),
            "id",
        )
    }
    assert set(range(1024)) < retained_ids and len(retained_ids) < 1024 + 0.04 * 50_000


@pytest.mark.parametrize(
    ("stored_type", "wanted_type"), [("long", "int"), ("int", "long")]
)
def test_prefilter_matches_keys_of_different_integer_widths(
    spark, stored_type, wanted_type
):
    stored_df = spark.range(100).select(col("id").cast(stored_type))
    keys_df = spark.range(7, 1 << 41, 1 << 40).select(col("id").try_cast(wanted_type))
    assert shown(joins.prefilter_by_keys(stored_df, keys_df, ["id"]), "id") == [(7,)]


def test_bucketed_cleaned_tables_join_and_group_by_bid_without_shuffle(
    spark, awkward_dir, tmp_path
):
    for normalize_fn in (
        cleaning.normalize_listings,
        cleaning.normalize_results,
        cleaning.normalize_evaluations,
    ):
        normalize_fn(spark, awkward_dir, str(tmp_path))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.shuffle.partitions", 7)
    for check_fn in (
        quality.orphan_evaluations,
        quality.inconsistent_winners,
        quality.listings_without_results,
    ):
        actual_df = check_fn(new_session, str(tmp_path))
        assert_same_rows(
            actual_df,
            query_duckdb(get_all_statements()[check_fn.__name__], awkward_dir)[1],
        )
        plan = get_executed_plan(actual_df)
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
        )
    for metric_fn in (competition.bid_pricing, competition.bid_anomaly_flags):
        actual_df = metric_fn(new_session, str(tmp_path))
        assert_same_rows(
            actual_df,
            query_duckdb(get_all_statements()[metric_fn.__name__], awkward_dir)[1],
        )
        assert "Exchange" not in get_executed_plan(actual_df)


def test_skewed_bids_are_stored_outside_buckets(spark, tmp_path):
    bid_id_expr = (
        "CASE id % 3 WHEN 0 THEN 'crowded' WHEN 1 THEN string(id % 997) END AS bid_id"
    )
    evaluations_df = spark.range(30_000).selectExpr("id", bid_id_expr)
    results_df = spark.range(500).selectExpr("string(id) AS bid_id")
    skewed_bid_ids = find_skewed_bid_ids(evaluations_df, buckets=8, min_rows=1000)
    assert (
        set(skewed_bid_ids) == {"crowded", None}
        and find_skewed_bid_ids(evaluations_df, buckets=8) == []
    )
    write_bucketed(evaluations_df, str(tmp_path), "entries", 8, skewed_bid_ids)
    for num_buckets in (12, 8):
        write_bucketed(results_df, str(tmp_path), "results", num_buckets, [])

    table = read_bucketed(spark, evaluations_df.schema, str(tmp_path), "entries")
    orphans_df = table.joined(
        orphan_evaluations,
        read_bucketed(spark, struct(bid_id=STRING), str(tmp_path), "results"),
    )
    assert_same_rows(
        orphans_df, collect_rows(orphan_evaluations(evaluations_df, results_df))
    )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "entries.parquet"))
        .groupBy(col("_metadata.file_path"))
        .count()
    )
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") < 5000).first() == (
        30_000,
        True,
    )


def test_failed_bucketed_write_keeps_previous_table_and_never_exposes_empty_table(
    spark, tmp_path
):
    bids_df = spark.range(3).selectExpr("string(id) AS bid_id")
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('unreadable row'), string(id)) AS bid_id"
    )
    write_bucketed(bids_df, str(tmp_path), "earlier", 4, [])
    for name in ("earlier", "first"):
        with pytest.raises(Exception, match="unreadable row"):
            write_bucketed(failing_df, str(tmp_path), name, 4, [])
    assert shown(
        read_bucketed(spark, bids_df.schema, str(tmp_path), "earlier").rows, "bid_id"
    ) == shown(bids_df, "bid_id")
    with pytest.raises(ValueError, match="not been written to its end"):
        read_bucketed(spark, bids_df.schema, str(tmp_path), "first")


@pytest.mark.parametrize("left", ["", "buckets=0", "buckets=4", "buckets=4/_temporary"])
def test_read_bucketed_rejects_partially_written_table(spark, tmp_path, left):
    (tmp_path / "bids.parquet" / left).mkdir(parents=True)
    (tmp_path / "bids.parquet" / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="not been written to its end"):
        read_bucketed(spark, struct(bid_id=STRING), str(tmp_path), "bids")


@pytest.mark.parametrize("count", [0, 50])
def test_table_can_be_bucketed_and_rebucketed_in_place(spark, tmp_path, count):
    bids_df = spark.range(count).selectExpr("string(id) AS bid_id")
    bids_df.write.parquet(str(tmp_path / "bids.parquet"))
    for num_buckets in (4, 6):
        table = read_bucketed(spark, bids_df.schema, str(tmp_path), "bids")
        write_bucketed(table.rows, str(tmp_path), "bids", num_buckets, [])
    assert shown(
        read_bucketed(spark, bids_df.schema, str(tmp_path), "bids").bucketed, "bid_id"
    ) == shown(bids_df, "bid_id")
