"""Tests for the shared directory, batch-partitioned tables and flat file I/O."""

import os
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tendermill.operators import records
from tendermill.operators.joins import collect_catalogue
from tendermill.operators.shaping import conform_to_schema
from tendermill.schemas import LISTINGS, LONG, MONEY, RESULTS, STRING, TIMESTAMP, struct
from tendermill.sources.batches import AppendTable
from tendermill.sources.flat_files import (
    FORMATS,
    read_flat,
    write_flat,
    write_flat_unless_empty,
)
from tendermill.sources.handovers import read_delivered_files
from tendermill.sources.json_files import json_elements
from tendermill.sources.logged import KeyedTable
from tendermill.workspace import new_temp_path, run_concurrently, get_shared_dir
from tests.made_up import make_df

KEY_VALUE_SCHEMA = struct(key=STRING, value=LONG)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA)


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_temp_path_uses_configured_shared_dir(spark):
    assert new_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_collect_catalogue_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_catalogue(spark.range(4), limit=3)


def test_conform_to_schema_adds_missing_columns_and_optionally_keeps_extras(spark):
    df = spark.sql("SELECT 'x' AS extra, 1 AS value")
    assert conform_to_schema(df, KEY_VALUE_SCHEMA).dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert tuple(conform_to_schema(df, KEY_VALUE_SCHEMA, keep_extra=True).first()) == (
        None,
        1,
        "x",
    )


def test_partial_batch_is_ignored_on_read_and_overwritten_on_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "log", KEY_VALUE_SCHEMA)
    table.write(0, pairs(spark, a=1))
    partial_batch_dir = tmp_path / "log.parquet" / "batch=1"
    partial_batch_dir.mkdir()
    (partial_batch_dir / "part-00000.parquet").write_text(
        "made up: a file that was cut short"
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.write(1, pairs(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1)]


def test_read_latest_skips_empty_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "log", KEY_VALUE_SCHEMA)
    for batch_id, rows in enumerate([{"a": 1}, {"b": 2}, {}, {}, {}]):
        table.write(batch_id, pairs(spark, **rows))
    assert [
        collect_sorted_tuples(table.read_latest(before)) for before in (0, 1, 5)
    ] == [[], [("a", 1)], [("b", 2)]]


def test_write_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "log", KEY_VALUE_SCHEMA)
    table.write(1, pairs(spark, a=1))
    with pytest.raises(ValueError, match="past batch 0"):
        table.write(0, pairs(spark, b=2))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "state", KEY_VALUE_SCHEMA, "key", first_snapshot=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1, "c": 1}, {"a": 2, "b": 0}, {"c": 0}, {"b": 4}]
    ):
        table.write(batch_id, pairs(spark, **changes), remove_if=col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    old_snapshot_files = list(tmp_path.glob("state.parquet/snapshot=0/part-*"))
    for path in old_snapshot_files:
        path.write_text("garbled for the test")
    assert old_snapshot_files and collect_sorted_tuples(table.read()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_flat_file_round_trip(spark, tmp_path, file_format):
    # Synthetic edge cases for the writer: delimiters, quotes, escapes, control characters and a value matching a header.
    texts = [
        "a,b",
        '"',
        '""x',
        "c:\\",
        '\\"',
        "x\ry",
        "\x01pad\x1f",
        "a\x00b",
        "#1",
        "\ufeffé😀",
        "text",
    ]
    texts.append("long" * 500_000)
    rows = [(text, Decimal("-0.05"), datetime(2025, 3, 9, 2, 30)) for text in texts] + [
        (None, None, None)
    ]
    schema = struct(text=STRING, amount=MONEY, moment=TIMESTAMP)
    write_flat(spark.createDataFrame(rows, schema), str(tmp_path), "table", file_format)
    actual_rows = read_flat(
        spark, schema, str(tmp_path), "table", file_format
    ).collect()
    assert sorted(map(tuple, actual_rows), key=repr) == sorted(rows, key=repr)
    assert any(
        "2025-03-09T02:30:00" in part_file.read_text()
        for part_file in tmp_path.glob("table.*/part-*")
    )


def test_empty_table_writes_no_files_but_clears_previous_output(spark, tmp_path):
    write_flat_unless_empty(pairs(spark), str(tmp_path), "table", "csv")
    assert list(tmp_path.iterdir()) == []
    for df in (pairs(spark, a=1), pairs(spark)):
        write_flat_unless_empty(df, str(tmp_path), "table", "csv")
        assert collect_sorted_tuples(
            read_flat(spark, KEY_VALUE_SCHEMA, str(tmp_path), "table", "csv")
        ) == collect_sorted_tuples(df)
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def parse_json_elements(spark, dataset, *bodies):
    file_metadata = {"dataset": dataset.name, "file_format": "json"}
    files = [
        file_metadata | {"file_id": file_id, "body": body}
        for file_id, body in enumerate(bodies)
    ]
    return json_elements(make_df(spark, "export_files", files)).orderBy(
        "file_id", "record_no"
    )


def test_json_file_validity_depends_only_on_syntax(spark):
    # Synthetic edge cases: an unpaired surrogate, a 5,000-digit number and nesting far beyond parser recursion limits.
    def nest_deeply(inner_json):
        return '[{"]": ' * 20_000 + inner_json + "}]" * 20_000

    edge_cases = "9" * 5000, nest_deeply("0")
    valid_bodies = [
        f'[{{"bid_id": "a\\ud800"}}, {{"bid_id": "B", "items": [{value}, 1]}}, {value}]'
        for value in edge_cases
    ]
    invalid_bodies = [
        f"[{nest_deeply('01')}]",
        f"[{nest_deeply('[}')}]",
        f"[{nest_deeply('0')}",
        "[" * 200_000,
    ]
    elements_df = parse_json_elements(
        spark, LISTINGS, *valid_bodies, "[" * 200_000 + "]" * 200_000, *invalid_bodies
    )
    summary_df = (
        records.file_summary(elements_df)
        .orderBy("file_id")
        .select("file_state", "record_count", "object_count")
    )
    assert (
        list(map(tuple, summary_df.collect()))
        == [("ok", 3, 2)] * 2 + [("ok", 1, 0)] + [("malformed", 0, 0)] * 4
    )
    parsed_rows = records.raw_records(elements_df, LISTINGS).collect()
    assert [(row.bid_id, row.items_count) for row in parsed_rows] == [
        ("a?", 0),
        ("B", 2),
    ] * 2
    assert parsed_rows[1]["items"] == ["9" * 5000, "1"]


def test_nested_json_preserves_number_literals_and_nulls(spark):
    body = '[{"items": [-5, 1.50, 1e999, "x", null, [1.0]]}]'
    [listing] = records.raw_records(
        parse_json_elements(spark, LISTINGS, body), LISTINGS
    ).collect()
    assert (listing["items"], listing.items_count) == (
        ["-5", "1.50", "1e999", "x", None, "[1.0]"],
        6,
    )
    body = '[{"financial_sellers": [{"s_no": -1, "seller_name": 1.50, "total_price": 1e3}, null]}]'
    [result] = records.raw_records(
        parse_json_elements(spark, RESULTS, body), RESULTS
    ).collect()
    assert result.financial_sellers == [(-1, "1.50", None, 1000.0, None), None]


def test_delivered_files_are_numbered_by_modification_time(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    mtimes = {
        "raw/vendor_evaluations.json": 60,
        "cleaned_bid_listings.csv": 120,
        "notes.json": 0,
        "bid_results.txt": 0,
    }
    for name, mtime in mtimes.items():
        (tmp_path / name).write_text("é")
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = (
        read_delivered_files(spark, str(tmp_path))
        .orderBy("file_id")
        .drop("file_id", "records_before")
    )
    assert [tuple(row) for row in files_df.collect()] == [
        (datetime(1970, 1, 1, 0, 1), "vendor_evaluations", "json", "é"),
        (datetime(1970, 1, 1, 0, 2), "bid_listings", "csv", "é"),
    ]
