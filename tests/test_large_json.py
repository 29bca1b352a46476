"""Tests that chunked JSON reads produce the same file states and record numbers as whole-file reads."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, length

from tendermill.sources.handovers import read_delivered_files
from tendermill.sources.json_files import json_elements
from tests.comparing import assert_same_rows, collect_rows

# Synthetic strings designed to confuse a parser that starts in the middle of a file.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    ",",
    "],[",
    '},{"bid_id": "',
    '\\",',
    "é😀",
    "\n",
    "x" * 9,
]


def value(rng, depth):
    kind = rng.randrange(4 if depth else 2)
    if kind < 2:
        return (
            "".join(rng.choices(EDGE_CASE_STRINGS, k=4))
            if kind
            else rng.choice((None, True, -1.5, 7))
        )
    children = [value(rng, depth - 1) for _ in range(rng.randrange(5))]
    return (
        children
        if kind == 2
        else {f"{index},": child for index, child in enumerate(children)}
    )


def test_chunked_read_matches_whole_file_read(spark, tmp_path, configure):
    rng = random.Random(1)
    elements = [value(rng, 3) for _ in range(25)]
    array_json = json.dumps(elements, ensure_ascii=False)
    padding = " " * 700
    valid_arrays = [
        array_json,
        json.dumps(elements[:12], indent=1),
        f"{padding}[{padding}]{padding}",
        "[1,2]",
        json.dumps([[1, 2] * 300]),
    ]
    non_arrays = [
        json.dumps(dict(enumerate(elements))),
        json.dumps("," * 900),
        f"{padding}7",
    ]
    # Synthetic files with one syntax error each, mostly at a chunk boundary.
    malformed = [
        array_json[:-1],
        array_json[:700],
        array_json + ",",
        array_json + array_json,
        f"{array_json},{array_json}",
        f"﻿{array_json}",
        padding,
        ",," + padding,
    ]
    malformed += [
        f"[1,{padding},2]",
        f"[{padding},1]",
        f"[1{padding},]",
        f"[1{padding},2}}",
        f"[1{padding},NaN]",
        f'{{"a":1{padding},}}',
        ",",
    ]
    for index, body in enumerate([*valid_arrays, *non_arrays, *malformed]):
        (tmp_path / f"bid_listings {index:02}.json").write_text(body)
    (tmp_path / "bid_results.json").write_bytes(
        b'["\xff' + padding.encode() + b'\xc3,\xa9", 1]'
    )

    expected = collect_rows(json_elements(read_delivered_files(spark, str(tmp_path))))
    configure(
        {"spark.sql.files.maxPartitionBytes": 600, "spark.sql.files.openCostInBytes": 1}
    )
    chunks_df = read_delivered_files(spark, str(tmp_path), whole_file_bytes=0)
    actual = collect_rows(
        json_elements(spark.createDataFrame(chunks_df.toArrow(), chunks_df.schema))
    )
    for rows in (actual, expected):
        rows.sort(key=lambda row: (row["file_id"], row["record_no"]))
    assert actual == expected
    states = list({row["file_id"]: row["file_state"] for row in actual}.values())
    assert [states.count(state) for state in ("ok", "not_array")] == [
        len(valid_arrays) + 1,
        len(non_arrays),
    ]


def test_large_file_is_split_into_bounded_chunks(spark, tmp_path):
    record_count = 200_000
    (tmp_path / "bid_listings.json").write_text(
        json.dumps([{"bid_id": n, "items": ["a,b"]} for n in range(record_count)])
    )
    chunks_df = read_delivered_files(spark, str(tmp_path))
    assert chunks_df.agg(
        count_distinct("file_id"), F.max(length("body")) < 1 << 16
    ).first() == (1, True)
    in_order_count = count_if(expr("record_no = int(fields.bid_id.text) + 1")).alias(
        "in_place"
    )
    assert_same_rows(
        json_elements(chunks_df).agg(count("*").alias("all"), in_order_count),
        [{"all": record_count, "in_place": record_count}],
    )
