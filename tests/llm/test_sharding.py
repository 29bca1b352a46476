"""Shuffling preserves all rows, balances the shards, randomizes the order and is deterministic."""

import random
import re
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, desc, lit, spark_partition_id

from tendermill.llm import queries, sharding
from tests.comparing import get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    read_parquet_rows,
    collect_sorted_tuples,
)


def assert_balanced_and_contiguous(positions, num_shards):
    sizes = Counter(dict.fromkeys(range(num_shards), 0))
    sizes.update(shard for shard, _ in positions)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(positions) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_order_is_random_and_depends_on_seed_but_not_on_partitioning(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'the same text' AS text")

    def get_shuffled_ids(df, seed):
        sharded_rows = sharding.shuffle_into_shards(
            df, 3, seed, bucket_bytes=60_000
        ).collect()
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    shuffled_ids = get_shuffled_ids(docs, 1)
    reseeded_ids = get_shuffled_ids(docs, 2)
    assert (
        get_shuffled_ids(docs.repartition(5).sortWithinPartitions(desc("doc_id")), 1)
        == shuffled_ids
    )
    assert sorted(shuffled_ids) == list(range(3000))
    for baseline in (range(3000), np.roll(shuffled_ids, 1), reseeded_ids):
        assert abs(np.corrcoef(shuffled_ids, baseline)[0, 1]) < 0.07


def test_edge_case_rows_are_written_in_slot_order_and_round_trip(spark, tmp_path):
    docs = make_edge_case_documents(spark).withColumn(
        "tags", create_map(lit("a"), "doc_id")
    )
    path = str(tmp_path / "shards")
    written_df = sharding.write_shards(docs, path, shards=5)
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "`dotted.name`"
    ) == sort_rows((*row, "extra") for row in EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(
        collect_sorted_tuples(written_df, "shard", "slot"), 5
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(docs, path, shards=5)


def test_duplicate_rows_are_spread_across_buckets_without_python_udfs(spark):
    skewed_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "'text' AS text"
    )
    sharded_df = sharding.shuffle_into_shards(skewed_df, 2, bucket_bytes=66_000)
    assert (
        max(
            size
            for _, size in sharded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 600
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_fewer_rows_than_shards_leaves_some_shards_empty(spark, rows):
    positions = collect_sorted_tuples(
        sharding.shuffle_into_shards(documents(spark, rows), 4), "shard", "slot"
    )
    assert len(positions) == len(rows)
    assert_balanced_and_contiguous(positions, 4)


def test_shards_contain_each_stored_document_exactly_once(spark, stored_dir):
    manifest_df = queries.shuffled_shards(spark, stored_dir)
    contents = {
        row["doc_id"]: row["text"].encode() for row in read_parquet_rows(stored_dir)
    }
    expected = [
        (doc_id, len(content) + 8, crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert collect_sorted_tuples(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assert_balanced_and_contiguous(
        collect_sorted_tuples(manifest_df, "shard", "slot"), 24
    )


def fisher_yates_shuffle(rows, seed):
    """Shuffle rows in place with inside-out Fisher-Yates.

    Mersenne Twister seeding and bounded integer sampling follow Apache Commons Math.
    """
    rng = np.random.RandomState(list(divmod(seed, 1 << 32)))
    for i in range(len(rows)):
        bits = int.from_bytes(rng.bytes(4), "little") >> 1
        bound = i + 1
        j = bits * bound >> 31 if bound.bit_count() == 1 else bits % bound
        rows[i], rows[j] = rows[j], rows[i]
    return rows


def test_order_matches_reference_shuffle_and_duplicate_id_only_affects_its_buckets(
    spark,
):
    def hash_doc_id(doc_id):
        salt = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<q", doc_id), salt), signed=True
        )

    def get_shuffled_ids(rows):
        sharded_rows = sharding.shuffle_into_shards(
            documents(spark, rows), num_buckets, seed
        ).collect()
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
            if row.doc_id is not None
        ]

    seed = 5
    num_buckets = 6
    rows = [(doc_id, "text") for doc_id in range(200)]
    bucketed_ids = [
        sorted(
            (n for n, _ in rows if hash_doc_id(n) % num_buckets == bucket),
            key=hash_doc_id,
        )
        for bucket in range(num_buckets)
    ]
    expected = [
        fisher_yates_shuffle(ids, random.Random(seed).getrandbits(62) + n)
        for n, ids in enumerate(bucketed_ids)
    ]
    assert get_shuffled_ids(rows) == sum(expected, [])
    perturbed_ids = get_shuffled_ids([*rows, (None, "twice"), (None, "twice")])
    assert (
        sum([n for n in perturbed_ids if n in ids] == ids for ids in expected)
        >= num_buckets - 2
    )
