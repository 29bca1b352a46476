"""Shuffle a corpus into shards with a seeded two-pass external shuffle, using only built-in Spark functions.

The first pass assigns rows to buckets by a seeded hash. The second loads one bucket per task and permutes it with
Spark's ``shuffle`` (Fisher-Yates). Concatenating the buckets gives a uniformly random permutation of the corpus.
"""

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shuffle,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tendermill.operators.joins import broadcast_if_small
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import union_by_name
from tendermill.workspace import stage

BUCKET_BYTES = 24 << 20

# Estimated in-memory size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 128


def _with_shuffle_hash(records: DataFrame, seed: int) -> DataFrame:
    """Add a seeded per-row hash (``draw``), so that duplicate ids or texts cannot skew a bucket.

    A row's hash depends only on rows with the same id. Only those rows are compared, and exact duplicates are numbered.
    """
    keyed = records.withColumn("key", xxhash64(lit(seed), "record.doc_id"))
    duplicate_keys = broadcast_if_small(
        stage(
            keyed.groupBy("key").count().where("count > 1").select("key"), "shared-ids"
        )
    )
    unique_records = keyed.join(duplicate_keys, "key", "anti").select(
        "record", col("key").alias("draw")
    )
    duplicate_counts = (
        keyed.join(duplicate_keys, "key", "semi").groupBy("record").count()
    )
    numbered_duplicates = duplicate_counts.select(
        "record", explode(sequence(lit(1), "count")).alias("copy")
    )
    return unique_records.union(
        numbered_duplicates.select(
            "record", xxhash64(lit(seed), to_json("record"), "copy")
        )
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard). Shard row counts differ by at most one.

    The order depends on the rows, the seed and ``bucket_bytes``, but not on the input partitioning. Each task holds
    several copies of one bucket of about ``bucket_bytes`` of text, so scale that value with executor memory.

    Every row gets a unique position, including duplicates and rows with a null id or text. A text larger than
    ``bucket_bytes`` results in an oversized bucket. With fewer rows than shards, or no rows, some or all shards are
    empty. Existing ``shard`` and ``slot`` columns are overwritten, and all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_count, text_bytes = docs.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_buckets = max(
        shards, math.ceil((text_bytes + row_count * _ROW_OVERHEAD_BYTES) / bucket_bytes)
    )
    hashed = _with_shuffle_hash(
        docs.drop("shard", "slot").select(struct("*").alias("record")), seed
    )
    bucketed = hashed.select(
        pmod("draw", num_buckets).cast("int").alias("bucket"),
        struct("draw", "record").alias("entry"),
    )

    # Union each bucket's global offset in as an extra row to avoid a join.
    bucket_counts = bucketed.groupBy("bucket").count()
    offsets = (
        ordered(bucket_counts, [], ["bucket"])
        .with_preceding(offset=running_sum("count"))
        .rows.drop("count")
    )
    collected = (
        union_by_name([bucketed, offsets])
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.max("offset").alias("offset"), collect_list("entry").alias("entries"))
    )

    # Row order is nondeterministic, so sort first to make task retries produce the same permutation. Spark adds the
    # partition id, which equals the bucket id, to the seed.
    sorted_entries = array_sort(
        "entries",
        lambda a, b: (a.draw > b.draw).cast("int") - (a.draw < b.draw).cast("int"),
    )
    permuted = shuffle(sorted_entries, random.Random(seed).getrandbits(62))
    indexed = collected.select("offset", posexplode(permuted).alias("index", "entry"))

    shard_sql = f"((offset + index) * {shards} div {max(row_count, 1)})"
    shard_start_sql = f"(({shard_sql} * {row_count} + {shards - 1}) div {shards})"
    return indexed.selectExpr(
        "entry.record.*",
        f"int({shard_sql}) AS shard",
        f"offset + index - {shard_start_sql} AS slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle documents, write them to a new Parquet directory partitioned by ``shard``, and return the written table.

    Reading a shard's files in filename order yields its rows in ascending ``slot`` order.
    """
    sharded = shuffle_into_shards(
        docs, shards, seed, bucket_bytes
    ).sortWithinPartitions("shard", "slot")
    sharded.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
