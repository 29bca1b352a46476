"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

The full set of pairs is never materialized, since one duplicate cluster may hold a third of the corpus. Instead:

1. Identical texts are deduplicated into one node. Nodes that share an index key form a bucket whose lowest node is the
   pivot, and each pivot's buckets are merged under its own lowest pivot. Each resulting candidate group (the ``area``
   column) contains whole buckets, so every candidate pair falls within some group.
2. A task verifies a group's candidates against their full shingle sets and emits only edges that merge components.
3. A group too large for one task is hash-partitioned into blocks twice, which is enough to connect any dense cluster.
   Its most central node is replicated to every block, to catch copies similar to the original but not to each other.
4. If such a group still has several components, nodes that could belong to another component are compared with all
   the rest using only signatures and parity bitmaps. Texts are fetched only for pairs that pass. Every candidate pair
   is therefore checked regardless of partitioning, and texts that merely share a template are not compared again.

All intermediate tables grow with the corpus, usually far beyond their size on disk, so none is broadcast.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tendermill.llm import minhash
from tendermill.llm.corpus import (
    document_key,
    filter_by_key,
    to_keyed_records,
    slice_by_size,
    sanitize_text,
)
from tendermill.llm.words import Lists, is_repeated
from tendermill.operators.components import connected_components
from tendermill.operators.joins import lookup, force_shuffle_join, with_group_totals
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import stage

# Fixed overhead added to each text's size when sizing blocks. It limits the number of short texts a task compares.
_TEXT_OVERHEAD_BYTES = 2000
# Number of blocks in a block group (the ``shelf`` column). A task compares the sketches of one pair of block groups.
_BLOCKS_PER_GROUP = 8
_PAIR_BATCH_SIZE = 1 << 17


class NearDuplicateConfig(NamedTuple):
    """Words per shingle, minimum Jaccard similarity for a match, and bytes of text that a task compares at a time."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    block_bytes: int = 3 << 20

    def is_reached(self, shared, total_size):
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of both set sizes."""
        numerator, denominator = Fraction(str(self.min_similarity)).as_integer_ratio()
        return shared * (numerator + denominator) >= total_size * numerator


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` to candidate groups (``area``) so that any two nodes sharing an index key share a group.

    A node's ``centrality`` in a group is the total size of its buckets in that group.
    """
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = minhash.build_index_keys(
        nodes.select("node", "signature").repartition(n_partitions, "node")
    )
    buckets = (
        keys.groupBy("index_key")
        .agg(*alias_columns(pivot=F.min("node"), size=count("*")))
        .where("size > 1")
    )
    # Like the hash that ``lookup`` adds, the inverted join key lets Spark split a skewed bucket, but without widening rows.
    join_key = bitwise_not("index_key").alias("bucket")
    bucketed = keys.select(join_key, "node").join(
        force_shuffle_join(buckets.select(join_key, "pivot", "size")), "bucket"
    )
    node_pivots = stage(
        bucketed.groupBy("node", "pivot").agg(F.sum("size").alias("size")), "pivots"
    )
    pivot_groups = (
        node_pivots.groupBy("node")
        .agg(F.min("pivot").alias("area"))
        .withColumnRenamed("node", "pivot")
    )
    assigned = lookup(node_pivots, force_shuffle_join(pivot_groups), "pivot")
    return assigned.groupBy("area", "node").agg(F.sum("size").alias("centrality"))


def _to_signature_matrix(nodes: pa.Table) -> np.ndarray:
    return (
        nodes["signature"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )


def _are_candidate_pairs(
    signatures: np.ndarray, others: np.ndarray, max_distance: int
) -> np.ndarray:
    return minhash.shares_index_key(signatures, others) & (
        minhash.hamming_distances(signatures, others) <= max_distance
    )


def _spanning_links(
    members: DataFrame, blocks: Column, rules: NearDuplicateConfig
) -> DataFrame:
    """Replicate members to the given blocks of their group and return each block's spanning forest as edges ``a, b``."""
    max_distance = minhash.hamming_distance_bound(rules.min_similarity)

    def find_block_edges(block: pa.Table) -> pa.Table:
        # Sort so that a retried task emits the same edges: a mix of two different spanning forests may not be connected.
        block = block.sort_by([("centrality", "descending"), ("node", "ascending")])
        sets = minhash.shingle(block["text"].combine_chunks(), rules.shingle_words).sets
        arrow_sets = sets.to_arrow()
        sizes = sets.lengths
        max_overlap = sets.totals(is_repeated(sets.values))
        signatures = _to_signature_matrix(block)
        components = block["component"].to_numpy().copy()
        in_probe = np.zeros(len(sets.values), bool)
        edges = []
        for i in range(len(block) - 1):
            others = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            others = others[
                rules.is_reached(
                    np.minimum(max_overlap[i], max_overlap[others]),
                    sizes[i] + sizes[others],
                )
            ]
            others = others[
                _are_candidate_pairs(signatures[i], signatures[others], max_distance)
            ]
            if not len(others):
                continue
            probe_set = arrow_sets[i].values.to_numpy()
            other_sets = Lists.of_arrow(arrow_sets.take(others))
            in_probe[probe_set] = True
            overlap = other_sets.totals(in_probe[other_sets.values])
            in_probe[probe_set] = False
            matched = np.unique(
                components[others[rules.is_reached(overlap, sizes[i] + sizes[others])]]
            )
            edges += [(components[i], component) for component in matched]
            components[np.isin(components, matched)] = components[i]
        return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))

    exploded = members.select(
        "area", "node", "centrality", "component", "signature", "text", explode(blocks)
    )
    return exploded.groupBy("area", "col").applyInArrow(
        find_block_edges, "a long, b long"
    )


def _filter_unresolved_members(
    members: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Keep members whose component shares enough shingles with the rest of the group for a match to be possible."""
    hashes = explode_outer(minhash.shingle_hashes(rules.shingle_words)).alias("shingle")
    shingles = stage(
        members.select("area", "component", hashes).distinct(), "held-shingles"
    )
    freqs = shingles.groupBy("area", "shingle").agg(
        *alias_columns(component=F.min("component"), holders=count("*"))
    )
    signed = union_by_name(
        [
            shingles.withColumn("sign", lit(1)),
            freqs.where("holders = 1").withColumn("sign", lit(-1)),
        ]
    )
    shared_counts = force_shuffle_join(
        signed.groupBy("area", "component").agg(F.sum("sign").alias("common"))
    )
    with_counts = lookup(members, shared_counts, ["area", "component"])
    max_overlap = least("n_shingles", "common")
    candidates = stage(
        with_counts.where(
            rules.is_reached(max_overlap, col("n_shingles") + max_overlap)
        ),
        "undecided",
    )
    with_min_size = with_group_totals(
        force_shuffle_join(candidates), ["area"], smallest=F.min("n_shingles")
    )
    return with_min_size.where(
        rules.is_reached(max_overlap, col("n_shingles") + col("smallest"))
    ).select(members.columns)


def _filter_pairs_by_parity(
    nodes: pa.Table,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    rules: NearDuplicateConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right row index pairs that pass the set size and parity bitmap filters."""
    bitmaps = Lists.of_arrow(nodes["parity"].combine_chunks())
    sizes = nodes["n_shingles"].to_numpy()
    widths = bitmaps.lengths
    for left_width, right_width in product(
        np.unique(widths[left_rows]), np.unique(widths[right_rows])
    ):
        left, right = (
            left_rows[widths[left_rows] == left_width],
            right_rows[widths[right_rows] == right_width],
        )
        left_words, right_words = (
            minhash.fold_bitmaps(bitmaps, rows, min(left_width, right_width))
            for rows in (left, right)
        )
        for batch in slice_by_size(np.full(len(left), len(right)), _PAIR_BATCH_SIZE):
            left_sizes = sizes[left[batch], None]
            distances = np.zeros((len(left_sizes), len(right)), np.int32)
            for left_word, right_word in zip(left_words[:, batch], right_words):
                distances += np.bitwise_count(left_word[:, None] ^ right_word)
            total_sizes = left_sizes + sizes[right]
            min_sizes = np.minimum(left_sizes, sizes[right])
            i, j = np.nonzero(
                rules.is_reached(
                    np.minimum((total_sizes - distances) >> 1, min_sizes), total_sizes
                )
            )
            yield left[batch][i], right[j]


def _find_candidate_block_pairs(
    sketches: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Return, per ``area`` and ``node``, the block pairs (``meetings``) in which its sketch has a candidate match."""
    max_distance = minhash.hamming_distance_bound(rules.min_similarity)

    def compare_sketches(key: tuple, nodes: pa.Table) -> pa.Table:
        group_id, low, high = (part.as_py() for part in key)
        blocks = nodes["block"].to_numpy()
        components = nodes["component"].to_numpy()
        signatures = _to_signature_matrix(nodes)
        block_ids, block_idx = np.unique(blocks, return_inverse=True)
        has_match = np.zeros((len(nodes), len(block_ids)), bool)
        sides = (
            np.flatnonzero(blocks // _BLOCKS_PER_GROUP == block_group)
            for block_group in (low, high)
        )
        for a, b in _filter_pairs_by_parity(nodes, *sides, rules):
            needs_check = (components[a] != components[b]) & ~(
                has_match[a, block_idx[b]] & has_match[b, block_idx[a]]
            )
            a, b = a[needs_check], b[needs_check]
            is_close = _are_candidate_pairs(signatures[a], signatures[b], max_distance)
            has_match[a[is_close], block_idx[b[is_close]]] = has_match[
                b[is_close], block_idx[a[is_close]]
            ] = True
        rows, columns = np.nonzero(has_match)
        block_pairs = np.sort([blocks[rows], block_ids[columns]], axis=0)
        return pa.table(
            [np.full(len(rows), group_id), nodes["node"].take(rows), *block_pairs],
            ["area", "node", "low", "high"],
        )

    group_expr = f"block div {_BLOCKS_PER_GROUP}"
    exploded = sketches.selectExpr(
        "* EXCEPT (last)",
        f"explode(sequence(0, last div {_BLOCKS_PER_GROUP})) AS shelf",
    )
    paired = exploded.selectExpr(
        "* EXCEPT (shelf)",
        f"least({group_expr}, shelf) AS low",
        f"greatest({group_expr}, shelf) AS high",
    )
    # This step is CPU-heavy on little input, so set the partition count to stop AQE from coalescing partitions by size.
    n_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ("area", "low", "high")
    groups = paired.repartition(n_partitions, *group_keys).groupBy(*group_keys)
    matches = groups.applyInArrow(
        compare_sketches, "area long, node long, low long, high long"
    )
    return matches.groupBy("area", "node").agg(
        collect_list(struct("low", "high")).alias("meetings")
    )


def _remaining_links(members: DataFrame, rules: NearDuplicateConfig) -> DataFrame:
    """Find edges between the components of each candidate group.

    The largest component is assigned the last blocks, which need not be compared with each other.
    """
    weights = members.groupBy("area", "component").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("area").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        ceil(F.max("weight") / rules.block_bytes).alias("inner_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / rules.block_bytes).alias(
            "outer_blocks"
        ),
    )
    node_hash = xxhash64("node")
    n_outer = col("outer_blocks")
    in_largest = col("component") == col("heaviest")
    block_columns = alias_columns(
        block=when(in_largest, n_outer + pmod(node_hash, "inner_blocks")).otherwise(
            pmod(node_hash, n_outer)
        ),
        last=when(in_largest, n_outer).otherwise(n_outer + col("inner_blocks")) - 1,
        parity=minhash.parity_bitmap(rules.shingle_words),
    )
    with_layout = lookup(
        members, force_shuffle_join(layouts.where(n_outer > 0)), "area"
    )
    sketches = with_layout.select(
        "area", "node", "component", "n_shingles", "signature", *block_columns
    )
    candidates = members.join(
        force_shuffle_join(
            stage(_find_candidate_block_pairs(sketches, rules), "meetings")
        ),
        ["area", "node"],
    )
    return _spanning_links(candidates, col("meetings"), rules)


def _apply_component_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    mapping = force_shuffle_join(
        merges.selectExpr("node AS component", "component AS larger")
    )
    joined = lookup(rows, mapping, "component", "left")
    return joined.withColumn("component", coalesce("larger", "component")).drop(
        "larger"
    )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Label each node with its connected ``component`` in the similarity graph, starting from singleton components."""
    texts = docs.select(_text_digest(), sanitize_text().alias("text")).dropDuplicates(
        ["digest"]
    )
    block_count = ceil(F.sum("weight") / rules.block_bytes)
    hub = F.max(struct("centrality", "node"))["node"]
    members = lookup(_assign_candidate_groups(nodes), force_shuffle_join(nodes), "node")
    members = with_group_totals(
        force_shuffle_join(members), ["area"], blocks=block_count, hub=hub
    )
    members = stage(
        members.join(force_shuffle_join(texts), "digest").drop("digest"), "areas"
    )

    salts = expr("sequence(0, if(blocks > 1, 1, 0))")
    hashed_blocks = transform(
        salts,
        lambda salt: salt * col("blocks") + pmod(xxhash64("node", salt), "blocks"),
    )
    blocks = when(col("node") == col("hub"), expr("sequence(0, blocks - 1)")).otherwise(
        hashed_blocks
    )
    merges = connected_components(_spanning_links(members, blocks, rules))
    nodes = _apply_component_merges(nodes, merges)
    oversized = members.where("blocks > 1")
    if oversized.isEmpty():
        return nodes

    is_mixed = F.min("component") != F.max("component")
    flagged = with_group_totals(
        force_shuffle_join(_apply_component_merges(oversized, merges)),
        ["area"],
        is_mixed=is_mixed,
    )
    unresolved = _filter_unresolved_members(
        stage(flagged.where("is_mixed"), "mixed-areas"), rules
    )
    return _apply_component_merges(
        nodes, connected_components(_remaining_links(unresolved, rules))
    )


def _label_duplicates(docs: DataFrame, rules: NearDuplicateConfig) -> DataFrame:
    if rules.shingle_words < 1 or not 0 < rules.min_similarity <= 1:
        raise ValueError(
            "a shingle has at least one word, and similarity is a share above 0"
        )
    weight = octet_length(sanitize_text()).cast("long") + _TEXT_OVERHEAD_BYTES
    features = alias_columns(weight=weight, sketch=minhash.sketch(rules.shingle_words))
    sketched = docs.select("doc_id", document_key(), _text_digest(), *features)
    rows = stage(
        sketched.select("doc_id", "key", "digest", "weight", "sketch.*"), "sketches"
    )
    deduped = rows.where("n_shingles > 0").drop("doc_id", "key").distinct()
    nodes = stage(
        deduped.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )

    components = _find_connected_components(
        docs, nodes.withColumn("component", col("node")), rules
    ).select("digest", "component")
    labeled = lookup(
        rows.select("doc_id", "key", "digest", "n_shingles"),
        force_shuffle_join(components),
        "digest",
        "left",
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    canonical = coalesce("leader", sort_key)
    return with_group_totals(
        force_shuffle_join(labeled), ["component"], leader=F.min(sort_key)
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        *alias_columns(
            component_id=canonical["doc_id"], kept=canonical["key"] == col("key")
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the row's cluster, and ``kept`` marks that canonical document. Every match is
    verified on the exact shingle sets, so there are no false positives. The signatures are tuned for similarities of
    0.8 and above; at 0.7, one match in 400 is missed.

    A null or empty text has no shingles, matches nothing and is kept. Long texts are never truncated. A null id is
    canonical only if its cluster has no other id. If different texts share the lowest id, one is chosen by hash, and
    duplicate rows all get the same result. Other columns are ignored. The result is empty if the input is empty.
    """
    return _label_duplicates(docs, rules).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, unchanged. Duplicate rows that contain words appear once."""
    key_counts = (
        _label_duplicates(docs, rules)
        .where("n_shingles > 0")
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = stage(key_counts.where("NOT kept OR count > 1"), "surplus")
    unique_docs = filter_by_key(docs, duplicate_keys, "anti")
    repeated_keys = duplicate_keys.where("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    copies = to_keyed_records(filter_by_key(docs, repeated_keys, "semi")).groupBy("key")
    return unique_docs.union(
        copies.agg(min_by("record", to_json("record")).alias("record")).select(
            "record.*"
        )
    )
