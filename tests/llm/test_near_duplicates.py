"""Test that near-duplicate groups match an all-pairs comparison, however candidates are partitioned into blocks."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tendermill.llm import minhash, near_duplicates, queries, sql
from tendermill.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    make_words,
    query_duckdb_corpus,
    make_text,
    collect_sorted_tuples,
    split_words,
)


def reference_near_duplicates(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text.encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def make_mutated_copies(count, max_edits):
    """Generate texts by changing a few words of earlier ones, so many pairs lie near the similarity threshold."""
    rng = random.Random(1)
    texts = [make_words(seed, 100) for seed in range(3)]
    while len(texts) < count:
        words = rng.choice(texts[:3] if rng.random() < 0.6 else texts).copy()
        for position in rng.sample(range(100), rng.randint(0, max_edits)):
            words[position] = f"new{len(texts)}"
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def test_signatures_within_guaranteed_distance_always_share_an_index_key(spark):
    rng = np.random.default_rng(1)
    base_symbols = rng.integers(
        0, 256, (minhash.NUM_BANDS, minhash.SYMBOLS_PER_BAND), np.uint8
    )
    symbols = np.tile(base_symbols, (minhash.NUM_BANDS + 2, 1, 1))
    for node in range(1, len(symbols)):
        for band in range(minhash.NUM_BANDS):
            symbols[
                node,
                band,
                rng.permutation(minhash.SYMBOLS_PER_BAND)[: 2 - (band == node - 1)],
            ] ^= 0x81
    is_within_distance = (symbols != symbols[0]).sum(
        axis=(1, 2)
    ) <= minhash.GUARANTEED_DISTANCE
    signatures = symbols.reshape(len(symbols), -1).view("<i8")
    keys_df = minhash.build_index_keys(
        spark.createDataFrame(
            enumerate(signatures.tolist()), "node long, signature array<long>"
        )
    )
    matched_df = (
        keys_df.join(keys_df.where("node = 0"), "index_key", "semi")
        .select("node")
        .distinct()
    )
    assert (
        sorted(node for (node,) in matched_df.collect())
        == np.flatnonzero(is_within_distance).tolist()
        == list(range(21))
    )
    assert (
        minhash.shares_index_key(signatures[0], signatures).tolist()
        == is_within_distance.tolist()
    )


@pytest.mark.parametrize(
    ("width", "edits", "block_bytes"), [(5, 3, 10**7), (2, 9, 20_000)]
)
def test_groups_match_all_pairs_comparison(spark, width, edits, block_bytes):
    rows = make_mutated_copies(250, edits)
    expected = reference_near_duplicates(rows, width)
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(
                documents(spark, rows), NearDuplicateConfig(width, 0.8, block_bytes)
            ),
            "*",
        )
        == expected
    )
    assert 10 < sum(is_kept for *_, is_kept in expected) < 200


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(101)]
    texts = map(" ".join, [words, words[:81], words[::-1], words[::-1][:80]])
    rows = list(enumerate([*texts, "Äpfel", "äpfel", "ÄPFEL", "a a", "A A A A", "a"]))
    groups = near_duplicate_groups(
        documents(spark, rows), NearDuplicateConfig(shingle_words=2)
    )
    assert collect_sorted_tuples(groups, "*") == reference_near_duplicates(rows, 2)
    assert [label for _, _, label, _ in reference_near_duplicates(rows, 2)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        7,
        7,
        9,
    ]


def test_large_groups_of_duplicate_or_templated_texts_avoid_pair_explosion(spark):
    text_expr = f"""CASE id % 3 WHEN 0 THEN '{make_text("exact", 40)}' WHEN 1 THEN '{make_text("near", 40)} ' || id
        ELSE '{make_text("template", 40)}' || repeat(' a' || id || ' b' || id, 3) END AS text"""
    groups = near_duplicate_groups(
        spark.range(24_000).selectExpr("id AS doc_id", text_expr),
        NearDuplicateConfig(block_bytes=200_000),
    )
    size_counts = (
        groups.groupBy("component_id")
        .agg(F.count("*").alias("size"))
        .groupBy("size")
        .count()
    )
    assert collect_sorted_tuples(size_counts, "*") == [(1, 8000), (8000, 2)]


def test_links_copies_similar_only_to_original_without_comparing_all_blocks(
    spark, monkeypatch
):
    empty_links_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_duplicates, "_remaining_links", lambda *_: empty_links_df)
    text_expr = f"'{make_text('original', 40)}' || if(id = 1234, '', repeat(' a' || id || ' b' || id, 3)) AS text"
    groups = near_duplicate_groups(
        spark.range(3000).selectExpr("id AS doc_id", text_expr),
        NearDuplicateConfig(block_bytes=200_000),
    )
    assert collect_sorted_tuples(groups.groupBy("component_id").count(), "*") == [
        (0, 3000)
    ]


def make_template_variants(count):
    """Generate variants of a 400-word template, each with up to 20 words swapped for a fixed alternative. A few share some swaps."""
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        if doc_id % 50 != 1:
            swapped = rng.sample(range(400), 20)
        swapped[doc_id % 3 + 6 :] = rng.sample(range(400), 14 - doc_id % 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{'b' if position in swapped else 'a'}{position}"
                    for position in range(400)
                ),
            )
        )
    return rows


def test_sketches_prune_candidates_that_only_share_a_template(spark, monkeypatch):
    block_assignment_counts = []
    original_spanning_links = near_duplicates._spanning_links

    def spy_spanning_links(members, blocks, rules):
        block_assignment_counts.append(members.agg(F.sum(size(blocks))).first()[0])
        return original_spanning_links(members, blocks, rules)

    monkeypatch.setattr(near_duplicates, "_spanning_links", spy_spanning_links)
    rows = make_template_variants(600)
    groups = collect_sorted_tuples(
        near_duplicate_groups(
            documents(spark, rows), NearDuplicateConfig(2, 0.8, block_bytes=60_000)
        ),
        "*",
    )
    assert groups == reference_near_duplicates(rows, 2) and not all(
        is_kept for *_, is_kept in groups
    )
    assert 0 < block_assignment_counts[-1] < len(rows) / 4


def test_parity_bitmap_distance_never_exceeds_symmetric_difference():
    texts = [
        " ".join(make_words(1, 900)[start:stop])
        for start in (0, 7, 60)
        for stop in (61, 70, 130, 300, 500, 900)
    ]
    shingles = minhash.shingle(pa.array(texts), 2)
    bitmaps = minhash.build_parity_bitmaps(shingles)
    shingle_sets = list(map(set, shingles.sets.to_arrow().to_pylist()))
    for pair in combinations(range(len(texts)), 2):
        first, second = (
            minhash.fold_bitmaps(
                bitmaps, np.array([row]), bitmaps.lengths[list(pair)].min()
            )
            for row in pair
        )
        assert (
            0
            < np.bitwise_count(first ^ second).sum()
            <= len(shingle_sets[pair[0]] ^ shingle_sets[pair[1]])
        )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, make_text("very long", 119_000)),
        (10, make_text("no id", 59)),
        (8, make_text("tied id", 59)),
        (11, ""),
    ]
    docs = make_edge_case_documents(spark, extra_rows)
    groups = collect_sorted_tuples(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 10, 11, None)
    ]
    assert groups == sort_rows(
        [*representatives, (9, 6, False), (None, 10, False), (8, 8, False)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, 7, 8, 8, 10, 11, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_stored_document_groups_match_sql(spark, stored_dir):
    expected = query_duckdb_corpus(sql.WORD_PAIR_DUPLICATE_GROUPS, stored_dir)
    assert_same_rows(queries.word_pair_duplicate_groups(spark, stored_dir), expected)
