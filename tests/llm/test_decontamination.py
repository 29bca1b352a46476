"""Test that tiling matches the naive greedy algorithm and that the candidate joins miss no leaks."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.llm import decontamination, queries
from tendermill.llm.decontamination import (
    TilingConfig,
    summarize_contamination,
    drop_contaminated,
    find_leaks,
    find_greedy_tiles,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    make_words,
    read_parquet_rows,
    make_text,
    collect_sorted_tuples,
)


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        return [*(a == b for a, b in zip(item[i:], text[j:])), False].index(False)

    while True:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item) + 1)
            for j in range(len(text) + 1)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = ["item"] * -neg_length, [
            "text"
        ] * -neg_length


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


runs = st.lists(
    st.tuples(st.integers(10, 12), st.sampled_from([1, 1, 1, 2, 9, 21])), max_size=8
).map(lambda parts: [term for term, count in parts for _ in range(count)])


@settings(database=None, deadline=None)
@given(runs, runs, st.integers(1, 6))
def test_karp_rabin_tiling_matches_reference(item, text, min_match):
    assert find_greedy_tiles(
        np.array(item), np.array(text), min_match
    ) == reference_tiles(item, text, min_match)


@pytest.mark.parametrize("filter_words", [1, decontamination.MAX_FILTER_WORDS])
def test_find_leaks_matches_all_pairs_tiling(spark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    items, texts = (
        [rng.choices("aaabcde", k=rng.randint(1, max_words)) for _ in range(30)]
        for max_words in (14, 30)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(item, text, min(3, len(item)))
            if (
                10 * sum(length for _, _, length in tiles) >= 7 * len(item)
                and items.index(item) == item_id
            ):
                expected.append((doc_id, item_id, tiles))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks = find_leaks(docs, benchmark_df, TilingConfig(3, 0.7)).collect()
    assert (
        sorted((row.doc_id, row.item_id, list(map(tuple, row.tiles))) for row in leaks)
        == expected
    )
    assert len(expected) > 20


def test_flags_reordered_and_reformatted_passages_but_not_coverage_below_half(spark):
    words = make_words("item", 30)
    texts = [
        words[20:] + ["filler"] + words[:10] + make_words(1, 500) + words[10:20],
        [f"{word.upper()}!," for word in words],
        words[:15],
        words[:14],
        words[:14] + ["and"] + words[:14],
        [
            part
            for start in range(0, 30, 4)
            for part in [*words[start : start + 4], "so"]
        ],
    ]
    summary_df = summarize_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, [(7, " ".join(words))]),
    )
    contaminated_rows = [
        (0, True, 7, 1.0, 3),
        (1, True, 7, 1.0, 1),
        (2, True, 7, 0.5, 1),
    ]
    clean_rows = [(doc_id, False, None, 0.0, 0) for doc_id in (3, 4, 5)]
    assert (
        collect_sorted_tuples(
            summary_df, "doc_id", "contaminated", "item_id", "coverage", "n_tiles"
        )
        == contaminated_rows + clean_rows
    )


def test_item_shorter_than_min_tile_requires_full_match(spark):
    texts = [
        "Who painted Mona Lisa?",
        "Quiz: WHO painted 'Mona Lisa', and when?",
        "Who painted the Mona Lisa?",
        "Lisa",
    ]
    items = benchmark(spark, [(1, texts[0]), (2, make_text("longer", 30))])
    assert collect_sorted_tuples(
        find_leaks(documents(spark, enumerate(texts)), items), "doc_id", "coverage"
    ) == [(0, 1), (1, 1)]


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = "'which of the following is true '"
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", f"{phrase} || if(id = 3, repeat('q3 ', 8), id || '') AS text"
    )
    items = spark.range(20_000).selectExpr(
        "id AS item_id", f"{phrase} || repeat('q' || id || ' ', 8) AS text"
    )
    assert collect_sorted_tuples(find_leaks(docs, items), "doc_id", "item_id") == [
        (3, 3)
    ]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(make_words("very long", 120_000)[-20:])
    texts = [
        None,
        "",
        "one",
        suffix,
        suffix,
        make_text("no id", 20),
        make_text("tied id", 20),
    ]
    items = benchmark(spark, [*enumerate(texts), (None, make_text("repeated row", 20))])
    docs = make_edge_case_documents(spark)
    summary_rows = collect_sorted_tuples(
        summarize_contamination(docs, items), "doc_id", "item_id", "n_items"
    )
    assert len(summary_rows) == len(EDGE_CASE_ROWS)
    contaminated_rows = [
        (4, 2, 1),
        (6, 3, 1),
        (7, None, 1),
        (7, None, 1),
        (8, 6, 1),
        (None, 5, 1),
    ]
    assert [row for row in summary_rows if row[2]] == contaminated_rows
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[4], (None, None), EDGE_CASE_ROWS[-1]]
    )


def test_handles_empty_inputs(spark):
    rows = [(1, make_text(1, 20))]
    assert (
        summarize_contamination(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert collect_sorted_tuples(
        summarize_contamination(documents(spark, rows), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_stored_contamination_flags_match_substring_search(spark, stored_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_parquet_rows(stored_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_parquet_rows(stored_dir)
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, stored_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)
