"""Test that pruned BM25 search returns the same ranking as exhaustive scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tendermill.llm import norm_buckets
from tendermill.llm.lexical_search import BM25Config, search_documents
from tendermill.llm.norm_buckets import TopKInnerProducts, Vectors
from tendermill.llm.queries import benchmark_search_results
from tendermill.llm.sql import BENCHMARK_SEARCH_RESULTS
from tendermill.llm.words import Lists
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    query_duckdb_corpus,
    make_text,
    collect_sorted_tuples,
)

COLUMNS = ("item_id", "rank", "doc_id", "score")


def _term_counts(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def _reference_search(
    rows: list[tuple], items: list[tuple], config: BM25Config
) -> list[tuple]:
    depth, k1, b = config
    doc_term_counts = [
        (doc_id, counts) for doc_id, text in rows if (counts := _term_counts(text))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(c.total() for _, c in doc_term_counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(query_terms: Counter, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * len(doc_term_counts) // total_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in query_terms & counts
        )

    ranked = []
    for item_id, text in set(items):
        query_terms = _term_counts(text)
        scores = sorted(
            (-score(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:depth], 1)
            if neg_score
        ]
    return sort_rows(ranked)


def _make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def _to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, columns = np.nonzero(matrix)
    return Vectors(Lists.of_owners(columns, rows, len(matrix)), matrix[rows, columns])


@pytest.mark.parametrize("highest", [2, 1000])
def test_buckets_and_bounds_prune_most_pairs_without_changing_top_k(
    monkeypatch, highest
):
    monkeypatch.setattr(norm_buckets, "BUCKET_ENTRIES", 5000)
    rng = np.random.default_rng(1)
    docs = rng.integers(1, highest, (6000, 40)) * (
        rng.random((6000, 40)) < 0.2
    ) << rng.integers(0, 8, (6000, 1))
    queries = rng.integers(1, highest, (30, 40)) * (rng.random((30, 40)) < 0.25)
    top_k = TopKInnerProducts(_to_sparse_vectors(queries), 40, 5)
    ids = rng.permutation(6000)
    for batch in (slice(0, 2500), slice(2500, None)):
        top_k.offer(pa.array(ids[batch]), _to_sparse_vectors(docs[batch]))

    scores = queries @ docs.T
    expected = [
        (query, ids[n], row[n])
        for query, row in enumerate(scores)
        for n in np.lexsort((ids, -row))[:5]
    ]
    assert (
        list(zip(*pa.Table.from_batches(top_k.best()).to_pydict().values())) == expected
    )
    assert (
        top_k.pairs_bounded < 0.4 * scores.size
        and top_k.pairs_scored < 0.2 * top_k.pairs_bounded
    )


@pytest.mark.parametrize(
    ("ranking", "block_bytes"),
    [
        (BM25Config(), 1 << 20),
        (BM25Config(3, 12, 75), 700),
        (BM25Config(7, 0, 100), 1 << 20),
    ],
)
def test_ranks_match_brute_force(spark, ranking, block_bytes):
    rng = random.Random(2)
    rows = [(n, make_text(n, rng.randint(1, 300))) for n in range(2000)]
    # A third of the rows have identical text, so the top-k cutoff falls among tied scores.
    rows += [(10_000 - n, make_text("copied", 40)) for n in range(1000)]
    items = [(n, make_text(-n, rng.randint(1, 30))) for n in range(1, 12)]
    items += [(20, make_text("copied", 20).upper().replace(" ", "_/")), (21, "unheard")]
    results_df = search_documents(
        documents(spark, rows), _make_items_df(spark, items), ranking, block_bytes
    )
    assert collect_sorted_tuples(results_df, *COLUMNS) == _reference_search(
        rows, items, ranking
    )


def test_term_present_in_every_document_returns_no_results(spark):
    docs = documents(spark, [(n, "the" if n else "the Ünique") for n in range(600)])
    results_df = search_documents(
        docs, _make_items_df(spark, [(1, "the"), (2, "THE ÜNIQUE"), (3, "ünique")])
    )
    assert collect_sorted_tuples(results_df, "item_id", "rank", "doc_id") == [(2, 1, 0)]


def test_stored_benchmark_results_match_sql(spark, stored_dir):
    results_df = benchmark_search_results(spark, stored_dir)
    assert results_df.dtypes == list(
        zip(COLUMNS, ("bigint", "int", "bigint", "bigint"))
    )
    assert_same_rows(
        results_df, query_duckdb_corpus(BENCHMARK_SEARCH_RESULTS, stored_dir)
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "'extra' AS query", "'extra' AS score", "'extra' AS rank"
    )
    items = docs.drop("item_id").withColumnRenamed("doc_id", "item_id")
    assert collect_sorted_tuples(
        search_documents(docs, items), *COLUMNS
    ) == _reference_search(EDGE_CASE_ROWS, EDGE_CASE_ROWS, BM25Config())
    for docs_subset, items_subset in (
        (docs.limit(0), items),
        (docs, items.limit(0)),
        (docs.where("doc_id < 4"), items),
    ):
        assert search_documents(docs_subset, items_subset).count() == 0


def test_rejects_zero_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        search_documents(
            documents(spark, []), _make_items_df(spark, []), BM25Config(depth=0)
        )
