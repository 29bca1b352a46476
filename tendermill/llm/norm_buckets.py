"""Top-k inner product search over sparse integer vectors, run within a single task on that task's documents.

This is LEMP (Teflioudi, Gemulla and Mykytiuk) for non-negative vectors. Documents are sorted by norm and split into
buckets. Each query has a *threshold*, the score of its k-th best document so far.

1. By Cauchy-Schwarz, a bucket is pruned if its largest norm times the query's norm is below the threshold.
2. Within a bucket, only the query's highest-weight coordinates are scanned. The contribution of the others is bounded
   by their maximum values in the bucket, and by the residual norms of both vectors.
3. Candidates that could still reach the threshold are scored exactly, in 64-bit integers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tendermill.llm.corpus import slice_by_size
from tendermill.llm.words import Lists

# Approximate number of entries per bucket. Each document adds a fixed overhead, which also caps the document count.
BUCKET_ENTRIES = 1 << 17
_DOCUMENT_ENTRIES = 64
# Maximum number of (document, query) or (document, query coordinate) pairs held in arrays at once.
_MAX_WORKING_CELLS = 1 << 20
# Maximum total contribution of the unscanned coordinates, as a fraction of the threshold.
_UNSCANNED_FRACTION = 0.25
# Bounds are computed in double precision, then widened by far more than the rounding error.
_SAFETY_MARGIN = 1 + 1e-6


class Vectors(NamedTuple):
    """Sparse vectors, stored as each vector's coordinates and the corresponding integer values."""

    coordinates: Lists
    values: np.ndarray

    def squared_norms(self) -> np.ndarray:
        squares = np.square(self.values, dtype=float)
        return np.bincount(
            self.coordinates.owners(), squares, len(self.coordinates.bounds) - 1
        )

    def take(self, indices: np.ndarray) -> "Vectors":
        bounds = self.coordinates.bounds
        entries = Lists.of_ranges(
            bounds[indices], bounds[indices + 1] - bounds[indices]
        )
        return Vectors(
            Lists(self.coordinates.values[entries.values], entries.bounds),
            self.values[entries.values],
        )

    def where(self, mask: np.ndarray) -> "Vectors":
        return Vectors(self.coordinates.where(mask), self.values[mask])

    def lightest_first(self) -> "Vectors":
        order = np.lexsort((self.values, self.coordinates.owners()))
        return Vectors(
            Lists(self.coordinates.values[order], self.coordinates.bounds),
            self.values[order],
        )


class _NormBucket:
    """Documents of similar norm, with an inverted index from coordinate to documents."""

    def __init__(
        self, documents: Vectors, squared_norms: np.ndarray, dimensions: int
    ) -> None:
        self.size = len(squared_norms)
        self.squared_norms = squared_norms
        coordinates = documents.coordinates.values.astype(np.int64)
        doc_indices = documents.coordinates.owners()
        cells = coordinates * self.size + doc_indices
        order = np.argsort(cells)
        self._cells = cells[order]
        self.columns = Vectors(
            Lists.of_owners(doc_indices[order], coordinates, dimensions),
            documents.values[order],
        )
        self.holders = self.columns.coordinates.lengths
        self.highest = np.zeros(dimensions, np.int64)
        np.maximum.at(self.highest, coordinates, documents.values)

    def hopeful_pairs(
        self, queries: Vectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and document indices of candidate pairs whose upper bound reaches the query's threshold."""
        terms = queries.coordinates
        query_indices = queries.coordinates.owners()
        max_scores = queries.values * self.highest[terms.values]
        cumulative = np.cumsum(max_scores)
        is_unscanned = (
            cumulative - np.append(0, cumulative)[terms.bounds[query_indices]]
            <= _UNSCANNED_FRACTION * thresholds[query_indices]
        )
        is_scanned = (
            ~is_unscanned & (terms.totals(max_scores) >= thresholds)[query_indices]
        )

        postings = self.columns.take(terms.values[is_scanned])
        doc_counts = postings.coordinates.lengths
        shape = (len(thresholds), self.size)
        cells = (
            np.repeat(query_indices[is_scanned] * self.size, doc_counts)
            + postings.coordinates.values
        )

        def sum_by_pair(values: np.ndarray) -> np.ndarray:
            return np.bincount(cells, values, shape[0] * shape[1]).reshape(shape)

        partial_scores = sum_by_pair(
            np.repeat(queries.values[is_scanned], doc_counts) * postings.values
        )
        residual_squares = self.squared_norms * _SAFETY_MARGIN - sum_by_pair(
            np.square(postings.values, dtype=float)
        )
        norm_bounds = np.sqrt(
            queries.where(is_unscanned).squared_norms()[:, None] * residual_squares
        )
        upper_bounds = partial_scores + np.minimum(
            norm_bounds, terms.totals(max_scores * is_unscanned)[:, None]
        )
        return np.nonzero(upper_bounds * _SAFETY_MARGIN >= thresholds[:, None])

    def exact_scores(self, queries: Vectors, doc_indices: np.ndarray) -> np.ndarray:
        """Return the inner product of each query with its corresponding document."""
        terms = queries.coordinates
        lookup_keys = terms.values.astype(np.int64) * self.size + np.repeat(
            doc_indices, terms.lengths
        )
        positions = np.minimum(
            self._cells.searchsorted(lookup_keys), len(self._cells) - 1
        )
        return terms.totals(
            queries.values
            * self.columns.values[positions]
            * (self._cells[positions] == lookup_keys)
        )


class TopKInnerProducts:
    """Tracks each query's top ``depth`` documents with a positive score, breaking ties by id with nulls last."""

    def __init__(self, queries: Vectors, dimensions: int, depth: int) -> None:
        self._queries = queries.lightest_first()
        self._query_norms = np.sqrt(queries.squared_norms())
        self._dimensions, self._depth = dimensions, depth
        self._floors = np.ones(len(self._query_norms), np.int64)
        self._hits, self._unsorted = [], 0
        # Counts of (query, document) pairs that survived bucket pruning, and of those that were scored exactly.
        self.pairs_bounded = self.pairs_scored = 0

    def offer(self, ids: pa.Array, documents: Vectors) -> None:
        """Search a batch of documents in descending norm order, stopping once no query's results can improve."""
        squared_norms = documents.squared_norms()
        norm_order = np.argsort(-squared_norms, kind="stable")
        for bucket_slice in slice_by_size(
            documents.coordinates.lengths[norm_order] + _DOCUMENT_ENTRIES,
            BUCKET_ENTRIES,
        ):
            doc_indices = norm_order[bucket_slice]
            active = np.flatnonzero(
                self._query_norms
                * np.sqrt(squared_norms[doc_indices[0]])
                * _SAFETY_MARGIN
                >= self._floors
            )
            if not len(active):
                return
            bucket = _NormBucket(
                documents.take(doc_indices),
                squared_norms[doc_indices],
                self._dimensions,
            )
            cell_counts = (
                self._queries.coordinates.totals(
                    bucket.holders[self._queries.coordinates.values]
                )
                + bucket.size
            )
            for query_slice in slice_by_size(cell_counts[active], _MAX_WORKING_CELLS):
                self._search(bucket, ids.take(doc_indices), active[query_slice])
            if 4 * self._unsorted >= self._depth * len(self._floors):
                self.best()

    def _search(
        self, bucket: _NormBucket, ids: pa.Array, query_indices: np.ndarray
    ) -> None:
        queries = self._queries.take(query_indices)
        thresholds = self._floors[query_indices]
        queries = queries.where(bucket.holders[queries.coordinates.values] > 0)
        pair_queries, pair_docs = bucket.hopeful_pairs(queries, thresholds)
        self.pairs_bounded += len(query_indices) * bucket.size
        self.pairs_scored += len(pair_queries)
        for batch in slice_by_size(
            queries.coordinates.lengths[pair_queries], _MAX_WORKING_CELLS
        ):
            scores = bucket.exact_scores(
                queries.take(pair_queries[batch]), pair_docs[batch]
            )
            scored = pa.table(
                {
                    "query": query_indices[pair_queries[batch]],
                    "doc_id": ids.take(pair_docs[batch]),
                    "score": scores,
                }
            )
            self._hits.append(scored.filter(scores >= thresholds[pair_queries[batch]]))
            self._unsorted += len(self._hits[-1])

    def best(self) -> list[pa.RecordBatch]:
        """Return the current top hits (``query``, ``doc_id``, ``score``), discard the rest and raise the thresholds."""
        if not self._hits:
            return []
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        hits = pa.concat_tables(self._hits).combine_chunks().sort_by(sort_keys)
        query_indices = hits["query"].to_numpy()
        ranks = Lists.of_owners(
            query_indices, query_indices, len(self._floors)
        ).places()
        is_kth = ranks == self._depth - 1
        self._floors[query_indices[is_kth]] = hits["score"].to_numpy()[is_kth]
        self._hits, self._unsorted = [hits.filter(ranks < self._depth)], 0
        return self._hits[0].to_batches()
