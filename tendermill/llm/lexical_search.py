"""Exact BM25 ranking of all documents for a table of queries, implemented as maximum inner product search.

A query is a vector of term weights, and a document is a vector of *impacts* (saturated term frequencies). Both use
integers, so scores do not depend on summation order. Documents keep only terms that occur in some query, which keeps
their vectors short and the ``norm_buckets`` bounds tight. Neither texts nor vectors are shuffled: queries are sent to
the document partitions in blocks of bounded size, and only each task's top hits are merged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tendermill.llm.corpus import group_into_blocks, map_texts, sanitize_text
from tendermill.llm.norm_buckets import TopKInnerProducts, Vectors
from tendermill.llm.words import Lists, Words, as_binary, split_words, text_bytes
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import union_by_name
from tendermill.schemas import LONG, struct
from tendermill.workspace import stage

# Amount of query text processed in one scan of the corpus. Its terms are sent to every task.
QUERY_BLOCK_BYTES = 16 << 20

# Bytes counted towards the query block size for each hit that a task may buffer for a query.
_HIT_BYTES = 8
# Stored size of the document vectors that a task sorts by norm at a time.
_VECTOR_BYTES = 16 << 20
# Salt buckets for the first merge of a query's hits, so that no single task receives the hits of all tasks.
_MERGE_PARTS = 256
# Byte normalization table: lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_TERM_BYTES = np.array(
    [ord(chr(byte).lower() if chr(byte).isalnum() else " ") for byte in range(128)],
    np.uint8,
)
_TERM_BYTES = np.append(_TERM_BYTES, np.arange(128, 256, dtype=np.uint8))


class BM25Config(NamedTuple):
    """Number of results per query, and the BM25 parameters k1 (in tenths) and b (in percent)."""

    depth: int = 50
    saturation_tenths: int = 20
    length_percent: int = 50


def _tokenize(texts: pa.Array) -> Words:
    content = text_bytes(texts)
    return split_words(
        as_binary(Lists(_TERM_BYTES[content.values], content.bounds)).view(pa.string())
    )


def _to_count_vectors(terms: Lists) -> Vectors:
    """Convert each list of terms to a sparse term frequency vector."""
    packed_keys, counts = np.unique(
        terms.owners() << 32 | terms.values, return_counts=True
    )
    return Vectors(
        Lists.of_owners(
            packed_keys.astype(np.int32), packed_keys >> 32, len(terms.lengths)
        ),
        counts,
    )


def _count_vocabulary_terms(vocabulary: pa.Array) -> Column:
    """Return a text's ``length`` in terms, the ids of its in-vocabulary ``terms`` and their ``counts``."""

    def count_terms(texts: pa.Array) -> pa.Array:
        batch_vocabulary, codes = _tokenize(texts)
        term_ids = (
            pc.index_in(batch_vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[codes.values]
        )
        terms, counts = _to_count_vectors(
            Lists(term_ids, codes.bounds).where(term_ids >= 0)
        )
        columns = [
            codes.lengths,
            terms.to_arrow(),
            Lists(counts.astype(np.int32), terms.bounds).to_arrow(),
        ]
        return pa.StructArray.from_arrays(columns, ["length", "terms", "counts"])

    return map_texts(
        lambda: count_terms, "length long, terms array<int>, counts array<int>"
    )


def _compute_idf(term_counts: DataFrame, n_docs: int, vocab_size: int) -> np.ndarray:
    """Return each term's inverse document frequency in thousandths, or 0 if it occurs in no document."""
    doc_freqs = (
        term_counts.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = floor(1000 * ln(lit(2 * n_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_freqs.select("term", idf).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    return weights


def _search_partitions(
    docs: DataFrame, query_texts: pa.Array, config: BM25Config
) -> DataFrame:
    """Return each partition's top hits as ``query`` (an index into ``query_texts``), ``doc_id`` and ``score``."""
    vocabulary, query_tokens = _tokenize(query_texts)
    vectorized = docs.select(
        "doc_id", _count_vocabulary_terms(vocabulary).alias("found")
    )
    term_counts = stage(vectorized.select("doc_id", "found.*"), "term-counts")
    n_docs, total_terms = term_counts.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    query_terms = _to_count_vectors(query_tokens).coordinates
    queries = Vectors(
        query_terms,
        _compute_idf(term_counts, n_docs, len(vocabulary))[query_terms.values],
    )
    vocab_size = len(vocabulary)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKInnerProducts(queries, vocab_size, config.depth)
        for batch in map(pa.concat_batches, group_into_blocks(batches, _VECTOR_BYTES)):
            doc_terms = Lists.of_arrow(batch["terms"])
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            length_norm = config.saturation_tenths * np.repeat(
                batch["relative_length"].to_numpy(), doc_terms.lengths
            )
            top_k.offer(
                batch["doc_id"],
                Vectors(
                    doc_terms, 1_000_000_000 * counts // (1000 * counts + length_norm)
                ),
            )
        yield from top_k.best()

    # Cast to decimal so that the product of document length and document count cannot overflow.
    length_expr = f"({config.length_percent * n_docs} * CAST(length AS DECIMAL(10))) div {total_terms or 1}"
    vectors = term_counts.where("size(terms) > 0").selectExpr(
        "doc_id",
        "terms",
        "counts",
        f"{100 - config.length_percent} + {length_expr} AS relative_length",
    )
    return vectors.mapInArrow(
        search_partition,
        struct(query=LONG, doc_id=docs.schema["doc_id"].dataType, score=LONG),
    )


def _select_top_k(hits: DataFrame, k: int, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    config: BM25Config = BM25Config(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top documents for each query in ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Given N documents
    that have terms, L terms in total, document length n and document frequency df:

        weight = floor(1000 ln((2N + 2) / (2 df + 1)))
        relative length = 100 - b + (b n N) div L
        impact = (10^9 count) div (1000 count + k1 relative length)

    The score is the sum of weight times impact over the item's distinct terms. Only positive scores are returned, with
    ties broken by ascending id, nulls last. The corpus is scanned once per ``block_bytes`` of items.

    A null or empty text has no terms and never matches, as a query or as a document. Long texts are never truncated.
    Every row of ``docs`` counts as a document, including duplicates. Duplicate items are searched once, and different
    texts with the same id, or a null id, each get their own ranking. Other columns are ignored. The result is empty if
    either input is empty.
    """
    if (
        config.depth < 1
        or config.saturation_tenths < 0
        or not 0 <= config.length_percent <= 100
    ):
        raise ValueError(
            "depth is at least 1, k1 is not negative, and b lies from 0 to 100 percent"
        )
    size = octet_length("text") + _HIT_BYTES * config.depth
    deduped = items.select("item_id", sanitize_text().alias("text")).distinct()
    indexed = ordered(deduped, [], ["item_id", "text"]).with_preceding(
        query=running_sum(lit(1)), offset=running_sum(size)
    )
    queries = stage(
        indexed.rows.withColumn("block", expr(f"offset div {block_bytes}")), "queries"
    )

    hits = []
    for block, first_id in queries.groupBy("block").agg(F.min("query")).collect() or [
        (0, 0)
    ]:
        texts = (
            queries.where(col("block") == block)
            .select("query", "text")
            .toArrow()
            .sort_by("query")["text"]
        )
        hits.append(
            _search_partitions(docs, texts.combine_chunks(), config).withColumn(
                "query", col("query") + first_id
            )
        )
    salted = union_by_name(hits).withColumn(
        "part", pmod(xxhash64("doc_id"), _MERGE_PARTS)
    )
    top_hits = _select_top_k(
        _select_top_k(salted, config.depth, "query", "part"), config.depth, "query"
    )
    return top_hits.join(queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
