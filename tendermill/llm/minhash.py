"""Word shingling, b-bit MinHash signatures (Li and König) and multi-index hashing (Norouzi et al.).

A signature has 160 8-bit symbols, split into 20 bands of 8. By the pigeonhole principle, two signatures that differ in
fewer than 40 symbols have a band that differs in at most one. Each band is indexed once per possible mismatch position,
so all such pairs are guaranteed to share an index key. Most pairs at a slightly larger distance share one too: at a
Jaccard similarity of exactly 0.8, the false negative rate is below one in a million.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tendermill.llm.corpus import map_texts
from tendermill.llm.words import (
    Lists,
    Words,
    is_first,
    factorize_rows,
    splitmix64,
    split_words,
)

NUM_BANDS = 20
SYMBOLS_PER_BAND = 8
GUARANTEED_DISTANCE = 2 * NUM_BANDS - 1

# Maximum probability that the signatures of two texts at the similarity threshold exceed ``hamming_distance_bound``.
MAX_FALSE_NEGATIVE_RATE = 1e-9

_PARITY_BITS_PER_SHINGLE = 4


class Shingles(NamedTuple):
    """Distinct shingles per text. ``sets`` holds collision-free shingle ids, ``columns`` the word ids by position."""

    sets: Lists
    columns: list[np.ndarray]
    words: Words

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        word_hashes = np.append(self.words.spelling_hashes(), np.uint64(0))
        hashes = np.uint64(0)
        for column in self.columns:
            hashes = splitmix64(hashes + word_hashes[column])
        return hashes


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Split texts into ASCII-lowercased n-grams of ``width`` words. A shorter text yields one, an empty text none."""
    words = split_words(pc.ascii_lower(texts))
    codes, pad_id = words.codes, len(words.spellings)
    counts = np.minimum(codes.lengths, np.maximum(codes.lengths - width + 1, 1))
    windows = Lists.of_lengths(np.repeat(codes.bounds[:-1], counts), counts)
    starts = windows.values + windows.places()
    ends = np.repeat(codes.bounds[1:], counts)
    padded = np.append(codes.values, np.full(width, pad_id))
    columns = [
        np.where(starts + offset < ends, padded[starts + offset], pad_id)
        for offset in range(width)
    ]
    shingle_ids = factorize_rows(columns)
    is_new = is_first(factorize_rows([windows.owners(), shingle_ids]))
    return Shingles(
        Lists(shingle_ids, windows.bounds).where(is_new),
        [column[is_new] for column in columns],
        words,
    )


def sketch(width: int) -> Column:
    """Return a text's ``n_shingles`` and its MinHash ``signature``, with each band packed into one long."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = shingle(texts, width)
        hashes = shingles.hashes().astype(np.uint32)
        sizes = shingles.sets.lengths
        symbols = np.zeros((len(texts), NUM_BANDS * SYMBOLS_PER_BAND), np.uint8)
        multipliers = (
            splitmix64(np.arange(1, symbols.shape[1] + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        for i, multiplier in enumerate(multipliers):
            symbols[sizes > 0, i] = np.minimum.reduceat(
                hashes * multiplier, shingles.sets.bounds[:-1][sizes > 0]
            )
        signatures = Lists.of_lengths(
            symbols.view("<i8").ravel(), np.full(len(texts), NUM_BANDS)
        )
        return pa.StructArray.from_arrays(
            [sizes, signatures.to_arrow()], ["n_shingles", "signature"]
        )

    return map_texts(lambda: compute_sketches, "n_shingles long, signature array<long>")


def shingle_hashes(width: int) -> Column:
    """Return the hashes of a text's distinct shingles."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles = shingle(texts, width)
        return Lists(shingles.hashes().view(np.int64), shingles.sets.bounds).to_arrow()

    return map_texts(lambda: hash_shingles, "array<long>")


def build_parity_bitmaps(shingles: Shingles) -> Lists:
    """Build one bitmap per text in which each shingle flips one bit. Its length in 64-bit words is a power of two.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. This prunes pairs with no false negatives, using about a tenth of the size of the texts.
    """
    sizes = shingles.sets.lengths
    n_words = 1 << np.ceil(
        np.log2(np.maximum(sizes * _PARITY_BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    bitmaps = Lists.of_lengths(np.zeros(n_words.sum(), np.int64), n_words)
    row_indices = shingles.sets.owners()
    hashes = shingles.hashes()
    word_indices = (
        bitmaps.bounds[row_indices]
        + (hashes >> 6).astype(np.int64) % n_words[row_indices]
    )
    np.bitwise_xor.at(
        bitmaps.values, word_indices, (np.uint64(1) << (hashes & 63)).view(np.int64)
    )
    return bitmaps


def parity_bitmap(width: int) -> Column:
    """Return a text's parity bitmap, as computed by ``build_parity_bitmaps``."""
    return map_texts(
        lambda: lambda texts: build_parity_bitmaps(shingle(texts, width)).to_arrow(),
        "array<long>",
    )


def fold_bitmaps(bitmaps: Lists, rows: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold the equal-sized bitmaps at ``rows`` down to ``n_words`` words, returning one row per word."""
    indices = (
        bitmaps.bounds[rows]
        + np.arange(bitmaps.bounds[rows[0] + 1] - bitmaps.bounds[rows[0]])[:, None]
    )
    return np.bitwise_xor.reduce(
        bitmaps.values[indices].reshape(-1, n_words, len(rows))
    ).view(np.uint64)


def build_index_keys(signatures: DataFrame) -> DataFrame:
    """Return ``node`` and ``index_key`` for each band of a ``signature``, with each symbol masked out in turn."""
    bands = signatures.selectExpr("node", "posexplode(signature) AS (chunk_no, chunk)")
    band_variants = bands.selectExpr(
        "*", f"explode(sequence(0, {SYMBOLS_PER_BAND - 1})) AS error"
    )
    return band_variants.selectExpr(
        "node",
        "xxhash64(chunk_no, error, chunk & ~shiftleft(255L, 8 * error)) AS index_key",
    )


def shares_index_key(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return, for each row of ``others``, whether any band differs from the signature's in at most one symbol."""
    diff_mask = ((others ^ signature).view(np.uint8) != 0).view(np.uint64)
    return (diff_mask & (diff_mask - np.uint64(1)) == 0).any(axis=1)


def hamming_distances(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return, for each row of ``others``, the number of symbols that differ from the signature."""
    return np.count_nonzero((others ^ signature).view(np.uint8), axis=1)


def hamming_distance_bound(similarity: float) -> int:
    """Return the signature distance exceeded with probability below ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    n_symbols = NUM_BANDS * SYMBOLS_PER_BAND
    pmf = [
        math.comb(n_symbols, n) * similarity**n * (1 - similarity) ** (n_symbols - n)
        for n in range(n_symbols + 1)
    ]
    return max(
        GUARANTEED_DISTANCE,
        n_symbols - sum(tail < MAX_FALSE_NEGATIVE_RATE for tail in accumulate(pmf)),
    )
