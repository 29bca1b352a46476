"""Flat-array representations of text batches, for vectorized word counting, hashing and comparison inside tasks."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators, written as the body of a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Scripts written without spaces have one term per character; punctuation and symbols separate terms.
_TERM_SPLIT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN]+"
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_MEMO_BYTES = 24 << 20


class Lists(NamedTuple):
    """A ragged array with one list of numbers per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Lists":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, list_indices: np.ndarray, count: int
    ) -> "Lists":
        """Build ``count`` lists from the list index of each value. The indices must be in ascending order."""
        return cls.of_lengths(values, np.bincount(list_indices, minlength=count))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Lists":
        """Build lists of consecutive integers with the given starts and lengths."""
        bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
        )

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> "Lists":
        """Convert an Arrow list array, treating nulls as empty lists."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` values that lies within a single list."""
        return np.flatnonzero(
            np.arange(len(self.values)) + width
            <= np.repeat(self.bounds[1:], self.lengths)
        )

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, which holds one integer per value, within each list."""
        return np.diff(
            np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])[self.bounds]
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values selected by ``mask``."""
        return self.of_lengths(self.values[mask], self.totals(mask))

    def expand(self, lookup_table: pa.ListArray) -> "Lists":
        """Replace each value with the elements of the ``lookup_table`` row it indexes."""
        rows = lookup_table.take(self.values)
        return Lists(
            rows.flatten().to_numpy(),
            rows.offsets.to_numpy()[self.bounds].astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts: ``codes`` index into the distinct words in ``spellings``."""

    spellings: pa.Array
    codes: Lists

    def spelling_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is deterministic across tasks."""
        word_bytes = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in word_bytes),
            np.uint64,
            len(word_bytes),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of every word occurrence, in order."""
        return self.spelling_hashes(seed)[self.codes.values]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalization."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    lengths = Lists.of_lengths(is_word, parts.value_lengths().to_numpy()).totals(
        is_word
    )
    encoded = flat_parts.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary, Lists.of_lengths(encoded.indices.to_numpy(), lengths)
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase, NFKD-normalized runs of letters and digits, so that typographic variants match."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.spellings, "NFKD"))
    terms = split_words(
        pc.replace_substring_regex(normalized, _TERM_SPLIT_PATTERN, r" \1 ")
    )
    return Words(terms.spellings, words.codes.expand(terms.codes.to_arrow()))


def text_bytes(texts: pa.Array) -> Lists:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Lists(
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_binary(content: Lists) -> pa.Array:
    """Convert byte lists to an Arrow binary array; the inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(content.bounds.astype(np.int64)),
        pa.py_buffer(content.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(content.lengths), buffers).cast(
        pa.binary()
    )


def is_whitespace(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``width`` values, at a cost independent of the width."""
    powers = np.cumprod(np.full(len(values), _ROLLING_HASH_BASE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return splitmix64(
        window_sums
        * np.cumprod(
            np.full(len(window_sums), pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
    )


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign collision-free codes to distinct rows of small non-negative integers, from 0 in first-seen order."""

    def factorize(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    keys, key_count = 0, 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_count * radix >= 1 << 63:
            keys, key_count = factorize(keys), len(column)
        keys, key_count = keys * radix + column.astype(np.int64), key_count * radix
    return factorize(keys)


def is_first(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be numbered in first-seen order."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def is_repeated(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that occur more than once. Codes must be small non-negative integers."""
    return np.bincount(codes)[codes] > 1


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by windows of ``width`` at ``starts``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + width, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


class WordCache:
    """Size-limited cache of a list of numbers per word. Keeps a task's first-seen words, mostly the frequent ones."""

    def __init__(self, compute: Callable[[list[str]], pa.ListArray]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._lists = compute([])

    def lists_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return one list per word, computing only the cache misses."""
        distinct_words = distinct_words.cast(pa.string())
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        rows = np.full(len(distinct_words), -1)
        rows[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        misses = distinct_words.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(misses))
        lists = pa.concat_arrays(
            [self._lists, self._compute(misses.to_numpy(zero_copy_only=False).tolist())]
        )
        if self._words.nbytes + misses.nbytes + lists.nbytes <= _MEMO_BYTES:
            self._words, self._lists = pa.concat_arrays([self._words, misses]), lists
        return lists.take(rows)
