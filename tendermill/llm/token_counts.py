"""Exact token counts for every prefix of a text, computed by dynamic programming over its bytes.

Removing the last token of a byte-pair encoding (BPE) gives the encoding of the remaining bytes, so a prefix's count is
one more than the count before its last token. That token is derived from the DP rows of shorter prefixes: the new byte
keeps merging with its left neighbour as long as that merge has a lower rank than the one that consumes the neighbour.

Counts are stored in an array column, so token budgets and truncation are Spark expressions that need no re-encoding.
"""

import json
import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    lit,
    transform,
    when,
    zeroifnull,
)

from tendermill.llm.corpus import map_texts
from tendermill.llm.vocabularies import Vocabulary, byte_symbols
from tendermill.llm.words import (
    Lists,
    WordCache,
    is_whitespace,
    split_words,
    text_bytes,
)

# A prefix's token count and its successive last tokens during merging: (id, byte length, rank of the consuming merge).
_PrefixRow = tuple[int, list[tuple[int, int, float]]]
_EMPTY_PREFIX_ROW: _PrefixRow = (0, [])

# DP rows for this many leading characters of a piece are kept for reuse by the next piece with a common prefix.
_SHARED_CHARS = 256
# Contractions such as 're are the only pieces whose prefixes are pre-tokenized differently on their own.
_CONTRACTION_CHARS = 3
# A character plus any combining marks and Hangul vowels or finals that normalization may compose with it.
_GRAPHEME_CLUSTER_PATTERN = r"(?s).[\p{M}ᅠ-ᇿ]*"


class _PrefixTable:
    """The DP recurrence for one piece (pre-token): a run of characters whose boundaries merges never cross."""

    def __init__(self, model: dict) -> None:
        token_ids = model["vocab"]
        end_of_word_suffix = model["end_of_word_suffix"]
        self._inner_byte = [token_ids[symbol] for symbol in byte_symbols()]
        self._final_byte = [
            token_ids[symbol + end_of_word_suffix] for symbol in byte_symbols()
        ]
        self._merges_with: dict[int, dict[int, tuple[int, int]]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges_with.setdefault(token_ids[right], {})[token_ids[left]] = (
                rank,
                token_ids[left + right],
            )
        self.reach = max(map(len, token_ids)) + 1

    def _next_row(self, rows: list[_PrefixRow], token: int) -> _PrefixRow:
        last_tokens, size = [], 1
        while merges := self._merges_with.get(token):
            for left, left_size, left_merge_rank in rows[-size][1]:
                if left in merges and merges[left][0] < left_merge_rank:
                    rank, merged = merges[left]
                    last_tokens.append((token, size, rank))
                    token, size = merged, size + left_size
                    break
            else:
                break
        last_tokens.append((token, size, math.inf))
        return rows[-size][0] + 1, last_tokens

    def extend(self, rows: list[_PrefixRow], characters: str) -> list[int]:
        """Append one DP row per byte and return the piece's token count if it ended after each character."""
        counts = []
        for character in characters:
            *leading_bytes, last_byte = character.encode()
            for byte in leading_bytes:
                rows.append(self._next_row(rows, self._inner_byte[byte]))
            counts.append(self._next_row(rows, self._final_byte[last_byte])[0])
            rows.append(self._next_row(rows, self._inner_byte[last_byte]))
        return counts

    def counts(self, pieces: list[str]) -> pa.ListArray:
        """Return the prefix counts of each piece, processing them in sorted order to reuse common-prefix rows."""
        counts_by_piece = {}
        previous_head = ""
        rows = [_EMPTY_PREFIX_ROW]
        counts = []
        for piece in sorted(pieces):
            head = piece[:_SHARED_CHARS]
            shared = commonprefix((previous_head, head))
            del rows[len(shared.encode()) + 1 :]
            previous_head = head
            counts = counts[: len(shared)] + self.extend(rows, head[len(shared) :])
            recent_rows = rows
            for start in range(_SHARED_CHARS, len(piece), _SHARED_CHARS):
                recent_rows = recent_rows[-self.reach :]
                counts += self.extend(recent_rows, piece[start : start + _SHARED_CHARS])
            counts_by_piece[piece] = tuple(counts)
        return pa.array(
            [counts_by_piece[piece] for piece in pieces], pa.list_(pa.int32())
        )


def _to_count_deltas(counts: pa.ListArray) -> pa.ListArray:
    """Convert prefix counts to per-character deltas. Unlike counts, deltas of pieces and words can be concatenated."""
    lists = Lists.of_arrow(counts)
    deltas = np.where(
        lists.places() == 0, lists.values, np.diff(lists.values, prepend=0)
    )
    return Lists(deltas.astype(np.int16), lists.bounds).to_arrow()


class _PartialWordState(NamedTuple):
    """Mid-word state: the token count of finished pieces, the current piece's latest DP rows, and the pending text."""

    finished: int
    rows: list[_PrefixRow]
    tail: str


class _PrefixCounter:
    """Computes prefix counts for whole texts from the cached results for their distinct words and pieces."""

    def __init__(self, content: bytes) -> None:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, special_tokens)) or "(?!)") + ")"
        )
        self._table = _PrefixTable(json.loads(content)["model"])
        self._pieces = WordCache(
            lambda pieces: _to_count_deltas(self._table.counts(pieces))
        )
        self._words = WordCache(self._word_steps)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        utf8_bytes = text_bytes(texts)
        lead_bytes = utf8_bytes.where(utf8_bytes.values & 0xC0 != 0x80)
        deltas = np.zeros(len(lead_bytes.values) + 1, np.int32)
        deltas[1:][~is_whitespace(lead_bytes.values)] = words.codes.expand(
            self._words.lists_of(words.spellings)
        ).values
        counts = np.cumsum(deltas, dtype=np.int32)
        base_counts = np.repeat(counts[lead_bytes.bounds[:-1]], lead_bytes.lengths)
        return Lists(counts[1:] - base_counts, lead_bytes.bounds).to_arrow()

    def _spans(self, normalized: str) -> list[tuple[int, int]]:
        return (
            [(0, len(normalized))]
            if normalized.isalpha()
            else [span for _, span in self._split(normalized)]
        )

    def _steady_pieces(self, word: str) -> tuple[str, ...] | None:
        """Return the word's pieces, or None if a prefix may normalize or split differently than in the full word."""
        if (
            "'" in word
            or self._special.search(word)
            or not unicodedata.is_normalized("NFC", word)
        ):
            return None
        normalized = self._normalize(word)
        if len(normalized) != len(word) or " " in normalized:
            return None
        return tuple(
            [normalized[start:stop] for start, stop in self._spans(normalized)]
        )

    def _word_steps(self, words: list[str]) -> pa.ListArray:
        pieces = pa.array(
            [self._steady_pieces(word) for word in words], pa.list_(pa.string())
        )
        encoded_pieces = pieces.flatten().dictionary_encode()
        codes = Lists(encoded_pieces.indices.to_numpy(), pieces.offsets.to_numpy())
        fast_path_deltas = codes.expand(
            self._pieces.lists_of(encoded_pieces.dictionary)
        ).to_arrow()

        fallback_rows = np.flatnonzero(pieces.is_null())
        fallback_counts = pa.array(
            [list(self._unsteady_counts(words[i])) for i in fallback_rows],
            pa.list_(pa.int32()),
        )
        indices = np.arange(len(words))
        indices[fallback_rows] = len(words) + np.arange(len(fallback_rows))
        return pa.concat_arrays(
            [fast_path_deltas, _to_count_deltas(fallback_counts)]
        ).take(indices)

    def _unsteady_counts(self, word: str) -> Iterator[int]:
        """Yield prefix counts for any word. A special token counts as ordinary text until its last character."""
        parts, base_count = self._special.split(word), 0
        for plain_text, special_token in list(pairwise([*parts, ""]))[::2]:
            counts = [
                base_count,
                *(
                    base_count + count
                    for count in self._recount(plain_text + special_token[:-1])
                ),
            ]
            yield from counts[1:]
            if special_token:
                base_count = counts[len(plain_text)] + 1
                yield base_count

    def _recount(self, word: str) -> Iterator[int]:
        """Yield prefix counts, normalizing and pre-tokenizing the end of each prefix again."""
        state = _PartialWordState(0, [_EMPTY_PREFIX_ROW], "")
        for cluster in (
            word
            if unicodedata.is_normalized("NFC", word)
            else regex.findall(_GRAPHEME_CLUSTER_PATTERN, word)
        ):
            saved_state, consumed = state, ""
            for end in range(1, len(cluster) + 1):
                normalized = self._normalize(cluster[:end])
                if not normalized.startswith(consumed):
                    state, consumed = saved_state, ""
                count, state = self._read_on(state, normalized[len(consumed) :])
                consumed = normalized
                yield count

    def _read_on(
        self, state: _PartialWordState, normalized: str
    ) -> tuple[int, _PartialWordState]:
        """Consume more text and return the count and new state, whose tail holds only text that may be re-split."""
        count = state.finished
        rows = state.rows
        tail = state.tail + normalized
        state = _PartialWordState(
            count, rows, tail[:-1] if tail.endswith("  ") else tail
        )
        for start, stop in self._spans(tail):
            rows = rows[-self._table.reach :]
            if stop - start > _CONTRACTION_CHARS:
                self._table.extend(rows, tail[start : stop - 2])
                start = stop - 2
                state = _PartialWordState(count, rows.copy(), tail[start:])
            count = count + self._table.extend(rows, tail[start:stop])[-1]
            rows = [_EMPTY_PREFIX_ROW]
            if len(tail) - stop >= _CONTRACTION_CHARS - 1:
                state = _PartialWordState(count, rows, tail[stop:])
        return count, state


def with_prefix_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th element is the number of tokens in the first n characters of the text.

    Each element matches tokenizing that prefix on its own, so counts can decrease when a character completes a longer
    token. The vocabulary must be a byte-level BPE that has an end-of-word suffix and drops whitespace.

    Rows are processed independently, so null ids and duplicate rows pass through. Null or empty text yields an empty
    array. Texts of any length are counted in full, at four bytes per character. An existing ``prefix_tokens`` column
    is replaced, and empty input yields empty output.
    """
    if vocabulary.suffix != ".json" or not json.loads(vocabulary.content)["model"].get(
        "end_of_word_suffix"
    ):
        raise ValueError(
            "prefix counts need a BPE vocabulary with word ends, in the format of the tokenizers library"
        )
    return docs.withColumn(
        "prefix_tokens",
        map_texts(lambda: _PrefixCounter(vocabulary.content), "array<int>"),
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    return zeroifnull(
        get("prefix_tokens", least(lit(num_chars), F.size("prefix_tokens")) - 1)
    ).cast("long")


def token_count() -> Column:
    """Return the token count of the whole text from ``prefix_tokens``."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or 0 if there is none."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, index: when(count <= budget, index + 1)
    )
    return when(token_count() <= budget, F.size("prefix_tokens")).otherwise(
        zeroifnull(array_max(valid_lengths))
    )


def truncate_to_token_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``text`` and ``prefix_tokens`` to the longest prefix with at most ``budget`` tokens."""
    length = longest_prefix_within(budget)
    return docs.withColumns(
        {
            "text": F.left("text", length),
            "prefix_tokens": F.slice("prefix_tokens", 1, length),
        }
    )
