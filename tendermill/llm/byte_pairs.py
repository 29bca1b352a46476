"""Byte-level BPE by replaying a vocabulary's merges over a whole share of the corpus, and decoding of the ids.

A task splits many texts into words and lays the distinct words end to end, as linked lists of single bytes. An inverted
index tells where each mergeable pair of tokens stands. The merges then take their turns in rank order: each is applied
at all its places at once, and only the pairs that it forms with its neighbours are added to the index. So a word is
encoded once however often it occurs, no word is ever scanned for its best pair, and nothing is shuffled.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tendermill.llm.corpus import (
    SLICE_BYTES,
    group_into_blocks,
    slice_by_size,
    sanitize_text,
    slice_texts,
)
from tendermill.llm.vocabularies import RANK_FILE_PATTERN, Vocabulary, parse_ranks
from tendermill.llm.words import Lists, as_binary, text_bytes

# The text over which a task replays the merges at once. Its words take some tens of bytes per distinct byte.
MERGE_BLOCK_BYTES = 12 << 20

# Stands between words, and where a token was merged into the one before it.
_NO_TOKEN = -1


def _pack_pair_keys(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """One number per pair of tokens, negative if either is ``_NO_TOKEN``."""
    return lefts.astype(np.int64) << 32 | rights


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """The two tokens of which merging makes a token, or None if it never does.

    A rank file does not list them. But the merges inside a token do not depend on what surrounds it, so it is always
    made as it would be on its own.
    """
    parts = [token[place : place + 1] for place in range(len(token))]
    while len(parts) > 2:
        joins = [
            (ranks[a + b], place)
            for place, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not joins:
            return None
        place = min(joins)[1]
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class Merges(NamedTuple):
    """A vocabulary as arrays. A token's id is its rank, and so is the number of the merge that makes it."""

    spellings: pa.Array
    byte_ids: np.ndarray
    # Per id, the two tokens that it is merged from, and whether it is part of a token of lower rank.
    parts: np.ndarray
    is_late: np.ndarray
    # The keys of the pairs in ascending order, and the ids that they give.
    pairs: np.ndarray
    pair_ids: np.ndarray

    @classmethod
    def of_ranks(cls, ranks: Mapping[bytes, int]) -> "Merges":
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary has a token for every byte, and no rank twice"
            )
        spelled = {rank: token for token, rank in ranks.items()}
        tokens = [spelled.get(rank) for rank in range(max(spelled) + 1)]
        parts = np.array(
            [
                _find_last_merge(token or b"", ranks) or (_NO_TOKEN, _NO_TOKEN)
                for token in tokens
            ],
            np.int32,
        )
        ids = np.arange(len(tokens))
        keys = _pack_pair_keys(*parts.T)
        by_key = np.argsort(keys)[np.count_nonzero(keys < 0) :]
        return cls(
            spellings=pa.array(tokens, pa.binary()),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            parts=parts,
            is_late=np.isin(ids, parts[parts > ids[:, None]]),
            pairs=np.append(keys[by_key], np.iinfo(np.int64).max),
            pair_ids=by_key,
        )


@lru_cache(maxsize=4)
def _load_merges(vocabulary: Vocabulary) -> Merges:
    if vocabulary.suffix != ".tiktoken":
        raise ValueError("byte-level merges are read from a rank file (.tiktoken)")
    return Merges.of_ranks(parse_ranks(vocabulary.content))


class _MergeState:
    """Words as linked lists of tokens, with the index from each pending merge to the places of its pair."""

    def __init__(self, words: pa.Array, merges: Merges) -> None:
        content = text_bytes(words)
        self._merges = merges
        self._gaps = content.bounds + np.arange(len(content.bounds))
        self._tokens = np.insert(
            merges.byte_ids[content.values], content.bounds, _NO_TOKEN
        )
        places = np.arange(len(self._tokens), dtype=np.int32)
        self._previous = places - 1
        self._next = places + 1
        self._index, self._pending = defaultdict(list), []
        for start in range(0, len(places), SLICE_BYTES):
            self._note_pairs(places[:-1][start : start + SLICE_BYTES])

    def _note_pairs(self, places: np.ndarray) -> None:
        """Index the pairs that start at some places. Entries are never removed, but checked when their turn comes."""
        keys = _pack_pair_keys(self._tokens[places], self._tokens[self._next[places]])
        rows = self._merges.pairs.searchsorted(keys)
        is_merge = self._merges.pairs[rows] == keys
        entries = np.sort(
            self._merges.pair_ids[rows[is_merge]] << 32 | places[is_merge]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        places = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(places)])
        ):
            if rank not in self._index:
                heapq.heappush(self._pending, rank)
            self._index[rank].append(places[start:stop])

    def _take_places(self, rank: int) -> np.ndarray:
        """Where a merge applies now, in ascending order."""
        (left, right), places = self._merges.parts[rank], np.sort(
            np.concatenate(self._index.pop(rank))
        )
        places = places[
            (self._tokens[places] == left) & (self._tokens[self._next[places]] == right)
        ]
        if left == right and len(places):
            # In a row of equal tokens the pairs overlap, and every second one from the left is merged.
            numbers = np.arange(len(places))
            overlaps = np.append(False, self._next[places[:-1]] == places[1:])
            is_taken = (
                numbers - np.maximum.accumulate(np.where(overlaps, 0, numbers))
            ) % 2 == 0
        else:
            is_taken = slice(None)
        if self._merges.is_late[rank]:
            # The token may open a merge of lower rank, which must come before its own next place in the word. That
            # cannot happen in a vocabulary whose ranks are the order of its training.
            is_taken = np.diff(self._gaps.searchsorted(places), prepend=0) > 0
            self._note_pairs(places[~is_taken])
        return places[is_taken]

    def _merge(self, rank: int, places: np.ndarray) -> None:
        absorbed = self._next[places]
        following = self._next[absorbed]
        self._tokens[places], self._tokens[absorbed] = rank, _NO_TOKEN
        self._next[places], self._previous[following] = following, places
        preceding = self._previous[places]
        is_apart = np.append(True, preceding[1:] != places[:-1])
        self._note_pairs(np.concatenate([preceding[is_apart], places]))

    def finish(self) -> Lists:
        """Apply every merge that comes to apply, and return the ids of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            if len(places := self._take_places(rank)):
                self._merge(rank, places)
        return Lists(self._tokens, self._gaps).where(self._tokens != _NO_TOKEN)


def encode_words(words: pa.Array, merges: Merges) -> pa.ListArray:
    """The ids of each word. One that is a token gets just that id, even if no merges lead to it."""
    whole = (
        pc.index_in(words.cast(pa.binary()), merges.spellings)
        .fill_null(_NO_TOKEN)
        .to_numpy()
    )
    is_token = whole != _NO_TOKEN
    merged = _MergeState(pc.if_else(is_token, "", words), merges).finish()
    ids = np.insert(merged.values, merged.bounds[:-1][is_token], whole[is_token])
    return Lists.of_lengths(ids, merged.lengths + is_token).to_arrow()


@cache
def _get_tiktoken_unknown_chars() -> frozenset[str]:
    """The letters and numbers that ``regex`` knows, but the older Unicode tables of the tiktoken library do not."""
    pattern = r"[\p{L}\p{N}]+"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    known = "".join(regex.findall(pattern, "".join(map(chr, range(sys.maxunicode)))))
    probe = tiktoken.Encoding(
        "classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    return frozenset(known) - frozenset(probe.decode(probe.encode_ordinary(known)))


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """A function for the matches of a pattern, in which characters too new for tiktoken count as symbols, as there."""
    compiled = regex.compile(pattern)
    too_new = _get_tiktoken_unknown_chars()
    if compiled.groups:
        raise ValueError("a split pattern has no capturing groups")

    def split(text: str) -> list[str]:
        if text.isascii() or too_new.isdisjoint(text):
            return compiled.findall(text, concurrent=False)
        masked = "".join(
            "\N{REPLACEMENT CHARACTER}" if character in too_new else character
            for character in text
        )
        return [
            text[found.start() : found.end()] for found in compiled.finditer(masked)
        ]

    return split


def _encode_block(
    block: list[pa.Array], split: Callable[[str], list[str]], merges: Merges
) -> Iterator[pa.ListArray]:
    """The ids of the texts in each slice of a block, from one replay over the distinct words of them all."""
    counts, words = [], []
    for texts in block:
        matches = list(map(split, texts.to_pylist()))
        counts.append(np.array(list(map(len, matches))))
        words.append(
            pa.array(
                list(chain.from_iterable(matches)), pa.string()
            ).dictionary_encode()
        )
    coded = pa.chunked_array(words).unify_dictionaries().chunks
    word_ids = encode_words(coded[0].dictionary, merges)
    for lengths, part in zip(counts, coded, strict=True):
        yield Lists.of_lengths(part.indices.to_numpy(), lengths).expand(
            word_ids
        ).to_arrow()


def _map_token_ids(
    finish: Callable[[pa.ListArray], pa.Array],
    result_type: str,
    merges: Merges,
    pattern: str,
    replay_bytes: int,
) -> Column:
    """One value per text, which ``finish`` makes from the ids of a slice of texts."""
    split = _make_pretokenizer(pattern)

    def replay_merges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in group_into_blocks(
            (texts[part] for texts in batches for part in slice_texts(texts)),
            replay_bytes,
        ):
            yield from map(finish, _encode_block(block, split, merges))
            pa.default_memory_pool().release_unused()

    # Marked as changeable, the encoding is not run again for every Python function that reads its result.
    return arrow_udf(replay_merges, result_type).asNondeterministic()(sanitize_text())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = RANK_FILE_PATTERN,
    replay_bytes: int = MERGE_BLOCK_BYTES,
) -> DataFrame:
    """Add ``ids``: the tokens of each match of ``pattern`` in ``text``, by a rank file and without special tokens.

    The ids are those of the tiktoken library, and do not depend on ``replay_bytes`` or on how rows are partitioned.

    A null or empty text has no ids, and bytes that are not UTF-8 read as U+FFFD. Texts and words of any length are
    encoded in full. Null ids and repeated rows pass through, a column named ``ids`` is replaced, and an empty table
    stays empty.
    """
    ids = _map_token_ids(
        lambda lists: lists,
        "array<int>",
        _load_merges(vocabulary),
        pattern,
        replay_bytes,
    )
    return docs.withColumn("ids", ids)


def _decode_slice(lists: pa.ListArray, spellings: pa.Array) -> pa.Array:
    ids = Lists.of_lengths(
        lists.flatten().fill_null(-1).to_numpy(),
        lists.value_lengths().fill_null(0).to_numpy(),
    )
    tokens = spellings.take(
        pa.array(ids.values, mask=(ids.values < 0) | (ids.values >= len(spellings)))
    )
    content = text_bytes(tokens)
    decoded = as_binary(Lists(content.values, content.bounds[ids.bounds]))
    is_known = ids.totals(tokens.is_null().to_numpy(zero_copy_only=False)) == 0
    return pc.if_else(pc.and_(lists.is_valid(), is_known), decoded, None)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for. Ids cut from a longer list may end inside a character.

    It is null if the list is null, or holds a null or an id that the vocabulary lacks, and empty for an empty list.
    Lists of any length are decoded in full. Other columns and repeated rows pass through, a column named ``decoded``
    is replaced, and an empty table stays empty.
    """
    spellings = _load_merges(vocabulary).spellings

    @arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        parts = slice_by_size(
            lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        )
        return pa.concat_arrays(
            [_decode_slice(lists[part], spellings) for part in parts]
        )

    return rows.withColumn("decoded", decoded("ids"))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = RANK_FILE_PATTERN,
    replay_bytes: int = MERGE_BLOCK_BYTES,
) -> DataFrame:
    """``encode`` and ``decode`` in one pass, to prove that a corpus loses nothing on its way into a token file.

    Adds the struct ``tokens``, or replaces it. It has the ``packed_ids``, as little-endian unsigned 32-bit numbers, and
    the bytes that are ``decoded`` from them. Odd rows give what those two functions say.
    """
    merges = _load_merges(vocabulary)

    def pack_and_decode(lists: pa.ListArray) -> pa.Array:
        ids, bounds = Lists.of_arrow(lists)
        packed = as_binary(Lists(ids.astype("<u4").view(np.uint8), 4 * bounds))
        return pa.StructArray.from_arrays(
            [packed, _decode_slice(lists, merges.spellings)], ["packed_ids", "decoded"]
        )

    tokens = _map_token_ids(
        pack_and_decode,
        "packed_ids binary, decoded binary",
        merges,
        pattern,
        replay_bytes,
    )
    return docs.withColumn("tokens", tokens)
