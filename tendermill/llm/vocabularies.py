"""Loaders and encoders for public tokenizer files, which are read on the driver and sent to executors with tasks."""

import base64
import os
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tendermill.llm.words import Lists, WordCache, Words, split_words

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BPE = "byte_bpe_multi_50k.tiktoken"

MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern for tiktoken rank files, which do not store one themselves.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_BATCH_SIZE = 128

_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^[{_LATIN1_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
# The plain-word fast path is enabled for a vocabulary only if it matches the library's token ids on these words.
_SAMPLE_WORDS = ["a", "Plain", "WORDS,", _LATIN1_LETTERS + _TRAILING_PUNCTUATION]


def byte_symbols() -> list[str]:
    """Return the byte-level BPE symbols for bytes 0-255: printable bytes map to themselves, the rest to U+0100 on."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte != 0x20 and chr(byte).isprintable() else next(substitutes))
        for byte in range(256)
    ]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a tiktoken rank file, in which each line holds a Base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def _is_partial_utf8(token: bytes) -> bool:
    return token.decode(errors="ignore").encode() != token


class Encoder:
    """Base class for tokenizers used inside a task. Does not add special tokens, pad or truncate."""

    # The prefix of a word in running text, and whether a text's ids are simply the concatenated ids of its words.
    word_prefix = ""
    ignores_spacing = False

    def __init__(self) -> None:
        self._memo = WordCache(self._encode_words)

    def encode(self, strings: list[str]) -> list[list[int]]:
        """Return the underlying library's token ids for each string."""
        raise NotImplementedError

    def fragments(self) -> np.ndarray:
        """Return a mask of the token ids that represent raw bytes because the vocabulary lacks the full character."""
        raise NotImplementedError

    def _encode_all(self, strings: list[str]) -> pa.ListArray:
        ids_type = pa.list_(pa.int32())
        chunks = [
            pa.array(self.encode(list(batch)), ids_type)
            for batch in batched(strings, _ENCODE_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, ids_type).combine_chunks()

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return self._encode_all([self.word_prefix + word for word in words])

    def word_ids(self, words: Words) -> Lists:
        """Return the token ids of each text's words, encoding each distinct word separately and only once."""
        return words.codes.expand(self._memo.lists_of(words.spellings))

    def text_ids(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text, exactly as the library encodes the whole text."""
        if self.ignores_spacing:
            return self.word_ids(split_words(texts))
        return Lists.of_arrow(self._encode_all(texts.to_pylist()))


class _PlainWordEncoder:
    """Fast path that applies only the BPE merges to words matching ``_PLAIN_WORD_PATTERN``.

    The library's normalization and pre-tokenization cost twice as much as the merges. A plain word splits into its
    lowercased letters and optional trailing punctuation, and each part's last token has the end-of-word suffix.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._merges = tokenizers.Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        tokens = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        self._ends_word = pc.ends_with(
            tokens, tokenizer.model.end_of_word_suffix
        ).to_numpy(zero_copy_only=False)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        letters = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        parts = pc.binary_join_element_wise(
            pc.utf8_lower(letters), pc.utf8_ltrim(words, _LATIN1_LETTERS), " "
        )
        texts = map(
            " ".join, batched(parts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._merges.encode_batch_fast([text])[0].ids for text in texts
            ),
            "i4",
        )
        last_part_indices = (
            np.cumsum(1 + pc.not_equal(letters, words).to_numpy(zero_copy_only=False))
            - 1
        )
        return Lists(
            ids,
            np.append(0, np.flatnonzero(self._ends_word[ids])[last_part_indices] + 1),
        ).to_arrow()


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        # Spark allocates one core per task, so stop the library from starting a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.ignores_spacing = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self.word_prefix = "" if self.ignores_spacing else " "
        if self.ignores_spacing:
            fast_encoder = _PlainWordEncoder(self._tokenizer)
            if fast_encoder(pa.array(_SAMPLE_WORDS)).to_pylist() == self.encode(
                _SAMPLE_WORDS
            ):
                self._memo = WordCache(partial(self._encode_mixed, fast_encoder))

    def _encode_mixed(
        self, fast_encoder: _PlainWordEncoder, words: list[str]
    ) -> pa.ListArray:
        word_array = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(word_array, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._encode_words(word_array.filter(~is_plain).to_pylist()),
            fast_encoder(word_array.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def fragments(self) -> np.ndarray:
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array(
            [
                _is_partial_utf8(
                    bytes(symbol_to_byte.get(symbol, 0) for symbol in token)
                )
                for token in tokens
            ]
        )


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, strings: list[str]) -> list[list[int]]:
        return self._model.encode(strings, num_threads=1)

    def fragments(self) -> np.ndarray:
        return np.array(
            [
                self._model.is_byte(i) or self._model.is_unknown(i)
                for i in range(len(self._model))
            ]
        )


class _TiktokenEncoder(Encoder):
    word_prefix = " "

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._ranks = parse_ranks(content)
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(string) for string in strings]

    def fragments(self) -> np.ndarray:
        ids = [rank for token, rank in self._ranks.items() if _is_partial_utf8(token)]
        return np.isin(np.arange(self._encoding.n_vocab), ids)


_ENCODERS = {
    ".json": _JsonEncoder,
    ".model": _SentencePieceEncoder,
    ".tiktoken": _TiktokenEncoder,
}


class Vocabulary(NamedTuple):
    """The content of a ``tokenizers`` (.json), ``sentencepiece`` (.model) or ``tiktoken`` (.tiktoken) file."""

    suffix: str
    content: bytes

    def encoder(self) -> Encoder:
        return _ENCODERS[self.suffix](self.content)


def read_vocabulary(file_name: str, folder: str | None = None) -> Vocabulary:
    """Read a tokenizer file of at most ``MAX_FILE_BYTES`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path} is none of {', '.join(_ENCODERS)}")
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return Vocabulary(path.suffix, path.read_bytes())
