"""Vectorized text operations match their pure Python equivalents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.llm import corpus, words
from tendermill.llm.vocabularies import (
    MULTILINGUAL_BPE,
    PIECE_BPE,
    WORD_BPE,
    read_vocabulary,
)
from tests.llm.made_up import split_words

texts_strategy = st.lists(
    st.text(st.sampled_from("ab é\n\t\x0b\x1c\x85 \x00"), max_size=12), max_size=6
)


def spelled(tokenized: words.Words) -> list[list[str]]:
    return [
        [tokenized.spellings[code].as_py() for code in codes]
        for codes in tokenized.codes.to_arrow().to_pylist()
    ]


@settings(database=None, deadline=None)
@given(texts_strategy)
def test_split_words_splits_only_on_ascii_whitespace(strings):
    sliced = pa.array(["passed over", *strings], pa.string())[1:]
    assert spelled(words.split_words(sliced)) == [split_words(text) for text in strings]


def test_split_terms_ignores_case_punctuation_and_character_width():
    terms = words.split_terms(pa.array(["Ｔhe CAT's—hat, (the) 中文!", "?!"]))
    assert spelled(terms) == [["the", "cat", "s", "hat", "the", "中", "文"], []]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 8))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, width):
    hashes = words.rolling_hashes(
        words.splitmix64(np.array(values, np.uint64) + 1), width
    ).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert [hashes.index(window_hash) for window_hash in hashes] == [
        windows.index(window) for window in windows
    ]


def test_factorize_rows_distinguishes_rows_too_wide_for_one_integer():
    rows = np.array([[2**30] * 5, [0] + [2**30] * 4, [2**30] * 5, [2**30] * 4 + [0]])
    assert words.factorize_rows(rows.T).tolist() == [0, 1, 0, 2]


@pytest.mark.parametrize(
    ("memo_bytes", "computed"), [(1000, "a bb ccc"), (0, "a bb ccc a")]
)
def test_word_cache_computes_each_word_once_while_under_capacity(
    monkeypatch, memo_bytes, computed
):
    monkeypatch.setattr(words, "_MEMO_BYTES", memo_bytes)
    cache_misses = []
    cache = words.WordCache(
        lambda new_words: cache_misses.extend(new_words)
        or pa.array([[len(word)] for word in new_words], pa.list_(pa.int8()))
    )
    assert cache.lists_of(pa.array(["a", "bb"])).to_pylist() == [[1], [2]]
    assert cache.lists_of(pa.array(["ccc", "a"])).to_pylist() == [[3], [1]]
    assert cache_misses == computed.split()


def test_slices_cover_each_text_once_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(corpus, "SLICE_BYTES", 4)
    strings = pa.array(["ab", "", "cd", "a long one", "e", ""])
    batches = [
        strings[batch_slice].to_pylist() for batch_slice in corpus.slice_texts(strings)
    ]
    assert batches == [["ab", "", "cd"], ["a long one"], ["e", ""]]


def test_invalid_utf8_is_passed_to_tasks_as_replacement_characters(spark):
    # Synthetic input: Spark accepts this string even though it is invalid UTF-8.
    corrupt_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert (
        corrupt_df.select(
            corpus.map_texts(lambda: lambda batch: batch, "string")
        ).first()[0]
        == "a�b"
    )


@pytest.mark.parametrize(
    "name", [WORD_BPE, PIECE_BPE, MULTILINGUAL_BPE, "byte_bpe_50k.json"]
)
def test_each_vocabulary_type_matches_library_ids_and_flags_byte_fragments(name):
    encoder = read_vocabulary(name).encoder()
    strings = ["Plain  words, plain words", "", "\U00013000"]
    assert encoder.text_ids(pa.array(strings)).to_arrow().to_pylist() == encoder.encode(
        strings
    )
    assert [encoder.fragments()[ids].any() for ids in encoder.encode(strings)] == [
        False,
        False,
        True,
    ]


def test_per_word_encoding_matches_full_text_encoding(word_bpe, library_ids):
    rng = random.Random(1)
    fragments = [
        *map(chr, range(32, 256)),
        *"abetAE.,! " * 30,
        "'s",
        "<|endoftext|>",
        "\u0301",
        "İ",
    ]
    strings = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    assert word_bpe.encoder().text_ids(
        pa.array(strings)
    ).to_arrow().to_pylist() == list(map(library_ids, strings))


def test_rejects_unknown_vocabulary_type(tmp_path):
    with pytest.raises(ValueError, match="none of"):
        read_vocabulary("merges.txt", str(tmp_path))
