"""Test that BPE encoding produces the same token IDs as tiktoken and that decoding restores the text."""

import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
import tiktoken

from tendermill.llm.byte_pairs import (
    Merges,
    decode,
    encode,
    encode_words,
    encode_and_decode,
)
from tendermill.llm.queries import byte_pair_round_trips
from tendermill.llm.vocabularies import (
    BYTE_BPE,
    MULTILINGUAL_BPE,
    RANK_FILE_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from tests.comparing import get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    read_parquet_rows,
    collect_sorted_tuples,
)

_SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
_TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'",
    "'s",
    "'ll",
    "'S",
    "the",
    "aaa",
    "é",
    "é",
    "中文",
    "😀",
    "12",
    "½",
    "==",
]


def _make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = RANK_FILE_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def byte_bpe():
    return read_vocabulary(BYTE_BPE)


@pytest.mark.parametrize(
    ("file_name", "replay_bytes"), [(BYTE_BPE, 1), (MULTILINGUAL_BPE, 1 << 20)]
)
def test_edge_case_strings_match_tiktoken(spark, file_name, replay_bytes):
    rng = random.Random(1)
    vocabulary = read_vocabulary(file_name)
    texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000, 7)])
    texts += [
        "".join(f" {char}'s{char}1" for char in batch)
        for batch in itertools.batched(characters, 500)
    ]
    encoded_df = encode(
        documents(spark, enumerate(texts)), vocabulary, replay_bytes=replay_bytes
    )
    actual = decode(encoded_df, vocabulary).toArrow().sort_by("doc_id")
    assert actual["ids"].to_pylist() == _make_tiktoken_encoding(
        parse_ranks(vocabulary.content)
    ).encode_ordinary_batch(texts)
    assert actual["decoded"].to_pylist() == [text.encode() for text in texts]


def test_arbitrary_merge_ranks_match_tiktoken():
    """With random ranks, a token may outrank its own parts, and some tokens are unreachable by merging."""
    rng = random.Random(2)
    tokens = [
        bytes(symbols)
        for length in (2, 3, 4, 5)
        for symbols in itertools.product(b"ab", repeat=length)
    ]
    words = [
        "".join(symbols)
        for length in range(1, 10)
        for symbols in itertools.product("ab", repeat=length)
    ]
    for _ in range(150):
        ranks = _SINGLE_BYTE_RANKS | dict(
            zip(rng.sample(tokens, rng.randint(0, 40)), itertools.count(256, 2))
        )
        expected = list(map(_make_tiktoken_encoding(ranks).encode_ordinary, words))
        assert (
            encode_words(pa.array(words), Merges.of_ranks(ranks)).to_pylist()
            == expected
        )


def test_very_long_words_match_tiktoken(byte_bpe):
    ranks = parse_ranks(byte_bpe.content)
    words = [
        "a" * 400_001,
        "=" * 299_999,
        "the" * 100_000,
        "".join(random.Random(3).choices("etaoin", k=10**5)),
    ]
    expected = list(map(_make_tiktoken_encoding(ranks, r"\S+").encode_ordinary, words))
    assert encode_words(pa.array(words), Merges.of_ranks(ranks)).to_pylist() == expected


def test_stored_documents_round_trip(spark, stored_dir, byte_bpe):
    reference_encoding = _make_tiktoken_encoding(parse_ranks(byte_bpe.content))
    expected = []
    for row in read_parquet_rows(stored_dir):
        ids = reference_encoding.encode_ordinary(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = byte_pair_round_trips(spark, stored_dir)
    assert collect_sorted_tuples(result_df, *result_df.columns) == sort_rows(expected)
    assert (
        get_executed_plan(result_df).split("Initial Plan")[0].count("replay_merges(")
        == 1
    )


def test_edge_case_rows_round_trip(spark, byte_bpe):
    docs_df = make_edge_case_documents(spark).selectExpr(
        "*", "'extra' AS ids", "'extra' AS decoded"
    )
    reference_encoding = _make_tiktoken_encoding(parse_ranks(byte_bpe.content))
    result_df = decode(encode(docs_df, byte_bpe), byte_bpe)
    assert result_df.columns == docs_df.columns
    expected = [
        (
            doc_id,
            text,
            reference_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "ids", "decoded"
    ) == sort_rows(expected)
    expected_packed = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), decoded)
        for doc_id, _, ids, decoded in expected
    ]
    assert collect_sorted_tuples(
        encode_and_decode(docs_df, byte_bpe), "doc_id", "tokens.*"
    ) == sort_rows(expected_packed)
    assert collect_sorted_tuples(
        encode(documents(spark, [(1, None)]), byte_bpe), "ids"
    ) == [([],)]
    assert decode(encode(docs_df.limit(0), byte_bpe), byte_bpe).count() == 0


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(
    spark, byte_bpe
):
    id_lists = [
        None,
        [],
        [15496, None],
        [15496, -1],
        [15496, 50256],
        [15496, 995],
        [47249],
    ]
    result_df = decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "row int, ids array<int>"
        ).coalesce(1),
        byte_bpe,
    )
    assert [row.decoded for row in result_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"Hello world",
        b"\xf0\x9f\x98",
    ]


def test_rejects_unsupported_vocabularies_and_patterns(spark, word_bpe, byte_bpe):
    with pytest.raises(ValueError, match="rank file"):
        encode(documents(spark, []), word_bpe)
    with pytest.raises(ValueError, match="capturing"):
        encode(documents(spark, []), byte_bpe, pattern="(a)|b")
    with pytest.raises(ValueError, match="every byte"):
        Merges.of_ranks({b"a": 0})
