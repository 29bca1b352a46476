"""Prefix token counts match the result of tokenizing each prefix independently."""

import random

import pytest

from tendermill.llm import queries, token_counts
from tendermill.llm.vocabularies import PIECE_BPE, read_vocabulary
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    read_parquet_rows,
    make_text,
    collect_sorted_tuples,
)

# Synthetic edge cases for an incremental tokenizer: contractions, combining marks that compose or reorder, characters
# that lowercase or normalize to two code points, special tokens, repeated letters and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *"' re ll s R a aaaa the ing İ Σ ß 1 23 ! ... = 中文 😀 <| <|endoftext|>".split(),
    *"̸̣́̂각क़  \x85\x1c\x00\n e",
]


def test_prefix_counts_match_encoding_each_prefix(spark, word_bpe, library_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(1500)
    ]
    texts += [
        make_text(1, 60),
        "a" * 600,
        "ab" * 300 + "'",
        "!" * 600,
        " " * 50 + "a",
        "e" + "́" * 80,
    ]
    for row in token_counts.with_prefix_counts(
        documents(spark, enumerate(texts)), word_bpe
    ).collect():
        assert row.prefix_tokens == [
            len(library_ids(row.text[: end + 1])) for end in range(len(row.text))
        ], row.text


def test_prefix_lookup_and_truncation_use_stored_counts(
    spark, word_bpe, library_ids, tmp_path
):
    text = "internationalization, antidisestablishmentarianism"
    token_counts.with_prefix_counts(
        documents(spark, [(1, text)]), word_bpe
    ).write.parquet(str(tmp_path / "counted"))
    limits_df = spark.read.parquet(str(tmp_path / "counted")).selectExpr(
        "*", "explode(sequence(0, 60)) AS n"
    )
    counts = [len(library_ids(text[:end])) for end in range(61)]
    assert counts != sorted(counts)
    assert dict(
        limits_df.select("n", token_counts.tokens_in_prefix(limits_df.n)).collect()
    ) == dict(enumerate(counts))
    for row in token_counts.truncate_to_token_budget(limits_df, limits_df.n).collect():
        assert (
            row.text
            == text[: max(end for end, count in enumerate(counts) if count <= row.n)]
        )
        assert row.prefix_tokens == counts[1 : len(row.text) + 1]


def test_counts_all_tokens_in_edge_case_rows_and_text_without_whitespace(
    spark, word_bpe, library_ids
):
    no_whitespace_rows = [(9, make_text("unbroken", 30_000).replace(" ", ""))]
    counts_df = token_counts.with_prefix_counts(
        make_edge_case_documents(spark, no_whitespace_rows), word_bpe
    )
    expected = [
        (doc_id, len(library_ids(text)), "extra")
        for doc_id, text in EDGE_CASE_ROWS + no_whitespace_rows
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", token_counts.token_count(), "key"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert (
        token_counts.with_prefix_counts(documents(spark, []), word_bpe).collect() == []
    )


def test_rejects_vocabulary_without_end_of_word_markers(spark):
    with pytest.raises(ValueError, match="word ends"):
        token_counts.with_prefix_counts(
            documents(spark, []), read_vocabulary(PIECE_BPE)
        )


def test_stored_document_counts_match_reference_tokenizer(
    spark, stored_dir, library_ids
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(stored_dir)}
    rows = queries.document_token_counts(spark, stored_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(library_ids(text)),
            prefix_length < len(text),
        )
        assert not over_limit or len(library_ids(text[:prefix_length])) <= 2048 < len(
            library_ids(text[: prefix_length + 1])
        )
