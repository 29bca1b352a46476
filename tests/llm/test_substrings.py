"""Anchor-based substring deduplication removes exactly the same words as brute-force n-gram counting."""

import random
import re
from collections import Counter

import pytest

from tendermill.llm import queries, sql, substrings
from tendermill.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    make_words,
    query_duckdb_corpus,
    make_text,
    collect_sorted_tuples,
    split_words,
)


def reference_substring_dedup(rows, width):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if ngram_counts[tuple(words[i : i + width])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_dedup_results(deduped_df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize(
    ("width", "alphabet", "fan_out"), [(1, 3000, 100), (4, 9, 100), (11, 2, 3)]
)
def test_matches_reference_on_random_texts_with_many_repeats(
    spark, monkeypatch, width, alphabet, fan_out
):
    monkeypatch.setattr(substrings, "MAX_FAN_OUT", fan_out)
    rng = random.Random(width)
    rows = [
        (n, " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randint(0, 40))))
        for n in range(60)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), width, bucket_text_bytes=300
    )
    expected = sort_rows(reference_substring_dedup(rows, width))
    assert collect_dedup_results(deduped_df) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_detects_repeat_at_every_alignment_but_not_below_min_length(spark):
    rows = [
        (
            length,
            " ".join(
                [
                    *[f"<{side}"] * (padding + 1),
                    *make_words((length, shift), length),
                    f"{side}>",
                ]
            ),
        )
        for length in (34, 35)
        for shift in range(19)
        for side, padding in enumerate((shift, 5 * shift % 19))
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), 35)
    assert (
        collect_sorted_tuples(deduped_df, "doc_id", "n_removed")
        == [(34, 0)] * 38 + [(35, 35)] * 38
    )


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, " x\ta b c d  y\n\nz a b c"), (2, "b\nc d"), (3, "A b c")]
    deduped_rows = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    actual = [(row.text, list(map(tuple, row.removed_spans))) for row in deduped_rows]
    assert actual == [(" x\ty\n\nz ", [(1, 4), (7, 3)]), ("", [(0, 3)]), ("A b c", [])]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, " ".join(make_words("very long", 120_000)[-40:])),
        (10, "again " * 50_000),
    ]
    deduped_df = remove_repeated_passages(
        make_edge_case_documents(spark, extra_rows), 35
    ).cache()
    assert collect_dedup_results(deduped_df) == sort_rows(
        reference_substring_dedup(EDGE_CASE_ROWS + extra_rows, 35)
    )
    assert collect_sorted_tuples(
        deduped_df.where("doc_id <= 3"), "text", "hits"
    ) == sort_rows((text, "extra") for _, text in EDGE_CASE_ROWS[:3])
    deduped_df.unpersist()


def test_passage_shared_by_many_documents_avoids_pair_explosion(spark):
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", f"id || ' {make_text('shared', 36)} ' || id AS text"
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs, 35).groupBy("n_removed").count(), "*"
    ) == [(36, 50_000)]


def test_texts_are_shuffled_only_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents(spark, [(1, "x y a b c"), (2, "a b c e")]).write.parquet(
        str(tmp_path / "documents")
    )
    deduped_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents")), 3
    )
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#", get_executed_plan(deduped_df)
    )


@pytest.mark.parametrize("tasks", [5, 10])
def test_partition_count_scales_with_text_size_and_exchange_is_reused(
    spark, configure, tmp_path, tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (doc_id, f"{doc_id:02} a b c {doc_id:02}")
        for doc_id in range(tasks * substrings.BUCKETS_PER_TASK)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    plan = get_executed_plan(
        remove_repeated_passages(docs, 3, bucket_text_bytes=len(rows[0][1]))
    )
    assert set(
        re.findall(r"hashpartitioning\((?:bucket|key_|cast).*?, (\d+)\)", plan)
    ) == {str(tasks)}
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, []), 35).collect() == []


def test_matches_reference_sql_on_stored_documents(spark, stored_dir):
    expected = query_duckdb_corpus(sql.REPEATED_PASSAGE_REMOVALS, stored_dir)
    assert_same_rows(queries.repeated_passage_removals(spark, stored_dir), expected)
