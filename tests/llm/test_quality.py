"""Test that quality metrics match reference counts and that per-language bounds separate junk from prose."""

import math
import random
import statistics
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, explode, lit

from tendermill.llm import quality, queries
from tendermill.llm.vocabularies import PIECE_BPE, read_vocabulary
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    read_parquet_rows,
    make_text,
    collect_sorted_tuples,
    split_words,
)


@pytest.fixture(scope="module")
def pieces():
    return read_vocabulary(PIECE_BPE)


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    has_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        has_failed,
    )


def test_base_counts_match_reference_for_edge_cases_and_thresholds(spark, pieces):
    def make_partly_repeated_text(num_unique_words):
        return " ".join(
            [f"r{n % 15}" for n in range(30)]
            + [f"w{n}" for n in range(num_unique_words)]
        )

    texts = ["a a a a", "a b c\n \na b c\na b c \n \n<#>"]
    texts += [
        make_text(1, 49),
        make_text(1, 50),
        make_partly_repeated_text(30),
        make_partly_repeated_text(29),
    ]
    rows = list(enumerate(texts, 10))
    evaluated_df = quality.evaluate_quality(
        make_edge_case_documents(spark, rows), [pieces]
    )
    expected = [
        (doc_id, *reference_base_counts(text)) for doc_id, text in EDGE_CASE_ROWS + rows
    ]
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert [reference_base_counts(text)[-1] for text in texts[2:]] == [
        True,
        False,
        False,
        True,
    ]
    assert evaluated_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_fertility_metrics_match_sentencepiece(spark, pieces):
    text = "the cat and the other cat \U00013000 sat"
    model = sentencepiece.SentencePieceProcessor(model_proto=pieces.content)
    ids = model.encode(text)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    num_chars = len(text.replace(" ", ""))
    num_byte_fallbacks = sum(map(model.is_byte, ids))
    [metrics] = collect_sorted_tuples(
        quality.measure_quality(documents(spark, [(1, text)]), [pieces]),
        *quality.METRIC_COLUMNS,
    )
    assert metrics == pytest.approx(
        (
            num_chars / len(ids),
            num_byte_fallbacks / len(ids),
            entropy / math.log2(len(ids)),
        )
    )


def test_bounds_are_fitted_per_script_and_robust_to_duplicate_spam(spark, pieces):
    rng = random.Random(1)
    to_greek = str.maketrans("abdefghiklmnoprstuvwz", "αβδεφγηικλμνοπρστυψωζ")
    rows = [(n, make_text(n, 150)) for n in range(30)] + [
        (n, make_text(n, 150).translate(to_greek)) for n in range(30, 50)
    ]
    # Synthetic data: spam with few distinct tokens, and prose corrupted with rare characters.
    spam = " ".join(
        f"{number:09b}".replace("0", "x.").replace("1", "z.") for number in range(100)
    )
    garbled = " ".join(
        word + chr(0x13000 + rng.randrange(1000))
        for word in make_text("garbled", 150).split()
    )
    rows += [(50, garbled), *((n, spam) for n in range(100, 200))]
    results = (
        quality.evaluate_quality(documents(spark, rows), [pieces])
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in results)
    assert [(row.language, row.kept) for row in results[:50]] == [
        ("Latin", True)
    ] * 30 + [("Greek", True)] * 20
    assert {"chars_per_token", "byte_fallback_share"} <= set(results[50].outside_bands)
    assert [
        "token_entropy" in row.outside_bands and not row.kept for row in results[51:]
    ] == [True] * 100

    mislabelled_df = documents(spark, rows[:31]).withColumn("lang", lit("en"))
    assert collect_sorted_tuples(
        quality.evaluate_quality(mislabelled_df, [pieces]).where("NOT kept"), "doc_id"
    ) == [(30,)]


def reference_band(values, config, metric):
    def compute_bounds(sample):
        median = statistics.median_low(sample)
        half_width = max(
            config.spread * statistics.median_low(abs(x - median) for x in sample),
            config.least_reach[metric],
        )
        return median - half_width, median + half_width

    low, high = compute_bounds(values)
    return compute_bounds([value for value in values if low <= value <= high])


def test_bounds_and_filter_results_match_reference_medians(spark):
    rng = random.Random(1)
    config = quality.QualityConfig()
    rows = [
        {
            "doc_id": n,
            "language": f"lang{n % 2}",
            "base_failed": n % 9 == 0,
            **dict.fromkeys(quality.COUNT_COLUMNS, n),
        }
        | {
            name: round(rng.gauss(n % 2, 0.5) * rng.choice((1, 1, 1, 4)), 3)
            for name in quality.METRIC_COLUMNS
        }
        | {"signature": [rng.getrandbits(31) for _ in range(32)]}
        for n in range(400)
    ]
    expected = []
    for language_rows in (rows[::2], rows[1::2]):
        passing_rows = [row for row in language_rows if not row["base_failed"]]
        bounds = {
            name: reference_band([row[name] for row in passing_rows], config, name)
            for name in quality.METRIC_COLUMNS
        }
        for row in language_rows:
            out_of_bounds = [
                name
                for name, (low, high) in bounds.items()
                if not low <= row[name] <= high
            ]
            expected.append(
                (
                    row["doc_id"],
                    out_of_bounds,
                    not (out_of_bounds or row["base_failed"]),
                )
            )
    metrics_df = spark.createDataFrame(rows)
    evaluated_df = quality.apply_quality_bounds(
        metrics_df, quality.fit_quality_bounds(metrics_df, config)
    )
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", "outside_bands", "kept"
    ) == sort_rows(expected)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300


def make_junk_words(seed, length):
    # Synthetic data: prose with a run of symbols after every word.
    rng = random.Random(str(seed))
    return [word + 3 * rng.choice("#*$%&") for word in make_text(seed, length).split()]


def make_near_duplicates(words, count):
    """Yield copies of the text, each with two words replaced."""
    rng = random.Random(1)
    for copy_index in range(count):
        replacements = dict(
            zip(
                rng.sample(range(len(words)), 2),
                make_text(f"copy {copy_index}", 2).split(),
            )
        )
        yield " ".join(
            replacements.get(position, word) for position, word in enumerate(words)
        )


@pytest.mark.parametrize("length, copies", [(150, 30), (50, 600)])
def test_rejects_near_duplicate_junk_even_when_it_is_the_majority(
    spark, pieces, length, copies
):
    # Synthetic data: prose with a rare character after every word.
    garbled = [
        word + chr(0x13000 + position)
        for position, word in enumerate(make_text("garbled", length).split())
    ]
    texts = [
        *(make_text(n, 150) for n in range(60)),
        *make_near_duplicates(garbled, copies),
    ]
    results = (
        quality.evaluate_quality(documents(spark, enumerate(texts)), [pieces])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in results] == [(False, True)] * 60 + [
        (False, False)
    ] * copies


def test_rejects_distinct_junk_making_up_a_third_of_a_language(spark, pieces):
    texts = [make_text(n, 150) for n in range(60)] + [
        " ".join(make_junk_words(n, 150)) for n in range(60, 90)
    ]
    results = (
        quality.evaluate_quality(documents(spark, enumerate(texts)), [pieces])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in results] == [(False, True)] * 60 + [
        (False, False)
    ] * 30


def test_deduplicates_per_language_and_keeps_documents_sharing_only_a_footer(
    spark, pieces
):
    texts = [f"{make_text(n, 100)} {make_text('footer', 60)}" for n in range(50)]
    texts += make_near_duplicates(make_junk_words("junk", 150), 200)
    docs = documents(spark, enumerate(texts)).withColumn(
        "lang", explode(lit(["de", "en"]))
    )
    deduplicated_df = quality._drop_near_duplicates(
        quality.measure_quality(docs, [pieces]), quality.QualityConfig()
    )
    expected = {
        (language, length): count
        for language in ("de", "en")
        for length, count in ((160, 50), (150, 1))
    }
    assert (
        Counter(collect_sorted_tuples(deduplicated_df, "language", "n_words"))
        == expected
    )


def test_empty_input_returns_no_rows(spark, pieces):
    assert quality.evaluate_quality(documents(spark, []), [pieces]).collect() == []


def test_stored_quality_results_agree_with_held_out_labels(spark, stored_dir):
    evaluated_df = queries.quality_verdicts(spark, stored_dir)
    expected = [
        (row["doc_id"], *reference_base_counts(row["text"]))
        for row in read_parquet_rows(stored_dir)
    ]
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    labelled_df = evaluated_df.where("NOT base_failed").join(
        queries.read_input(spark, stored_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.25
