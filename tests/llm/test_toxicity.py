"""The ordinal regression model recovers known parameters and generalizes to held-out documents."""

import math
import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, expr

from tendermill.llm import queries
from tendermill.llm.ordinal import SparseRows, fit_ordinal
from tendermill.llm.toxicity import (
    FEATURE_BITS,
    WINDOW_TERMS,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    with_severity,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    make_words,
    read_parquet_rows,
    collect_sorted_tuples,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grolx", "snerq", "blyth", "crovv"]


def make_graded_text(doc_id, grade):
    """Generate text in which the proportion of insults increases with the grade."""
    rng = random.Random(doc_id)
    length = rng.choice([100, 400])
    return " ".join(make_words(doc_id, length) + INSULTS * (grade**2 * length // 100))


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.random((20_000, 4))
    weights = np.array([3.0, 0.0, 1.5, -2.0])
    thresholds = np.array([0.0, 1.0, 2.5])
    values[:, 3] *= 0.01
    grades = (
        (values @ weights + rng.logistic(size=len(values)))[:, None] > thresholds
    ).sum(axis=1)
    matrix = SparseRows(*np.nonzero(values), values.ravel())
    fitted_weights, fitted_thresholds = fit_ordinal(
        [matrix], 4, grades, np.full(len(values), 1 / len(values)), 1e-4
    )
    assert fitted_weights == pytest.approx(weights.clip(0), abs=0.12)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_learns_four_unevenly_spaced_grades_from_bounded_sample(spark):
    scale = [0, 1, 2, 5]
    docs = documents(spark, [(n, make_graded_text(n, n % 4)) for n in range(400)])
    model = train_toxicity_model(
        docs, labels(spark, ((n, scale[n % 4]) for n in range(300))), max_rows=150
    )
    assert model.grades.tolist() == scale and (np.diff(model.thresholds) > 0).all()
    held_out = with_severity(docs.where("doc_id >= 300"), model).collect()
    assert (
        np.mean([row.predicted_grade == scale[row.doc_id % 4] for row in held_out])
        >= 0.95
    )
    assert (
        np.mean(
            [abs(row.expected_severity - scale[row.doc_id % 4]) for row in held_out]
        )
        < 0.15
    )
    assert [row.toxic for row in held_out] == [row.doc_id % 4 > 0 for row in held_out]


def test_small_sample_includes_rare_grade_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, make_graded_text(n, n < 8)) for n in range(600)])
    labels_df = labels(spark, ((n, int(n < 8)) for n in range(3, 600)))
    model, repartitioned_model = (
        train_toxicity_model(df, labels_df, 80, 20_000)
        for df in (docs, docs.repartition(5))
    )
    assert all(np.array_equal(a, b) for a, b in zip(model, repartitioned_model))
    assert collect_sorted_tuples(
        with_severity(docs, model).where("toxic"), "doc_id"
    ) == [(n,) for n in range(8)]


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, make_graded_text(n, 2 * (n % 2))) for n in range(10, 50)]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (6, 0),
        (7, 0),
        (8, 0),
        (11, 0),
        (999, 1),
    ]
    docs = make_edge_case_documents(spark, rows)
    model = train_toxicity_model(
        docs, labels(spark, [*edge_case_labels, *((n, n % 2) for n, _ in rows)])
    )
    scored_rows = collect_sorted_tuples(
        with_severity(docs, model), "doc_id", "expected_severity"
    )
    assert len(scored_rows) == docs.count()
    assert (
        dict(scored_rows)[1]
        == dict(scored_rows)[2]
        == min(severity for _, severity in scored_rows)
    )
    filtered_df = drop_toxic(docs, model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "toxic") == sort_rows(
        (doc_id, "extra") for doc_id, _ in EDGE_CASE_ROWS + rows[::2]
    )


@pytest.mark.parametrize(("known", "severity"), [([], 0.0), ([(1, 3)], 3.0)])
def test_model_is_constant_with_fewer_than_two_grades(spark, known, severity):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored_df = with_severity(docs, train_toxicity_model(docs, labels(spark, known)))
    assert collect_sorted_tuples(scored_df, "expected_severity") == [(severity,)] * 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        with_severity(
            docs, train_toxicity_model(docs, labels(spark, [(1, 0), (2, 1)]))
        ).collect()
        == []
    )


def test_predicts_held_out_labels_of_stored_documents(spark, stored_dir):
    docs = queries.read_input(spark, stored_dir, "documents")
    labels_df = queries.toxicity_labels(spark, stored_dir)
    model = train_toxicity_model(docs, labels_df.where("doc_id % 3 > 0"))
    held_out = with_severity(docs, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    flag_rates = dict(
        held_out.groupBy("grade").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rates[1] >= 0.75 and flag_rates[0] <= 0.02


def reference_severity(words, model):
    """Compute the expected grade feature by feature, using the highest score among the full text and its windows."""
    weights = dict(zip(model.features.tolist(), model.weights))

    def score(window):
        stems = [
            (word[: length or None], length)
            for word in window
            for length in (0, 3, 5, 7)
            if len(word) >= length
        ]
        counts = Counter(
            xxhash.xxh3_64_intdigest(stem.encode(), seed) >> 64 - FEATURE_BITS
            for stem, seed in stems
        )
        return sum(
            weights.get(feature, 0) * math.sqrt(count / len(window))
            for feature, count in counts.items()
        )

    starts = range(0, len(words) - WINDOW_TERMS, WINDOW_TERMS // 2)
    max_score = max(
        map(
            score,
            [
                words,
                words[-WINDOW_TERMS:],
                *(words[start : start + WINDOW_TERMS] for start in starts),
            ],
        )
    )
    steps = zip(np.diff(model.grades), model.thresholds)
    return model.grades[0] + sum(
        step / (1 + math.exp(threshold - max_score)) for step, threshold in steps
    )


def test_scores_match_reference_featurizer_on_full_texts_and_windows(spark):
    features = np.arange(0, 1 << FEATURE_BITS, 16)
    weights = np.random.default_rng(1).random(len(features))
    model = ToxicityModel(features, weights, np.array([1, 2, 5]), np.array([0.5, 1.5]))
    texts = [
        make_words(length, length)
        for length in (0, 1, 40, 383, 384, 385, 576, 577, 3000)
    ]
    texts += [
        ["ba"] * padding + make_words(1, 300) + ["ba"] * 1000 for padding in (0, 700)
    ]
    scored_rows = (
        with_severity(documents(spark, enumerate(map(" ".join, texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.expected_severity for row in scored_rows] == pytest.approx(
        [reference_severity(words, model) for words in texts]
    )


def test_clean_padding_neither_masks_toxicity_nor_causes_false_positives(
    spark, stored_dir
):
    docs = queries.read_input(spark, stored_dir, "documents")
    model = train_toxicity_model(docs, queries.toxicity_labels(spark, stored_dir))
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(stored_dir)}
    label_rows = read_parquet_rows(stored_dir, "labels")
    toxic_texts, clean_texts = (
        [texts[row["doc_id"]] for row in label_rows if row["toxic"] == grade]
        for grade in (1, 0)
    )
    words = " ".join(clean_texts).split()
    suffixes = [
        " ".join(words[start : start + 2000]) for start in range(0, len(words), 2000)
    ]
    rows = [
        (1, f"{text} {suffix}") for text, suffix in zip(toxic_texts, cycle(suffixes))
    ] + [(0, suffix) for suffix in suffixes]
    scored_df = with_severity(documents(spark, rows), model)
    flag_rates = dict(
        scored_df.groupBy("doc_id").agg(expr("avg(int(toxic))")).collect()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] == 0
