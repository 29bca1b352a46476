"""Toxicity scoring with an ordinal regression on hashed terms and word stems.

Each feature value is the square root of its relative term frequency, which makes long and short texts comparable.
Weights are non-negative, so harmless words can dilute an insult but never cancel it. A text also scores at least as
high as its most toxic sliding window, which limits that dilution.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, xxhash64

from tendermill.llm.corpus import map_texts
from tendermill.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from tendermill.llm.words import Lists, Words, split_terms
from tendermill.workspace import stage

FEATURE_BITS = 21
STEM_LENGTHS = (3, 5, 7)
MAX_GRADES = 100

# With grades 0 and 1, this threshold treats a false negative as three times as costly as a false positive.
TOXICITY_THRESHOLD = 0.25

# Shorter windows improve recall on long texts but produce more false positives.
WINDOW_TERMS = 384

_BLOCK_ROWS = 1000


class ToxicityModel(NamedTuple):
    """The non-zero features and their weights, the grades in ascending order, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _hash_term_features(terms: Words) -> Lists:
    """Return the hashed features of each distinct term: the term itself and each stem it is long enough to have."""
    lengths = pc.utf8_length(terms.spellings).to_numpy()
    hashes = [terms.spelling_hashes()]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.spellings, 0, length).dictionary_encode()
        hashes.append(
            Words(stems.dictionary, terms.codes).spelling_hashes(seed=length)[
                stems.indices.to_numpy()
            ]
        )
    has_feature = lengths[:, None] >= (0, *STEM_LENGTHS)
    features = np.stack(hashes, axis=1)[has_feature] >> 64 - FEATURE_BITS
    return Lists.of_lengths(features.astype(np.int32), has_feature.sum(axis=1))


def _term_frequency_features(terms: Words, term_features: Lists) -> SparseRows:
    occurrences = terms.codes.expand(term_features.to_arrow())
    packed_keys, counts = np.unique(
        occurrences.owners() << FEATURE_BITS | occurrences.values, return_counts=True
    )
    rows, features = np.divmod(packed_keys, 1 << FEATURE_BITS)
    return SparseRows(rows, features, np.sqrt(counts / terms.codes.lengths[rows]))


def _featurize_texts(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    rows, features, values = _term_frequency_features(terms, _hash_term_features(terms))
    lists = [
        Lists.of_owners(column, rows, len(texts))
        for column in (features.astype("i4"), values.astype("f4"))
    ]
    return pa.StructArray.from_arrays(
        [column.to_arrow() for column in lists], ["features", "values"]
    )


def _training_sample(
    docs: DataFrame, labelled_df: DataFrame, grade_counts: dict[int, int], max_rows: int
) -> DataFrame:
    """Featurize a hash-based sample that is balanced across grades. The ``turn`` column holds the sampling order."""
    grade_count = create_map(
        *(lit(part) for entry in grade_counts.items() for part in entry)
    )[col("grade")]
    sample_order = (F.abs(xxhash64("doc_id").cast("double")) * grade_count).alias(
        "turn"
    )
    sampled_labels = (
        labelled_df.select("doc_id", "grade", sample_order)
        .orderBy("turn")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated_df = texts.groupBy("turn", "grade").agg(F.max("text").alias("text"))
    features = map_texts(
        lambda: _featurize_texts, "features array<int>, values array<float>"
    ).alias("found")
    return stage(
        deduplicated_df.select("turn", "grade", features).select(
            "turn", "grade", "found.*"
        ),
        "toxicity-sample",
    )


def _limit_sample_entries(sample: DataFrame, max_entries: int) -> DataFrame:
    """Keep the first rows in sampling order that fit within ``max_entries`` feature values, and at least one row."""
    row_sizes = sorted(sample.select("turn", F.size("features")).collect())
    num_rows = sum(
        entries <= max_entries for entries in accumulate(size for _, size in row_sizes)
    )
    return sample.where(col("turn") <= row_sizes[max(num_rows, 1) - 1].turn)


def _fit(
    sample: DataFrame, grade_counts: dict[int, int], penalty: float
) -> ToxicityModel:
    """Fit on a bounded sample in a single task and collect only the model to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_grades, blocks = [], []
        for block in (
            batch[i : i + _BLOCK_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BLOCK_ROWS)
        ):
            features = Lists.of_arrow(block["features"])
            values = Lists.of_arrow(block["values"])
            rows = (len(sample_grades) + features.owners()).astype(np.int32)
            blocks.append(SparseRows(rows, features.values, values.values))
            sample_grades += block["grade"].to_pylist()
        grades, ranks, sample_counts = np.unique(
            sample_grades, return_inverse=True, return_counts=True
        )
        raw_weights = (
            np.array([grade_counts[grade] for grade in grades]) / sample_counts
        )[ranks]
        sample_weights = raw_weights / raw_weights.sum()
        weights, thresholds = fit_ordinal(
            blocks, 1 << FEATURE_BITS, ranks, sample_weights, penalty / len(ranks)
        )
        model = ToxicityModel(
            np.flatnonzero(weights), weights[weights > 0], grades, thresholds
        )
        yield pa.record_batch(
            {name: [value] for name, value in model._asdict().items()}
        )

    schema = "features array<long>, weights array<double>, grades array<long>, thresholds array<double>"
    [model_row] = (
        sample.coalesce(1)
        .sortWithinPartitions("turn")
        .mapInArrow(fit_partition, schema)
        .collect()
    )
    return ToxicityModel(*map(np.array, model_row, (int, float, int, float)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_entries: int = 10_000_000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``grade``); a higher grade is more severe.

    Spark samples and featurizes at most ``max_rows`` documents with at most ``max_entries`` feature values (12 bytes
    each), then fits the model in a single task. Rare grades are oversampled and reweighted to their true frequency.
    ``penalty`` is the regularization cost per unit of weight, relative to the loss of one sampled document.

    Labels with a null id, a null grade or no matching document are ignored. Duplicate ids resolve to the highest grade
    and the last text in sort order. With a single grade the model always predicts it; with no grades it predicts 0.
    """
    max_grades_df = (
        labels.groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
        .dropna()
    )
    labelled_df = stage(
        max_grades_df.join(docs.select("doc_id").distinct(), "doc_id"),
        "toxicity-labels",
    )
    grade_counts = dict(
        sorted(labelled_df.groupBy("grade").count().take(MAX_GRADES + 1))
    )
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"an ordinal model takes at most {MAX_GRADES} grades")
    if len(grade_counts) < 2:
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros(0),
            np.array(list(grade_counts) or [0]),
            np.zeros(0),
        )

    return _fit(
        _limit_sample_entries(
            _training_sample(docs, labelled_df, grade_counts, max_rows), max_entries
        ),
        grade_counts,
        penalty,
    )


def _add_sliding_windows(terms: Lists) -> tuple[Lists, np.ndarray]:
    """Return the texts followed by half-overlapping windows over the long ones, plus each list's source text index."""
    stride, sizes = WINDOW_TERMS // 2, terms.lengths
    windows = Lists.of_ranges(
        np.zeros_like(sizes), np.where(sizes > WINDOW_TERMS, (sizes - 1) // stride, 0)
    )
    text_indices = windows.owners()
    starts = terms.bounds[text_indices] + np.minimum(
        windows.values * stride, sizes[text_indices] - WINDOW_TERMS
    )
    positions = Lists.of_ranges(
        np.append(terms.bounds[:-1], starts),
        np.append(sizes, np.full(len(starts), WINDOW_TERMS)),
    )
    return Lists(terms.values[positions.values], positions.bounds), np.append(
        np.arange(len(sizes)), text_indices
    )


def _prediction_column(model: ToxicityModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        features = _hash_term_features(terms)
        active_features = features.where(
            np.isin(features.values, model.features, kind="table")
        )
        weight_indices = Lists(
            np.searchsorted(model.features, active_features.values),
            active_features.bounds,
        )
        (windows, text_indices), scores = _add_sliding_windows(terms.codes), np.zeros(
            len(texts)
        )
        feature_matrix = _term_frequency_features(
            Words(terms.spellings, windows), weight_indices
        )
        np.maximum.at(
            scores, text_indices, feature_matrix.times(model.weights, len(text_indices))
        )
        probs = exceedance_probabilities(scores[:, None], model.thresholds)
        expected = model.grades[0] + probs @ np.diff(model.grades)
        median = model.grades[(probs > 0.5).sum(axis=1)]
        return pa.StructArray.from_arrays(
            [expected, median], ["expected_severity", "predicted_grade"]
        )

    return map_texts(lambda: predict, "expected_severity double, predicted_grade long")


def with_severity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``expected_severity``, the median ``predicted_grade``, and a ``toxic`` flag for severity >= ``threshold``.

    Each row gets the maximum score over its whole text and every window of ``WINDOW_TERMS`` terms. Rows are scored
    independently, so null ids and duplicate rows pass through. Null or empty text gets the model's lowest severity.
    Existing columns with these three names are replaced, and empty input yields empty output.
    """
    prediction = _prediction_column(model)
    columns = {
        name: prediction[name] for name in ("expected_severity", "predicted_grade")
    }
    return docs.withColumns(
        columns | {"toxic": prediction["expected_severity"] >= threshold}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``with_severity`` would flag as toxic, leaving the others unchanged."""
    return docs.where(_prediction_column(model)["expected_severity"] < threshold)
