"""Fit a generalized linear model on older bids, save it, and score newer bids with the saved model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    to_date,
    transform,
    xxhash64,
)

from tendermill.operators.shaping import union_by_name
from tendermill.sources.flat_files import write_flat
from tendermill.workspace import materialize

# Models are trained on bids that closed before this date and score the rest.
TRAINING_CUTOFF = date(2025, 7, 1)

NUM_TERM_BUCKETS = 1 << 20

# Summation order across tasks is nondeterministic, so features and predictions are rounded for reproducible scores.
_SCORE_DECIMALS = 6


_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for predicting ``label`` from numeric columns and, with ``uses_text``, the hashed ``terms``.

    Each term has its own coefficient; its feature value is its count divided by that of the row's most frequent term.
    ``shrinkage`` is the L2 regularization strength, expressed as an equivalent number of training examples.
    """

    family: str
    numbers: Sequence[str]
    shrinkage: float
    uses_text: bool = False


def hashed_terms(texts: Column) -> Column:
    """Hash each string into one of ``NUM_TERM_BUCKETS`` buckets, which bounds model size without dropping any term."""
    return transform(
        texts, lambda text: pmod(xxhash64(text), NUM_TERM_BUCKETS).cast("string")
    )


def is_training(cutoff: date) -> Column:
    """Return whether an example's bid closed before the cutoff."""
    return to_date("end_date") < cutoff


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort rows based only on the data, so that model fitting is reproducible on any cluster."""
    num_partitions = _MIN_PARTITIONS + df.count() // _ROWS_PER_PARTITION
    return materialize(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def _build_feature_stages(examples: DataFrame, spec: ModelSpec) -> list[Transformer]:
    if not spec.uses_text:
        return [VectorAssembler(inputCols=list(spec.numbers), outputCol="features")]
    # Only observed hash buckets get a coefficient, which keeps the solver's vectors short for small vocabularies.
    vocabulary = sorted(
        term for (term,) in examples.select(explode("terms")).distinct().collect()
    )
    return [
        CountVectorizerModel.from_vocabulary(
            vocabulary or [""], inputCol="terms", outputCol="term_counts"
        ),
        Normalizer(inputCol="term_counts", outputCol="term_shares", p=math.inf),
        VectorAssembler(inputCols=[*spec.numbers, "term_shares"], outputCol="features"),
    ]


def _with_pseudo_examples(vectors: DataFrame) -> DataFrame:
    """Add weights and a low-weight zero vector for each label, so that empty or single-class data can be fitted."""
    num_features = vectors.schema["features"].metadata["ml_attr"]["num_attrs"]
    pseudo_examples = vectors.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.001D AS weight"
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_features))
    return union_by_name(
        [
            vectors.selectExpr("label", "1D AS weight", "features"),
            pseudo_examples.withColumn("features", zero_vector),
        ]
    )


def _fit(training: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit with L-BFGS on sparse vectors, so that cost scales with term occurrences rather than vocabulary size."""
    feature_stages = _build_feature_stages(training, spec)
    input_cols = ["label", *spec.numbers, *(["terms"] if spec.uses_text else [])]
    vectors = _with_pseudo_examples(
        PipelineModel(feature_stages).transform(
            repartition_deterministically(training.select(*input_cols), input_cols)
        )
    )
    params = {
        "weightCol": "weight",
        "standardization": False,
        "regParam": spec.shrinkage / (training.count() + 1),
    }
    if spec.family == "binomial":
        return PipelineModel(
            [*feature_stages, LogisticRegression(**params).fit(vectors)]
        )
    return PipelineModel(
        [*feature_stages, LinearRegression(solver="l-bfgs", **params).fit(vectors)]
    )


def _evaluate_model(
    scored: DataFrame, training: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Compare the model's error on the scored rows with that of a constant baseline from the training rows."""
    if spec.family == "binomial":
        auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
            scored
        )
        metrics = scored.withColumn(
            "constant", training.agg(avg("label")).scalar()
        ).selectExpr(
            "count(*) AS scored_rows",
            "avg(pow(label - prediction, 2)) AS mean_squared_error",
            "avg(pow(label - constant, 2)) AS constant_mean_squared_error",
        )
        return metrics.withColumn("area_under_roc", lit(auc))
    return scored.withColumn(
        "constant", training.agg(percentile_approx("label", 0.5)).scalar()
    ).selectExpr(
        "count(*) AS scored_rows",
        "avg(abs(label - prediction)) AS mean_absolute_error",
        "avg(abs(label - constant)) AS constant_mean_absolute_error",
    )


def train_and_score(
    examples: DataFrame, spec: ModelSpec, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the examples from ``cutoff`` onward with a ``prediction``; save the model and its metrics to ``folder``."""
    examples = materialize(
        examples.withColumns(
            {name: F.round(name, _SCORE_DECIMALS) for name in spec.numbers}
        )
    )
    training = examples.where(is_training(cutoff))
    model_path = f"{folder}/model"
    _fit(training, spec).write().overwrite().save(model_path)
    predictions = PipelineModel.load(model_path).transform(
        examples.where(~is_training(cutoff))
    )
    passthrough_cols = [
        name for name in examples.columns if name not in (*spec.numbers, "terms")
    ]
    prediction = (
        vector_to_array(col("probability"))[1]
        if spec.family == "binomial"
        else col("prediction")
    )
    scored = materialize(
        predictions.select(
            *passthrough_cols, F.round(prediction, _SCORE_DECIMALS).alias("prediction")
        )
    )
    write_flat(_evaluate_model(scored, training, spec), folder, "quality", "json")
    return scored
