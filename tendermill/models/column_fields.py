"""Predict a table column's field from its cell values alone, for columns whose header matches no synonym.

A column's features are the shapes and words of its cells, each weighted by the fraction of cells that have it. Each
panel has its own naive Bayes model, stored as a table of sums. A few mislabelled columns only dilute the evidence.
All sums are over integers, so the same input gives the same predictions on any cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    xxhash64,
)

from tendermill.functions.text import first_line
from tendermill.operators.joins import lookup
from tendermill.operators.shaping import alias_columns, union_by_name

COLUMN_KEY = ("page_id", "panel", "column_no")

# Features are hashed into this many buckets, which bounds the model size without dropping any.
NUM_HASH_FEATURES = 1 << 18

# Fractions and logarithms are stored as fixed-point integers with this scale.
_FIXED_POINT_SCALE = 1_000_000
# Additive smoothing: the fraction of a field's columns assumed to have a feature, on top of those observed.
_SMOOTHING = 0.001
# Sentinel feature present in every column, so its weight counts a field's columns.
_ANY_COLUMN = -1


def _cell_features(cell: Column) -> Column:
    """Return a cell's hashed features: its first line's shape, with and without digit counts, and all its words."""
    shape = regexp_replace(
        regexp_replace(first_line(cell), r"[\p{L}\p{M}]+", "a"), r"\p{Nd}", "9"
    )
    words = regexp_extract_all(
        lower(cell), lit(r"[\p{L}\p{M}]+|[^\p{L}\p{M}\p{Nd}\s]"), 0
    )
    shapes = array(
        concat(lit("shape "), shape),
        concat(lit("outline "), regexp_replace(shape, "9+", "9")),
    )
    return array_distinct(
        transform(
            concat(shapes, words),
            lambda feature: pmod(xxhash64(feature), NUM_HASH_FEATURES),
        )
    )


def _explode_features(columns_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per cell and feature (``trait``), with the cell's fraction of its column as ``weight``."""
    weight = ceil(_FIXED_POINT_SCALE / size("cells")).alias("weight")
    cells = columns_df.select(*passthrough_cols, weight, explode("cells").alias("cell"))
    return cells.select(
        *passthrough_cols, "weight", explode(_cell_features(col("cell"))).alias("trait")
    )


def fit_field_model(columns_df: DataFrame) -> DataFrame:
    """Fit on ``cells`` labelled by ``field_name``, returning each ``trait``'s ``weight`` per panel and ``field``."""
    labelled_df = columns_df.withColumnRenamed("field_name", "field")
    counts = labelled_df.select(
        "panel",
        "field",
        *alias_columns(weight=lit(_FIXED_POINT_SCALE), trait=lit(_ANY_COLUMN)),
    )
    features = union_by_name([_explode_features(labelled_df, "panel", "field"), counts])
    return features.groupBy("panel", "field", "trait").agg(
        F.sum("weight").alias("weight")
    )


def predict_fields(columns_df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``cells`` with the most likely ``predicted_field`` and its ``confidence``, null for unseen panels."""
    field_counts = model.where(col("trait") == _ANY_COLUMN).selectExpr(
        "panel", "field", "weight AS columns"
    )
    evidence = F.round(
        _FIXED_POINT_SCALE * log1p(col("weight") / col("columns") / _SMOOTHING)
    ).cast("long")
    evidence_df = lookup(model, field_counts, ["panel", "field"]).select(
        "panel", "trait", "field", evidence.alias("evidence")
    )

    features = (
        _explode_features(columns_df, *COLUMN_KEY)
        .groupBy(*COLUMN_KEY, "trait")
        .agg(F.sum("weight").alias("weight"))
    )
    # Add the sentinel feature with zero weight so that every field in the panel gets a score without favouring any.
    sentinel_df = columns_df.select(
        *COLUMN_KEY, *alias_columns(trait=lit(_ANY_COLUMN), weight=lit(0))
    )
    matched = lookup(
        union_by_name([features, sentinel_df]), evidence_df, ["panel", "trait"]
    ).groupBy(*COLUMN_KEY, "field")
    scores = matched.agg(
        (
            F.sum(col("weight").cast("decimal(18)") * col("evidence"))
            / _FIXED_POINT_SCALE**2
        ).alias("score")
    )

    column_window = Window.partitionBy(*COLUMN_KEY)
    odds = scores.withColumn(
        "odds",
        F.round(
            _FIXED_POINT_SCALE * exp(col("score") - F.max("score").over(column_window))
        ),
    )
    prediction_aggs = alias_columns(
        predicted_field=F.min(struct(-col("score"), "field"))["field"],
        confidence=_FIXED_POINT_SCALE / F.sum("odds"),
    )
    return columns_df.drop("cells").join(
        odds.groupBy(*COLUMN_KEY).agg(*prediction_aggs), list(COLUMN_KEY), "left"
    )


def evaluate_field_predictions(predictions: DataFrame) -> DataFrame:
    """Return the scored column count, agreement rate and mean confidence per panel and header-derived field."""
    by_field = predictions.where("field_name IS NOT NULL").groupBy(
        "panel", "field_name"
    )
    is_match = col("predicted_field").eqNullSafe(col("field_name")).cast("int")
    return by_field.agg(
        *alias_columns(
            scored_columns=count("*"),
            agreement=avg(is_match),
            confidence=avg("confidence"),
        )
    )
