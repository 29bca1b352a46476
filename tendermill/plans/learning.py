"""Machine learning plans. Forecast models train on bids that closed before July 2025 and score the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date

from tendermill.models import (
    column_fields,
    families,
    forecasts,
    outliers,
    segments,
    suggestions,
)
from tendermill.models.training import TRAINING_CUTOFF
from tendermill.operators.buyers import OFFICE_KEY
from tendermill.operators.details import table_columns
from tendermill.operators.pricing import PRICE_INPUTS
from tendermill.operators.shaping import cast_decimals_to_double
from tendermill.plans.inputs import load_curated, load_curated_bids
from tendermill.schemas import EVALUATIONS, LISTINGS, RESULTS
from tendermill.sources.flat_files import write_flat
from tendermill.sources.pages import PANELS_EXTRACTOR, filter_pages_by_kind, parse_pages
from tendermill.sources.tables import read_table, write_table
from tendermill.workspace import materialize, new_temp_path

_LISTING_FEATURE_COLUMNS = (
    "item_category",
    "items_count",
    "ministry",
    "department",
    "quantity",
    "start_date",
    "end_date",
)


def win_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each participant's win probability from past results and its competitors, to surface unlikely winners."""
    return forecasts.predict_win_probabilities(
        load_curated_bids(spark, data_dir, LISTINGS, "end_date"),
        load_curated(spark, data_dir, EVALUATIONS, "awarded_flag"),
        output_dir or new_temp_path(spark, "win-model"),
    )


def low_participation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk of a bid getting fewer than three quotes from its listing, so the buyer can act in time."""
    return forecasts.predict_participation_risk(
        load_curated_bids(spark, data_dir, LISTINGS, *_LISTING_FEATURE_COLUMNS),
        load_curated(spark, data_dir, EVALUATIONS, *PRICE_INPUTS),
        output_dir or new_temp_path(spark, "participation-model"),
    )


def award_value_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each bid's actual award value and the value predicted from its listing, which rarely states one."""
    predictions = forecasts.predict_award_values(
        load_curated_bids(spark, data_dir, LISTINGS, *_LISTING_FEATURE_COLUMNS),
        load_curated_bids(spark, data_dir, RESULTS, "awarded_value"),
        output_dir or new_temp_path(spark, "value-model"),
    )
    return cast_decimals_to_double(predictions)


def vendor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster regular vendors into five behavioural segments, and write each segment's size and centroid."""
    evaluations = load_curated(
        spark, data_dir, EVALUATIONS, "financially_qualified", "awarded_flag"
    )
    segmented = segments.with_segments(segments.vendor_behaviour(evaluations))
    write_table(
        segments.segment_profiles(segmented),
        output_dir or new_temp_path(spark, "segments"),
        "segments",
    )
    return segmented.drop("point")


def bid_outlier_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank evaluated bids by outlier score on participation, prices and timing, with the top contributing feature."""
    features = materialize(
        outliers.bid_features(
            load_curated_bids(spark, data_dir, LISTINGS, "start_date", "end_date"),
            load_curated_bids(spark, data_dir, RESULTS, "awarded_value"),
            load_curated(spark, data_dir, EVALUATIONS, *PRICE_INPUTS),
        )
    )
    target_dir = output_dir or new_temp_path(spark, "outliers")
    feature_profile = write_table(
        outliers.trait_profile(features), target_dir, "trait_profile"
    )
    return cast_decimals_to_double(outliers.outlier_scores(features, feature_profile))


def category_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each free-text category to a product family, using its full text rather than its first words."""
    return families.category_families(
        load_curated(spark, data_dir, LISTINGS, "item_category")
    )


def suggest_new_vendors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten vendors per office, and write them with the hit rate (the share that later bid uninvited)."""
    target_dir = output_dir or new_temp_path(spark, "suggestions")
    results = load_curated_bids(spark, data_dir, RESULTS, *OFFICE_KEY, "end_date")
    recommendations = suggestions.suggest_vendors(
        results, load_curated(spark, data_dir, EVALUATIONS)
    )
    written = write_table(recommendations, target_dir, "suggested_vendors")
    write_flat(suggestions.hit_rate(written), target_dir, "quality", "json")
    return written


def infer_column_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the field of each newer or unlabelled table column from its cell values, ignoring its header."""
    target_dir = output_dir or new_temp_path(spark, "column-model")
    pages = parse_pages(
        filter_pages_by_kind(read_table(spark, data_dir, "portal_pages"), "detail"),
        PANELS_EXTRACTOR,
    )
    is_training = isnotnull("field_name") & (to_date("captured_at") < TRAINING_CUTOFF)
    columns = materialize(
        table_columns(pages, read_table(spark, data_dir, "header_synonyms"))
    )
    model = write_table(
        column_fields.fit_field_model(columns.where(is_training)), target_dir, "model"
    )
    predictions = materialize(
        column_fields.predict_fields(
            columns.where(~is_training).drop("captured_at"), model
        )
    )
    write_flat(
        column_fields.evaluate_field_predictions(predictions),
        target_dir,
        "quality",
        "json",
    )
    return predictions
