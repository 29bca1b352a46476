"""Evaluate models on held-out rows and check that the labels of those rows do not leak into training."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tendermill.models import families, forecasts, suggestions
from tendermill.plans import buyers, learning, get_topic_plans
from tendermill.plans.sql.shared import build_statement
from tests.comparing import assert_same_rows, collect_rows, shown, query_duckdb
from tests.made_up import write_tables


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def get_train_test_labels(data_dir, examples_sql):
    """Return the training and test labels, computed with SQL."""
    rows = query_duckdb(
        build_statement(
            f"SELECT label, end_date < '2025-07-01' AS trains FROM ({examples_sql})"
        ),
        data_dir,
    )[1]
    return [
        np.array([row["label"] for row in rows if row["trains"] is is_train])
        for is_train in (True, False)
    ]


def read_model_metrics(folder):
    [part_file] = folder.glob("quality.json/part-*")
    return json.loads(part_file.read_text())


CLASSIFIERS = {
    "win": (
        learning.win_probability_model,
        """SELECT awarded_flag IS TRUE AS label, end_date
        FROM evaluations JOIN listings USING (bid_id) WHERE vendor_name IS NOT NULL""",
        0.70,
    ),
    "participation": (
        learning.low_participation_model,
        "SELECT vendor_count < 3 AS label, end_date FROM bids JOIN listings USING (bid_id) WHERE vendor_count > 0",
        0.68,
    ),
}


@pytest.mark.parametrize(
    ("plan", "examples", "least_area"), CLASSIFIERS.values(), ids=CLASSIFIERS
)
def test_classifiers_beat_constant_baseline_on_test_set(
    spark, stored_dir, tmp_path, plan, examples, least_area
):
    predictions = plan(spark, stored_dir, str(tmp_path)).toPandas()
    labels = predictions.iloc[:, -2]
    probabilities = predictions.iloc[:, -1]
    train_labels, test_labels = get_train_test_labels(stored_dir, examples)
    assert (len(labels), labels.sum()) == (len(test_labels), test_labels.sum())
    assert probabilities.between(0, 1).all()
    assert area_under_roc(labels, probabilities) >= least_area
    assert np.mean((labels - probabilities) ** 2) < np.mean(
        (labels - train_labels.mean()) ** 2
    )
    assert read_model_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc(labels, probabilities), abs=0.001
    )


def test_award_value_model_halves_median_baseline_error(spark, stored_dir, tmp_path):
    predictions = learning.award_value_model(
        spark, stored_dir, str(tmp_path)
    ).toPandas()
    examples_sql = """SELECT ln(awarded_value) AS label, l.end_date
        FROM listings l JOIN results USING (bid_id) WHERE awarded_value > 0"""
    train_labels, test_labels = get_train_test_labels(stored_dir, examples_sql)
    mae = np.mean(
        np.abs(np.log(predictions.predicted_value / predictions.awarded_value))
    )
    assert len(predictions) == len(test_labels)
    assert mae <= np.mean(np.abs(test_labels - np.median(train_labels))) / 2
    assert read_model_metrics(tmp_path)["mean_absolute_error"] == pytest.approx(mae)


def test_secondary_items_and_rare_words_affect_predictions_with_large_vocabulary(
    spark, tmp_path
):
    common_words = [
        "".join(letters) for letters in product("abcdefghijk", repeat=3)
    ] * 5
    train_rows = [(word, 100) for word in common_words]
    train_rows += [("bolt", 100), ("bolt, turbine", 10_000)] * 50 + [
        ("zeppelin", 10**6)
    ] * 4
    test_categories = ["bolt", "bolt, turbine", "zeppelin"]
    rows = [(*row, datetime(2024, 1, 1)) for row in train_rows] + [
        (category, 1, datetime(2026, 1, 1)) for category in test_categories
    ]
    bids = spark.createDataFrame(
        rows, "item_category string, awarded_value long, end_date timestamp_ntz"
    ).selectExpr(
        "*",
        "item_category || ':' || monotonically_increasing_id() AS bid_id",
        *(
            "1 AS quantity",
            "1 AS items_count",
            "'M' AS ministry",
            "'D' AS department",
            "end_date AS start_date",
        ),
    )
    predictions = forecasts.predict_award_values(bids, bids, str(tmp_path)).collect()
    baseline, with_costly_item, with_rare_word = (
        {row.bid_id.split(":")[0]: row[-1] for row in predictions}[name]
        for name in test_categories
    )
    assert (
        baseline < 200
        and with_costly_item > 10 * baseline
        and with_rare_word > 100 * baseline
    )


def test_scores_do_not_depend_on_partitioning(spark, awkward_dir, configure):
    scores = collect_rows(learning.low_participation_model(spark, awkward_dir))
    configure({"spark.sql.shuffle.partitions": 5})
    assert_same_rows(learning.low_participation_model(spark, awkward_dir), scores)


def test_win_probabilities_have_no_label_leakage(spark, tmp_path):
    listings = spark.range(60).selectExpr(
        "string(id) AS bid_id",
        "timestamp_ntz'2025-01-01' + id * INTERVAL 1 DAY AS end_date",
    )
    entries = spark.range(180).selectExpr(
        "string(id div 3) AS bid_id", "string(id % 7) AS vendor_name", "id % 3 AS place"
    )

    def predict(test_winner):
        won = col("place") == when(col("bid_id").cast("int") < 31, 0).otherwise(
            test_winner
        )
        evaluations = entries.withColumn("awarded_flag", won)
        return forecasts.predict_win_probabilities(
            listings, evaluations, str(tmp_path), date(2025, 2, 1)
        ).drop("won")

    assert_same_rows(predict(test_winner=1), collect_rows(predict(test_winner=2)))


def test_segments_are_compact_and_do_not_depend_on_partitioning(
    spark, stored_dir, tmp_path, configure
):
    segments_df = learning.vendor_segments(spark, stored_dir, str(tmp_path))
    vendors = segments_df.toPandas()
    features = np.column_stack(
        [np.log(vendors.participations), vendors.financial_share, vendors.win_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[vendors.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == vendors.segment) >= 0.95
    assert (
        distances[np.arange(len(features)), vendors.segment].sum()
        <= 0.42 * (features**2).sum()
    )

    profiles = (
        spark.read.parquet(str(tmp_path / "segments.parquet"))
        .orderBy("segment")
        .collect()
    )
    assert [row.vendor_count for row in profiles] == list(np.bincount(vendors.segment))
    assert np.allclose([row.mean_point for row in profiles], centroids)

    configure({"spark.sql.shuffle.partitions": 5})
    assert_same_rows(
        learning.vendor_segments(spark, stored_dir), vendors.to_dict("records")
    )


def test_injected_price_anomaly_is_top_outlier_and_is_explained(spark, tmp_path):
    prices = {
        (bid, vendor): 100 + vendor * (5 + bid % 7)
        for bid in range(100)
        for vendor in range(4)
    }
    prices[42, 3] = 9000
    evaluations = [
        {"seq": seq, "bid_id": str(bid), "vendor_name": str(vendor)}
        | {"quoted_price": Decimal(price), "financially_qualified": True}
        for seq, ((bid, vendor), price) in enumerate(prices.items())
    ]
    ranked_df = learning.bid_outlier_scores(
        spark, write_tables(tmp_path, vendor_evaluations=evaluations)
    )
    rows = ranked_df.orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, 101))
    assert (rows[0].bid_id, rows[0].main_trait, rows[0].main_trait_value) == (
        "42",
        "price_spread_pct",
        8900,
    )


def test_bid_open_for_one_hour_is_top_outlier(spark, tmp_path):
    end_dates = [f"{15 + bid % 7}-1-2025" for bid in range(100)]
    end_dates[42] = "1-1-2025 1:0"
    bids = [
        {"seq": bid, "bid_id": str(bid), "start_date": "1-1-2025", "end_date": end}
        for bid, end in enumerate(end_dates)
    ]
    ranked_df = learning.bid_outlier_scores(
        spark, write_tables(tmp_path, bid_listings=bids, vendor_evaluations=bids)
    )
    assert tuple(
        ranked_df.where("rank = 1").select("bid_id", "main_trait").first()
    ) == ("42", "days_open")


def test_category_families_match_product_at_any_position_in_text(spark):
    service_template = "Yearly care and on-site mending, with spares and labour included, of the {} stock in zone 1"
    expected = {
        "Brass gasket": "gasket",
        "HEAVY DUTY GASKET 12": "gasket",
        "Brass ladle": "ladle",
        "Scrap brass": "(other)",
        service_template.format("brass gasket"): "gasket",
        service_template.format("brass ladle"): "ladle",
        "coated gasket, eco ladle, brass ladle": "ladle",
        "12345": "(other)",
        "Extra large gasket sealed marine steam turbine": "turbine",
    }
    listings = spark.createDataFrame(
        list(enumerate([*expected, None])), "seq long, item_category string"
    )
    assert {
        row.item_category: row.family
        for row in families.category_families(listings).collect()
    } == expected


def test_suggested_vendors_are_new_and_beat_popularity_baseline(
    spark, stored_dir, tmp_path
):
    entries_sql = """SELECT organisation || '/' || office AS buyer, vendor_name, end_date < '2025-07-01' AS trains
        FROM evaluations JOIN results USING (bid_id) WHERE buyer || vendor_name || end_date IS NOT NULL"""
    entries = [
        tuple(row.values())
        for row in query_duckdb(build_statement(entries_sql), stored_dir)[1]
    ]
    train_pairs, test_pairs = (
        {entry[:2] for entry in entries if entry[2] is is_train}
        for is_train in (True, False)
    )
    vendor_counts = Counter(vendor for _, vendor, is_train in entries if is_train)
    popular_vendors = sorted(
        vendor_counts, key=lambda vendor: (-vendor_counts[vendor], vendor)
    )
    buyer_keys = sorted({buyer for buyer, _ in train_pairs})
    baseline_pairs = {
        pair
        for buyer in buyer_keys
        for pair in [
            p for p in product([buyer], popular_vendors) if p not in train_pairs
        ][:10]
    }

    rows = learning.suggest_new_vendors(spark, stored_dir, str(tmp_path)).collect()
    suggested = {
        (f"{row.organisation}/{row.office}", row.vendor_name): row for row in rows
    }
    sorted_pairs = sorted(
        suggested, key=lambda pair: (pair[0], -suggested[pair].score, pair[1])
    )
    assert [(pair[0], suggested[pair].rank) for pair in sorted_pairs] == list(
        product(buyer_keys, range(1, 11))
    )
    assert train_pairs.isdisjoint(suggested) and all(
        row.entered_later == (pair in test_pairs) for pair, row in suggested.items()
    )
    assert len(test_pairs & suggested.keys()) >= 1.8 * len(test_pairs & baseline_pairs)
    assert read_model_metrics(tmp_path)["entered_later_share"] == pytest.approx(
        len(test_pairs & suggested.keys()) / len(rows)
    )


@pytest.mark.parametrize(("markets", "share"), [(1, 1 / 8), (None, 1 / 7)])
def test_buyer_can_be_assigned_to_markets_of_all_its_vendors(spark, markets, share):
    interactions = [
        ("north", "Regular"),
        ("north", "Passing"),
        ("south", "Passing"),
        ("south", "New"),
        ("west", "Other"),
    ]
    entries = spark.createDataFrame(interactions, "bid_id string, vendor_name string")
    buyer_exprs = "'Works' AS organisation", "bid_id AS office"
    results = entries.selectExpr(
        "bid_id", *buyer_exprs, "TIMESTAMP_NTZ '2024-05-01' AS end_date"
    ).distinct()
    suggested_df = suggestions.suggest_vendors(
        results, entries, size=1, markets_per_buyer=markets
    )
    assert shown(suggested_df.where("office = 'north'"), "vendor_name", "score") == [
        ("New", pytest.approx(share, 1e-4))
    ]


def test_distributed_ranking_applies_only_to_large_markets_and_preserves_suggestions(
    spark, monkeypatch
):
    session = spark.newSession()
    original_ordered = suggestions.ordered
    market_counts = []

    def spy_ordered(df, *args):
        if df.sparkSession is session:
            market_counts.append(df.select("market").distinct().count())
        return original_ordered(df, *args)

    monkeypatch.setattr(suggestions, "ordered", spy_ordered)
    entries = session.range(900).selectExpr(
        "string(id % 60) AS bid_id", "'é' || pmod(hash(id), 150) AS vendor_name"
    )
    buyer_exprs = "'Works' AS organisation", "bid_id AS office"
    results = entries.selectExpr(
        "bid_id", *buyer_exprs, "TIMESTAMP_NTZ '2024-05-01' AS end_date"
    ).distinct()
    expected = sorted(suggestions.suggest_vendors(results, entries).collect())
    assert market_counts == [0] and len(expected) == 600
    for small_market in (100, 0):
        assert (
            sorted(
                suggestions.suggest_vendors(
                    results, entries, small_market=small_market
                ).collect()
            )
            == expected
        )
    assert 0 < market_counts[1] < market_counts[2]


@pytest.mark.parametrize("folder", ["stored_dir", "awkward_dir", "empty_dir"])
def test_price_effects_match_regression_with_category_fixed_effects(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    bids_sql = """SELECT coalesce(ministry, '(none)') AS ministry, lower(item_category) AS category,
        ln(vendor_count) AS x, ln(l1_price::DOUBLE / quantity) AS y FROM bids JOIN listings USING (bid_id)
        WHERE vendor_count > 0 AND quantity > 0 AND item_category IS NOT NULL"""
    bids = query_duckdb(build_statement(bids_sql), data_dir)[1]
    effects = buyers.competition_price_effect(spark, data_dir).collect()
    assert sorted(row.ministry for row in effects) == sorted(
        {"(all)", *(bid["ministry"] for bid in bids)}
    )
    for row in effects:
        group_bids = [
            bid for bid in bids if row.is_total or bid["ministry"] == row.ministry
        ]
        categories, expected = list({bid["category"] for bid in group_bids}), (
            None,
            None,
            None,
        )
        if len({(bid["category"], bid["x"]) for bid in group_bids}) > len(categories):
            design = np.array(
                [
                    [bid["x"], *(bid["category"] == name for name in categories)]
                    for bid in group_bids
                ]
            )
            (slope, *_), residual, *_ = np.linalg.lstsq(
                design, [bid["y"] for bid in group_bids]
            )
            dof = len(group_bids) - len(categories) - 1
            std_error = (
                np.sqrt(residual[0] / dof * np.linalg.inv(design.T @ design)[0, 0])
                if dof
                else None
            )
            expected = slope, std_error, 100 * (2**slope - 1)
        assert row[2:] == pytest.approx(
            (len(group_bids), len(categories), *expected), abs=1e-6
        )


@pytest.mark.parametrize("plan", get_topic_plans("learning").values())
def test_models_return_no_nulls_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, plan
):
    # field_name comes from the header rather than from a model, and is null when no synonym matches.
    predictions = plan(spark, awkward_dir).drop("field_name").toPandas()
    assert len(predictions) > 0 and predictions.notna().all(axis=None)
    assert plan(spark, empty_dir).collect() == []
