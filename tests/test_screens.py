"""Test comparable awards, contract calendars, synchronized submissions and field inference on hand-computed cases."""

from datetime import date, datetime
from decimal import Decimal
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from tendermill.models.column_fields import fit_field_model, predict_fields
from tendermill.operators.comparables import comparable_awards
from tendermill.operators.contracts import spend_calendar
from tendermill.operators.submissions import find_synchronized_pairs
from tendermill.plans.learning import infer_column_fields
from tendermill.plans.sql.buyers import EXACT_COMPARABLE_AWARDS
from tests.brute_force.pages import extract_table_rows, map_table_headers, pages_of
from tests.brute_force.values import group_by
from tests.comparing import (
    DATA_DIR_FIXTURES,
    assert_same_rows,
    read_json_rows,
    collect_rows,
    shown,
    query_duckdb,
)

# A self-join on a group of this size would produce billions of rows and hang the test.
LARGE_ROW_COUNT = 100_000


def test_contract_value_is_prorated_by_day_and_expiry_is_clamped_to_month_end(spark):
    base_schema = "bid_id string, winner_name string, ministry string, end_date timestamp_ntz, contract_duration string"
    contracts = [
        ("1 Month 2 days", 310),
        ("1 month", 29),
        ("0 years 0 days", 5),
        ("1 month,", 5),
    ]
    rows = [
        (duration, "Acme", None, datetime(2024, 1, 31, 23), duration, Decimal(value))
        for duration, value in contracts
    ]
    calendar = spend_calendar(
        spark.createDataFrame(rows, f"{base_schema}, awarded_value decimal(18, 2)")
    )
    assert shown(calendar, *calendar.columns) == [
        ("(none)", date(2024, 1, 1), 2, 11, 0, 0),
        ("(none)", date(2024, 2, 1), 2, 318, 1, 29),
        ("(none)", date(2024, 3, 1), 1, 10, 1, 310),
    ]


def test_synchronized_pairs_avoid_self_join_on_skewed_bid(spark):
    skewed_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "'crowded' AS bid_id", "string(id) AS vendor", "id % 7 AS second"
    )
    entries = [
        ("A", "1", 299),
        ("A", "2", 599),
        ("A", "3", 900),
        ("B", "1", 0),
        ("B", "2", 5000),
        ("B", "3", 301),
    ]
    pairs = find_synchronized_pairs(
        skewed_df.union(spark.createDataFrame(entries, skewed_df.schema))
    )
    assert shown(pairs, *pairs.columns) == [("1", "2", 2, 3, 1)]


def test_bids_in_skewed_category_match_only_latest_awards(spark):
    listings = spark.range(LARGE_ROW_COUNT).selectExpr(
        "string(id) AS bid_id",
        "if(id = 1, 'Bolt', 'steel, BOLT bolt') AS item_category",
        "2L AS quantity",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS end_date",
    )
    results = spark.range(1, LARGE_ROW_COUNT, 2).selectExpr(
        "string(id) AS bid_id", "'Acme' AS winner_name", "id AS awarded_value"
    )
    comparables_df = comparable_awards(listings, results)
    sample_agg = collect_list(when(col("bid_id").isin("0", "4", "900"), struct("*")))
    count, rows = comparables_df.agg(F.count("*"), sort_array(sample_agg)).first()
    latest_awards = [
        ("900", str(901 - 2 * rank), rank, 1, (901 - 2 * rank) / 2)
        for rank in range(1, 6)
    ]
    assert rows == sorted(
        [("4", "3", 1, 1, 1.5), ("4", "1", 2, 0.5, 0.5), *latest_awards]
    )
    assert count == 5 * LARGE_ROW_COUNT // 2 - 15


@pytest.mark.parametrize(
    ("name", "folder"), [("comparable_awards", folder) for folder in DATA_DIR_FIXTURES]
)
def test_comparable_awards_have_high_recall(request, outcomes, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = outcomes[name, folder].result()[1]
    candidates_sql = EXACT_COMPARABLE_AWARDS.replace("QUALIFY rank <= 5", "")
    candidates = {
        (row["bid_id"], row["comparable_bid_id"]): row
        for row in query_duckdb(candidates_sql, data_dir)[1]
    }
    for rows in group_by(actual, "bid_id").values():
        exact_rows = sorted(
            (candidates[row["bid_id"], row["comparable_bid_id"]] for row in rows),
            key=itemgetter("rank"),
        )
        assert_same_rows(
            rows, [row | {"rank": rank} for rank, row in enumerate(exact_rows[:5], 1)]
        )
    actual_similarities = {
        (row["bid_id"], row["rank"]): row["similarity"] for row in actual
    }
    exact_top_k = [row for row in candidates.values() if row["rank"] <= 5]
    assert sum(
        actual_similarities.get((row["bid_id"], row["rank"])) == row["similarity"]
        for row in exact_top_k
    ) >= 0.98 * len(exact_top_k)


def test_column_fields_are_inferred_from_cell_values(spark, stored_dir, tmp_path):
    predictions = collect_rows(infer_column_fields(spark, stored_dir, str(tmp_path)))
    pages_by_id = {page["page_id"]: page for page in pages_of(stored_dir, "detail")}

    def is_scored(column):
        page = pages_by_id[column["page_id"]]
        is_training_example = column["field_name"] and page["captured_at"] < datetime(
            2025, 7, 1
        )
        rows = (
            []
            if is_training_example
            else extract_table_rows(page["root"], column["panel"])
        )
        return any(
            any(cells[column["column_no"] - 1 : column["column_no"]]) for cells in rows
        )

    expected = list(filter(is_scored, map_table_headers(stored_dir)))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in predictions], expected
    )
    assert all(0 < row["confidence"] <= 1 for row in predictions)
    party_predictions = [
        row["predicted_field"] for row in predictions if row["header"] == "party"
    ]
    assert party_predictions.count("seller_name") >= 0.9 * len(party_predictions)
    metrics = read_json_rows(tmp_path / "quality.json")
    assert len(metrics) == 10 and min(row["agreement"] for row in metrics) >= 0.9


def test_unseen_cells_get_uniform_probability_and_unseen_panel_gets_null(spark):
    schema = "page_id long, panel string, column_no int, field_name string, cells array<string>"
    train_rows = [
        (1, "financial", 1, "rank", ["L1", "L2"]),
        (1, "financial", 2, "quoted_price", ["5.00", "12.50"]),
    ]
    test_rows = [
        (2, "financial", 1, None, ["L7"]),
        (2, "financial", 2, None, ["?"]),
        (2, "technical", 3, None, ["L1"]),
    ]
    model = fit_field_model(spark.createDataFrame(train_rows, schema))
    predictions = predict_fields(spark.createDataFrame(test_rows, schema), model)
    actual = shown(predictions, "column_no", "predicted_field", "confidence")
    assert actual == [
        (1, "rank", pytest.approx(1)),
        (2, "quoted_price", 0.5),
        (3, None, None),
    ]
