"""Test that tables that grow with the corpus are never broadcast via the driver, however small their files are."""

import pytest

from tendermill.llm import near_duplicates
from tendermill.operators.joins import broadcast_if_small
from tests.comparing import get_executed_plan
from tests.llm.made_up import make_text


@pytest.fixture
def near_copies(spark):
    return spark.range(40).selectExpr(
        "id AS doc_id", f"'{make_text('near', 60)} ' || id AS text"
    )


def test_drop_near_duplicates_does_not_broadcast_intermediate_tables(
    near_copies, monkeypatch
):
    original_stage = near_duplicates.stage
    has_broadcast = {}

    def spy_stage(df, stage_name):
        has_broadcast[stage_name] = "Broadcast" in get_executed_plan(df)
        return original_stage(df, stage_name)

    monkeypatch.setattr(near_duplicates, "stage", spy_stage)
    deduplicated_df = near_duplicates.drop_near_duplicates(
        near_copies, near_duplicates.NearDuplicateConfig(block_bytes=20_000)
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert {"pivots", "areas", "meetings"} <= has_broadcast.keys() and not any(
        has_broadcast.values()
    )


def test_keys_over_row_limit_are_not_broadcast_despite_small_size_estimate(spark):
    unmatched_df = spark.range(20).join(
        broadcast_if_small(spark.range(10), limit=9), "id", "anti"
    )
    assert "Broadcast" not in get_executed_plan(unmatched_df)


def test_near_duplicate_groups_uses_shuffle_join(near_copies):
    groups_df = near_duplicates.near_duplicate_groups(
        near_copies, near_duplicates.NearDuplicateConfig(shingle_words=2)
    )
    assert "Broadcast" not in get_executed_plan(groups_df)
    assert {row.component_id for row in groups_df.collect()} == {0}
