"""Tests for physical plans: scans, shuffles and Python execution."""

import re

import pytest

from tendermill.plans import get_all_plans, competition, pages, get_topic_plans, reports
from tests.comparing import get_executed_plan


def get_final_plan(df):
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", [*get_topic_plans("reports"), "bid_pricing", "quote_gaps", "table_profile"]
)
def test_reports_scan_each_table_once_and_run_in_jvm(
    spark, awkward_dir, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    plan = get_final_plan(get_all_plans()[name](spark, awkward_dir))
    scanned_tables = re.findall(r"(\w+)\.parquet]", plan)
    assert len(scanned_tables) == len(set(scanned_tables)) > 0
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian|Broadcast", plan)


def test_scan_prunes_unused_columns(spark, awkward_dir):
    plan = get_final_plan(reports.vendor_win_rates(spark, awkward_dir))
    assert (
        "ReadSchema: struct<seq:bigint,bid_id:string,vendor_name:string,awarded_flag:boolean>"
        in plan
    )


@pytest.mark.parametrize("plan", [competition.bid_pricing, reports.category_report])
def test_rank_limits_apply_before_shuffle(spark, awkward_dir, plan):
    assert re.search(
        "WindowGroupLimit .*Partial", get_final_plan(plan(spark, awkward_dir))
    )


def test_extract_evaluations_parses_once_and_shuffles_once(spark, awkward_dir):
    plan = get_final_plan(pages.extract_evaluations(spark, awkward_dir))
    assert plan.count("MapInArrow") == plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(page_kind,detail)" in plan
