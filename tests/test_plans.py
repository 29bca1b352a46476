"""Check every plan with an exact result against an independent reference implementation on three datasets."""

import pytest

from tendermill.plans import get_all_plans, get_topic_plans
from tendermill.plans.sql import get_all_statements
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.comparing import (
    DATA_DIR_FIXTURES,
    assert_matches_contract,
    assert_same_rows,
    query_duckdb,
)

PLANS = get_all_plans()
STATEMENTS = get_all_statements()


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql(request, outcomes, name, folder):
    expected_columns, expected_rows = query_duckdb(
        STATEMENTS[name], request.getfixturevalue(folder)
    )
    schema, rows = outcomes[name, folder].result()
    assert schema.names == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_brute_force(request, outcomes, name, folder):
    expected_rows = REFERENCE_IMPLEMENTATIONS[name](request.getfixturevalue(folder))
    assert_same_rows(outcomes[name, folder].result()[1], expected_rows)


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_columns_and_key_match_contract(outcomes, name, folder):
    assert_matches_contract(name, *outcomes[name, folder].result())


def test_only_estimates_and_models_lack_reference_implementation():
    approximate_plans = {
        *get_topic_plans("estimates"),
        *get_topic_plans("learning"),
        "competition_price_effect",
        "comparable_awards",
    }
    assert (
        set(PLANS) - set(STATEMENTS) - set(REFERENCE_IMPLEMENTATIONS)
        == approximate_plans
    )
