"""Helpers for inspecting results and comparing them regardless of row order."""

import io
import json
import math
import tomllib
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermill.schemas import TABLES
from tendermill.sources.releases import get_current_release

# Fixture names of the three input datasets that plans are tested against.
DATA_DIR_FIXTURES = ("awkward_dir", "stored_dir", "empty_dir")
RESULT_CONTRACTS = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts, converting nested values to plain lists and dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def read_json_rows(folder: Path) -> list[dict]:
    """Read all records from a directory of JSON part files."""
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.open()
    ]


def get_current_release_path(spark: SparkSession, folder: Path) -> Path:
    """Return the path of the current release in a directory."""
    return Path(get_current_release(spark, str(folder)))


def shown(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as sorted tuples."""
    return sorted(map(tuple, df.select(*columns).collect()))


def get_shuffle_write_bytes(df: DataFrame) -> int:
    """Execute a small DataFrame and return the total shuffle bytes written, from its plan metrics."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_executed_plan(df: DataFrame) -> str:
    """Execute a small DataFrame and return its physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def query_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[dict]]:
    """Run a SQL statement in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return columns, [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_matches_contract(
    plan_name: str, schema: StructType, rows: list[dict]
) -> None:
    """Assert that a plan's result has the column names and types in its contract, and no duplicate keys."""
    assert (
        schema.simpleString()
        == StructType.fromDDL(RESULT_CONTRACTS[plan_name]["columns"]).simpleString()
    )
    assert len(
        {
            tuple(row[name] for name in RESULT_CONTRACTS[plan_name]["key"])
            for row in rows
        }
    ) == len(rows)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_numeric = [
        repr(value) for value in values if not isinstance(value, (int, float))
    ]
    return non_numeric, [value for value in values if isinstance(value, (int, float))]


def _approx_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _approx_equal(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing for floating-point error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert _approx_equal(
            got, want
        ), f"{len(actual_rows)} rows for {len(expected_rows)}\n got: {got}\nwant: {want}"
    assert len(actual_rows) == len(expected_rows)
