"""Synthetic test documents built from randomly generated words."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key record found count copy draw bucket entry offset index shard slot group node digest weight component hits "
    "words n_words kept grade turn toxic replaced prefix_tokens piece length language excerpt item_id dotted.name"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zu".split()


def make_words(seed: object, num_words: int) -> list[str]:
    """Generate seeded random words. Different seeds are unlikely to share a 5-gram."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int) -> str:
    return " ".join(make_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\x0b\x0c\r"),
    (4, "one"),
    (5, "  Ünï cödé 中文 😀 a b \x00 <|endoftext|> it's\n\nit's\n"),
    (6, make_text("very long", 120_000)),
    (None, make_text("no id", 60)),
    (None, None),
    (7, make_text("repeated row", 60)),
    (7, make_text("repeated row", 60)),
    (8, make_text("tied id", 60)),
    (8, make_text("tied id, other text", 60)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple[int | None, str | None]] = ()
) -> DataFrame:
    """Create a DataFrame of the edge-case rows and `extra_rows`, with a string column for each of `CLASHING_NAMES`."""
    extra_columns = [
        lit(None if name == "count" else "extra").cast("string").alias(name)
        for name in CLASHING_NAMES
    ]
    return documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).select("*", *extra_columns)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def query_duckdb_corpus(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB over the `documents` and `benchmark` tables and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        cursor = connection.execute(statement)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]
