"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but the last
return the ``documents`` schema and pass extra columns through unchanged, regardless of their names.
Empty input produces empty output, and texts are never truncated. Rows are identified by id and text together, so a null
or duplicate id does not affect other rows. Only the near-duplicate stage removes exact duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tendermill.llm import (
    decontamination,
    near_duplicates,
    packing,
    pseudonyms,
    queries,
    toxicity,
)
from tendermill.llm.vocabularies import WORD_BPE, read_vocabulary
from tendermill.session import build_session
from tendermill.sources.tables import table_path
from tendermill.workspace import new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those predicted toxic. Keep all if there are no labels."""
    return toxicity.drop_toxic(
        docs,
        toxicity.train_toxicity_model(docs, queries.toxicity_labels(spark, sf_dir)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_input(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars`` by the change in length. All rows and nulls are preserved."""
    text = pseudonyms.pseudonymized_text(queries.get_pseudonym_key(spark))
    updates = {
        "text": text,
        "n_chars": col("n_chars") + zeroifnull(length(text) - length("text")),
    }
    return docs.withColumns(
        {name: column for name, column in updates.items() if name in docs.columns}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null or empty text occupies one token."""
    return packing.plan_sequences(
        docs,
        read_vocabulary(WORD_BPE),
        queries.MAX_SEQUENCE_LENGTH,
        queries.END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written to a Parquet table named after the stage and read back by the next one. Tables are
    written to ``output_dir``, which must be new, or to the shared temporary directory by default.
    """
    docs = queries.read_input(spark, sf_dir, "documents")
    folder = output_dir or new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(table_path(folder, name), compression="zstd")
        docs = spark.read.schema(result.schema).parquet(table_path(folder, name))
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> None:
    """Write the ``sequences`` table of token ids for a completed run, following its packing plan."""
    docs, plan = (
        spark.read.parquet(table_path(output_dir, name)) for name, _ in STAGES[-2:]
    )
    packing_args = (
        read_vocabulary(WORD_BPE),
        queries.MAX_SEQUENCE_LENGTH,
        queries.END_OF_DOCUMENT_ID,
    )
    packing.fill_sequences(plan, docs, *packing_args).write.parquet(
        table_path(output_dir, "sequences"), compression="zstd"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or spark-submit. The pseudonymization key must be set in the Spark conf."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result of every stage"
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="also write the token ids of every sequence",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        raise SystemExit(
            f"set {queries.PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    run(spark, args.input, args.output)
    if args.sequences:
        write_sequences(spark, args.output)


if __name__ == "__main__":
    main()
