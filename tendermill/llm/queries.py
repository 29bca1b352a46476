"""Corpus operators with production settings. Each query takes a SparkSession and a directory of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
    zeroifnull,
)

from tendermill.llm import (
    byte_pairs,
    decontamination,
    lexical_search,
    near_duplicates,
    packing,
    periodic_runs,
    pseudonyms,
    quality,
    quotations,
    sharding,
    substrings,
    token_counts,
    toxicity,
)
from tendermill.llm.vocabularies import (
    BYTE_BPE,
    MULTILINGUAL_BPE,
    PIECE_BPE,
    WORD_BPE,
    read_vocabulary,
)
from tendermill.llm.words import WHITESPACE
from tendermill.operators.shaping import alias_columns
from tendermill.sources.tables import spread, table_path
from tendermill.workspace import new_temp_path

logger = logging.getLogger(__name__)

TOKEN_LIMIT = 2048
NUM_SHARDS = 24
SHUFFLE_SEED = 1
RECORD_HEADER_BYTES = 8
MIN_REPEAT_WORDS = 35
MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tendermill.pseudonym.secret"
EXAMPLE_PSEUDONYM_KEY = "an example key that protects nothing"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "documents"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, using its ``toxic`` column as the severity grade."""
    return read_input(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, warn and use a public key suitable only for test runs."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or EXAMPLE_PSEUDONYM_KEY).encode()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit within the token limit."""
    counts_df = token_counts.with_prefix_counts(
        _read_documents(spark, data_dir), read_vocabulary(WORD_BPE, tokenizer_dir)
    )
    metric_cols = alias_columns(
        n_bytes=zeroifnull(octet_length("text")).cast("long"),
        n_tokens=token_counts.token_count(),
        over_limit=token_counts.token_count() > TOKEN_LIMIT,
        chars_within_limit=token_counts.longest_prefix_within(TOKEN_LIMIT),
    )
    return counts_df.select("doc_id", *metric_cols)


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's repetition counts, tokenizer fertility and whether it passes the quality filter."""
    vocabularies = [
        read_vocabulary(name, tokenizer_dir) for name in (PIECE_BPE, MULTILINGUAL_BPE)
    ]
    quality_df = quality.evaluate_quality(
        _read_documents(spark, data_dir), vocabularies
    )
    violations = array_join("outside_bands", ",").alias("outside_bands")
    return quality_df.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "language",
        *quality.METRIC_COLUMNS,
        violations,
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return a manifest of the written records."""
    path = table_path(output_dir or new_temp_path(spark, "shards"), "shards")
    shards_df = sharding.write_shards(
        read_input(spark, data_dir, "documents"), path, NUM_SHARDS, SHUFFLE_SEED
    )
    content = coalesce("text", lit("")).cast("binary")
    manifest_cols = alias_columns(
        size=length(content).cast("long") + RECORD_HEADER_BYTES,
        text_crc32=crc32(content),
        law=lit("rows"),
    )
    return shards_df.select(
        "doc_id",
        *manifest_cols,
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _words_digest() -> Column:
    """Return the SHA-256 of the text with its whitespace trimmed and collapsed to single spaces."""
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), f"[{WHITESPACE}]{{2,}}|[\\x09-\\x0D]", " "
        )
    )
    return sha2(normalized_text, 256)


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's removed word count and a hash of the remaining words."""
    cleaned_df = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), MIN_REPEAT_WORDS
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated by a benchmark item, and the item with the highest overlap."""
    return decontamination.summarize_contamination(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labelled documents and predict each document's expected severity and toxicity flag."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, toxicity_labels(spark, data_dir))
    return toxicity.with_severity(docs, model).select(
        "doc_id", "toxic", "expected_severity", "predicted_grade"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    vocabulary = read_vocabulary(WORD_BPE, tokenizer_dir)
    return packing.plan_sequences(
        _read_documents(spark, data_dir),
        vocabulary,
        MAX_SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of replacements per PII type."""
    pseudonymized_df = pseudonyms.pseudonymize(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    counts = {
        f"n_{pii_type}": col("replaced")[pii_type] for pii_type in pseudonyms.PII_TYPES
    }
    return pseudonymized_df.select(
        "doc_id", "text", *alias_columns(n_replaced=sum(counts.values()), **counts)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a chat transcript in reply order, with quotes of its own messages removed."""
    return quotations.build_transcripts(read_input(spark, data_dir, "conversations"))


def word_pair_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group based on shared word bigrams."""
    config = near_duplicates.NearDuplicateConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), config
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and hashes of all runs and of the collapsed text."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    run_lines = expr(
        r"transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n'))"
    )
    digest_cols = alias_columns(
        runs_sha256=sha2(array_join(run_lines, ""), 256),
        collapsed_sha256=_words_digest(),
    )
    metric_cols = alias_columns(
        n_runs=size("runs").cast("long"),
        best=aggregate("runs", get("runs", 0), max_by_exponent),
    )
    return (
        periodic_runs.collapse_runs(docs)
        .select("doc_id", "n_dropped", *metric_cols, *digest_cols)
        .selectExpr(
            "doc_id",
            "n_runs",
            "best.*",
            "1000 * best.length div best.period AS exponent_milli",
            "runs_sha256",
            "collapsed_sha256",
            "n_dropped",
        )
    )


def byte_pair_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token IDs and the decoded bytes."""
    tokenized_df = byte_pairs.encode_and_decode(
        _read_documents(spark, data_dir), read_vocabulary(BYTE_BPE, tokenizer_dir)
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "length(tokens.packed_ids) div 4 AS n_tokens",
        "sha2(tokens.packed_ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return lexical_search.search_documents(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
