"""Quality filtering based on repetition counts and per-language outlier detection on tokenizer fertility.

A vocabulary trained on ordinary prose encodes it in few tokens. Markup, all-caps text and mojibake need many short
tokens or fall back to raw bytes, while lists and spam repeat the same tokens.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    regexp_count,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tendermill.llm.corpus import map_texts
from tendermill.llm.vocabularies import Vocabulary
from tendermill.llm.words import (
    WHITESPACE,
    Lists,
    Words,
    window_coverage_mask,
    is_first,
    is_repeated,
    factorize_rows,
    rolling_hashes,
    splitmix64,
    split_words,
    text_bytes,
)
from tendermill.operators.joins import lookup
from tendermill.workspace import stage

SYMBOLS = b"#*$%&|<>"
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Thai Hangul Hiragana Han".split()

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "byte_fallback_share", "token_entropy")

_REPEAT_NGRAM_SIZE = 3
_ENTROPY_WINDOW_TOKENS = 128

_SHINGLE_SIZE = 3
_NUM_LSH_BANDS = 32
_SYMBOLS_PER_LSH_BAND = 4


class QualityConfig(NamedTuple):
    """Thresholds for the base rules and for fitting metric bounds.

    Bounds lie ``spread`` median absolute deviations from the median, and at least the metric's ``least_reach`` from it.
    Texts are near duplicates if the estimated Jaccard similarity of their word trigrams is ``copy_similarity`` or more.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    spread: float = 3.0
    least_reach: Mapping[str, float] = {
        "chars_per_token": 0.35,
        "byte_fallback_share": 0.05,
        "token_entropy": 0.08,
    }
    copy_similarity: float = 0.5


def _compute_base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    codes = words.codes
    word_bytes = text_bytes(words.spellings)
    ngram_starts = codes.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_ids = factorize_rows(
        [
            codes.owners()[ngram_starts],
            *(
                codes.values[ngram_starts + offset]
                for offset in range(_REPEAT_NGRAM_SIZE)
            ),
        ]
    )

    split_lines = pc.split_pattern(texts, "\n")
    encoded_lines = split_lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(
        encoded_lines.dictionary, f"[^{WHITESPACE}]"
    ).to_numpy(zero_copy_only=False)
    lines = Lists(encoded_lines.indices.to_numpy(), split_lines.offsets.to_numpy())
    return {
        "n_words": codes.lengths,
        "word_chars": codes.totals(
            pc.utf8_length(words.spellings).to_numpy()[codes.values]
        ),
        "n_symbols": codes.totals(
            word_bytes.totals(np.isin(word_bytes.values, list(SYMBOLS)))[codes.values]
        ),
        "n_dup_lines": lines.totals(
            has_word[lines.values]
            & ~is_first(factorize_rows([lines.owners(), lines.values]))
        ),
        "n_repeat_words": codes.totals(
            window_coverage_mask(
                ngram_starts[is_repeated(ngram_ids)],
                _REPEAT_NGRAM_SIZE,
                len(codes.values),
            )
        ),
    }


def _compute_token_entropy(token_ids: Lists) -> np.ndarray:
    """Return each text's token entropy as a fraction of the maximum, or 1 for texts with fewer than two tokens.

    Entropy is computed over evenly sized windows of at most ``_ENTROPY_WINDOW_TOKENS``, so that long and short texts
    are comparable.
    """
    window_counts = -(-token_ids.lengths // _ENTROPY_WINDOW_TOKENS)
    window_to_text = np.repeat(np.arange(len(window_counts)), window_counts)
    text_indices = token_ids.owners()
    window_ids = (
        np.cumsum(window_counts)[text_indices]
        - 1
        - token_ids.places()
        * window_counts[text_indices]
        // token_ids.lengths[text_indices]
    )
    window_token_keys, frequencies = np.unique(
        window_ids << 32 | token_ids.values, return_counts=True
    )
    window_sizes = np.bincount(window_ids)
    redundant_bits = np.bincount(
        window_to_text[window_token_keys >> 32],
        frequencies * np.log2(frequencies),
        len(window_counts),
    )
    max_bits = np.bincount(
        window_to_text, window_sizes * np.log2(window_sizes), len(window_counts)
    )
    return 1 - redundant_bits / np.maximum(max_bits, 1)


def _compute_minhash_signatures(words: Words) -> pa.ListArray:
    """Return each text's MinHash signature over word trigrams, as one-byte values packed into one int per LSH band."""
    hashes = rolling_hashes(words.hashes(), _SHINGLE_SIZE)[
        words.codes.window_starts(_SHINGLE_SIZE)
    ]
    shingles = Lists.of_lengths(
        hashes.astype(np.uint32), np.maximum(words.codes.lengths - _SHINGLE_SIZE + 1, 0)
    )
    has_shingles = shingles.lengths > 0
    min_hashes = np.zeros(
        (len(has_shingles), _NUM_LSH_BANDS * _SYMBOLS_PER_LSH_BAND), np.uint64
    )
    multipliers = (
        splitmix64(np.arange(1, min_hashes.shape[1] + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for i, multiplier in enumerate(multipliers):
        min_hashes[has_shingles, i] = np.minimum.reduceat(
            shingles.values * multiplier, shingles.bounds[:-1][has_shingles]
        )
    lsh_bands = splitmix64(min_hashes).astype(np.uint8).view("<i4")
    return Lists.of_lengths(
        lsh_bands.ravel(), np.full(len(has_shingles), _NUM_LSH_BANDS)
    ).to_arrow()


def _compute_text_metrics(vocabularies: Sequence[Vocabulary]) -> Column:
    def init_task() -> Callable[[pa.Array], pa.Array]:
        encoders = [
            (encoder, encoder.fragments())
            for encoder in map(Vocabulary.encoder, vocabularies)
        ]

        def compute_batch_metrics(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            counts = _compute_base_counts(texts, words)
            fertility_metrics = []
            for encoder, is_byte_fallback in encoders:
                token_ids = encoder.word_ids(words)
                token_counts = np.maximum(token_ids.lengths, 1)
                fallback_counts = token_ids.totals(is_byte_fallback[token_ids.values])
                fertility_metrics.append(
                    [
                        counts["word_chars"] / token_counts,
                        fallback_counts / token_counts,
                        _compute_token_entropy(token_ids),
                    ]
                )
            columns = [
                *counts.values(),
                *np.mean(fertility_metrics, axis=0),
                _compute_minhash_signatures(words),
            ]
            return pa.StructArray.from_arrays(
                columns, [*COUNT_COLUMNS, *METRIC_COLUMNS, "signature"]
            )

        return compute_batch_metrics

    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in METRIC_COLUMNS
    ]
    return map_texts(init_task, ", ".join([*fields, "signature array<int>"]))


def _detect_dominant_script() -> Column:
    """Return the text's most frequent script in ``SCRIPTS``, or ``Other`` if none. Ties go to the last by name."""
    script_counts = [
        struct(regexp_count("text", lit(rf"\p{{Is{script}}}")), lit(script))
        for script in SCRIPTS
    ]
    return greatest(*script_counts, struct(lit(0.5), lit("Other")))["col2"]


def measure_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``language``, the base counts, ``base_failed`` and the three fertility metrics for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    trigrams that occur more than once. Fertility is averaged over the vocabularies, with each word encoded separately.
    ``language`` comes from ``lang``, falling back to the text's dominant script if that column is null or missing. The
    additional ``signature`` column is used by ``fit_quality_bounds`` to detect near duplicates.

    Null or empty texts have counts and shares of 0 and fail the base rules. Texts are never truncated. Null IDs and
    duplicate rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    declared_language = (
        col("lang").cast("string") if "lang" in docs.columns else lit(None)
    )
    metrics_df = docs.select(
        "doc_id",
        coalesce(declared_language, _detect_dominant_script()).alias("language"),
        _compute_text_metrics(vocabularies).alias("found"),
    ).select("doc_id", "language", "found.*")
    is_repetitive = 100 * col("n_repeat_words") > config.max_repeat_pct * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < config.min_words) | is_repetitive
    )


def _drop_near_duplicates(metrics_df: DataFrame, config: QualityConfig) -> DataFrame:
    """Deduplicate rows, then drop near duplicates of a row with the same language and a lower hash.

    Each row is compared only with the lowest-hash row in each of its LSH buckets, which avoids enumerating all pairs.
    """
    distinct_df = metrics_df.select(
        "language", *COUNT_COLUMNS, *METRIC_COLUMNS, "signature"
    ).distinct()
    nodes_df = stage(
        distinct_df.withColumn("node", xxhash64(*distinct_df.columns)), "quality-texts"
    )
    lsh_bands_df = nodes_df.select("node", "language", posexplode("signature"))
    bucket_keys_df = lsh_bands_df.select(
        "node", xxhash64("language", "pos", "col").alias("bucket")
    )
    buckets_df = (
        bucket_keys_df.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    candidates_df = lookup(
        bucket_keys_df, stage(buckets_df.drop("size"), "quality-buckets"), "bucket"
    ).where("node != pivot")
    pivots_df = nodes_df.selectExpr("node AS pivot", "signature AS pivot_signature")
    pairs_df = lookup(
        lookup(candidates_df.select("node", "pivot").distinct(), pivots_df, "pivot"),
        nodes_df,
        "node",
    )

    def count_matching_bytes(left: Column, right: Column) -> Column:
        differences = (
            shiftright(left.bitwiseXOR(right), 8 * i)
            for i in range(_SYMBOLS_PER_LSH_BAND)
        )
        return sum(
            (difference.bitwiseAND(255) == 0).cast("int") for difference in differences
        )

    match_count = aggregate(
        zip_with("signature", "pivot_signature", count_matching_bytes),
        lit(0),
        lambda acc, x: acc + x,
    )
    duplicates_df = pairs_df.where(
        match_count >= config.copy_similarity * _NUM_LSH_BANDS * _SYMBOLS_PER_LSH_BAND
    )
    return nodes_df.join(duplicates_df.select("node").distinct(), "node", "anti")


def _with_median(histogram_df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the count-weighted median of ``value`` per language and metric to each histogram bin."""
    window = Window.partitionBy("language", "measure")
    ranked_df = histogram_df.withColumn(
        "rank", F.sum("count").over(window.orderBy(value)) / F.sum("count").over(window)
    )
    return ranked_df.withColumn(
        output_col, F.min(when(col("rank") >= 0.5, value)).over(window)
    ).drop("rank")


def _with_bounds(histogram_df: DataFrame, config: QualityConfig) -> DataFrame:
    """Add the ``low`` and ``high`` bounds per language and metric to each histogram bin."""
    value, median = col("value"), col("median")
    stats_df = _with_median(
        _with_median(histogram_df, value, "median"), F.abs(value - median), "deviation"
    )
    min_margins = create_map(
        *(lit(part) for entry in config.least_reach.items() for part in entry)
    )
    margin = greatest(config.spread * col("deviation"), min_margins[col("measure")])
    return stats_df.withColumns({"low": median - margin, "high": median + margin})


def fit_quality_bounds(
    metrics_df: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return one row per ``language``, with ``bands`` mapping each metric to its ``low`` and ``high`` bounds.

    Bounds are fitted on all texts that pass the base rules. Exact and near duplicates count once so that they cannot
    dominate the distribution, although a group close to the similarity threshold may count several times. Distinct
    low-quality texts still bias the median, so the bounds are refitted on the inliers. This breaks down as such texts
    approach half of a language. Medians come from histograms with a bin width of 0.001, whose size does not grow with
    the corpus.
    """
    deduplicated_df = _drop_near_duplicates(
        metrics_df.where(~col("base_failed")), config
    )
    values_df = deduplicated_df.unpivot(
        "language", list(METRIC_COLUMNS), "measure", "value"
    )
    histogram_df = values_df.groupBy(
        "language", "measure", F.round("value", 3).alias("value")
    ).count()
    inliers_df = (
        _with_bounds(histogram_df, config)
        .where("value BETWEEN low AND high")
        .select(histogram_df.columns)
    )
    bounds = struct(F.min("low").alias("low"), F.min("high").alias("high"))
    bounds_df = (
        _with_bounds(inliers_df, config)
        .groupBy("language", "measure")
        .agg(bounds.alias("band"))
    )
    return bounds_df.groupBy("language").agg(
        map_from_entries(collect_list(struct("measure", "band"))).alias("bands")
    )


def apply_quality_bounds(metrics_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add ``outside_bands`` (the out-of-bounds metrics) and ``kept``. Languages without bounds skip the bounds check."""
    violations = [
        when(
            ~col(name).between(col("bands")[name]["low"], col("bands")[name]["high"]),
            name,
        )
        for name in METRIC_COLUMNS
    ]
    flagged_df = lookup(metrics_df, bounds_df, "language", "left").withColumn(
        "outside_bands", array_compact(array(*violations))
    )
    passes_checks = ~col("base_failed") & (size("outside_bands") == 0)
    return flagged_df.select(
        *metrics_df.columns, "outside_bands", passes_checks.alias("kept")
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Compute quality metrics, then fit and apply their bounds. See ``measure_quality`` for edge cases."""
    metrics_df = stage(measure_quality(docs, vocabularies, config), "quality-measures")
    return apply_quality_bounds(
        metrics_df.drop("signature"),
        stage(fit_quality_bounds(metrics_df, config), "quality-bands"),
    )
