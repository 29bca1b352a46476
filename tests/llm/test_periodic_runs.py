"""Test that runs found with the dictionary of basic factors match a brute-force search over all periods."""

import itertools
import random

import numpy as np
import pytest

from tendermill.llm.periodic_runs import PeriodicRunConfig, collapse_runs, find_runs
from tendermill.llm.queries import summarize_periodic_runs
from tendermill.llm.words import Lists
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    make_text,
    collect_sorted_tuples,
    split_words,
)
from tests.llm.plain_runs import reference_runs, reference_run_summary


def _find_runs_per_sequence(
    sequences: list[list[int]], config: PeriodicRunConfig
) -> list[list[tuple]]:
    """Search all sequences in a single batch and return the runs grouped by sequence."""
    words = Lists.of_lengths(
        np.array(sum(sequences, []), np.int32),
        np.array([len(seq) for seq in sequences]),
    )
    runs_by_sequence = [[] for _ in sequences]
    for start, length, period in find_runs(words, config).tolist():
        seq_index = np.searchsorted(words.bounds, start, side="right") - 1
        runs_by_sequence[seq_index].append(
            (start - words.bounds[seq_index], length, period)
        )
    return runs_by_sequence


def _make_nested_repeats(rng: random.Random) -> list[int]:
    """Generate nested repeats, truncated at random positions and with a few noise words inserted."""
    words = rng.choices(range(3), k=rng.randint(1, 4))
    while len(words) < 120:
        words = (words * 7)[: rng.randint(len(words), 7 * len(words))] + rng.choices(
            range(4), k=rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize("rules", [PeriodicRunConfig(0, 2), PeriodicRunConfig(5, 3)])
def test_all_short_binary_sequences_match_reference(rules):
    sequences = [
        list(seq)
        for length in range(12)
        for seq in itertools.product((0, 1), repeat=length)
    ]
    assert _find_runs_per_sequence(sequences, rules) == [
        reference_runs(seq, *rules) for seq in sequences
    ]


@pytest.mark.parametrize("rules", [PeriodicRunConfig(0, 2), PeriodicRunConfig()])
def test_nested_and_overlapping_runs_match_reference(rules):
    rng, fibonacci = random.Random(1), [[0], [0, 1]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        fibonacci[-1],
        [0, 1] * 40 + [0] + [0, 1] * 33,
        *(_make_nested_repeats(rng) for _ in range(300)),
    ]
    assert _find_runs_per_sequence(sequences, rules) == [
        reference_runs(seq, *rules) for seq in sequences
    ]


def test_run_requires_both_min_words_and_min_repeats():
    pattern = list(range(9))
    assert _find_runs_per_sequence(
        [[0] * 23, [0] * 24, (pattern * 3)[:-1], pattern * 3], PeriodicRunConfig()
    ) == [[], [(0, 24, 1)], [], [(0, 27, 9)]]


def test_finds_short_and_long_periods_in_a_million_words():
    long_period_run = list(range(1, 100_001)) * 5
    assert _find_runs_per_sequence(
        [[0] * 500_000 + long_period_run], PeriodicRunConfig()
    ) == [[(0, 500_000, 1), (500_000, 500_000, 100_000)]]


def test_collapse_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Intro:\n\n" + "ha  hä\t" * 20 + "\nend \n"),
        (2, "x " * 30),
        (3, "y " * 29 + "y"),
        (4, "no\t loop "),
    ]
    collapsed_df = collapse_runs(documents(spark, rows).coalesce(1))
    expected = [
        (1, " Intro:\n\nha  hä\t\nend \n", 38),
        (2, "x ", 29),
        (3, "y", 29),
        (4, "no\t loop ", 0),
    ]
    assert (
        collect_sorted_tuples(collapsed_df, "doc_id", "text", "n_dropped") == expected
    )


def test_summaries_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(map("w{}".format, _make_nested_repeats(rng)))) for n in range(60)
    ]
    # The two runs in the last text tie on repeat count, so the earlier one is reported.
    rows += [
        (60, None),
        (61, ""),
        (62, make_text("plain", 300)),
        (63, "a b c " * 12 + "d e " * 12),
    ]
    summary_df = summarize_periodic_runs(documents(spark, rows)).drop("n_dropped")
    assert collect_sorted_tuples(summary_df, *summary_df.columns) == sort_rows(
        (doc_id, *reference_run_summary(split_words(text))) for doc_id, text in rows
    )


def test_handles_edge_case_rows(spark):
    periodic_rows = [
        (None, "la " * 50),
        (9, "la " * 50),
        (9, "la " * 50),
        (10, " ".join([make_text("verse", 40_000)] * 3)),
    ]
    docs = make_edge_case_documents(spark, periodic_rows).selectExpr(
        "*", "'extra' AS runs", "'extra' AS n_dropped"
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert collect_sorted_tuples(
        collapsed_df.selectExpr("`dotted.name` AS name").distinct(), "name"
    ) == [("extra",)]
    collapsed_rows = [
        (None, "la "),
        (9, "la "),
        (9, "la "),
        (10, make_text("verse", 40_000)),
    ]
    assert collect_sorted_tuples(collapsed_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, *collapsed_rows]
    )
    assert collapsed_df.where("size(runs) = 0 AND n_dropped = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        collapse_runs(docs.limit(0)).count()
        == summarize_periodic_runs(docs.limit(0)).count()
        == 0
    )


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="at least twice"):
        collapse_runs(documents(spark, []), PeriodicRunConfig(min_repeats=1))
