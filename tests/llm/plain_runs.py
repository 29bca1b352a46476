"""Brute-force reference for finding runs (maximal repetitions) by checking every period at every word position."""

import hashlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def reference_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_summary(words: Sequence[str]) -> tuple:
    """Summarize the runs in a sequence of words.

    Return the run count, the run with the highest exponent (length / period), that exponent in thousandths,
    and SHA-256 digests of the run list and of the text left after collapsing each run to one period.
    """
    runs = reference_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )
