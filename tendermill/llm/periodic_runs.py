"""Detect periodic repetition in text, such as looping model output, using a dictionary of basic factors.

A *run* is a maximal periodic span of words: no adjacent word extends it with the same smallest period. A *basic factor*
is a span whose width is a power of two. The dictionary (Karp, Miller and Rosenberg) assigns equal factors of a text the
same id, deriving each width's ids from pairs of ids at the previous width, so there is no risk of hash collisions.

A run whose period is in [width, 2 * width) starts with a factor of that width that recurs one period later. The
occurrences of a factor within twice its width form at most four arithmetic progressions, each of which yields at most
two candidate periods. Candidates are extended using the dictionary, then deduplicated by the span they cover.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tendermill.llm.corpus import map_texts
from tendermill.llm.words import (
    Lists,
    as_binary,
    window_coverage_mask,
    is_repeated,
    is_whitespace,
    factorize_rows,
    split_words,
    text_bytes,
)

# Sentinel id for a factor that occurs only once in its text. Any wider factor that contains it is also unique.
_UNIQUE = -1
_RUN_FIELDS = ("start", "length", "period")


class PeriodicRunConfig(NamedTuple):
    """A run qualifies if it spans at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3


class _FactorLevel(NamedTuple):
    """Factors of one width: the id at each position, and the positions of repeated factors sorted by (id, position)."""

    width: int
    names: np.ndarray
    occurrences: np.ndarray

    def agree(self, positions: np.ndarray, other_positions: np.ndarray) -> np.ndarray:
        return (self.names[positions] == self.names[other_positions]) & (
            self.names[positions] != _UNIQUE
        )


def _build_basic_factors(words: Lists) -> Iterator[_FactorLevel]:
    """Yield the dictionary levels for a batch of texts, up to the widest factor repeated within any one text.

    Word ids are scoped to their text, so a factor that crosses a text boundary is unique. Each level ends with an
    extra ``_UNIQUE`` sentinel, which also serves as the entry before the first position (index -1).
    """
    positions, width = np.arange(len(words.values)), 1
    codes = factorize_rows([words.owners(), words.values])
    while (repeated := is_repeated(codes)).any():
        positions = positions[repeated]
        codes = codes[repeated]
        factor_ids = np.full(len(words.values) + 1, _UNIQUE, np.int32)
        factor_ids[positions] = codes
        yield _FactorLevel(
            width, factor_ids, np.sort(codes << 32 | positions).astype(np.int32)
        )
        positions = positions[factor_ids[positions + width] != _UNIQUE]
        codes = factorize_rows([factor_ids[positions], factor_ids[positions + width]])
        width = 2 * width


def _find_candidate_runs(
    level: _FactorLevel,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods, including the start of every run with a period in [width, 2 * width).

    Occurrences at most half a width apart form an arithmetic progression whose step is the factor's own period. A run
    with a longer period links one progression to a later one. Either both end at the same offset within the run's
    period, which then equals the distance between their last elements, or the second starts where the period repeats.
    """
    width = level.width
    positions = level.occurrences
    factor_ids = level.names[level.occurrences]
    is_first = np.append(
        True, (np.diff(factor_ids) != 0) | (2 * np.diff(positions) > width)
    )
    firsts = positions[is_first]
    lasts = positions[np.roll(is_first, -1)]
    progression_factors = np.append(factor_ids[is_first], _UNIQUE)
    source = target = np.cumsum(is_first) - 1
    while len(positions):
        target = target + 1
        in_range = (progression_factors[target] == progression_factors[source]) & (
            firsts.take(target, mode="clip") - positions < 2 * width
        )
        positions = positions[in_range]
        source = source[in_range]
        target = target[in_range]
        distance_to_first = firsts[target] - positions
        distance_between_lasts = lasts[target] - lasts[source]
        for periods in (
            distance_to_first,
            np.where(
                distance_between_lasts > distance_to_first, distance_between_lasts, 0
            ),
        ):
            is_valid = (periods >= width) & (periods < 2 * width)
            yield positions[is_valid], periods[is_valid]


def find_runs(words: Lists, config: PeriodicRunConfig) -> np.ndarray:
    """Return one (start, length, period) row per run, sorted by start and period. Starts index the flattened lists."""
    levels = list(_build_basic_factors(words))
    candidates = [np.empty((2, 0), np.int64)]
    for level in levels:
        for positions, periods in _find_candidate_runs(level):
            # Skip candidates that extend to the left: the same run is also generated from its true start.
            is_start = ~levels[0].agree(positions - 1, positions + periods - 1)
            candidates.append(np.stack([positions[is_start], periods[is_start]]))
    starts, periods = np.concatenate(candidates, axis=1)

    ends = starts + periods
    for level in reversed(levels):
        ends += level.width * level.agree(ends - periods, ends)
    runs = np.stack([starts, ends - starts, periods], axis=1)
    runs = runs[
        ends - starts >= np.maximum(config.min_words, config.min_repeats * periods)
    ]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    # Deduplicate adjacent rows: multiples of a period cover the same span, and no other period sorts between them.
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _remove_words(texts: pa.Array, words: Lists, is_dropped: np.ndarray) -> pa.Array:
    """Remove the dropped words and their preceding whitespace from each text. Return null for unchanged texts."""
    is_changed = words.totals(is_dropped) > 0
    content = text_bytes(pc.if_else(is_changed, texts, ""))
    in_word = ~is_whitespace(content.values)
    is_word_end = in_word & ~np.roll(in_word, -1)
    last_bytes = content.bounds[1:][is_changed] - 1
    is_word_end[last_bytes] = in_word[last_bytes]
    # A text's trailing whitespace is attributed to the first word of the next text, which is never dropped.
    drop_mask = np.append(is_dropped[np.repeat(is_changed, words.lengths)], False)[
        np.cumsum(is_word_end) - is_word_end
    ]
    return pc.if_else(
        is_changed, as_binary(content.where(~drop_mask)).view(pa.string()), None
    )


def _collapse_runs_in_batch(texts: pa.Array, config: PeriodicRunConfig) -> pa.Array:
    words = split_words(texts).codes
    starts, lengths, periods = find_runs(words, config).T
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], lengths, periods], _RUN_FIELDS
    )
    runs_per_text = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, words.bounds), pa.int32()), runs
    )
    is_dropped = window_coverage_mask(
        starts + periods, lengths - periods, len(words.values)
    )
    columns = [
        runs_per_text,
        words.totals(is_dropped),
        _remove_words(texts, words, is_dropped),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "n_dropped", "text"])


def collapse_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, and add the ``runs`` and ``n_dropped`` columns.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists each run's ``start`` (a zero-based word
    index into the input), ``length`` and ``period``, sorted by start and then period; runs may overlap and nest. A word
    is removed, along with its preceding whitespace, if it falls after the first period of any run containing it. No
    shuffle is needed, and a text of n words takes O(n log n) time and memory.

    Rows are processed independently and in full, so null ids and duplicate rows pass through. A text without runs,
    including a null or empty one, is returned unchanged with an empty list. Existing ``runs`` and ``n_dropped`` columns
    are overwritten, and empty input returns no rows.
    """
    if config.min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    result_schema = "runs array<struct<start: long, length: long, period: long>>, n_dropped long, text string"
    result = map_texts(
        lambda: lambda texts: _collapse_runs_in_batch(texts, config), result_schema
    )
    new_columns = {"runs": result["runs"], "n_dropped": result["n_dropped"]}
    return docs.withColumns({"text": coalesce(result["text"], "text"), **new_columns})
