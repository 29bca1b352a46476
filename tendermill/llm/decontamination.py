"""Finding benchmark items in a corpus by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest stretches of terms that a document shares with an item are marked as tiles, in whatever order they stand,
and the item has leaked if they cover enough of it. Tiling is only run on pairs that a join finds to share a seed, that
is a run of as many terms as the shortest tile has, or the whole of a shorter item.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    arrays_zip,
    arrow_udf,
    bit_or,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from tendermill.llm.corpus import document_key, filter_by_key, map_texts
from tendermill.llm.words import (
    Lists,
    window_coverage_mask,
    rolling_hashes,
    split_terms,
)
from tendermill.operators.joins import lookup
from tendermill.workspace import stage

# The seed filter never outgrows 32 MB. For a benchmark of over some ten million terms it just lets more seeds through.
MAX_FILTER_WORDS = 1 << 22

_BLOOM_FILTER_SHIFTS = (32, 40, 48, 56)
_INITIAL_SEARCH_LENGTH = 20
# Stand-ins for term hashes that must match nothing.
_GAP, _TILED_IN_ITEM, _TILED_IN_TEXT = 0, 1, 2


class TilingConfig(NamedTuple):
    """The terms in the shortest tile, and the share of an item's terms that tiles must cover for a leak."""

    min_match: int = 5
    min_coverage: float = 0.5


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Negated length and both starts of each common stretch of ``width`` or more that cannot be made longer."""

    def windows(
        terms: np.ndarray, first_neighbour: int
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        return enumerate(
            zip(
                rolling_hashes(terms, width).tolist(),
                [first_neighbour, *terms.tolist()],
            )
        )

    index = defaultdict(lambda: defaultdict(list))
    for start, (window, before) in windows(item, _TILED_IN_ITEM):
        index[window][before].append(start)
    for j, (window, before) in windows(text, _TILED_IN_TEXT):
        for i in (
            start
            for other, starts in index.get(window, {}).items()
            if other != before
            for start in starts
        ):
            room = min(len(item) - i, len(text) - j)
            length = int(
                np.append(item[i : i + room] == text[j : j + room], False).argmin()
            )
            if length >= width:
                yield -length, i, j


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Start in the item, start in the text and length of each tile: longest first, and on a tie the earliest."""
    item = item.astype(np.uint64)
    text = text.astype(np.uint64)
    tiles = []
    width = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        matches = sorted(_find_maximal_matches(item, text, width))
        while matches:
            negated, i, j = heapq.heappop(matches)
            is_free = item[i : i - negated] == text[j : j - negated]
            if is_free.all():
                item[i : i - negated], text[j : j - negated] = (
                    _TILED_IN_ITEM,
                    _TILED_IN_TEXT,
                )
                tiles.append((i, j, -negated))
                continue
            for start, stop in (
                np.flatnonzero(np.diff(is_free, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start >= width:
                    heapq.heappush(matches, (start - stop, i + start, j + start))
        if width == min_match:
            return tiles
        width = max(width // 2, min_match)


def _hash_terms(texts: pa.Array) -> Lists:
    terms = split_terms(texts)
    return Lists(terms.hashes().view(np.int64), terms.codes.bounds)


def _compute_seeds(terms: Lists, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The indexes at which seeds of one width start, and their hashes."""
    starts = terms.window_starts(width)
    return starts, rolling_hashes(terms.values.view(np.uint64), width)[starts].view(
        np.int64
    )


def _group_seeds_by_text(
    terms: Lists, found: list[tuple[np.ndarray, np.ndarray]]
) -> Lists:
    """Seeds of any widths as one list per text, in the order of their starts."""
    starts, seeds = np.concatenate(
        [np.empty((2, 0), np.int64), *map(np.stack, found)], axis=1
    )
    order = np.argsort(starts, kind="stable")
    return Lists(seeds[order], np.searchsorted(starts[order], terms.bounds))


def _prepare_benchmark_items(benchmark: DataFrame, rules: TilingConfig) -> DataFrame:
    """Each distinct sequence of terms as a numbered ``item``, with its seeds and the terms ``needed`` for a leak."""

    def read(texts: pa.Array) -> pa.Array:
        terms, found = _hash_terms(texts), []
        widths = np.repeat(np.minimum(terms.lengths, rules.min_match), terms.lengths)
        for width in np.unique(widths):
            starts, seeds = _compute_seeds(terms, width)
            found.append(
                (starts[widths[starts] == width], seeds[widths[starts] == width])
            )
        columns = [terms, _group_seeds_by_text(terms, found)]
        return pa.StructArray.from_arrays(
            [column.to_arrow() for column in columns], ["item_terms", "item_seeds"]
        )

    found = map_texts(
        lambda: read, "item_terms array<long>, item_seeds array<long>"
    ).alias("found")
    distinct = (
        benchmark.select("item_id", found)
        .groupBy("found")
        .agg(F.min("item_id").alias("item_id"))
    )
    needed = ceil(size("found.item_terms") * Decimal(str(rules.min_coverage))).alias(
        "needed"
    )
    return stage(
        distinct.select(
            monotonically_increasing_id().alias("item"), "item_id", "found.*", needed
        ),
        "items",
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of the items' seeds, with all bits of a seed in one 64-bit word."""
    seeds = items.select(explode("item_seeds").alias("seed"))
    words = np.zeros(min(4 * seeds.count() + 1, MAX_FILTER_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    filled = seeds.groupBy(pmod("seed", len(words))).agg(bit_or(expr(bits))).toArrow()
    words[filled[0].to_numpy()] = filled[1].to_numpy()
    return words


def _extract_candidate_terms(seed_filter: np.ndarray, widths: list[int]) -> Column:
    """All of a text that a tile could lie in: the seeds that pass the filter, and their terms with their places."""

    def read(texts: pa.Array) -> pa.Array:
        terms, found = _hash_terms(texts), []
        in_seed = np.zeros(len(terms.values), bool)
        for width in widths:
            starts, seeds = _compute_seeds(terms, width)
            words = seed_filter[seeds % len(seed_filter)]
            passes = (
                np.bitwise_and.reduce(
                    [words >> (seeds >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
                )
                & 1
                == 1
            )
            in_seed |= window_coverage_mask(starts[passes], width, len(terms.values))
            found.append((starts[passes], seeds[passes]))
        shown = in_seed | np.roll(in_seed, 1)
        columns = [
            _group_seeds_by_text(terms, found),
            Lists(np.where(in_seed, terms.values, _GAP), terms.bounds).where(shown),
            Lists(terms.places(), terms.bounds).where(shown),
        ]
        return pa.StructArray.from_arrays(
            [column.to_arrow() for column in columns], ["seeds", "terms", "places"]
        )

    return map_texts(
        lambda: read, "seeds array<long>, terms array<long>, places array<long>"
    )


def _select_discriminative_seeds(
    items: DataFrame, document_seeds: DataFrame, width: int
) -> DataFrame:
    """Seeds of which any leak of an ``item`` must hold one.

    An item's commonest seeds are left out for as long as they cover too few of its terms to be a leak by themselves.
    So a stock phrase does not pair every document that uses it with every item that does.
    """
    counts = document_seeds.groupBy("seed").agg(count("*").alias("documents"))
    terms = items.select(
        "item", "needed", posexplode(arrays_zip("item_terms", "item_seeds"))
    )
    counted = lookup(
        terms.selectExpr("item", "needed", "pos", "col.item_seeds AS seed"),
        counts,
        "seed",
        "left",
    )
    item = Window.partitionBy("item")
    ranked = (
        counted.withColumn(
            "commonest",
            F.max("documents").over(item.orderBy("pos").rowsBetween(1 - width, 0)),
        )
        .withColumn("rank", row_number().over(item.orderBy(desc("commonest"))))
        .withColumn(
            "cutoff",
            F.max(when(col("rank") == col("needed"), col("commonest"))).over(item),
        )
    )
    return ranked.where("documents <= cutoff").select("item", "seed").distinct()


def _tile_pairs(
    items: pa.Array, excerpts: pa.Array, places: pa.Array, min_match: int
) -> pa.Array:
    tiled = []
    for item, excerpt, place in zip(items, excerpts, places):
        tiles = find_greedy_tiles(
            item.values.to_numpy(), excerpt.values.to_numpy(), min(min_match, len(item))
        )
        tiled.append([(i, place[j].as_py(), length) for i, j, length in tiles])
    return pa.array(
        tiled,
        pa.list_(
            pa.struct(dict.fromkeys(("item_start", "text_start", "length"), pa.int64()))
        ),
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """The key and id of every row, and the leaks of each distinct key."""
    if rules.min_match < 1 or not 0 < rules.min_coverage <= 1:
        raise ValueError(
            "a tile has at least one term, and coverage is a share above 0"
        )
    items = _prepare_benchmark_items(benchmark, rules)
    [widths] = items.agg(
        collect_set(nullifzero(least(size("item_terms"), lit(rules.min_match))))
    ).first()
    excerpt = _extract_candidate_terms(
        _build_bloom_filter(items), sorted(widths)
    ).alias("excerpt")
    rows = stage(docs.select(document_key(), "doc_id", excerpt), "excerpts")
    excerpts = (
        rows.where(size("excerpt.seeds") > 0)
        .select("key", "doc_id", "excerpt.*")
        .distinct()
    )

    seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    pairs = (
        lookup(
            seeds, _select_discriminative_seeds(items, seeds, rules.min_match), "seed"
        )
        .select("key", "item")
        .distinct()
    )
    unshared = size(array_except("item_seeds", "seeds"))
    hopeful = lookup(lookup(pairs, excerpts, "key"), items, "item").where(
        (size("item_seeds") - unshared) * rules.min_match >= col("needed")
    )

    @arrow_udf("array<struct<item_start: long, text_start: long, length: long>>")
    def tiles(item_terms: pa.Array, terms: pa.Array, places: pa.Array) -> pa.Array:
        return _tile_pairs(item_terms, terms, places, rules.min_match)

    # Marked as changeable, the tiling is not run a second time for the filter on its result.
    tiled = hopeful.withColumn(
        "tiles", tiles.asNondeterministic()("item_terms", "terms", "places")
    )
    tiled_terms = aggregate(
        "tiles.length", lit(0).cast("long"), lambda total, length: total + length
    )
    coverage = (tiled_terms / size("item_terms")).alias("coverage")
    leaks = tiled.where(tiled_terms >= col("needed")).select(
        "key", "doc_id", "item_id", coverage, "tiles"
    )
    return rows.drop("excerpt"), leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: TilingConfig = TilingConfig()
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that has leaked into it.

    ``coverage`` is the tiled share of the item's terms, and ``tiles`` gives their places as term numbers from 0.
    Case and punctuation are ignored. Only the excerpts that could hold a tile are shuffled, never the texts.

    An item of fewer than ``min_match`` terms leaks into every document that holds it whole, so leave out items that
    are just a common word. A text without terms, also a null one, matches nothing, and texts of any length are searched
    in full. Null ids pass through, a repeated document row is listed once, and items with the same terms are listed
    once under their lowest id. Other columns are ignored, and if either table is empty there are no leaks.
    """
    return _compute_leaks(docs, benchmark, rules)[1].drop("key")


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: TilingConfig = TilingConfig()
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, ``n_items`` and the best covered leak, on a tie that of the lowest id.

    A clean document has a null ``item_id`` and a ``coverage`` and ``n_tiles`` of 0. See ``find_leaks`` for odd rows.
    """
    rows, leaks = _compute_leaks(docs, benchmark, rules)
    best = F.min(
        struct(-col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles"))
    ).alias("best")
    return lookup(
        rows, leaks.groupBy("key").agg(count("*").alias("n_items"), best), "key", "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "best.item_id",
        "zeroifnull(best.coverage) AS coverage",
        "zeroifnull(best.n_tiles) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: TilingConfig = TilingConfig()
) -> DataFrame:
    """The rows, unchanged, into which no item has leaked. See ``find_leaks`` for odd rows."""
    return filter_by_key(
        docs,
        stage(
            _compute_leaks(docs, benchmark, rules)[1].select("key").distinct(), "leaked"
        ),
        "anti",
    )
