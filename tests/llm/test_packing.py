"""Test that sequence packing follows the sum-of-squares heuristic, preserves every token and leaves little unused capacity."""

import struct
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.llm import queries
from tendermill.llm.packing import (
    fill_sequences,
    pack_by_sum_of_squares,
    plan_sequences,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    read_parquet_rows,
    make_text,
    collect_sorted_tuples,
)


def checksum(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), checksum(
                ids[start : start + capacity]
            )


def validate_and_count_sequences(plan, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in plan:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 10), max_size=40))
def test_each_placement_minimizes_sum_of_squared_gap_counts(lengths):
    def placement_cost(sequence_index, length):
        counts = Counter(
            gap - length * (i == sequence_index) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    gaps = []
    for length, (sequence, offset) in zip(
        lengths, pack_by_sum_of_squares(lengths, 10), strict=True
    ):
        candidates = [
            (placement_cost(i, length), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidates:
            assert (placement_cost(sequence, length), gaps[sequence]) == min(candidates)
        else:
            gaps.append(10)
        assert offset == 10 - gaps[sequence]
        gaps[sequence] -= length


def test_prefers_common_gap_size_over_best_fit():
    assert list(pack_by_sum_of_squares([7, 6, 6, 2], 10))[-1] == (2, 6)


def test_edge_case_rows_round_trip_through_filled_sequences(
    spark, word_bpe, library_ids
):
    boundary_rows = [(n, "a " * n) for n in (1022, 1023, 1024)]
    docs = make_edge_case_documents(spark, boundary_rows)
    plan = plan_sequences(docs, word_bpe, 1024, end_id=1, group_pieces=50)
    placements = plan.collect()
    assert sort_rows(row[:5] for row in placements) == sort_rows(
        expected_pieces(EDGE_CASE_ROWS + boundary_rows, library_ids, 1024)
    )
    sequences_by_id = {
        row.sequence_id: row
        for row in fill_sequences(plan, docs, word_bpe, 1024, end_id=1).collect()
    }
    assert len(sequences_by_id) == validate_and_count_sequences(placements, 1024)
    assert sum(len(row.input_ids) for row in sequences_by_id.values()) == sum(
        row.length for row in placements
    )
    for row in placements:
        sequence = sequences_by_id[row.sequence_id]
        assert row.offset in sequence.offsets
        assert (
            checksum(sequence.input_ids[row.offset : row.offset + row.length])
            == row.ids_crc32
        )


def test_plan_is_independent_of_partitioning_even_with_ties(spark, word_bpe):
    docs = documents(spark, [(n, make_text(n % 7, 5 + n % 7)) for n in range(200)])
    original_plan, repartitioned_plan = (
        plan_sequences(df, word_bpe, 64, 1, group_pieces=60)
        for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_tuples(original_plan, "*") == collect_sorted_tuples(
        repartitioned_plan, "*"
    )


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert plan_sequences(documents(spark, []), word_bpe, 64, end_id=1).collect() == []


def test_stored_documents_pack_within_one_sequence_of_lower_bound(
    spark, stored_dir, library_ids
):
    plan = queries.packed_sequences(spark, stored_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(stored_dir)]
    assert sorted(row[:5] for row in plan) == sorted(
        expected_pieces(rows, library_ids, 4096)
    )
    assert (
        validate_and_count_sequences(plan, 4096)
        <= sum(row.length for row in plan) // 4096 + 2
    )
