from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm import packing, queries
from lanewise.llm.chunks import tokenizer_file
from lanewise.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def compute_expected_pieces(rows, tokenizer_path, capacity=2048) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece, start, stop - start, token_ids[start:stop].tobytes())
            )
    return pieces


def count_gapless_sequences(packed_rows, capacity=2048) -> int:
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and seq_lengths.keys() == set(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def count_planned_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == counts


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6)))
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    free_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((30 if best_fit is None else best_fit) - length)
    actual = [
        30 - sum(lengths)
        for lengths, n in best_fit_decreasing(counts, 30)
        for _ in range(n)
    ]
    assert sorted(actual) == sorted(free_capacities)


def test_exact_complements_beat_best_fit_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(best_fit_decreasing(counts, 100)) == 1100
    assert count_planned_sequences(plan_sequences(counts, 100)) == 900


def test_edge_case_rows_round_trip_through_packing(
    odd_docs, tokenizer_path, many_partitions
):
    pieces_df = with_conflicting_columns(
        packing.tokenize_into_pieces(odd_docs, tokenizer_path, capacity=256)
    )
    packed_df = packing.pack(pieces_df, capacity=256)
    packed_rows = packed_df.collect()
    expected = compute_expected_pieces(make_edge_case_rows(), tokenizer_path, 256)
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    count_gapless_sequences(packed_rows, 256)
    assert_preserves_conflicting_columns(packed_rows)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_rejects_oversized_or_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(pieces_df, capacity=8)


def test_rejects_tokenizer_that_is_not_plain_byte_level(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_pieces(
            no_docs, tokenizer_file(queries.COUNTING_TOKENIZER)
        )


def test_empty_table(no_docs, tokenizer_path):
    assert (
        packing.pack(packing.tokenize_into_pieces(no_docs, tokenizer_path)).collect()
        == []
    )


def test_report_has_correct_token_ids_and_near_optimal_packing(
    spark, samples, documents, tokenizer_path
):
    pieces = compute_expected_pieces(
        documents.select("doc_id", "text").collect(), tokenizer_path
    )
    packed_rows = queries.packed_pieces(spark, samples).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_gapless_sequences(packed_rows) <= 1.005 * min_sequences
