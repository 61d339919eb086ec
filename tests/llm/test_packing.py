"""Tests for document splitting and sequence packing, compared with a reference tokenizer and best-fit decreasing."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import best_fit_decreasing
from tests.support import rows
from tillsight.llm import packing, queries
from tillsight.llm.packing_plan import (
    solve_configuration_lp,
    build_linear_groups,
    plan_sequences,
    find_best_plan,
)
from tillsight.llm.pieces import TOKEN_DTYPE
from tillsight.llm.stages import PACKING_TOKENIZER
from tillsight.llm.tables import resolve_tokenizer_path


def reference_pieces(
    texts, capacity: int, tokenizer_name: str = PACKING_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in texts:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2],
            TOKEN_DTYPE,
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        bounds = zip([0, *ends], ends)
        pieces += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(bounds)
        ]
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = build_linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, 3)
    assert {size: list(runs) for size, runs in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_configuration_lp_beats_best_fit_on_worst_case_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 1100
    solution = solve_configuration_lp(
        np.array(list(histogram)), np.array(list(histogram.values()), float), 100
    )
    assert sum(count for _, count in solution) == 900
    assert (
        sum(
            pattern.count
            for pattern in plan_sequences(histogram, 100, groups=5, small_share=0.2)
        )
        == 900
    )


@pytest.mark.parametrize(
    ("histogram", "groups", "fewest"),
    [({51: 600, 27: 600, 26: 600, 23: 1200}, 5, 900), ({70: 300, 30: 300}, 1, 300)],
    ids=["a low limit is best", "a high limit is best"],
)
def test_small_piece_threshold_adapts_to_length_distribution(histogram, groups, fewest):
    small_shares = (0.2, 0.4)
    plans = [plan_sequences(histogram, 100, groups, share) for share in small_shares]
    assert max(sum(pattern.count for pattern in plan) for plan in plans) > fewest
    assert (
        sum(
            pattern.count
            for pattern in find_best_plan(histogram, 100, groups, small_shares)
        )
        == fewest
    )


@settings(max_examples=150)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)), st.integers(1, 12))
def test_plan_packs_every_piece_for_arbitrary_counts(histogram, num_groups):
    packed_counts = Counter()
    for pattern in plan_sequences(histogram, 40, num_groups, 0.25):
        assert (
            0
            <= pattern.free
            == 40 - sum(length * copies for length, copies in pattern.runs)
            < 40
        )
        for length, copies in pattern.runs:
            packed_counts[length] += copies * pattern.count
    assert packed_counts == Counter(histogram)
