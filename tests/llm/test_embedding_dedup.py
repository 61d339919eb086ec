"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

from itertools import product

import numpy as np
import pytest
from tillsight.llm import queries
from tillsight.llm.product_code import ProductCode
from tillsight.llm.vectors import l2_normalize

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decoding_matches_exhaustive_filter_search(blocks):
    rng = np.random.default_rng(blocks)
    code = ProductCode(rng.standard_normal((blocks, 12, 9)) / 8, level=0.25)
    unit_vectors = l2_normalize(rng.standard_normal((1500, 12)))[0]
    filters = np.array(
        [sum(codewords) for codewords in product(*code.codebooks.transpose(0, 2, 1))]
    )
    assert sorted(zip(*code.decode(unit_vectors))) == sorted(
        zip(*(unit_vectors @ filters.T >= code.level).nonzero())
    )
