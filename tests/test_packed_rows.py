"""Test batched tree traversal over bit-packed rows."""

from unittest.mock import patch

import numpy as np
import pytest

from hourwatt.models.ensemble import PackedRows, find_leaves
from hourwatt.operators.features import FEATURE_COLUMNS


@pytest.mark.parametrize("n_rows", [0, 1, 9_003])
@pytest.mark.parametrize("depth", range(9))
def test_batched_traversal_matches_per_tree_traversal(depth, n_rows):
    rng = np.random.default_rng(depth)
    codes = rng.integers(0, 249, (len(FEATURE_COLUMNS), n_rows), np.uint8)
    split_features, thresholds = (
        rng.integers(0, limit, (20, 2**depth - 1), np.uint8)
        for limit in (len(FEATURE_COLUMNS), 249)
    )
    expected = [find_leaves(codes, *tree) for tree in zip(split_features, thresholds)]
    with patch.object(np, "unpackbits", wraps=np.unpackbits) as unpackbits_spy:
        assert np.array_equal(
            list(PackedRows(codes).leaves(split_features, thresholds)), expected
        )
    assert unpackbits_spy.call_count <= 3 * depth
