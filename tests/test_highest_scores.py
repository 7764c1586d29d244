"""Recommendations take the highest scores of each user, in the order of a full sort."""

from __future__ import annotations

import numpy as np

from vigil.plans import recommend


def test_highest_scores_equal_a_full_sort():
    scores = np.random.default_rng(1).integers(0, 6, (50, 40)).astype(np.float32)
    scores[:10, 5:] = -np.inf
    for top in (1, 10, 40, 60):
        best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
        row, position = np.nonzero(np.take_along_axis(scores, best, axis=1) > -np.inf)
        found = recommend._highest(scores, top)
        assert [a.tolist() for a in found] == [row.tolist(), position.tolist(), best[row, position].tolist()]
