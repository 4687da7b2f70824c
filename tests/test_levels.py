"""Lasting rating levels and accounts in periods, against plain Python."""

import datetime
import itertools
import random

import numpy as np

from plyframe.plans import levels


def all_divisions(values, run_cost):
    """The best division by trying all of them."""
    n, best = len(values), None
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            starts = [0, *cuts]
            runs = [values[a:b] for a, b in zip(starts, [*cuts, n])]
            cost = sum(float(((r - r.mean()) ** 2).sum()) + run_cost for r in runs)
            if best is None or cost < best[0] - levels.TIE:
                best = cost, starts
    return best[1]


def test_runs_are_the_cheapest_division():
    rng = np.random.default_rng(1)
    for i in range(60):
        values = rng.choice([1000.0, 1010.0, 1200.0, 1203.5], rng.integers(1, 10))
        assert levels.best_runs(values, 10_000) == all_divisions(values, 10_000)
    # Two shifts cost the same: the earlier one wins.
    assert levels.best_runs(np.array([0.0, 100.0, 200.0]), 5_500) == [0, 1]
