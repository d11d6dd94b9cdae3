"""Learning and placing steps that run inside one task or on small counts, against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.llm import packing, quality_rules, toxicity


def plain_ftrl(examples, labels, settings):
    """The update rule of FTRL-proximal, one coordinate at a time."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        l1 = 0 if i == toxicity.BIAS else settings.l1
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2)

    for turn in range(settings.passes):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            own = {int(i): weight(int(i)) for i in [*examples[k], toxicity.BIAS]}
            gradient = 1 / (1 + math.exp(-(toxicity.PRIOR + sum(own.values())))) - labels[k]
            for i, w in own.items():
                sigma = (math.sqrt(n[i] + gradient ** 2) - math.sqrt(n[i])) / settings.alpha
                z[i] += gradient - sigma * w
                n[i] += gradient ** 2
    return {i: weight(i) for i in list(z) if weight(i)}


def test_the_toxicity_learner_follows_its_update_rule():
    chosen = random.Random(6)
    labels = np.array([float(k % 3 == 0) for k in range(90)])
    examples = [np.unique([chosen.randrange(40) + 30 * int(label) for _ in range(8)]) for label in labels]
    settings = toxicity.Ftrl()
    want = plain_ftrl(examples, labels, settings)
    got = toxicity.train(examples, labels, settings)
    assert got == pytest.approx(want) and 1 < len(got) < 71


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_pieces_go_where_they_leave_least_room(most):
    chosen = random.Random(most)
    sequences, free = packing.OpenSequences(100, most), {}
    for _ in range(3000):
        length = chosen.randint(1, 100)
        fitting = [left for left in free.values() if left >= length]
        number, offset = sequences.place(length)
        assert 100 - offset == (min(fitting) if fitting else 100) == free.get(number, 100)
        free[number] = 100 - offset - length
        if not free[number]:
            del free[number]
        still_open = {n for own in sequences.by_free for n in own}
        closed = set(free) - still_open
        # One too many: one of the fullest is closed.
        assert still_open <= set(free) and len(closed) == max(0, len(free) - most)
        assert all(free.pop(n) <= min(free.values(), default=100) for n in closed)


def test_each_threshold_of_a_rule_gains_most():
    chosen = random.Random(9)
    cuts = {"symbols_per_word": [0.1, 0.2, 0.4], "capital_share": [0.3, 0.6], "chars_per_word": [3.0, 5.0, 7.0, 9.0]}
    for _ in range(30):
        cells = [quality_rules._Cell({name: chosen.randint(0, len(own)) for name, own in cuts.items()},
                                     chosen.randint(0, 9), chosen.randint(0, 9)) for _ in range(40)]
        rule = quality_rules._grow(cells, cuts)
        assert 0 < len(rule) <= quality_rules.MAX_CONDITIONS
        for condition in rule:
            poor, good = sum(c.poor for c in cells), sum(c.good for c in cells)

            def gain(measure, at_least, k):
                found = [c for c in cells if (c.places[measure] >= k) == at_least]
                p, g = sum(c.poor for c in found), sum(c.good for c in found)
                return p * (math.log2(p / (p + g)) - math.log2(poor / (poor + good))) if p else 0.0

            best = max(gain(measure, at_least, k) for measure, own in cuts.items()
                       for at_least in (False, True) for k in range(1, len(own) + 1))
            assert gain(*condition) == pytest.approx(best) and best > 0
            cells = [c for c in cells if (c.places[condition[0]] >= condition[2]) == condition[1]]
