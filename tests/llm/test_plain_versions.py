"""Fast scoring code equals its plain definition."""

import random
from functools import cache
from math import inf, log10

import numpy as np

from flightlens.llm import language, secret_scan


def _segment_cost(part):
    """log10 guesses of one span by its cheapest pattern."""
    lower, costs = part.lower(), [inf]
    if len(part) == 1:
        costs.append(1.0 if part.isdigit() else 1.4 if part.islower() else 1.5)
    for word, extra in ((lower, 0.0), (lower.translate(secret_scan.LEET), 0.5)):
        if len(word) >= 3 and word in secret_scan.RANK:
            costs.append(log10(secret_scan.RANK[word] + 1) + extra + (0.0 if part.islower() else 0.5))
    if len(part) in (4, 6, 7, 8, 10) and secret_scan.DATE.fullmatch(part):
        costs.append(4.6 if len(part) > 4 else 2.1)
    costs += [unit * 1.3 + log10(len(part) // unit) for unit in range(1, 5)
              if len(part) > unit and len(part) % unit == 0 and part == part[:unit] * (len(part) // unit)]
    if len(part) >= 3 and any(lower in row or lower in row[::-1] for row in secret_scan.KEY_ROWS):
        costs.append(1.7 + log10(len(part)))
    return min(costs)


def test_guess_cost_is_the_least_over_all_segmentations():
    """Values made up of words, dates, repeats, keyboard walks and random characters."""
    pick = random.Random(11)
    parts = ["pass", "Dragon", "p4ssw0rd", "1999", "2024-05", "311299", "aaaa", "abab", "xyzxyzxyz", "qwer", "4321", "$", "K", "7", "q", "the", "é"]
    for _ in range(400):
        value = "".join(pick.choice(parts) for _ in range(pick.randint(1, 4)))

        @cache
        def least(start, value=value):
            return min((_segment_cost(value[start:end]) + (0.3 if start and end - start > 1 else 0.0) + least(end)
                        for end in range(start + 1, len(value) + 1)), default=0.0)

        assert abs(secret_scan.guesses(value) - least(0)) < 1e-9, value


def test_language_probabilities_equal_the_plain_filters():
    """A made-up net over windows of random, repeated and zero bytes."""
    draw = np.random.default_rng(2)
    net = language.ByteConvNet(["a", "b", "c"], {w: draw.normal(size=(w, 256, language.FILTERS)).astype(np.float32) for w in language.WIDTHS},
                               draw.normal(size=(language.FILTERS * len(language.WIDTHS), 3)).astype(np.float32), np.ones(3, np.float32))
    windows = draw.integers(0, 256, (language.BATCH_WINDOWS + 9, language.WINDOW)).astype(np.uint8)
    windows[0], windows[1], windows[2, 40:] = 0, 255, 0
    pooled = np.concatenate([response.max(axis=1) for response in net.responses(windows)], axis=1)
    plain = language.softmax(np.maximum(pooled, 0) @ net.dense + net.bias)
    assert np.allclose(net.probabilities(windows), plain, atol=1e-4)
    assert np.allclose(plain.sum(axis=1), 1, atol=1e-5)
