"""Text searches over frame scores, against enumeration of all paths on small made-up matrices."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from glyphline.operators.ctc_math import ctc_neg_log_likelihood
from glyphline.operators.grammar import Form, best_of_form
from glyphline.operators.text_search import _neighbours, most_probable


def paths(scores):
    """Every path with its text (runs merged, the last class dropped) and probability."""
    frames, classes = scores.shape
    for path in product(range(classes), repeat=frames):
        text = tuple(c for i, c in enumerate(path) if c != classes - 1 and (i == 0 or path[i - 1] != c))
        yield text, float(np.prod(scores[np.arange(frames), path]))


def made_up_scores(seed, rows, frames, classes, zeros=0.2):
    rng = np.random.default_rng(seed)
    y = rng.random((rows, frames, classes)) ** 3 * (rng.random((rows, frames, classes)) > zeros)
    y[0] = 0
    y[1, :, -1] = 1
    return y


PARTS = [[[0], [1]], [[0, 1], [2, 0], [2, 2]], [[0], [2]]]


def test_best_of_form_equals_enumeration():
    scores = made_up_scores(1, 40, 6, 4)
    allowed = {tuple(c for part in choice for c in part) for choice in product(*PARTS)}
    texts, logs = best_of_form(scores, Form(PARTS, blank=3))
    for y, text, log in zip(scores, texts, logs, strict=True):
        best = defaultdict(float)
        for spelt, p in paths(y):
            if spelt in allowed:
                best[spelt] = max(best[spelt], p)
        top = max(best.values(), default=0.0)
        assert (text is None) == (top == 0)
        if text is not None:
            assert best[tuple(text)] == pytest.approx(top) and log == pytest.approx(np.log(top))
    assert sum(t is not None for t in texts) > 10


def test_most_probable_text_equals_enumeration():
    scores = made_up_scores(2, 40, 5, 4)
    texts, logs = most_probable(scores, 3, [()] * len(scores), most_steps=10_000)
    for y, text, log in zip(scores, texts, logs, strict=True):
        total = defaultdict(float)
        for spelt, p in paths(y):
            total[spelt] += p
        assert (text is None) == (max(total.values()) == 0)
        if text is not None:
            assert total[text] == pytest.approx(max(total.values())) and log == pytest.approx(np.log(total[text]))


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_neighbours_have_their_full_probability(size):
    rng = np.random.default_rng(size)
    y, texts = made_up_scores(3, 6, 9, 4, zeros=0.0)[2:], rng.integers(0, 3, (4, size))
    inserted, replaced, deleted = _neighbours(y, texts, 3)

    def full(i, text):
        return np.exp(-ctc_neg_log_likelihood(y[i:i + 1], np.array(text, int).reshape(1, -1), 3)[0])

    for i, text in enumerate(texts.tolist()):
        for k in range(size + 1):
            for c in range(3):
                assert inserted[i, k, c] == pytest.approx(full(i, [*text[:k], c, *text[k:]]))
                if k < size:
                    assert replaced[i, k, c] == pytest.approx(full(i, [*text[:k], c, *text[k + 1:]]))
            if k < size:
                assert deleted[i, k] == pytest.approx(full(i, text[:k] + text[k + 1:]))


def test_unclear_frames_end_at_a_text_no_single_change_improves():
    y = np.random.default_rng(5).random((5, 12, 6)) ** 2
    texts, logs = most_probable(y, 5, [()] * 5, most_steps=1)
    for i, text in enumerate(texts):
        changes = _neighbours(y[i:i + 1], np.array([text]), 5)
        assert max(c.max() for c in changes) <= np.exp(logs[i]) * (1 + 1e-6)


def test_the_empty_text_can_be_the_most_probable_of_unclear_frames():
    y = np.ones((3, 12, 6))
    y[:, :, 5] = 20
    texts, logs = most_probable(y, 5, [()] * 3, most_steps=1)
    assert texts == [()] * 3 and logs == pytest.approx([12 * np.log(20)] * 3)
