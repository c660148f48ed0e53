"""CTC loss and gradient in NumPy (Graves et al., 2006).

These kernels run inside Spark tasks on Arrow batches. Rows are grouped by
label length so that the forward and backward recursions run vectorised over
all rows of a group: the state is an ``(n, 2L + 1)`` matrix per time step.
Probabilities stay in linear space with per-step rescaling, so long inputs do
not underflow, and a path probability of exactly zero is still detected.
"""

from __future__ import annotations

import numpy as np


def required_frames(ids: np.ndarray) -> int:
    """Frames a label needs: its length plus its adjacent equal pairs."""
    if len(ids) == 0:
        return 0
    return int(len(ids) + np.count_nonzero(ids[1:] == ids[:-1]))


def _extended(labels: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Blank-interleaved labels ``(n, 2L+1)`` and the skip-transition mask."""
    n, L = labels.shape
    S = 2 * L + 1
    ext = np.full((n, S), blank, dtype=np.int64)
    ext[:, 1::2] = labels
    skip = np.zeros((n, S), dtype=bool)
    if L > 1:
        # s -> s + 2 is allowed into a label position whose id differs from the previous label id
        skip[:, 3::2] = labels[:, 1:] != labels[:, :-1]
    return ext, skip


def _forward(y: np.ndarray, ext: np.ndarray, skip: np.ndarray):
    """Scaled forward variables. Returns (alpha_hat (n,T,S), log_scale (n,), ok (n,))."""
    n, T, _ = y.shape
    S = ext.shape[1]
    emit = np.take_along_axis(y, np.broadcast_to(ext[:, None, :], (n, T, S)), axis=2)
    alpha = np.zeros((n, T, S))
    log_scale = np.zeros(n)
    ok = np.ones(n, dtype=bool)
    a = np.zeros((n, S))
    a[:, 0] = emit[:, 0, 0]
    if S > 1:
        a[:, 1] = emit[:, 0, 1]
    for t in range(T):
        if t > 0:
            prev = alpha[:, t - 1]
            a = prev.copy()
            a[:, 1:] += prev[:, :-1]
            a[:, 2:] += np.where(skip[:, 2:], prev[:, :-2], 0.0)
            a *= emit[:, t]
        c = a.sum(axis=1)
        zero = c <= 0
        ok &= ~zero
        c = np.where(zero, 1.0, c)
        a = a / c[:, None]
        log_scale += np.log(c)
        alpha[:, t] = a
    return alpha, emit, log_scale, ok


def ctc_neg_log_likelihood(y: np.ndarray, labels: np.ndarray, blank: int) -> np.ndarray:
    """-ln p(label | y) for ``n`` rows of one label length.

    ``y`` is ``(n, T, C)`` per-frame class probabilities, ``labels`` is
    ``(n, L)`` class ids. Returns ``(n,)``; ``inf`` where p is 0.
    """
    y = np.asarray(y, dtype=np.float64)
    labels = np.asarray(labels, dtype=np.int64).reshape(y.shape[0], -1)
    ext, skip = _extended(labels, blank)
    alpha, _, log_scale, ok = _forward(y, ext, skip)
    S = ext.shape[1]
    last = alpha[:, -1, S - 1] + (alpha[:, -1, S - 2] if S > 1 else 0.0)
    ok &= last > 0
    with np.errstate(divide="ignore"):
        nll = -(log_scale + np.log(np.where(ok, last, 1.0)))
    return np.where(ok, nll, np.inf)


def ctc_loss_and_grad(y: np.ndarray, labels: np.ndarray, blank: int):
    """Loss and its gradient with respect to the softmax inputs.

    Returns ``(nll (n,), grad (n, T, C), ok (n,))``; rows with p = 0 get a zero
    gradient and ``ok`` false.
    """
    y = np.asarray(y, dtype=np.float64)
    n, T, C = y.shape
    labels = np.asarray(labels, dtype=np.int64).reshape(n, -1)
    ext, skip = _extended(labels, blank)
    S = ext.shape[1]
    alpha, emit, log_scale, ok = _forward(y, ext, skip)
    last = alpha[:, -1, S - 1] + (alpha[:, -1, S - 2] if S > 1 else 0.0)
    ok &= last > 0
    # Backward variables without the emission at t, rescaled per step.
    beta = np.zeros((n, T, S))
    b = np.zeros((n, S))
    b[:, S - 1] = 1.0
    if S > 1:
        b[:, S - 2] = 1.0
    beta[:, T - 1] = b
    skip_from = np.zeros((n, S), dtype=bool)
    skip_from[:, :-2] = skip[:, 2:]
    for t in range(T - 2, -1, -1):
        nxt = beta[:, t + 1] * emit[:, t + 1]
        b = nxt.copy()
        b[:, :-1] += nxt[:, 1:]
        b[:, :-2] += np.where(skip_from[:, :-2], nxt[:, 2:], 0.0)
        c = b.sum(axis=1)
        b = b / np.where(c > 0, c, 1.0)[:, None]
        beta[:, t] = b
    occ = alpha * beta
    norm = occ.sum(axis=2, keepdims=True)
    gamma = occ / np.where(norm > 0, norm, 1.0)
    expected = np.zeros((n, T, C))
    idx = np.broadcast_to(ext[:, None, :], (n, T, S))
    np.add.at(expected, (np.arange(n)[:, None, None], np.arange(T)[None, :, None], idx), gamma)
    grad = y - expected
    grad[~ok] = 0.0
    with np.errstate(divide="ignore"):
        nll = -(log_scale + np.log(np.where(ok, last, 1.0)))
    return np.where(ok, nll, np.inf), grad, ok


def best_path_ids(top: np.ndarray, blank: int) -> list[tuple[int, ...]]:
    """Class ids that each row's top classes ``(n, T)`` spell: repeats merged, then blanks dropped."""
    new = np.ones(top.shape, bool)
    new[:, 1:] = top[:, 1:] != top[:, :-1]
    return [tuple(ids[keep].tolist()) for ids, keep in zip(top, new & (top != blank))]


def aligned(y: np.ndarray, labels: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each letter lies on the most probable path that spells its row's label.

    ``y`` is ``(n, T, C)``, ``labels`` is ``(n, L)`` with L of 1 or more. Returns the
    first and the last frame of every letter, ``(n, L)``, and the path's log
    probability; minus infinity where no path spells the label.
    """
    ext, skip = _extended(labels, blank)
    (n, S), frames = ext.shape, y.shape[1]
    with np.errstate(divide="ignore"):
        emit = np.log(np.take_along_axis(y, np.broadcast_to(ext[:, None, :], (n, frames, S)), axis=2))
    best = np.where(np.arange(S) < 2, emit[:, 0], -np.inf)
    steps = np.zeros((frames, n, S), np.int8)  # how many places the path moved on to get here
    for t in range(1, frames):
        options = np.full((3, n, S), -np.inf)
        options[0], options[1, :, 1:] = best, best[:, :-1]
        options[2, :, 2:] = np.where(skip[:, 2:], best[:, :-2], -np.inf)
        steps[t] = options.argmax(axis=0)
        best = options.max(axis=0) + emit[:, t]
    rows = np.arange(n)
    place = np.where(best[:, S - 1] >= best[:, S - 2], S - 1, S - 2)
    total = best[rows, place]
    first, last = np.full(labels.shape, -1), np.full(labels.shape, -1)
    for t in range(frames - 1, -1, -1):
        on = np.flatnonzero(place % 2)
        letter = place[on] // 2
        first[on, letter] = t
        last[on, letter] = np.maximum(last[on, letter], t)
        place = place - steps[t, rows, place]
    return first, last, total


def softmax(z: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, shifted by the maximum for stability."""
    z = z - z.max(axis=-1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=-1, keepdims=True)
