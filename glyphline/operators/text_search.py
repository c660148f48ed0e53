"""The most probable text of a score matrix, all its alignments added up.

The search grows texts letter by letter (prefix search; Graves, 2012). For each
prefix it knows how probable all longer texts are together. It always extends
the prefix with the most to gain, and is done when no prefix can gain more than
the best text found. Texts of many rows grow side by side.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

from glyphline.operators.ctc_math import ctc_neg_log_likelihood

#: Extensions a row may take. Frames without clear classes could need very many; such rows go on with single changes.
MOST_STEPS = 16


def _extended(y: np.ndarray, blank: int, ends: np.ndarray, last: np.ndarray):
    """For ``n`` prefixes and every next class: probabilities by frame, and of all texts that begin so.

    ``ends[:, 0]`` and ``ends[:, 1]`` are, by frame, the probability that the
    prefix is spelt up to there and the frame shows its last class, or is blank.
    The first entry stands for the time before the first frame.
    """
    n, frames, classes = y.shape
    grown = np.zeros((n, 2, frames + 1, classes))
    begins = np.zeros((n, classes))
    for t in range(frames):
        fresh = ends[:, :, t].sum(1)[:, None] * np.ones(classes)
        again = last >= 0
        fresh[again, last[again]] = ends[again, 1, t]
        fresh *= y[:, t]
        grown[:, 0, t + 1] = grown[:, 0, t] * y[:, t] + fresh
        grown[:, 1, t + 1] = grown[:, :, t].sum(1) * y[:, t, blank, None]
        begins += fresh
    begins[:, blank] = 0
    return grown, begins


def _neighbours(y: np.ndarray, texts: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of all texts one class away from ``n`` texts of equal length.

    The three results are for a class inserted at, replaced at and deleted from
    each place. What comes before a place is added up from the first frame on, and
    what follows it from the last frame back, so one pass over the frames serves all.
    """
    (n, frames, classes), size = y.shape, texts.shape[1]
    row = np.arange(n)[:, None]
    at = y[row, :, texts].transpose(2, 0, 1)  # (frames, n, size): probability of each letter of the text
    void = y[:, :, blank].T[..., None]
    apart = np.ones((n, size + 1), bool)  # whether letter k may follow letter k - 1 without a blank
    apart[:, 1:size] = texts[:, 1:] != texts[:, :-1]
    # After frame t: the first k letters are spelt, and the frame shows letter k - 1 (letter) or is blank (pause).
    letter, pause = np.zeros((2, frames + 1, n, size + 1))
    pause[0, :, 0] = 1
    for t in range(frames):
        letter[t + 1, :, 1:] = at[t] * (letter[t, :, 1:] + pause[t, :, :-1] + apart[:, :size] * letter[t, :, :-1])
        pause[t + 1] = void[t] * (pause[t] + letter[t])
    # From frame t on: letters k and later are spelt, and frame t begins letter k (begun), or letter k - 1 has ended (ended).
    begun, waiting, running = np.zeros((3, frames + 1, n, size + 1))
    waiting[frames, :, size] = 1
    running[frames, :, size - 1:size] = 1
    for t in range(frames - 1, -1, -1):
        begun[t, :, :size] = at[t] * running[t + 1, :, :size]
        waiting[t] = void[t] * waiting[t + 1] + begun[t]
        running[t, :, :size] = (at[t] * running[t + 1, :, :size] + void[t] * waiting[t + 1, :, 1:]
                                + apart[:, 1:] * begun[t, :, 1:])
    paused = np.concatenate([void * waiting[1:], waiting[frames:]])  # a blank first, or the end of the frames
    # One more class after the first k letters, its run ending with frame t.
    extra = np.zeros((frames + 1, n, size + 1, classes))
    for t in range(frames):
        fresh = np.repeat((pause[t] + letter[t])[..., None], classes, axis=2)
        fresh[row, np.arange(1, size + 1), texts] -= letter[t, :, 1:]
        extra[t + 1] = y[:, t, None] * (extra[t] + fresh)

    def joined(k: int) -> np.ndarray:
        """The extra class after letters ``0..i``, then letters from ``i + k`` on."""
        upto = size + 1 - k
        total = np.einsum("tnic,tni->nic", extra[:, :, :upto], (paused + begun)[:, :, k:])
        same, place = texts[:, k:], np.arange(size - k)
        total[row, place, same] -= np.einsum("tni,tni->ni", extra[:, row, place, same], begun[:, :, k:size])
        return total

    inserted, replaced = joined(0), joined(1) if size else np.zeros((n, 0, classes))
    inserted[..., blank] = replaced[..., blank] = 0
    deleted = np.zeros((n, size))
    if size:
        deleted[:, 0] = waiting[0, :, 1]
        meets = np.ones((n, size), bool)  # letters k - 1 and k + 1 differ, or the text ends there
        meets[:, 1:size - 1] = texts[:, 2:] != texts[:, :-2]
        deleted[:, 1:] = np.einsum("tni,tni->ni", letter[:, :, 1:size],
                                   paused[:, :, 2:] + meets[:, 1:] * begun[:, :, 2:])
    return inserted, replaced, deleted


def _climbed(y: np.ndarray, best: list[tuple[float, tuple]], blank: int) -> list[tuple[float, tuple]]:
    """Each row's text, changed by one class at a time for as long as that makes it more probable."""
    best, open_rows = list(best), set(range(len(best)))
    while open_rows:
        for size in {len(best[i][1]) for i in open_rows}:
            rows = [i for i in sorted(open_rows) if len(best[i][1]) == size]
            changes = _neighbours(y[rows], np.array([best[i][1] for i in rows], int).reshape(len(rows), size), blank)
            for k, i in enumerate(rows):
                score, text = best[i]
                for keeps, gain in zip((0, 1, 1), changes, strict=True):
                    if gain[k].size and gain[k].max() > best[i][0] * (1 + 1e-9):
                        at, *new = (int(x) for x in np.unravel_index(gain[k].argmax(), gain[k].shape))
                        best[i] = float(gain[k].max()), text[:at] + tuple(new) + text[at + keeps:]
                if best[i][0] == score:
                    open_rows.discard(i)
    return best


def most_probable(scores: np.ndarray, blank: int, starts: list[tuple], most_steps: int = MOST_STEPS):
    """Each row's most probable text (class ids) and its log probability.

    ``scores`` is ``(rows, frames, classes)``; ``starts`` has any text of each row,
    such as the best path's, to compare with from the beginning. A row whose texts
    all have probability 0 gives None. After ``most_steps`` extensions a row takes
    the best text so far and improves it while any single change helps.
    """
    y = np.asarray(scores, float)
    n, frames, _ = y.shape
    size = y.sum(2)
    possible = (size > 0).all(1)
    # Every frame is scaled to a total of 1, so that long inputs keep their precision.
    y = y / np.where(size > 0, size, 1)[:, :, None]
    empty = np.zeros((2, frames + 1))
    best: list[tuple[float, tuple]] = []
    heaps: list[list] = []
    for i in range(n):
        ends = empty.copy()
        ends[1] = np.concatenate([[1.0], np.cumprod(y[i, :, blank])])
        start = float(np.exp(-ctc_neg_log_likelihood(y[i:i + 1], np.array([starts[i]], int), blank)[0]))
        best.append(max((ends[1, -1], ()), (start, starts[i])))
        heaps.append([(-(1 - ends[1, -1]), (), ends)])
    steps, unsure = np.zeros(n, int), []
    active = [i for i in range(n) if possible[i]]
    while active:
        taken = [heappop(heaps[i]) for i in active]
        grown, begins = _extended(y[active], blank, np.stack([p[2] for p in taken]),
                                  np.array([p[1][-1] if p[1] else -1 for p in taken]))
        whole = grown[:, :, -1].sum(1)
        going = []
        for k, i in enumerate(active):
            prefix = taken[k][1]
            whole[k, blank] = 0
            c = int(whole[k].argmax())
            best[i] = max(best[i], (float(whole[k, c]), prefix + (c,)))
            for c in np.flatnonzero(begins[k] - whole[k] > best[i][0]):
                heappush(heaps[i], (float(whole[k, c] - begins[k, c]), prefix + (int(c),), grown[k, :, :, c].copy()))
            steps[i] += 1
            if heaps[i] and -heaps[i][0][0] > best[i][0]:
                (going if steps[i] < most_steps else unsure).append(i)
        active = going
    for i, found in zip(unsure, _climbed(y[unsure], [best[i] for i in unsure], blank), strict=True):
        best[i] = found
    texts = [best[i][1] if possible[i] and best[i][0] > 0 else None for i in range(n)]
    with np.errstate(divide="ignore"):
        scale = np.log(np.where(size > 0, size, 1)).sum(1)
        return texts, np.log([b[0] for b in best]) + scale
