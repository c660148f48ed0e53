"""The most probable text of a fixed form, for many score matrices at once.

A form is a sequence of parts, each a list of alternatives: a plate has a region
letter, two digits, a syllable code and four digits. Its texts share one network
of places, where a place is "the text so far is spelt up to here, and this frame
shows its last class" or "... and this frame is blank". One pass over the frames
keeps, for every place, the best path that ends there (Viterbi's algorithm).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Form:
    """The network of places for texts made of one alternative of every part.

    Alternatives are non-empty sequences of class ids, and none of a part begins
    with another one of it.
    """

    def __init__(self, parts: Sequence[Sequence[Sequence[int]]], blank: int):
        # A node is how far a text is spelt: the parts done and the classes of the next one.
        arrivals: dict[tuple, dict[int, set]] = {}  # node -> class that led there -> nodes before
        for i, alternatives in enumerate(parts):
            for text in map(tuple, alternatives):
                for k, label in enumerate(text):
                    node = (i + 1, ()) if k + 1 == len(text) else (i, text[:k + 1])
                    arrivals.setdefault(node, {}).setdefault(label, set()).add((i, text[:k]))
        labels = [(node, label) for node, by_class in arrivals.items() for label in by_class]
        blanks = [(0, ()), *arrivals]
        at = {place: i for i, place in enumerate([*labels, *((node, None) for node in blanks)])}
        before = []
        for node, label in labels:
            sources = arrivals[node][label]
            # A class follows itself only within one run; a new run of it needs a blank between.
            before.append([at[node, label], *(at[n, None] for n in sources),
                           *(at[n, c] for n, c in labels if n in sources and c != label)])
        before += [[at[node, None], *(at[n, c] for n, c in labels if n == node)] for node in blanks]
        self.emits = np.array([label for _, label in labels] + [blank] * len(blanks))
        self.adds = np.array([label for _, label in labels] + [-1] * len(blanks))
        width = max(map(len, before))
        self.before = np.array([b + [len(at)] * (width - len(b)) for b in before])  # the last place is never reached
        self.first = [i for i, (node, label) in enumerate(labels) if (0, ()) in arrivals[node][label]] + [at[(0, ()), None]]
        end = (len(parts), ())
        self.last = np.array([i for (node, _), i in at.items() if node == end])


def best_of_form(scores: np.ndarray, form: Form) -> tuple[list[list[int] | None], np.ndarray]:
    """Class ids of each row's most probable text of the form, and its best path's log probability.

    ``scores`` is ``(rows, frames, classes)``. A row on which every text of the
    form has probability 0 gives None and minus infinity.
    """
    n, frames, _ = scores.shape
    with np.errstate(divide="ignore"):
        emit = np.log(scores)[:, :, form.emits]
    places = len(form.emits)
    best = np.full((n, places + 1), -np.inf)
    came = np.zeros((frames, n, places), np.int32)
    for t in range(frames):
        if t == 0:
            best[:, form.first] = emit[:, 0, form.first]
            continue
        options = best[:, form.before]
        choice = options.argmax(axis=2)
        came[t] = form.before[np.arange(places), choice]
        best[:, :places] = np.take_along_axis(options, choice[..., None], 2)[..., 0] + emit[:, t]
    rows = np.arange(n)
    place = form.last[best[:, form.last].argmax(axis=1)]
    total = best[rows, place]
    texts: list[list[int]] = [[] for _ in rows]
    for t in range(frames - 1, -1, -1):
        previous = came[t, rows, place] if t else np.full(n, -1)
        new = (form.adds[place] >= 0) & (previous != place)
        for i in np.flatnonzero(new):
            texts[i].append(int(form.adds[place[i]]))
        place = previous
    return [text[::-1] if np.isfinite(total[i]) else None for i, text in enumerate(texts)], total
