"""Texts as arrays of word hashes, computed for a whole Arrow batch at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Its 64-bit hash depends on nothing
but the word, so hashes from different tasks can be joined and counted.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the scratch memory.
SLICE_BYTES = 1 << 18

#: Bytes between words: white space, or everything in ASCII but letters and digits.
SPACES, SIGNS = np.zeros((2, 256), bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
SIGNS[:128] = [not chr(b).isalnum() for b in range(128)]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 2**64)


def worker_memory() -> dict:
    """What a Python worker keeps from one task to the next.

    This package travels with every task, so its own globals do not last that long.
    """
    name = "glyphline_worker_memory"
    return vars(sys.modules.setdefault(name, types.ModuleType(name)))


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, ``n`` at least."""
    kept = worker_memory().setdefault("powers", {})
    if base not in kept or len(kept[base]) < n:
        kept[base] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
    return kept[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` text bytes each (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
                     .astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and ends; NULL is empty."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data and data.size else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def run_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]``; no run is empty.

    A run is a polynomial of its bytes, and one running sum over all bytes gives every run's.
    """
    room = 1 << (max(len(data), SLICE_BYTES) - 1).bit_length()
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum((data + np.uint64(1)) * _powers(_BASE, room)[:len(data)])])
    return mix((total[ends] - total[starts]) * _powers(_UNBASE, room)[starts])


def word_codes(texts: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text's words start and end."""
    raw, bounds = text_bytes(texts)
    solid = np.frombuffer(bytearray(raw.tobytes().translate((~gaps).tobytes())), bool)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[starts] = solid[starts]
    begins = np.flatnonzero(first)
    last = solid
    last[:-1] &= ~solid[1:]
    ends = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[ends] = ~gaps[raw[ends]]
    folded = np.frombuffer(raw.tobytes().lower(), np.uint8)  # of bytes, only A-Z have lower-case forms
    return run_codes(folded, begins, np.flatnonzero(last) + 1), np.searchsorted(begins, bounds)


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs (or its summed weights)."""
    if weights is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    at = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    if weights is None:
        return values[at], np.diff(at, append=len(values))
    return values[at], np.add.reduceat(weights, at) if len(at) else weights[:0]


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """For every item of a flat array, the number of the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of every row's items."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
