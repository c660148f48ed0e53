"""Per-image pixel arithmetic in NumPy: resizing, normalising, layout."""

from __future__ import annotations

import numpy as np


def _axis(src: int, dst: int):
    coord = (np.arange(dst) + 0.5) * (src / dst) - 0.5
    coord = np.clip(coord, 0.0, src - 1)
    lo = np.floor(coord).astype(np.int64)
    hi = np.minimum(lo + 1, src - 1)
    return lo, hi, coord - lo


def resize_bilinear(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Bilinear resize without antialiasing; ignores the aspect ratio.

    Output pixel (x, y) samples the source at ``(x + 0.5) * W / width - 0.5``
    and ``(y + 0.5) * H / height - 0.5``, clamped to the edge.
    Returns float64 ``(height, width)``.
    """
    src = img.astype(np.float64)
    h, w = src.shape
    x0, x1, fx = _axis(w, width)
    y0, y1, fy = _axis(h, height)
    top = src[y0][:, x0] * (1 - fx) + src[y0][:, x1] * fx
    bottom = src[y1][:, x0] * (1 - fx) + src[y1][:, x1] * fx
    return top * (1 - fy)[:, None] + bottom * fy[:, None]


def round_half_up(v: np.ndarray) -> np.ndarray:
    """Round to integers, halves upwards (0.5 -> 1)."""
    return np.floor(v + 0.5)


def normalize(v: np.ndarray) -> np.ndarray:
    """Map 0..255 linearly onto [-1, 1] in single precision."""
    return (np.asarray(v, dtype=np.float32) / np.float32(255.0)) * np.float32(2.0) - np.float32(1.0)


def width_major(img: np.ndarray) -> np.ndarray:
    """Flatten so that ``out[x * H + y] = img[y, x]``."""
    return np.ascontiguousarray(img.T).reshape(-1)


def pad_right(img: np.ndarray, width: int, fill: float = 0.0) -> np.ndarray:
    """Append ``fill`` columns on the right up to ``width`` columns."""
    h, w = img.shape
    out = np.full((h, width), fill, dtype=img.dtype)
    out[:, :w] = img
    return out
