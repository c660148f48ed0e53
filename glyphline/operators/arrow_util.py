"""Building Arrow columns from NumPy results inside ``mapInArrow`` tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows handled at once inside a task; bounds memory for wide pixel rows.
CHUNK_ROWS = 256


def list_array(rows: list, value_type: pa.DataType = pa.float32()) -> pa.Array:
    """A list array from per-row 1-D arrays (None gives a NULL row)."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    mask = np.zeros(len(rows), dtype=bool)
    parts = []
    for i, r in enumerate(rows):
        if r is None:
            mask[i] = True
            offsets[i + 1] = offsets[i]
        else:
            r = np.asarray(r).reshape(-1)
            parts.append(r)
            offsets[i + 1] = offsets[i] + r.size
    np_type = value_type.to_pandas_dtype()
    values = np.concatenate(parts).astype(np_type) if parts else np.zeros(0, dtype=np_type)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=value_type),
                                    mask=pa.array(mask) if mask.any() else None)


def fixed_list_array(block: np.ndarray, ok: np.ndarray, value_type: pa.DataType) -> pa.Array:
    """A list array (or list of lists, for a 3-D block) from equally shaped rows.

    ``block`` is ``(n, k)`` or ``(n, k, m)``; rows where ``ok`` is false are NULL.
    Offsets are computed, not built row by row.
    """
    n = block.shape[0]
    mask = pa.array(~ok) if not ok.all() else None
    values = pa.array(np.ascontiguousarray(block).reshape(-1).astype(value_type.to_pandas_dtype()), type=value_type)
    if block.ndim == 3:
        k, m = block.shape[1], block.shape[2]
        inner = pa.ListArray.from_arrays(pa.array(np.arange(n * k + 1, dtype=np.int32) * m), values)
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), inner, mask=mask)
    k = block.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), values, mask=mask)


def fixed_matrix(col: pa.Array, rows: int, cols: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<list<float>> column as an ``(n, rows, cols)`` float64 array.

    Returns the array and a boolean mask of rows that are usable (not NULL and
    exactly ``rows`` x ``cols``, with no NULL frame or value); other rows are 0.
    The checks use cumulative counts per row, with no loop over rows.
    """
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    out = np.zeros((n, rows, cols))
    if n == 0:
        return out, np.zeros(0, dtype=bool)
    valid = ~col.is_null().to_numpy(zero_copy_only=False)
    outer_len = pc.fill_null(col.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    inner = col.flatten()
    inner_bad = (inner.is_null().to_numpy(zero_copy_only=False)
                 | (pc.fill_null(inner.value_lengths(), 0).to_numpy(zero_copy_only=False) != cols))
    inner_len = pc.fill_null(inner.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = inner.flatten()
    vals = values.to_numpy(zero_copy_only=False).astype(np.float64)
    val_null = values.is_null().to_numpy(zero_copy_only=False)
    frame_start = np.concatenate([[0], np.cumsum(outer_len)])
    value_start = np.concatenate([[0], np.cumsum(inner_len)])
    bad_frames = np.concatenate([[0], np.cumsum(inner_bad)])
    null_values = np.concatenate([[0], np.cumsum(val_null)])
    first, last = frame_start[:-1], frame_start[1:]
    ok = valid & (outer_len == rows) & ((bad_frames[last] - bad_frames[first]) == 0)
    ok &= (null_values[value_start[last]] - null_values[value_start[first]]) == 0
    idx = np.flatnonzero(ok)
    if len(idx):
        cells = value_start[first[idx]][:, None] + np.arange(rows * cols)
        out[idx] = vals[cells].reshape(len(idx), rows, cols)
    return out, ok
