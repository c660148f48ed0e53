"""Running a supplied recognition network over image tensors.

A network is given as a factory: ``make_model(checkpoint_path)`` returns a
callable from a float32 batch ``(B, W, H, 1)`` (width-major images, so width
is time) to per-frame class probabilities ``(B, T, C)``. The factory is
called once per checkpoint inside each task and the network is reused for
every batch of that task, so weights are loaded once per task, not per row.

The per-frame matrices never leave the Python worker: the operator returns
each frame's top class (from ``skip`` on) and the seconds each image took,
measured as batch time divided by batch rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from glyphline.config import IMAGE_HEIGHT, IMAGE_WIDTH, SKIP_FRAMES
from glyphline.operators.arrow_util import list_array

Network = Callable[[np.ndarray], np.ndarray]
NetworkFactory = Callable[[str | None], Network]


def predict_top_classes(df: DataFrame, make_model: NetworkFactory, keep: list[str],
                        pixels: str = "pixels", checkpoints: list[tuple[int, str]] | None = None,
                        width: int = IMAGE_WIDTH, height: int = IMAGE_HEIGHT,
                        batch_size: int = 64, skip: int = SKIP_FRAMES) -> DataFrame:
    """Add ``top_ids`` and ``elapsed_s`` by running a supplied network.

    ``pixels`` holds width-major, normalised ``width x height`` images; rows
    whose pixels are NULL or the wrong size get NULL. With ``checkpoints``
    (``(checkpoint_id, weight path)`` pairs, a short listing), every image is
    read by every checkpoint's network inside the same task and the output
    has one row per image and checkpoint, with a ``checkpoint_id`` column;
    the pixels cross into Python once. Without it the factory gets ``None``.
    """
    size = width * height
    listing = checkpoints if checkpoints is not None else [(None, None)]

    def run(batches):
        nets: dict = {}
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                imgs = part.column(pixels).to_pylist()
                rows = [i for i, img in enumerate(imgs) if img is not None and len(img) == size]
                x = (np.asarray([imgs[i] for i in rows], dtype=np.float32).reshape(len(rows), width, height, 1)
                     if rows else None)
                for ck_id, path in listing:
                    tops: list = [None] * part.num_rows
                    elapsed: list = [None] * part.num_rows
                    if rows:
                        if path not in nets:
                            nets[path] = make_model(path)
                        t0 = time.perf_counter()
                        y = np.asarray(nets[path](x))
                        top = np.argmax(y[:, skip:, :], axis=2).astype(np.int32)
                        per_image = (time.perf_counter() - t0) / len(rows)
                        for j, i in enumerate(rows):
                            tops[i] = top[j]
                            elapsed[i] = per_image
                    cols = [part.column(k) for k in keep]
                    names = list(keep)
                    if checkpoints is not None:
                        cols.append(pa.array([ck_id] * part.num_rows, pa.int32()))
                        names.append("checkpoint_id")
                    cols += [list_array(tops, pa.int32()), pa.array(elapsed, pa.float64())]
                    yield pa.RecordBatch.from_arrays(cols, names=names + ["top_ids", "elapsed_s"])

    fields = [df.schema[k] for k in keep]
    if checkpoints is not None:
        fields.append(T.StructField("checkpoint_id", T.IntegerType()))
    fields += [T.StructField("top_ids", T.ArrayType(T.IntegerType())), T.StructField("elapsed_s", T.DoubleType())]
    cols = list(dict.fromkeys(keep + [pixels]))
    return df.select(*cols).mapInArrow(run, T.StructType(fields))
