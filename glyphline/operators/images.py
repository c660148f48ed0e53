"""Image-table operators: decode, resize, normalise, lay out and pad pixels.

All pixel work of one job is fused into a single ``mapInArrow`` pass, so the
bytes of each image cross into Python once, are processed with NumPy a chunk
of rows at a time, and come back as Arrow arrays. Everything that can be
decided from names and lengths is filtered in the JVM before that pass, and
only the needed columns enter it.

A file that does not decode gets a NULL result and an ``error`` text instead
of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from glyphline.operators import image_math as im
from glyphline.operators.arrow_util import CHUNK_ROWS, list_array
from glyphline.operators.png import decode_png_gray, png_shape


@dataclass(frozen=True)
class PixelSpec:
    """What to produce from each decoded gray image.

    size:         (width, height) to resize to, or None to keep the own size.
    width_column: a column holding a per-row target width (height from size).
    quantize:     round resized values half up to integers.
    normalize:    map 0..255 onto [-1, 1].
    width_major:  store pixels column by column (x * H + y).
    canvas_width: pad on the right with black up to this width.
    output:       "pixels" (float array), "data" (uint8 bytes) or "none".
    """

    size: tuple[int, int] | None = None
    width_column: str | None = None
    quantize: bool = True
    normalize: bool = False
    width_major: bool = False
    canvas_width: int | None = None
    output: str = "pixels"


def _process(gray: np.ndarray, spec: PixelSpec, target_width: int | None):
    img = gray
    if spec.size is not None or target_width is not None:
        w = target_width if target_width is not None else spec.size[0]
        h = spec.size[1]
        img = im.resize_bilinear(gray, w, h)
        if spec.quantize:
            img = im.round_half_up(img)
    if spec.canvas_width is not None:
        img = im.pad_right(img.astype(np.float64), spec.canvas_width, 0.0)
    if spec.normalize:
        img = im.normalize(img)
    h, w = img.shape
    flat = im.width_major(img) if spec.width_major else img.reshape(-1)
    return h, w, flat


#: An output batch is closed once its pixels reach this many bytes, so large images leave in smaller batches.
CHUNK_BYTES = 8 << 20


def _produce(blob: bytes | None, spec: PixelSpec, target_width: int | None):
    """Height, width, colour flag and pixels of one image, as ``spec`` wants them."""
    if spec.output == "none":
        return *png_shape(blob), None
    gray, color = decode_png_gray(blob)
    if spec.output == "data":
        return *gray.shape, color, gray.tobytes()
    h, w, flat = _process(gray, spec, target_width)
    return h, w, color, np.asarray(flat, np.float32)


def _kernel(keep: list[str], content: str, spec: PixelSpec, error_column: str | None):
    def packed(part: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        hs, ws, colors, outs, errors = zip(*rows, strict=True)
        cols = {k: part.column(k) for k in keep}
        cols |= {"height": pa.array(hs, pa.int32()), "width": pa.array(ws, pa.int32()),
                 "is_color": pa.array(colors, pa.bool_())}
        if spec.output == "pixels":
            cols["pixels"] = list_array(list(outs), pa.float32())
        elif spec.output == "data":
            cols["data"] = pa.array(outs, pa.binary())
        return pa.RecordBatch.from_pydict(cols | {"error": pa.array(errors, pa.string())})

    def run(batches):
        for batch in batches:
            start, held, rows = 0, 0, []
            for i in range(batch.num_rows):
                error = batch.column(error_column)[i].as_py() if error_column else None
                h = w = color = out = None
                if error is None:
                    try:
                        h, w, color, out = _produce(batch.column(content)[i].as_py(), spec,
                                                    batch.column(spec.width_column)[i].as_py()
                                                    if spec.width_column else None)
                    except ValueError as exc:
                        error = str(exc)
                rows.append((h, w, color, out, error))
                held += 0 if out is None else memoryview(out).nbytes
                if held >= CHUNK_BYTES or len(rows) == CHUNK_ROWS or i == batch.num_rows - 1:
                    yield packed(batch.slice(start, len(rows)), rows)
                    start, held, rows = i + 1, 0, []
    return run


def gray_images(df: DataFrame, spec: PixelSpec, keep: list[str],
                content: str = "content", error_column: str | None = None) -> DataFrame:
    """Decode ``content`` and apply ``spec`` to every row, in one Arrow pass.

    Output columns: ``keep``, height, width, is_color, then ``pixels`` or
    ``data`` (per ``spec.output``) and error. Height and width describe the
    produced pixels (the stored size when nothing is resized). Rows whose
    ``error_column`` is already set are passed through without decoding.
    """
    fields = [df.schema[k] for k in keep]
    fields += [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
               T.StructField("is_color", T.BooleanType())]
    if spec.output == "pixels":
        fields.append(T.StructField("pixels", T.ArrayType(T.FloatType())))
    elif spec.output == "data":
        fields.append(T.StructField("data", T.BinaryType()))
    fields.append(T.StructField("error", T.StringType()))
    inputs = list(dict.fromkeys(keep + [content]
                                + ([spec.width_column] if spec.width_column else [])
                                + ([error_column] if error_column else [])))
    return df.select(*inputs).mapInArrow(_kernel(keep, content, spec, error_column), T.StructType(fields))
