"""Sinks that write image data: a partitioned image table, and images as single files.

The image table is written as a new numbered version through Spark's commit
protocol: task output stays in a staging folder until the job commits, a
failed or retried attempt is aborted and cleaned by the committer, and a
version only counts once its ``_SUCCESS`` marker exists. Writing the same
input again yields a new version with the same rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.config import STORE_ROOT
from glyphline.functions.labels import file_name, path_segment_after
from glyphline.operators.png import encode_png_gray
from glyphline.sources.loose_files import write_files
from glyphline.sources.versioned import latest_version


def write_image_table(files: DataFrame, out_dir: str, root: str = STORE_ROOT) -> str:
    """Write ``path, length, content`` rows as an image table partitioned by split.

    Returns the folder of the version written.
    """
    spark = files.sparkSession
    v = (latest_version(spark, out_dir) or 0) + 1
    rows = files.select("path", file_name("path").alias("file_name"), "length", "content",
                        path_segment_after("path", root, 1).alias("split"))
    version_dir = f"{out_dir}/v={v}"
    rows.write.mode("overwrite").partitionBy("split").parquet(version_dir)
    return version_dir


def image_table_manifest(spark: SparkSession, version_dir: str) -> DataFrame:
    """What an image table holds: path, split, name, length and SHA-256 of the bytes."""
    t = spark.read.parquet(version_dir)
    return t.select("path", "split", "file_name", "length", F.sha2("content", 256).alias("sha256"))


def png_files(images: DataFrame, name: str = "file_name", pixels: str = "pixels", height: str = "height") -> DataFrame:
    """``name`` and the PNG bytes, ``content``, of row-major gray pixels; rows without pixels are left out.

    ``pixels`` holds an array of numbers, or one byte a pixel.
    """
    def encode(batches):
        for batch in batches:
            blobs = []
            for i in range(batch.num_rows):
                value = batch.column(1)[i]
                img = (np.frombuffer(value.as_buffer(), np.uint8) if pa.types.is_binary(value.type) else
                       np.clip(np.floor(value.values.to_numpy().astype(np.float64) + 0.5), 0, 255))
                blobs.append(encode_png_gray(img.astype(np.uint8).reshape(batch.column(2)[i].as_py(), -1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blobs, pa.binary())], names=[name, "content"])

    rows = images.where(F.col(pixels).isNotNull()).select(name, pixels, height)
    return rows.mapInArrow(encode, T.StructType([images.schema[name], T.StructField("content", T.BinaryType())]))


def write_png_images(df: DataFrame, out_dir: str, name: str = "file_name", pixels: str = "pixels",
                     height: str = "height") -> DataFrame:
    """Encode row-major gray pixel arrays as PNG files named ``name``; returns what was written."""
    return write_files(png_files(df, name, pixels, height), out_dir, name)
