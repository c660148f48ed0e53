"""Datasets made ready for training: which files enter, why others do not, and the files themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.config import CANVAS_CELL, CANVAS_CHARS, CANVAS_WIDTH, IMAGE_HEIGHT, LABEL_WIDTH, PLATE_ALPHABET, STORE_ROOT
from glyphline.functions import labels as L
from glyphline.operators.image_math import pad_right, resize_bilinear, round_half_up
from glyphline.operators.images import PixelSpec, gray_images
from glyphline.plans.image_files import files, in_collection, stored_alphabet
from glyphline.plans.sidecar import merge_sidecar_labels
from glyphline.session import new_state_dir
from glyphline.sources.photos import decoded_photos
from glyphline.sources.sinks import write_png_images
from glyphline.sources.tables import TEXT_PHOTOS, read_table


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as written to the shared state folder, so that later steps do not compute them again."""
    folder = new_state_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# ---------------------------------------------------------------- plates

def curate_plate_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         root: str = STORE_ROOT) -> DataFrame:
    """Decide for every stored plate image whether it is kept for its split, and with which label.

    Side-car labels replace those in the file names. The rules apply in order, and
    each sees only the files that the earlier ones left: hidden names; bytes that do
    not decode; labels the model cannot learn; training images that also lie in the
    test set; and copies within a split, of which the first path stays.

    With ``out_dir``, kept images are written there with their labels, partitioned
    by split, and ``<out_dir>-counts`` gets the number of files per split and status.
    """
    f = in_collection(files(spark, data_dir, "path", "length", "content"), "plates", root)
    f = f.withColumns({"file_name": L.file_name("path"), "split": L.path_segment_after("path", root, 1),
                       "digest": F.sha2("content", 256)})
    f = f.withColumn("hidden", L.is_hidden("file_name"))
    f = f.withColumn("skip", F.when(F.col("hidden"), F.lit("hidden")))
    checked = gray_images(f, PixelSpec(output="none"), ["path", "file_name", "split", "digest", "hidden"],
                          error_column="skip").drop("height", "width", "is_color")
    current = merge_sidecar_labels(spark, data_dir).where("label IS NOT NULL").select(
        "file_name", F.col("label").alias("entered"))
    label = L.strip_unicode(F.coalesce("entered", L.label_drop4("file_name")))
    labelled = checked.join(current, "file_name", "left").withColumn("label", label)
    good = F.length("label").between(1, LABEL_WIDTH) & (F.size(L.unknown_characters("label", PLATE_ALPHABET)) == 0)
    f = _stored(labelled.select("path", "split", "label", "digest", F.when(F.col("hidden"), "hidden")
                                .when(F.col("error").isNotNull(), "unreadable").when(~good, "bad_label").alias("status")),
                "plate-files")
    # Copies are counted per digest before they are joined, so one picture in a third of all files is no hot group.
    in_test = f.where("split = 'test' AND NOT status <=> 'hidden'").select("digest").distinct().withColumn("in_test", F.lit(True))
    f = f.join(in_test, "digest", "left").withColumn("status", F.coalesce(
        "status", F.when((F.col("split") == "train") & F.col("in_test"), F.lit("leaked"))))
    first = f.where("status IS NULL").groupBy("split", "digest").agg(F.min("path").alias("first_path"))
    f = f.join(first, ["split", "digest"], "left").select("path", "split", "label", F.coalesce(
        "status", F.when(F.col("path") == F.col("first_path"), "kept").otherwise("duplicate")).alias("status"))
    if out_dir is None:
        return f
    decided = _stored(f, "plate-decisions")
    kept = decided.where("status = 'kept'").drop("status")
    kept.join(files(spark, data_dir, "path", "content"), "path").write.partitionBy("split").parquet(out_dir)
    decided.groupBy("split", "status").count().write.parquet(f"{out_dir.rstrip('/')}-counts")
    return decided


# ---------------------------------------------------------------- text photographs

def text_canvases(photos: DataFrame) -> DataFrame:
    """``photo_id`` and the gray canvas of decoded photos: 64 px of width for each of ``n`` characters, then black."""
    def draw(batches):
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time, as photos can be large
                photo_id, n, height, width, channels, data = (batch.column(k)[i] for k in range(6))
                pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(height.as_py(), width.as_py(), channels.as_py())
                gray = pixels[..., 0] if channels.as_py() == 1 else pixels[..., :3] @ np.array([0.114, 0.587, 0.299])
                canvas = pad_right(round_half_up(resize_bilinear(gray, CANVAS_CELL * n.as_py(), IMAGE_HEIGHT)), CANVAS_WIDTH)
                yield pa.RecordBatch.from_pydict({"photo_id": pa.array([photo_id.as_py()], pa.int64()),
                                                  "canvas": pa.array([canvas.astype(np.uint8).tobytes()], pa.binary())})

    return photos.select("photo_id", "n", "height", "width", "channels", "data").mapInArrow(
        draw, "photo_id long, canvas binary")


def build_text_canvas_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text photograph's place in one flat set of 1280 x 64 canvases with 20-character names.

    Files with another extension than ``.jpg``, or with a text of none or over 20
    characters, are rejected. Of photos with the same new name, the one with the
    greatest path is kept. Kept canvases are written as images into ``out_dir``
    (a new folder under the state folder by default); the stored photos are not changed.
    """
    name = L.file_name("path")
    stem = F.substring(name, F.lit(1), F.length(name) - 4)
    p = read_table(spark, data_dir, TEXT_PHOTOS, "photo_id", "path", "content").withColumn(
        "n", F.length(L.strip_unicode(stem)))
    fits = name.endswith(".jpg") & (F.length(stem) <= CANVAS_CHARS) & (F.col("n") > 0)
    p = p.withColumn("new_name", F.when(fits, F.concat(L.fit_width(stem, CANVAS_CHARS), F.lit(".jpg"))))
    named = p.drop("content")
    decoded = decoded_photos(p.where("new_name IS NOT NULL"), "photo_id").join(named.select("photo_id", "n"), "photo_id")
    drawn = _stored(text_canvases(decoded), "text-canvases")
    # Only names and paths decide which photo of a name is kept; canvases join the decision.
    readable = named.join(drawn.select("photo_id", F.lit(True).alias("readable")), "photo_id", "left")
    last = readable.where("readable").groupBy("new_name").agg(
        F.max(F.struct("path", "photo_id"))["photo_id"].alias("last_id"))
    status = (F.when(F.col("new_name").isNull(), "rejected").when(F.col("readable").isNull(), "unreadable")
              .when(F.col("photo_id") == F.col("last_id"), "kept").otherwise("replaced"))
    decided = readable.join(last, "new_name", "left").select("photo_id", status.alias("status"), "new_name")
    ids = L.encode_ids(F.substring("new_name", 1, CANVAS_CHARS), stored_alphabet(spark, data_dir)).cast(T.ArrayType(T.LongType()))
    kept = F.col("status") == "kept"
    result = _stored(decided.join(drawn, "photo_id", "left").select(
        "photo_id", "status", "new_name", F.when(kept, ids).alias("label_ids"), F.when(kept, F.col("canvas")).alias("canvas")),
        "text-dataset")
    write_png_images(result.where(kept).withColumn("height", F.lit(IMAGE_HEIGHT)), out_dir or new_state_dir(spark, "text-images"),
                     "new_name", "canvas")
    return result
