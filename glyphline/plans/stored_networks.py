"""Reading stored images with the trained networks whose features and weights are stored.

The body of each network has already run: ``image_features`` and
``text_features`` hold what it passes to the output layer. These jobs apply saved
output layers to it, so images are read under any weight file without running
the body again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.config import FRAMES, LABEL_WIDTH, PLATE_ALPHABET, PLATE_BLANK, SKIP_FRAMES, STORE_ROOT
from glyphline.functions import labels as L
from glyphline.functions.decode import with_greedy_text
from glyphline.functions.scoring import accuracy_aggs, ratio, with_ratios, with_scores
from glyphline.operators.arrow_util import CHUNK_ROWS, fixed_matrix
from glyphline.operators.ctc_math import aligned, best_path_ids, softmax
from glyphline.operators.frames import OutputLayer, load_output_layer, output_layers, score_features
from glyphline.operators.png import decode_png_gray
from glyphline.plans.features import last_complete_checkpoint
from glyphline.plans.image_files import files, in_collection, stored_alphabet, visible
from glyphline.session import new_state_dir
from glyphline.sources.sinks import write_png_images
from glyphline.sources.tables import (HEAD_WEIGHTS, IMAGE_FEATURES, TEXT_FEATURES, TEXT_HEAD_WEIGHTS, TEXT_PHOTOS,
                                      read_table)

PHOTO_ROOT = "/data/photos/"
LAYERS_AT_ONCE = 40  # weight files that one pass over the photos applies; about 12 MB of weights


def _plate_layer(spark: SparkSession, data_dir: str, checkpoint_id: int | None) -> OutputLayer:
    chosen = last_complete_checkpoint(spark, data_dir) if checkpoint_id is None else checkpoint_id
    return load_output_layer(read_table(spark, data_dir, HEAD_WEIGHTS), chosen)


def read_image_folder(spark: SparkSession, data_dir: str, folder: str = f"{STORE_ROOT}plates/",
                      checkpoint_id: int | None = None) -> DataFrame:
    """Predicted text, accuracy and seconds for every image at any depth below ``folder``.

    The weights are those of ``checkpoint_id``, by default of the latest epoch that
    was saved completely. A file without features of its own is read through a file
    with the same bytes, named in ``read_from``. One without any is not read: its
    prediction is NULL and counts as empty.
    """
    reads = score_features(read_table(spark, data_dir, IMAGE_FEATURES, "path", "features").where("features IS NOT NULL"),
                           _plate_layer(spark, data_dir, checkpoint_id), ["path"], with_time=True)
    # Only texts are joined; neither features nor image bytes leave their tasks.
    texts = with_greedy_text(reads, "top_ids").groupBy("path").agg(
        F.min("predicted").alias("predicted"), F.min("elapsed_s").alias("elapsed_s"))
    stored = files(spark, data_dir, "path", "length", "content").withColumn("digest", F.sha2("content", 256)).drop("content")
    by_digest = stored.join(texts, "path").groupBy("digest").agg(
        F.min_by(F.struct(F.col("path").alias("read_from"), "predicted", "elapsed_s"), "path").alias("read"))
    images = visible(stored.where(F.col("path").startswith(folder))).withColumn("label", L.label_drop4(L.file_name("path")))
    own = texts.select("path", F.struct(F.col("path").alias("read_from"), "predicted", "elapsed_s").alias("own"))
    found = images.join(own, "path", "left").join(by_digest, "digest", "left").withColumn("read", F.coalesce("own", "read"))
    return with_scores(found.select("path", "label", "read.*")).select(
        "path", "label", "predicted", "exact", ratio("letter_hits", "letter_total").alias("letter_accuracy"),
        "elapsed_s", "read_from")


def photo_labels(spark: SparkSession, data_dir: str, root: str = PHOTO_ROOT) -> DataFrame:
    """``photo_id``, ``split`` and the text the network was taught: the file name's, cut or padded to nine characters."""
    name = L.file_name("path")
    stem = F.regexp_replace(name, r"(?s)\.[^.]*$", "")
    return read_table(spark, data_dir, TEXT_PHOTOS, "photo_id", "path").select(
        "photo_id", L.path_segment_after("path", root, 0).alias("split"), L.fit_width(stem, LABEL_WIDTH).alias("label"))


def read_photos(features: DataFrame, layers: dict[str, OutputLayer], alphabet: str) -> DataFrame:
    """``photo_id``, ``checkpoint_name`` and ``predicted``: every photo under every output layer.

    All layers are applied while a photo's features are at hand. Of the scores,
    over a thousand a frame, only each frame's top class is kept.
    """
    size, blank = next(iter(layers.values())).features, len(alphabet)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 32):
                part = batch.slice(start, 32)
                matrix, usable = fixed_matrix(part.column("features"), FRAMES, size)
                ids = part.column("photo_id").filter(pa.array(usable))
                for name, layer in layers.items():
                    top = layer.logits(matrix[usable, SKIP_FRAMES:]).argmax(axis=2)
                    texts = ["".join(alphabet[k] for k in text) for text in best_path_ids(top, blank)]
                    yield pa.RecordBatch.from_pydict({"photo_id": ids, "checkpoint_name": pa.array([name] * len(ids), pa.string()),
                                                      "predicted": pa.array(texts, pa.string())})

    return features.select("photo_id", "features").mapInArrow(
        run, "photo_id long, checkpoint_name string, predicted string")


def evaluate_text_recognizer(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Exact and letter accuracy of every saved weight file of the short-text network on one split of the photos."""
    layers = output_layers(read_table(spark, data_dir, TEXT_HEAD_WEIGHTS), "checkpoint_name")
    names, alphabet = list(layers), stored_alphabet(spark, data_dir)
    features = read_table(spark, data_dir, TEXT_FEATURES).where("features IS NOT NULL")
    labels = photo_labels(spark, data_dir).where(F.col("split") == split)
    listing = spark.createDataFrame([(n,) for n in names], "checkpoint_name string")
    reads = listing.limit(0).selectExpr("0L AS photo_id", "checkpoint_name", "'' AS predicted")
    for at in range(0, len(names), LAYERS_AT_ONCE):
        reads = reads.union(read_photos(features, {n: layers[n] for n in names[at:at + LAYERS_AT_ONCE]}, alphabet))
    scored = with_scores(reads.distinct().join(labels, "photo_id"))
    counts = with_ratios(scored.groupBy("checkpoint_name").agg(*accuracy_aggs()))
    return listing.join(counts, "checkpoint_name", "left").fillna(
        0, ["n_samples", "n_exact", "letter_hits", "letter_total"])


# ---------------------------------------------------------------- characters

def letter_places(features: DataFrame, layer: OutputLayer) -> DataFrame:
    """For rows of ``path, label, features``: the frames of every letter on the best path that spells the label.

    ``letters`` has ``position, ch, first_frame, last_frame``; labels that no path
    spells give no row.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                matrix, usable = fixed_matrix(part.column("features"), FRAMES, layer.features)
                texts, paths = part.column("label").to_pylist(), part.column("path").to_pylist()
                found = []
                for size in {len(t) for t in texts}:
                    rows = [i for i, t in enumerate(texts) if len(t) == size and usable[i]]
                    if not rows:
                        continue
                    y = softmax(layer.logits(matrix[rows]))[:, SKIP_FRAMES:]
                    ids = np.array([[PLATE_ALPHABET.index(c) for c in texts[i]] for i in rows])
                    first, last, total = aligned(y, ids, PLATE_BLANK)
                    found += [(paths[i], float(total[k]), [
                        {"position": p, "ch": c, "first_frame": int(first[k, p]) + SKIP_FRAMES,
                         "last_frame": int(last[k, p]) + SKIP_FRAMES} for p, c in enumerate(texts[i])])
                        for k, i in enumerate(rows) if np.isfinite(total[k])]
                if found:
                    path, log, letters = zip(*found)
                    yield pa.RecordBatch.from_pydict({"path": path, "log_score": log, "letters": pa.array(letters, LETTERS)})

    return features.select("path", "label", "features").mapInArrow(
        run, "path string, log_score double, "
             "letters array<struct<position: int, ch: string, first_frame: int, last_frame: int>>")


LETTERS = pa.list_(pa.struct({"position": pa.int32(), "ch": pa.string(), "first_frame": pa.int32(), "last_frame": pa.int32()}))


def cut_letters(images: DataFrame) -> DataFrame:
    """One row per letter of images with ``path, content, log_score, letters``: its place and its gray pixels."""
    def run(batches):
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                try:
                    gray, _ = decode_png_gray(row["content"])
                except ValueError:
                    continue
                width, out = gray.shape[1], []
                for letter in row["letters"]:
                    crop = gray[:, letter["first_frame"] * width // FRAMES:(letter["last_frame"] + 1) * width // FRAMES]
                    out.append({"path": row["path"], **letter, "log_score": row["log_score"], "width": crop.shape[1],
                                "height": crop.shape[0], "crop": crop.tobytes()})
                yield pa.RecordBatch.from_pylist(out, CUTS_ARROW)

    return images.select("path", "content", "log_score", "letters").mapInArrow(run, CUTS)


CUTS = ("path string, position int, ch string, first_frame int, last_frame int, log_score double, width int, height int, "
        "crop binary")
CUTS_ARROW = pa.schema({"path": pa.string(), "position": pa.int32(), "ch": pa.string(), "first_frame": pa.int32(),
                        "last_frame": pa.int32(), "log_score": pa.float64(), "width": pa.int32(), "height": pa.int32(),
                        "crop": pa.binary()})


def cut_character_images(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint_id: int | None = None) -> DataFrame:
    """Every character of the labelled plate images, cut out where the trained network sees it.

    The crops are also written as images into ``out_dir`` (a new folder under the
    state folder by default), with one folder per character.
    """
    label = L.label_drop4(L.file_name("path"))
    known = (F.length(label) > 0) & (F.size(L.unknown_characters(label, PLATE_ALPHABET)) == 0)
    features = in_collection(read_table(spark, data_dir, IMAGE_FEATURES, "path", "features"), "plates")
    features = features.where(F.col("features").isNotNull() & known).withColumn("label", label)
    places = letter_places(features, _plate_layer(spark, data_dir, checkpoint_id)).dropDuplicates(["path"])
    table = new_state_dir(spark, "characters")
    cut_letters(files(spark, data_dir, "path", "content").join(places, "path")).write.parquet(table)
    cuts = spark.read.schema(CUTS).parquet(table)
    name = F.concat_ws("/", "ch", F.concat(F.sha2("path", 256), F.lit("-"), "position", F.lit(".png")))
    write_png_images(cuts.where("width > 0").withColumn("file_name", name), out_dir or new_state_dir(spark, "character-images"),
                     "file_name", "crop")
    return cuts
