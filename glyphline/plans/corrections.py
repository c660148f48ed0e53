"""Settling what an image says: between labels that disagree, and between a misread plate and the known ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.config import FRAMES, PLATE_ALPHABET, PLATE_BLANK, SKIP_FRAMES
from glyphline.functions import labels as L
from glyphline.operators.arrow_util import CHUNK_ROWS, fixed_matrix
from glyphline.operators.ctc_math import ctc_neg_log_likelihood, softmax
from glyphline.operators.frames import OutputLayer, load_output_layer
from glyphline.plans.features import last_complete_checkpoint
from glyphline.plans.image_files import files, in_collection
from glyphline.plans.recognition import distinct_lines
from glyphline.sources.tables import HEAD_WEIGHTS, IMAGE_FEATURES, LABEL_SIDECAR, read_table

TIE = 1e-9  # log-probabilities closer than this are equal
TEXTS = 32  # of one image that are scored in one row, about; images with more have several rows
PAIRS = 512  # of an image and a text that are scored at once


def text_log_probabilities(images: DataFrame, layer: OutputLayer, alphabet: str = PLATE_ALPHABET,
                           blank: int = PLATE_BLANK) -> DataFrame:
    """For rows of ``path, part, texts, features``: how probable the network finds each text, over all its alignments.

    ``texts`` becomes an array of ``label, log_prob``; a text that no alignment
    spells has NULL. Rows whose features have the wrong size give none.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                matrix, usable = fixed_matrix(part.column("features"), FRAMES, layer.features)
                y = softmax(layer.logits(matrix))[:, SKIP_FRAMES:]
                texts = part.column("texts").to_pylist()
                found: list[list[dict]] = [[{"label": t, "log_prob": None} for t in row] for row in texts]
                asked: dict[int, list[tuple[int, int]]] = {}
                for i, row in enumerate(texts):
                    for k, text in enumerate(row):
                        if usable[i] and all(c in alphabet for c in text):
                            asked.setdefault(len(text), []).append((i, k))
                # Texts of one length are scored together, a bounded number at a time.
                for size, places in ((n, p[at:at + PAIRS]) for n, p in asked.items() for at in range(0, len(p), PAIRS)):
                    ids = np.array([[alphabet.index(c) for c in texts[i][k]] for i, k in places], np.int64)
                    loss = ctc_neg_log_likelihood(y[[i for i, _ in places]], ids.reshape(len(places), size), blank)
                    for (i, k), value in zip(places, loss.tolist(), strict=True):
                        found[i][k]["log_prob"] = -value if np.isfinite(value) else None
                keep = np.flatnonzero(usable)
                yield pa.RecordBatch.from_pydict({
                    "path": part.column("path").take(pa.array(keep)), "part": part.column("part").take(pa.array(keep)),
                    "texts": pa.array([found[i] for i in keep], pa.list_(pa.struct({"label": pa.string(), "log_prob": pa.float64()})))})

    return images.select("path", "part", "texts", "features").mapInArrow(
        run, "path string, part int, texts array<struct<label: string, log_prob: double>>")


def arbitrate_label_conflicts(spark: SparkSession, data_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    """Where a plate image's name and its hand-entered labels disagree, the label the trained network finds most probable.

    One row per image and label, old entries included; equally probable labels
    are decided by their order. Labels outside the alphabet or too long for the
    frames have no probability and are never ``chosen``.
    """
    chosen = last_complete_checkpoint(spark, data_dir) if checkpoint_id is None else checkpoint_id
    layer = load_output_layer(read_table(spark, data_dir, HEAD_WEIGHTS), chosen)
    images = in_collection(files(spark, data_dir, "path"), "plates").distinct().withColumn("file_name", L.file_name("path"))
    entered = read_table(spark, data_dir, LABEL_SIDECAR, "file_name", "label").where("label IS NOT NULL")
    # All images of one name have the same texts, and a name may have any number of them.
    texts = (entered.select("file_name", F.explode(F.array(L.strip_unicode("label"), L.strip_unicode(L.label_drop4("file_name"))))
                            .alias("text")).distinct())
    parts = texts.groupBy("file_name").agg(F.count("*").alias("n")).where("n > 1").select(
        "file_name", F.ceil(F.col("n") / TEXTS).cast("int").alias("parts"))
    lists = (texts.join(parts, "file_name")
             .groupBy("file_name", F.pmod(F.xxhash64("text"), "parts").cast("int").alias("part"))
             .agg(F.collect_list("text").alias("texts")))
    disputed = (images.join(parts, "file_name").select("path", "file_name", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
                .join(lists, ["file_name", "part"]))
    features = read_table(spark, data_dir, IMAGE_FEATURES, "path", "features").where("features IS NOT NULL")
    scored = text_log_probabilities(disputed.join(features, "path"), layer)
    image = Window.partitionBy("path")
    best = F.max(F.array_max(F.transform("texts", lambda t: t["log_prob"]))).over(image)
    winner = F.array_min(F.transform(F.filter("texts", lambda t: t["log_prob"] >= F.col("best") - TIE), lambda t: t["label"]))
    return (scored.withColumn("best", best).withColumn("winner", F.min(winner).over(image)).dropDuplicates(["path", "part"])
            .select("path", "winner", F.inline("texts"))
            .select("path", "label", "log_prob", F.coalesce(F.col("label") == F.col("winner"), F.lit(False)).alias("chosen")))


def shortened(text: Column, most: int) -> Column:
    """The text, and all that is left of it without up to ``most`` of its characters."""
    def without_one(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(
            F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))

    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.array_union(found, last)
    return found


def nearest_texts(texts: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """For each distinct ``text``, the ``known`` ones with the fewest edits between, ``most`` at most.

    Columns ``text, distance, n_nearest, nearest`` (the first of them in order);
    texts without any have no row, and NULL is no text. Two texts within ``most``
    edits are equal once each has lost up to ``most`` characters, so what is left
    of them is joined and only those pairs are compared. That takes about
    ``length ** most / most`` rows a text, which suits texts as short as plates.

    Texts no longer than a distance are all within it, so these are counted, not paired.
    """
    texts, known = (df.toDF(c).where(F.col(c).isNotNull()).distinct() for df, c in ((texts, "text"), (known, "known")))
    same = texts.join(known, F.col("text") == F.col("known"), "left_semi").select(
        "text", F.lit(0).alias("distance"), F.lit(1).cast("long").alias("n_nearest"), F.col("text").alias("nearest"))
    # Only texts that are not known themselves are searched for.
    others = texts.join(known, F.col("text") == F.col("known"), "left_anti")
    left, right = (df.select(c, F.explode(F.filter(shortened(F.col(c), most), lambda s: s != "")).alias("rest"))
                   .select(c, F.xxhash64("rest").alias("rest")) for df, c in ((others, "text"), (known, "known")))
    # Spark takes the exploded rows for as few as the texts, and would send them all to every executor.
    pairs = (left.join(right.hint("merge"), "rest").select("text", "known")
             .withColumn("distance", F.levenshtein("text", "known", most))
             .where((F.col("distance") >= 0) & (F.greatest(F.length("text"), F.length("known")) > F.col("distance"))).distinct())
    counts = pairs.groupBy("text", "distance").agg(F.count("*").alias("n_nearest"), F.min("known").alias("nearest"))
    short = (known.where(F.length("known") <= most)
             .select("known", F.explode(F.sequence(F.greatest(F.length("known"), F.lit(1)), F.lit(most))).alias("distance"))
             .groupBy("distance").agg(F.count("*").alias("n_nearest"), F.min("known").alias("nearest")))
    within = others.join(F.broadcast(short), F.length("text") <= F.col("distance")).select(*counts.columns)
    counts = counts.union(within).groupBy("text", "distance").agg(
        F.sum("n_nearest").alias("n_nearest"), F.min("nearest").alias("nearest"))
    near = counts.groupBy("text").agg(F.min(F.struct("distance", "n_nearest", "nearest")).alias("near"))
    return same.union(near.select("text", "near.*"))


def match_misread_plates(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Every reading in the log with the one known plate nearest to it, if that is within ``most`` edits.

    Known are the labels of all lines. With several plates at the smallest
    ``distance``, there is no ``match``.
    """
    lines = distinct_lines(spark, data_dir, "label", "predicted")
    near = nearest_texts(lines.select("predicted"), lines.select("label"), most).withColumnRenamed("text", "predicted")
    readings = lines.where("predicted IS NOT NULL").select("log_id", "predicted").distinct()
    return readings.join(near, "predicted", "left").select(
        "log_id", "predicted", F.when(F.col("n_nearest") == 1, F.col("nearest")).alias("match"), "distance",
        F.coalesce("n_nearest", F.lit(0)).alias("n_nearest"))
