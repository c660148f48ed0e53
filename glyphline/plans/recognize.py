"""Recognising image folders with a supplied network, per checkpoint.

These jobs take the stored image files, prepare them as the prediction
script does (gray, resized to 128 x 64 without rounding, normalised,
width-major), run a supplied network, decode the best path and score it
against the label in the file name. They need a network factory (see
``glyphline.operators.model``); the stored tables do not hold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.config import IMAGE_HEIGHT, IMAGE_WIDTH, PLATE_ALPHABET, text_alphabet
from glyphline.functions import labels as L
from glyphline.functions.decode import with_greedy_text
from glyphline.functions.scoring import accuracy_aggs, with_ratios, with_scores
from glyphline.operators.images import PixelSpec, gray_images
from glyphline.operators.model import NetworkFactory, predict_top_classes
from glyphline.plans.image_files import STORE_ROOT, files, visible
from glyphline.plans.scored_frames import weight_files

PREDICTION_SPEC = PixelSpec(size=(IMAGE_WIDTH, IMAGE_HEIGHT), quantize=False, normalize=True, width_major=True)


def folder_images(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Files directly inside ``folder`` (as a directory listing returns them) with their labels."""
    prefix = folder.rstrip("/") + "/"
    f = visible(files(spark, data_dir, "path", "length", "content").filter(F.col("path").startswith(prefix)))
    f = f.withColumn("file_name", L.file_name("path"))
    f = f.filter(F.length("path") == len(prefix) + F.length("file_name"))
    return f.withColumn("label", L.label_drop4("file_name"))


def recognize(images: DataFrame, make_model: NetworkFactory, keep: list[str],
              alphabet: str = PLATE_ALPHABET, checkpoints: list[tuple[int, str]] | None = None) -> DataFrame:
    """Predicted text, scores and seconds per image for rows of ``path, content, label``.

    With ``checkpoints``, one row per image and checkpoint. Images that do
    not decode get a NULL prediction and their error.
    """
    cols = list(dict.fromkeys(keep + ["path", "label"]))
    tensors = gray_images(images, PREDICTION_SPEC, cols)
    good = tensors.filter(F.col("error").isNull())
    bad = tensors.filter(F.col("error").isNotNull()).select(*cols, "error")
    if checkpoints is not None:
        listing = F.array(*[F.lit(c).cast("int") for c, _ in checkpoints])
        bad = bad.withColumn("checkpoint_id", F.explode(listing))
    bad = bad.withColumns({"predicted": F.lit(None).cast("string"), "elapsed_s": F.lit(None).cast("double")})
    preds = predict_top_classes(good, make_model, cols, checkpoints=checkpoints)
    preds = with_greedy_text(preds, "top_ids", alphabet=alphabet).drop("top_ids")
    preds = preds.withColumn("error", F.lit(None).cast("string"))
    return with_scores(preds.unionByName(bad))


def recognize_image_folder(spark: SparkSession, data_dir: str, make_model: NetworkFactory, folder: str,
                           weights: str | None = None, alphabet: str = PLATE_ALPHABET,
                           lines_dir: str | None = None) -> DataFrame:
    """Accuracy, letter accuracy and seconds per image of one network on one folder.

    With ``lines_dir``, one 'Predicted / True' line per image is written too.
    """
    imgs = folder_images(spark, data_dir, folder)
    rows = recognize(imgs, make_model, ["file_name"], alphabet, checkpoints=[(0, weights)])
    if lines_dir:
        (rows.select(F.concat(F.lit("Predicted: "), F.coalesce("predicted", F.lit("")),
                              F.lit("  /  True: "), F.col("label")).alias("line"))
         .write.text(lines_dir))
    return with_ratios(rows.agg(*accuracy_aggs(), F.avg("elapsed_s").alias("seconds_per_image"),
                                F.count_if(F.col("error").isNotNull()).alias("n_failed"))).select(
        F.lit(folder).alias("folder"), "n_samples", "n_exact", "letter_hits", "letter_total", "accuracy",
        "letter_accuracy", "seconds_per_image", "n_failed")


def evaluate_word_recognizer(spark: SparkSession, data_dir: str, make_model: NetworkFactory,
                             alphabet: str | None = None, split: str = "test", start: int = 0,
                             drop_last: int = 0, collection: str = "words", root: str = STORE_ROOT) -> DataFrame:
    """Accuracy of each saved checkpoint of the word model on one split of the word images.

    The weight-file listing (a few dozen rows) is collected once and every
    image is read by each checkpoint's network inside the task that holds it.
    """
    from pyspark.sql import Window
    alphabet = alphabet or text_alphabet()
    ck = weight_files(spark, data_dir).select("checkpoint_id", "name", "path")
    ck = ck.withColumn("position", F.row_number().over(Window.orderBy("name")) - 1)
    ck = ck.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    ck = ck.filter((F.col("position") >= start) & (F.col("position") < F.col("n") - drop_last))
    listing = [(r["checkpoint_id"], r["path"]) for r in ck.select("checkpoint_id", "path").collect()]
    f = visible(files(spark, data_dir, "path", "length", "content")
                .filter(F.col("path").startswith(f"{root}{collection}/{split}/")))
    f = f.withColumn("label", L.label_drop4(L.file_name("path")))
    rows = recognize(f, make_model, [], alphabet, checkpoints=listing)
    m = with_ratios(rows.groupBy("checkpoint_id").agg(*accuracy_aggs(),
                                                     F.avg("elapsed_s").alias("seconds_per_image")))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
              for c in ["n_samples", "n_exact", "letter_hits", "letter_total"]}
    return ck.select("checkpoint_id", "name").join(m, "checkpoint_id", "left").withColumns(counts)
