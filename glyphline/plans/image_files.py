"""Jobs over the stored image files: listings, label rules, quality and pixels.

``image_files`` is a binary-file listing: path, file time, length and the
encoded bytes. Paths look like ``<root><collection>/<split>/<folders...>/<name>``;
the file name carries the label. Name-only jobs never read the ``content``
column (Parquet column pruning keeps it out of the scan), and pixel jobs
filter on names and lengths before any byte reaches Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.config import (CANVAS_CELL, CANVAS_CHARS, IMAGE_HEIGHT, IMAGE_WIDTH, INPUT_LENGTH,
                              LABEL_WIDTH, PLATE_ALPHABET, STORE_ROOT, USABLE_FRAMES)
from glyphline.functions import labels as L
from glyphline.operators.images import PixelSpec, gray_images
from glyphline.sources.tables import IMAGE_FILES, TEXT_ALPHABET, read_table

def files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The stored image files, only the requested columns (the bytes stay unread unless asked for)."""
    return read_table(spark, data_dir, IMAGE_FILES, *columns)


def with_name_parts(df: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Add file_name, collection and split (the two folders below ``root``)."""
    return df.withColumns({
        "file_name": L.file_name("path"),
        "collection": L.path_segment_after("path", root, 0),
        "split": L.path_segment_after("path", root, 1),
    })


def visible(df: DataFrame) -> DataFrame:
    """Files a directory scan returns: not hidden, not empty."""
    return df.filter(~L.is_hidden(L.file_name("path")) & (F.col("length") > 0))


def in_collection(df: DataFrame, collection: str, root: str = STORE_ROOT) -> DataFrame:
    """Files of one collection (``plates`` or ``words``); a prefix filter the Parquet reader applies."""
    return df.filter(F.col("path").startswith(f"{root}{collection}/"))


# ---------------------------------------------------------------- names and labels

def labels_from_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground truth from each file name, by the loader's and by the renaming rule."""
    f = files(spark, data_dir, "path").withColumn("file_name", L.file_name("path"))
    return f.select("path", "file_name", L.label_drop4("file_name").alias("label_drop4"),
                    L.stem("file_name").alias("label_splitext"), L.extension("file_name").alias("ext"))


def filter_labeled_files(spark: SparkSession, data_dir: str, ext: str = ".jpg",
                         max_len: int = 20, exclude: list[str] | None = None) -> DataFrame:
    """Files with exactly ``ext`` (case-sensitive) and a stem of at most ``max_len`` characters.

    Names listed in ``exclude`` (such as a notebook or a labels file kept in
    the same folder) are skipped.
    """
    f = visible(files(spark, data_dir, "path", "length")).withColumn("file_name", L.file_name("path"))
    if exclude:
        f = f.filter(~F.col("file_name").isin(list(exclude)))
    f = f.withColumn("stem_length", F.length(L.stem("file_name")).cast("int"))
    return (f.filter((L.extension("file_name") == ext) & (F.col("stem_length") <= max_len))
            .select("path", "stem_length"))


def label_length_profile(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Files per collection and trimmed label length, to size padding and canvas."""
    f = with_name_parts(visible(files(spark, data_dir, "path", "length")), root)
    label = L.label_drop4("file_name")
    f = f.select("collection", F.length(label).cast("int").alias("stem_length"),
                 F.length(L.strip_unicode(label)).cast("int").alias("trimmed_length"))
    return (f.groupBy("collection", "trimmed_length")
            .agg(F.count(F.lit(1)).alias("n_files"), F.max("stem_length").alias("max_stem_length")))


def scan_images(spark: SparkSession, data_dir: str, folders: dict[str, str] | None = None) -> DataFrame:
    """Files directly inside one folder per split, as a flat directory listing returns them."""
    folders = folders or {"train": f"{STORE_ROOT}plates/train/b000000",
                          "test": f"{STORE_ROOT}plates/test/b000000"}
    f = visible(files(spark, data_dir, "path", "length")).withColumn("file_name", L.file_name("path"))
    split = None
    for name, folder in folders.items():
        prefix = folder.rstrip("/") + "/"
        direct = F.col("path").startswith(prefix) & (F.length("path") == len(prefix) + F.length("file_name"))
        split = F.when(direct, F.lit(name)) if split is None else split.when(direct, F.lit(name))
    return (f.withColumn("split", split).filter(F.col("split").isNotNull())
            .select("split", "path", "file_name", "length"))


def glob_regex(pattern: str) -> str:
    """A case-sensitive full-match regex for a name pattern where '*' is any text."""
    return "(?s)^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def scan_image_tree(spark: SparkSession, data_dir: str, root: str = f"{STORE_ROOT}words/",
                    pattern: str = "*.jpg") -> DataFrame:
    """Files at any depth under ``root`` whose names match ``pattern``."""
    f = visible(files(spark, data_dir, "path", "length").filter(F.col("path").startswith(root)))
    f = f.withColumn("file_name", L.file_name("path")).filter(F.col("file_name").rlike(glob_regex(pattern)))
    rest = F.substring("path", len(root) + 1, 1 << 30)
    depth = F.length(rest) - F.length(F.regexp_replace(rest, "/", ""))
    return f.select("path", "file_name", depth.cast("int").alias("depth"), "length")


def alphabet_coverage(spark: SparkSession, data_dir: str, alphabet: str = PLATE_ALPHABET) -> DataFrame:
    """Characters in plate labels that the plate alphabet cannot encode, with counts."""
    f = in_collection(files(spark, data_dir, "path"), "plates")
    f = f.withColumn("file_name", L.file_name("path")).filter(~L.is_hidden("file_name"))
    f = f.withColumn("bad", L.unknown_characters(L.label_drop4("file_name"), alphabet))
    per_file = f.select(F.explode(F.transform(
        F.array_distinct("bad"),
        lambda c: F.struct(c.alias("ch"), F.size(F.filter("bad", lambda x: x == c)).alias("k")))).alias("e"))
    return (per_file.groupBy(F.col("e.ch").alias("ch"))
            .agg(F.sum("e.k").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).alias("n_files"))
            .select("ch", F.ascii("ch").cast("int").alias("code_point"), "n_occurrences", "n_files"))


def approx_distinct_labels(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                           root: str = STORE_ROOT) -> DataFrame:
    """Files and an HyperLogLog++ estimate of distinct labels per collection and split."""
    f = with_name_parts(files(spark, data_dir, "path"), root)
    return (f.groupBy("collection", "split")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.approx_count_distinct(L.label_drop4("file_name"), rsd).alias("distinct_labels")))


def label_overlap_between_splits(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Labels present in both the training and the test folders of a collection."""
    f = with_name_parts(visible(files(spark, data_dir, "path", "length")), root)
    f = f.withColumn("label", L.label_drop4("file_name"))
    return (f.groupBy("collection", "label")
            .agg(F.count_if(F.col("split") == "train").alias("n_train"),
                 F.count_if(F.col("split") == "test").alias("n_test"))
            .filter((F.col("n_train") > 0) & (F.col("n_test") > 0)))


# ---------------------------------------------------------------- content copies

def with_content_hash(df: DataFrame) -> DataFrame:
    """Add the lowercase hex SHA-256 of ``content`` and drop the bytes."""
    return df.withColumn("sha256", F.sha2("content", 256)).drop("content")


def duplicate_image_content(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Groups of byte-identical files, with how many names, labels and splits each spans.

    Files are compared by SHA-256 of their bytes, computed where they are
    read, so only 64-character digests are shuffled.
    """
    f = with_content_hash(files(spark, data_dir, "path", "length", "content").filter(F.col("length") > 0))
    f = with_name_parts(f, root).withColumn("label", L.label_drop4("file_name"))
    return (f.groupBy("sha256")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("label").alias("n_labels"),
                 F.count_distinct("split").alias("n_splits"), F.min("path").alias("min_path"))
            .filter(F.col("n_files") >= 2))


def train_test_leakage(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Test files whose exact bytes also appear in the same collection's training folder.

    The image bytes are read once, for their digests; both sides of the join
    start from that small table. The training side is first reduced to one row
    per (collection, digest), so copies do not multiply.
    """
    from glyphline.session import new_state_dir
    f = with_content_hash(files(spark, data_dir, "path", "length", "content").filter(F.col("length") > 0))
    f = with_name_parts(f, root).select("path", "collection", "split", "sha256")
    digests = new_state_dir(spark, "image-digests")
    f.write.parquet(digests)
    f = spark.read.schema(f.schema).parquet(digests)
    train = (f.filter(F.col("split") == "train").groupBy("collection", "sha256")
             .agg(F.count(F.lit(1)).alias("n_train_copies"), F.min("path").alias("min_train_path")))
    test = f.filter(F.col("split") == "test").select("path", "collection", "sha256")
    return test.join(train, ["collection", "sha256"]).select("path", "collection", "n_train_copies",
                                                              "min_train_path")


# ---------------------------------------------------------------- renaming manifests

def _winners(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: number of rows and the greatest path, pre-aggregated per partition."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_collisions"), F.max("path").alias("_winner"))


def _copied(manifest: DataFrame, stored: DataFrame, out_dir: str, target: Column) -> DataFrame:
    """Save the manifest as the table ``<out_dir>-manifest``, copy its kept files, and return it as saved."""
    from glyphline.sources.loose_files import write_files
    table = f"{out_dir.rstrip('/')}-manifest"
    manifest.write.parquet(table)
    manifest = manifest.sparkSession.read.parquet(table)
    write_files(manifest.filter("kept").join(stored, "path").withColumn("target", target), out_dir, name="target")
    return manifest


def flatten_word_dataset(spark: SparkSession, data_dir: str, width: int = CANVAS_CHARS, ext: str = ".jpg",
                         collection: str = "words", out_dir: str | None = None) -> DataFrame:
    """Manifest that merges a nested tree into one folder of ``width``-character padded names.

    With ``out_dir``, the kept files are copied into that folder under their new
    names, and the manifest is saved beside it as ``<out_dir>-manifest``.

    Collisions are resolved by a grouped aggregate (count and greatest path
    per new name) joined back to the files, not by a window, so a name shared
    by a large share of the files is pre-aggregated instead of sorted in one task.
    """
    f = visible(in_collection(files(spark, data_dir, "path", "length"), collection))
    f = f.withColumn("file_name", L.file_name("path"))
    stem, e = L.stem("file_name"), L.extension("file_name")
    f = f.withColumn("accepted", (e == ext) & (F.length(stem) <= width))
    accepted = f.filter("accepted").withColumn("new_name", F.concat(L.fit_width(stem, width), e))
    # Rejected files take no part in collisions; they skip the join, so they
    # cannot pile up under one NULL key.
    rejected = f.filter(~F.col("accepted")).select(
        "path", "accepted", F.lit(None).cast("string").alias("new_name"),
        F.lit(0).cast("bigint").alias("n_collisions"), F.lit(False).alias("kept"))
    w = _winners(accepted, ["new_name"])
    named = accepted.join(w, "new_name").select(
        "path", "accepted", "new_name", F.col("n_collisions").cast("bigint"),
        (F.col("path") == F.col("_winner")).alias("kept"))
    manifest = named.unionByName(rejected)
    if out_dir is None:
        return manifest
    return _copied(manifest, files(spark, data_dir, "path", "content"), out_dir, F.col("new_name"))


def rename_plates_width9(spark: SparkSession, data_dir: str, width: int = LABEL_WIDTH,
                         collection: str = "plates", out_dir: str | None = None) -> DataFrame:
    """Manifest giving every plate image a fixed-width name, with collisions per folder.

    With ``out_dir``, the kept files are copied under their new names into copies of
    their folders there, and the manifest is saved beside it as ``<out_dir>-manifest``.
    """
    f = visible(in_collection(files(spark, data_dir, "path", "length"), collection))
    f = f.withColumns({"file_name": L.file_name("path"), "folder": L.folder("path")})
    f = f.withColumn("new_name", F.concat(L.fit_width(L.stem("file_name"), width), L.extension("file_name")))
    w = _winners(f, ["folder", "new_name"])
    manifest = f.join(w, ["folder", "new_name"]).select(
        "path", "new_name", "n_collisions", (F.col("path") == F.col("_winner")).alias("kept"))
    if out_dir is None:
        return manifest
    return _copied(manifest, files(spark, data_dir, "path", "content"), out_dir,
                   F.concat(F.substring(L.folder("path"), 2, 1 << 30), F.lit("/"), F.col("new_name")))


def infeasible_labels(spark: SparkSession, data_dir: str, width: int = CANVAS_CHARS,
                      frames: int = USABLE_FRAMES, ext: str = ".jpg") -> DataFrame:
    """Word files whose padded label needs more time frames than the model has."""
    f = visible(in_collection(files(spark, data_dir, "path", "length"), "words"))
    f = f.withColumn("file_name", L.file_name("path"))
    stem = L.stem("file_name")
    f = f.filter((L.extension("file_name") == ext) & (F.length(stem) <= width))
    f = f.withColumn("padded", L.fit_width(stem, width))
    f = f.withColumn("required_frames", (F.lit(width) + L.adjacent_repeats("padded")).cast("int"))
    return f.select("path", "padded", "required_frames", (F.col("required_frames") <= frames).alias("feasible"))


# ---------------------------------------------------------------- pixels

def _decodable_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return visible(files(spark, data_dir, "path", "length", "content"))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes as 8-bit gray matrices (row-major), or an error for non-images."""
    g = gray_images(_decodable_input(spark, data_dir), PixelSpec(output="data"), ["path"])
    return g.select("path", "height", "width", "data", "error")


def image_size_profile(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Per collection and split: hidden, empty, undecodable and colour files, and size ranges."""
    f = with_name_parts(files(spark, data_dir, "path", "length", "content"), root)
    f = f.withColumn("hidden", L.is_hidden("file_name"))
    # Empty files need no decoding; their content is dropped before the Python pass.
    f = f.withColumn("content", F.when(F.col("length") > 0, F.col("content")))
    g = gray_images(f, PixelSpec(output="none"), ["collection", "split", "hidden", "length"])
    ok = F.col("error").isNull()
    nonempty = F.col("length") > 0
    return (g.groupBy("collection", "split").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("hidden").alias("n_hidden"),
        F.count_if(~nonempty).alias("n_empty"),
        F.count_if(nonempty & ~ok).alias("n_undecodable"),
        F.count_if(ok & F.col("is_color")).alias("n_color"),
        F.min(F.when(ok, F.col("width"))).alias("min_width"),
        F.max(F.when(ok, F.col("width"))).alias("max_width"),
        F.min(F.when(ok, F.col("height"))).alias("min_height"),
        F.max(F.when(ok, F.col("height"))).alias("max_height"),
        F.avg(F.when(ok, F.col("width"))).alias("mean_width"),
        F.avg(F.when(ok, F.col("height"))).alias("mean_height"),
        F.sum("length").cast("bigint").alias("total_bytes")))


def resize_images(spark: SparkSession, data_dir: str, width: int = IMAGE_WIDTH,
                  height: int = IMAGE_HEIGHT, quantize: bool = True) -> DataFrame:
    """Every decodable image resized to ``width`` x ``height`` gray pixels (row-major)."""
    g = gray_images(_decodable_input(spark, data_dir),
                    PixelSpec(size=(width, height), quantize=quantize), ["path"])
    return g.filter(F.col("error").isNull()).select("path", "pixels")


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image at its own size, mapped onto [-1, 1] (row-major)."""
    g = gray_images(_decodable_input(spark, data_dir), PixelSpec(normalize=True), ["path"])
    return g.filter(F.col("error").isNull()).select("path", "height", "width", "pixels")


def to_model_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image's gray values in width-major order (columns become time steps)."""
    g = gray_images(_decodable_input(spark, data_dir), PixelSpec(width_major=True), ["path"])
    return g.filter(F.col("error").isNull()).select("path", "height", "width", "pixels")


def training_table(df: DataFrame, alphabet: str = PLATE_ALPHABET, max_length: int = LABEL_WIDTH,
                   root: str = STORE_ROOT, collection: str = "plates") -> DataFrame:
    """Labelled, resized, normalised, width-major samples from image files.

    ``df`` holds ``path, length, content``. Label problems are found in the
    JVM first, so their images are never decoded; a row is rejected with an
    ``error`` when its label is empty, too long or has unknown characters, or
    when its bytes do not decode.
    """
    f = visible(in_collection(df, collection, root))
    f = f.withColumns({"split": L.path_segment_after("path", root, 1),
                       "label": L.label_drop4(L.file_name("path"))})
    f = f.withColumn("label_ids", L.encode_ids("label", alphabet))
    n = F.length("label")
    f = f.withColumn("label_error",
                     F.when(n == 0, F.lit("empty label"))
                     .when(n > max_length, F.lit(f"label longer than {max_length} characters"))
                     .when(F.col("label_ids").isNull(), F.lit("label has characters outside the alphabet")))
    spec = PixelSpec(size=(IMAGE_WIDTH, IMAGE_HEIGHT), quantize=True, normalize=True, width_major=True)
    g = gray_images(f, spec, ["path", "split", "label", "label_ids"], error_column="label_error")
    good = F.col("error").isNull()
    return g.select(
        "path", "split", "label",
        F.when(good, F.col("label_ids")).alias("label_ids"),
        F.when(good, F.size("label_ids")).cast("int").alias("label_length"),
        F.when(good, F.lit(INPUT_LENGTH)).cast("int").alias("input_length"),
        F.when(good, F.col("pixels")).alias("pixels"),
        "error")


def prepare_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plate image files as training samples, bad files set aside with their error.

    With ``out_dir``, both are written there (see :func:`write_training_table`) and read back.
    """
    samples = training_table(files(spark, data_dir, "path", "length", "content"))
    if not out_dir:
        return samples
    write_training_table(samples, out_dir)
    return spark.read.schema(samples.schema).parquet(out_dir).select(samples.columns)


def stored_alphabet(spark: SparkSession, data_dir: str) -> str:
    """The short-text model's characters by class id, repeated ones included (one small row per class)."""
    rows = read_table(spark, data_dir, TEXT_ALPHABET).distinct().orderBy("class_id").collect()
    if [r["class_id"] for r in rows] != list(range(len(rows))):
        raise ValueError("the text alphabet needs one character for every class id from 0")
    return "".join(r["ch"] for r in rows)


def prepare_word_training_table(spark: SparkSession, data_dir: str, alphabet: str | None = None,
                                max_length: int = LABEL_WIDTH) -> DataFrame:
    """Word image files as training samples of the short-text model, labels encoded
    with the class ids of the ``text_alphabet`` table (or of ``alphabet``)."""
    return training_table(files(spark, data_dir, "path", "length", "content"),
                          alphabet=alphabet or stored_alphabet(spark, data_dir), max_length=max_length,
                          collection="words")


def write_training_table(samples: DataFrame, out_dir: str) -> DataFrame:
    """Write good samples and rejected files in one pass, and count both per split.

    One write partitioned by ``status`` and ``split`` produces the samples
    table (``out_dir/status=kept``, partitioned by split) and the quarantine
    table (``out_dir/status=rejected``, with each file's error), so the images
    are decoded once and nothing is cached. Counts are read back from what
    was written.
    """
    status = F.when(F.col("error").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    samples.withColumn("status", status).write.partitionBy("status", "split").parquet(out_dir)
    spark = samples.sparkSession
    written = spark.read.parquet(out_dir).select("status", "split")
    return (written.groupBy("split")
            .agg(F.count_if(F.col("status") == "kept").alias("kept"),
                 F.count_if(F.col("status") == "rejected").alias("rejected")))


def kept_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The samples table written by ``write_training_table`` (partitioned by split)."""
    return spark.read.parquet(f"{out_dir}/status=kept").drop("error")


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected files written by ``write_training_table``, with their errors."""
    return spark.read.parquet(f"{out_dir}/status=rejected").select("path", "split", "label", "error")


def resize_to_label_length(df: DataFrame, cell: int = CANVAS_CELL, max_chars: int = CANVAS_CHARS,
                           canvas: bool = True) -> DataFrame:
    """Scale each image to ``cell`` px of width per trimmed label character, height 64.

    ``df`` holds ``path, length, content``. With ``canvas`` the result is padded
    with black on the right to ``cell * max_chars`` columns. A trimmed label of
    0 or more than ``max_chars`` characters, or bytes that do not decode, give
    an error row.
    """
    f = df.withColumn("trimmed_length",
                      F.length(L.strip_unicode(L.label_drop4(L.file_name("path")))).cast("int"))
    n = F.col("trimmed_length")
    f = f.withColumns({
        "target_width": (n * cell).cast("int"),
        "size_error": F.when((n == 0) | (n > max_chars),
                             F.concat(F.lit("label length "), n.cast("string"), F.lit(" does not fit the canvas"))),
    })
    spec = PixelSpec(size=(cell * max_chars, IMAGE_HEIGHT), width_column="target_width", quantize=False,
                     canvas_width=cell * max_chars if canvas else None)
    g = gray_images(f, spec, ["path", "trimmed_length"], error_column="size_error")
    ok = F.col("error").isNull()
    return g.select("path", "trimmed_length", F.when(ok, F.col("height")).alias("height"),
                    F.when(ok, F.col("width")).alias("width"), "pixels", "error")


def pad_word_canvas(spark: SparkSession, data_dir: str, cell: int = CANVAS_CELL,
                    max_chars: int = CANVAS_CHARS, out_dir: str | None = None) -> DataFrame:
    """Word images scaled to ``cell`` px of width per label character and padded to a fixed canvas.

    With ``out_dir``, each is also written there as an image; see :func:`write_word_canvases`.
    """
    if out_dir:
        return write_word_canvases(spark, data_dir, out_dir, cell, max_chars)
    f = visible(in_collection(files(spark, data_dir, "path", "length", "content"), "words"))
    return resize_to_label_length(f, cell, max_chars, canvas=True)


# DuckDB statements for the name-based jobs, over a view ``image_files``.
_NAME = "regexp_extract(path, '[^/]*$')"
_EXT = f"regexp_extract({_NAME}, '(?s)^\\.*[^.].*(\\.[^.]*)$', 1)"
_STEM = f"substr({_NAME}, 1, length({_NAME}) - length({_EXT}))"
_DROP4 = f"substr({_NAME}, 1, greatest(length({_NAME}) - 4, 0))"
_VISIBLE = f"length > 0 AND NOT (starts_with({_NAME}, '_') OR starts_with({_NAME}, '.'))"
_SEG = "split_part(substr(path, 11), '/', {i})"

LABELS_FROM_FILENAMES_SQL = f"""
SELECT path, {_NAME} AS file_name, {_DROP4} AS label_drop4, {_STEM} AS label_splitext, {_EXT} AS ext
FROM image_files
"""

FILTER_LABELED_FILES_SQL = f"""
SELECT path, CAST(length({_STEM}) AS INTEGER) AS stem_length FROM image_files
WHERE {_VISIBLE} AND {_EXT} = '.jpg' AND length({_STEM}) <= 20
"""

LABEL_OVERLAP_BETWEEN_SPLITS_SQL = f"""
SELECT collection, label, n_train, n_test FROM (
  SELECT {_SEG.format(i=1)} AS collection, {_DROP4} AS label,
         count(*) FILTER (WHERE {_SEG.format(i=2)} = 'train') AS n_train,
         count(*) FILTER (WHERE {_SEG.format(i=2)} = 'test') AS n_test
  FROM image_files WHERE {_VISIBLE} GROUP BY ALL)
WHERE n_train > 0 AND n_test > 0
"""

DUPLICATE_IMAGE_CONTENT_SQL = f"""
SELECT sha256(content) AS sha256, count(*) AS n_files, count(DISTINCT {_DROP4}) AS n_labels,
       count(DISTINCT {_SEG.format(i=2)}) AS n_splits, min(path) AS min_path
FROM image_files WHERE length > 0 GROUP BY 1 HAVING count(*) >= 2
"""

TRAIN_TEST_LEAKAGE_SQL = f"""
WITH f AS (SELECT path, {_SEG.format(i=1)} AS collection, {_SEG.format(i=2)} AS split, sha256(content) AS h
           FROM image_files WHERE length > 0)
SELECT t.path, t.collection, count(*) AS n_train_copies, min(r.path) AS min_train_path
FROM f t JOIN f r ON r.collection = t.collection AND r.h = t.h AND r.split = 'train'
WHERE t.split = 'test' GROUP BY t.path, t.collection
"""

RENAME_PLATES_WIDTH9_SQL = f"""
WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
                  rpad({_STEM}, 9, ' ') || {_EXT} AS new_name
           FROM image_files WHERE starts_with(path, '/data/ocr/plates/') AND {_VISIBLE})
SELECT path, new_name, count(*) OVER w AS n_collisions, path = max(path) OVER w AS kept
FROM f WINDOW w AS (PARTITION BY folder, new_name)
"""

FLATTEN_WORD_DATASET_SQL = f"""
WITH f AS (SELECT path, {_EXT} = '.jpg' AND length({_STEM}) <= 20 AS accepted,
                  CASE WHEN {_EXT} = '.jpg' AND length({_STEM}) <= 20 THEN rpad({_STEM}, 20, ' ') || {_EXT} END
                    AS new_name
           FROM image_files WHERE starts_with(path, '/data/ocr/words/') AND {_VISIBLE})
SELECT path, accepted, new_name,
       CASE WHEN accepted THEN count(*) OVER w ELSE 0 END AS n_collisions,
       coalesce(accepted AND path = max(path) OVER w, false) AS kept
FROM f WINDOW w AS (PARTITION BY accepted, new_name)
"""


# ---------------------------------------------------------------- writers

def write_image_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        root: str = STORE_ROOT) -> DataFrame:
    """Save the plate files as a table partitioned by split; return the manifest of what was written."""
    from glyphline.session import new_state_dir
    from glyphline.sources.sinks import image_table_manifest, write_image_table
    out_dir = out_dir or new_state_dir(spark, "image-dataset")
    plates = visible(in_collection(files(spark, data_dir, "path", "length", "content"), "plates", root))
    return image_table_manifest(spark, write_image_table(plates, out_dir, root))


def write_flattened_words(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy each kept word file under its padded name into one flat folder; returns the manifest."""
    return flatten_word_dataset(spark, data_dir, out_dir=out_dir)


def write_renamed_plates(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy each kept plate file under its fixed-width name into a copy of its folder."""
    return rename_plates_width9(spark, data_dir, out_dir=out_dir)


def write_word_canvases(spark: SparkSession, data_dir: str, out_dir: str, cell: int = CANVAS_CELL,
                        max_chars: int = CANVAS_CHARS) -> DataFrame:
    """Write each padded word canvas as a PNG under its original file name.

    Names repeat across folders, so for each name only the file with the
    greatest path is written, as in the flattened dataset. The returned rows hold
    every file; ``error`` says why one was not written.
    """
    from glyphline.session import new_state_dir
    from glyphline.sources.sinks import write_png_images
    canvas = pad_word_canvas(spark, data_dir, cell, max_chars).withColumn("file_name", L.file_name("path"))
    table = new_state_dir(spark, "word-canvases")  # so that images are decoded once
    canvas.write.parquet(table)
    canvas = spark.read.schema(canvas.schema).parquet(table)
    winners = canvas.where("error IS NULL").groupBy("file_name").agg(F.max("path").alias("winner"))
    canvas = canvas.join(winners, "file_name", "left").withColumn("error", F.when(
        F.col("error").isNull() & (F.col("path") != F.col("winner")),
        F.concat(F.lit("replaced by "), "winner")).otherwise(F.col("error")))
    write_png_images(canvas.where("error IS NULL"), out_dir)
    return canvas.drop("file_name", "winner")


SCAN_IMAGES_SQL = f"""
SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '/data/ocr/plates/train/b000000' THEN 'train'
            ELSE 'test' END AS split, path, {_NAME} AS file_name, length
FROM image_files
WHERE {_VISIBLE} AND regexp_extract(path, '^(.*)/[^/]*$', 1) IN
      ('/data/ocr/plates/train/b000000', '/data/ocr/plates/test/b000000')
"""

SCAN_IMAGE_TREE_SQL = f"""
SELECT path, {_NAME} AS file_name,
       CAST(length(substr(path, 17)) - length(replace(substr(path, 17), '/', '')) AS INTEGER) AS depth, length
FROM image_files WHERE starts_with(path, '/data/ocr/words/') AND {_VISIBLE} AND ends_with({_NAME}, '.jpg')
"""

INFEASIBLE_LABELS_SQL = f"""
WITH f AS (SELECT path, rpad({_STEM}, 20, ' ') AS padded FROM image_files
           WHERE starts_with(path, '/data/ocr/words/') AND {_VISIBLE} AND {_EXT} = '.jpg' AND length({_STEM}) <= 20)
SELECT path, padded, CAST(20 + len(list_filter(range(19), lambda i: substr(padded, i + 1, 1) = substr(padded, i + 2, 1)))
                           AS INTEGER) AS required_frames,
       20 + len(list_filter(range(19), lambda i: substr(padded, i + 1, 1) = substr(padded, i + 2, 1))) <= 30 AS feasible
FROM f
"""

ALPHABET_COVERAGE_SQL = f"""
WITH f AS (SELECT path, {_DROP4} AS label FROM image_files
           WHERE starts_with(path, '/data/ocr/plates/') AND NOT (starts_with({_NAME}, '_') OR starts_with({_NAME}, '.'))),
c AS (SELECT path, substr(label, i + 1, 1) AS ch FROM f, range(length(label)) r(i))
SELECT ch, CAST(unicode(ch) AS INTEGER) AS code_point, count(*) AS n_occurrences, count(DISTINCT path) AS n_files
FROM c WHERE strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', ch) = 0 GROUP BY ch
"""

LABEL_LENGTH_PROFILE_SQL = f"""
SELECT {_SEG.format(i=1)} AS collection,
       CAST(length(regexp_replace({_DROP4}, '^[\\s\\x0b\\x{{85}}\\pZ]+|[\\s\\x0b\\x{{85}}\\pZ]+$', '', 'g')) AS INTEGER)
         AS trimmed_length,
       count(*) AS n_files, CAST(max(length({_DROP4})) AS INTEGER) AS max_stem_length
FROM image_files WHERE {_VISIBLE} GROUP BY 1, 2
"""

WRITE_IMAGE_DATASET_SQL = f"""
SELECT path, {_SEG.format(i=2)} AS split, {_NAME} AS file_name, length, sha256(content) AS sha256
FROM image_files WHERE starts_with(path, '/data/ocr/plates/') AND {_VISIBLE}
"""
