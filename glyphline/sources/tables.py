"""Readers for the recogniser's stored tables.

Each table is one Parquet dataset under a data folder. Readers select only the
columns a job needs, so the scan's ReadSchema stays narrow and filters placed
right after the read are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE_FILES = "image_files"
LABEL_SIDECAR = "label_sidecar"
CHECKPOINTS = "checkpoints"
HEAD_WEIGHTS = "head_weights"
FRAME_FEATURES = "frame_features"
FRAME_SCORES = "frame_scores"
RECOGNITION_LOG = "recognition_log"
IMAGE_FEATURES = "image_features"
TEXT_ALPHABET = "text_alphabet"
TEXT_FEATURES = "text_features"
TEXT_HEAD_WEIGHTS = "text_head_weights"
TEXT_PHOTOS = "text_photos"

SCHEMAS = {
    IMAGE_FILES: T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    LABEL_SIDECAR: T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    CHECKPOINTS: T.StructType([
        T.StructField("checkpoint_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    HEAD_WEIGHTS: T.StructType([
        T.StructField("checkpoint_id", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("bias", T.FloatType()),
        T.StructField("weights", T.ArrayType(T.FloatType())),
    ]),
    TEXT_ALPHABET: T.StructType([
        T.StructField("class_id", T.LongType()),
        T.StructField("ch", T.StringType()),
    ]),
    FRAME_FEATURES: T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("features", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]),
    FRAME_SCORES: T.StructType([
        T.StructField("checkpoint_id", T.IntegerType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("scores", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]),
    RECOGNITION_LOG: T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("checkpoint_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("predicted", T.StringType()),
        T.StructField("elapsed_s", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Where a stored table lives: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream, in file order.

    The table may be a folder that keeps receiving Parquet files, or a single
    file, which is then streamed from its folder with a file-name filter. Each
    file is read once; progress lives in the query's checkpoint.
    """
    path = table_path(data_dir, name)
    # A file counts however old it is; by default those a week older than the newest are skipped.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
