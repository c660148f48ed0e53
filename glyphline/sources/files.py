"""Image files on a file system, read with Spark's binary-file source.

The result has the columns of the stored ``image_files`` table (path,
modification_time, length, content), so every job that takes that table can
run on a folder tree as well. Paths are returned without the ``file:`` scheme
prefix for local files. The binary-file source itself skips names that start
with '_' or '.', as directory scans do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_folder(spark: SparkSession, root: str, pattern: str | None = None,
                      recursive: bool = True) -> DataFrame:
    """Every file under ``root`` (at any depth when ``recursive``) whose name matches ``pattern``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    path = F.regexp_replace("path", r"^file:(//)?", "")
    return files.select(path.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")
