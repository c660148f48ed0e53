"""Pixels of encoded photographs, such as JPEGs, from a table column.

Spark's ``image`` source decodes every format the Java runtime knows, but only
reads files. The bytes are therefore written as single files to the shared state
folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.session import new_state_dir
from glyphline.sources.loose_files import write_files


def decoded_photos(photos: DataFrame, key: str, content: str = "content") -> DataFrame:
    """``key``, ``height``, ``width``, ``channels`` and ``data`` (rows of B, G, R or gray bytes) of every photo.

    Bytes that do not decode as an image give no row. ``key`` is an integer column
    without repeated values.
    """
    spark = photos.sparkSession
    folder = new_state_dir(spark, "photos")
    name = F.concat(F.lit("photo"), F.col(key).cast("string"), F.lit(".img"))
    write_files(photos.where(F.length(content) > 0).select(name.alias("new_name"), content), folder)
    images = spark.read.format("image").option("dropInvalid", True).option("ignoreCorruptFiles", True).load(folder)
    kind = photos.schema[key].dataType
    return images.select(
        F.regexp_extract("image.origin", r"photo(-?\d+)\.img$", 1).cast(kind).alias(key),
        "image.height", "image.width", F.col("image.nChannels").alias("channels"), "image.data")
