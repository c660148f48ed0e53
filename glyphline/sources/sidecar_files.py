"""Side-car label files: labels kept in a text or CSV file beside the images.

Every column is read as a string, so labels such as ``0000`` keep their
leading zeros; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDECAR_FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                    T.StructField("label", T.StringType())])


def read_sidecar_file(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Rows ``file_name, label`` from a delimited side-car file."""
    return (spark.read.schema(SIDECAR_FILE_SCHEMA).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))


def attach_labels_from_file(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each file (``path`` column) the side-car label of its name; NULL without one.

    A name listed more than once keeps its greatest label, so each file gets
    exactly one row.
    """
    one = labels.groupBy("file_name").agg(F.max("label").alias("label"))
    return (files.withColumn("file_name", F.substring_index("path", "/", -1))
            .join(one, "file_name", "left"))
