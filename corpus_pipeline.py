"""From raw documents to packed training sequences, one operator per stage.

``STAGES`` lists the stages in order. A stage takes ``(spark, docs, data_dir)``
and returns what it keeps of ``docs``, with the columns of ``documents``; the
last one returns the training sequences. ``run`` writes each stage's result to the
shared state folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.llm.benchmark_leaks import without_leaks
from glyphline.llm.line_quality import cleaned
from glyphline.llm.near_copies import without_near_copies
from glyphline.llm.packing import sequences
from glyphline.llm.queries import default_tokenizer
from glyphline.llm.tables import saved
from glyphline.llm.toxicity import without_toxic
from glyphline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that resemble those labelled toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return without_toxic(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that are too short, repetitive or mostly boilerplate."""
    return cleaned(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 5-word shingles, similarity 0.8 or more."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold benchmark texts."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: token ids of all remaining documents, packed, with the documents each holds."""
    return sequences(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
