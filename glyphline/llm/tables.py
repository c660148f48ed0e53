"""Steps the operators share: word expressions, saved intermediate tables, label folds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.session import new_state_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


#: Python workers get rows in Arrow batches of about this size, however long the texts are.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand texts to Python in batches of :data:`BATCH_BYTES`.

    Spark's own limit lets a batch of long texts take many times that, in the
    executor and again in its Python worker.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared state folder and read it back.

    Later steps then start from files that outlive any executor, and what made
    the table is not computed again.
    """
    spark = df.sparkSession
    path = new_state_dir(spark, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def fold_number(doc_id: str, folds: int) -> Column:
    """A row's fold, from the crc32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


#: Slots that ids fall into when rows are sifted; as a table of 64-bit words it stays under 4 MB.
SLOTS = 1 << 23


def sifted(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose integer ``doc_id`` may be in ``ids`` (one column), and rows where it is not.

    A join can then leave the second part, with its texts, where it is. The table
    of slots that does this has a fixed size, so it always fits a broadcast; with
    very many ids it lets more rows through, and the join still decides.
    """
    slot, key = f"{{}} & {SLOTS - 1}L", ids.columns[0]
    words = saved(ids.where(F.col(key).isNotNull()).selectExpr(f"{slot.format(f'`{key}`')} AS slot")
                  .groupBy(F.shiftright("slot", 6).alias("word"))
                  .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")), "slots")
    rows = docs.select(F.struct("*").alias("d"), F.expr(slot.format("doc_id")).alias("slot"))
    rows = rows.join(F.broadcast(words), F.shiftright("slot", 6) == F.col("word"), "left")
    hit = F.expr("coalesce(shiftright(bits, CAST(slot & 63 AS INT)) & 1 = 1, false)")
    return rows.where(hit).select("d.*"), rows.where(~hit).select("d.*")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids`` (one column); a NULL ``doc_id`` is in no table."""
    maybe, others = sifted(docs, ids)
    return maybe.join(ids, maybe["doc_id"] == ids[ids.columns[0]], "left_anti").union(others)
