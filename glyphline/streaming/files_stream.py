"""Streaming ingestion of image files and side-car label entries.

Both jobs use ``foreachBatch`` sinks that are idempotent per batch number:
a batch replayed after a failure overwrites exactly what its first attempt
wrote, and the query checkpoint records which files were already read, so a
restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.plans.image_files import training_table
from glyphline.plans.sidecar import ENTRY_COLUMNS, compact_label_table, read_label_table, upsert_entries
from glyphline.session import new_state_dir
from glyphline.sources.tables import IMAGE_FILES, LABEL_SIDECAR, stream_table


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def label_upserts_to(spark: SparkSession, entries: DataFrame, table_dir: str, checkpoint: str,
                     compact_every: int = 50) -> None:
    """Fold each micro-batch of side-car entries into the label table at ``table_dir``.

    The stream's own deduplication state (kept in the checkpoint) drops
    entries seen in earlier batches, so each batch appends only new entries
    and their partial summary; every ``compact_every`` batches the parts are
    folded into one base version.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_entries(batch.sparkSession, batch, table_dir, batch_id, already_new=True)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_label_table(batch.sparkSession, table_dir, batch_id)
    new_entries = entries.select(*ENTRY_COLUMNS).dropDuplicates()
    _run(new_entries.writeStream.foreachBatch(apply), checkpoint)


def stream_label_upserts(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current label per file name after streaming every side-car entry."""
    base = new_state_dir(spark, "label-upserts")
    table_dir = table_dir or f"{base}/table"
    label_upserts_to(spark, stream_table(spark, data_dir, LABEL_SIDECAR, max_files_per_trigger), table_dir,
                     checkpoint or f"{base}/checkpoint")
    return read_label_table(spark, table_dir)


def ingest_images_to(spark: SparkSession, files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Prepare each new batch of image files and append it, good and rejected rows apart.

    Batch ``n`` is written in one pass to ``out_dir/batch=<n>``, partitioned by
    ``status`` (``kept`` samples, ``rejected`` files with their error) and
    split; a replayed batch overwrites its own folder only.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        prepared = training_table(batch.select("path", "length", "content"))
        status = F.when(F.col("error").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
        (prepared.withColumn("status", status).write.mode("overwrite").partitionBy("status", "split")
         .parquet(f"{out_dir}/batch={batch_id}"))
    _run(files.writeStream.foreachBatch(apply), checkpoint)


def read_ingested(spark: SparkSession, out_dir: str, quarantine: bool = True) -> DataFrame:
    """Samples (and, optionally, rejected files) appended by the ingestion stream."""
    rows = spark.read.parquet(out_dir)
    if not quarantine:
        rows = rows.filter(F.col("status") == "kept")
    return rows.drop("batch", "status")


def ingest_images_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plate images prepared once each as they land, good and rejected rows together."""
    base = new_state_dir(spark, "ingest-images")
    out_dir = out_dir or f"{base}/table"
    ingest_images_to(spark, stream_table(spark, data_dir, IMAGE_FILES, max_files_per_trigger), out_dir,
                     checkpoint or f"{base}/checkpoint")
    return read_ingested(spark, out_dir).select(
        "path", "split", "label", "label_ids", "label_length", "input_length", "pixels", "error")
