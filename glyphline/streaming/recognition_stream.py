"""Structured Streaming jobs over the recognition log as it arrives.

Lines arrive out of time order (up to hours late) and some are delivered
twice with the same ``log_id``. Every job here

* deduplicates by ``log_id``, however late a line comes; the keys seen so far
  are kept as state (in RocksDB if the session is built for large state);
* keeps its progress and operator state in a checkpoint folder, so a restart
  resumes where it stopped without counting a line twice;
* writes through an exactly-once sink: the Parquet file sink for appended
  lines, and for window tables an append-only log of updated windows per
  batch number, read as the newest row per window and compacted now and then.

``lateness`` sets a limit to how late a line may arrive and still count (the
watermark delay). Only windows that are emitted once, when they are final, need
one; it also bounds the state. The run helpers process everything available and stop, which is how
a scheduled job or a test drives them; a service would use a time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.functions.scoring import letter_hits, letter_total
from glyphline.session import new_state_dir
from glyphline.sources.tables import RECOGNITION_LOG, SCHEMAS, stream_table
from glyphline.sources.versioned import exists, latest_version, read_latest, write_version

FINAL_LATENESS = "6 hours"


def distinct_line_stream(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """One row per ``log_id``; with ``lateness``, among lines that are no later."""
    if lateness is None:
        return lines.dropDuplicates(["log_id"])
    return lines.withWatermark("logged_at", lateness).dropDuplicatesWithinWatermark(["log_id"])


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def dedupe_log_to(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
                  lateness: str | None = None) -> None:
    """Append each distinct line once to the Parquet table at ``out_dir``."""
    lines = distinct_line_stream(source, lateness).select(*SCHEMAS[RECOGNITION_LOG].names)
    _run(lines.writeStream.format("parquet").outputMode("append").option("path", out_dir), checkpoint)


def dedupe_recognition_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The recognition log streamed into a deduplicated log table, one row per log_id."""
    base = new_state_dir(spark, "dedupe-log")
    out_dir = out_dir or f"{base}/table"
    dedupe_log_to(spark, stream_table(spark, data_dir, RECOGNITION_LOG, max_files_per_trigger), out_dir,
                  checkpoint or f"{base}/checkpoint")
    return spark.read.schema(SCHEMAS[RECOGNITION_LOG]).parquet(out_dir)


def upsert_windows(table_dir: str, keys: list[str], schema, compact_every: int = 50):
    """A ``foreachBatch`` function that appends the windows a micro-batch updated.

    In update mode each updated row carries the window's full current
    figures, so the newest row per key wins. Batch ``n`` writes only
    ``parts/batch=<n>`` (a replay overwrites it); every ``compact_every``
    batches the parts are folded into ``base/v=<n>``.
    """
    def apply(updates: DataFrame, batch_id: int) -> None:
        updates.select(*schema.names).write.mode("overwrite").parquet(f"{table_dir}/parts/batch={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            write_version(read_window_table(updates.sparkSession, table_dir, keys, schema, upto=batch_id),
                          f"{table_dir}/base", batch_id)
    return apply


def read_window_table(spark: SparkSession, table_dir: str, keys: list[str], schema,
                      upto: int | None = None) -> DataFrame:
    """The newest row of every window, from the base version and the parts after it."""
    limit = None if upto is None else upto + 1
    base_v = latest_version(spark, f"{table_dir}/base", below=limit)
    rows = read_latest(spark, f"{table_dir}/base", schema, below=limit).withColumn(
        "batch", F.lit(-1 if base_v is None else base_v).cast("long"))
    parts_dir = f"{table_dir}/parts"
    if exists(spark, parts_dir):
        parts = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])) \
            .parquet(parts_dir)
        if base_v is not None:
            parts = parts.filter(F.col("batch") > base_v)
        if limit is not None:
            parts = parts.filter(F.col("batch") < limit)
        rows = rows.unionByName(parts)
    values = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.names)


def accuracy_windows(lines: DataFrame, window: str = "1 hour", lateness: str | None = None) -> DataFrame:
    """Windowed line counts, failures, exact matches and letter scores per checkpoint."""
    d = distinct_line_stream(lines, lateness)
    ok = F.col("predicted").isNotNull()
    d = d.withColumns({
        "failed": ~ok,
        "exact": ok & (F.col("predicted") == F.col("label")),
        "hits": F.when(ok, letter_hits("predicted", "label")),
        "total": F.when(ok, letter_total("predicted", "label")),
    })
    return (d.groupBy(F.window("logged_at", window).alias("w"), "checkpoint_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("failed").alias("n_failed"),
                 F.count_if("exact").alias("n_exact"),
                 F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("letter_hits"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("letter_total"))
            .select(F.col("w.start").alias("window_start"), "checkpoint_name", "n_lines", "n_failed",
                    "n_exact", "letter_hits", "letter_total"))


def latency_windows(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Daily timed-line counts, total and maximum seconds per checkpoint."""
    d = distinct_line_stream(lines, lateness)
    return (d.groupBy(F.window("logged_at", "1 day").alias("w"), "checkpoint_name")
            .agg(F.count("elapsed_s").alias("n_timed"), F.sum("elapsed_s").alias("total_s"),
                 F.max("elapsed_s").alias("max_s"))
            # Windows are aligned to UTC midnight; name each by its UTC date whatever the session zone.
            .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
                    .alias("day"), "checkpoint_name", "n_timed", "total_s",
                    F.try_divide(F.col("total_s"), F.col("n_timed").cast("double")).alias("seconds_per_image"),
                    "max_s"))


def run_window_table(spark: SparkSession, windows: DataFrame, keys: list[str], table_dir: str,
                     checkpoint: str, final_only: bool = False) -> DataFrame:
    """Maintain a window table from a windowed streaming aggregate.

    By default every micro-batch upserts the windows it changed, so the table
    always holds the current figures of every window. With ``final_only``,
    each window is appended once, when the watermark has passed its end.
    """
    if final_only:
        _run(windows.writeStream.format("parquet").outputMode("append").option("path", table_dir), checkpoint)
        return spark.read.parquet(table_dir)
    schema = windows.schema
    _run(windows.writeStream.outputMode("update").foreachBatch(upsert_windows(table_dir, keys, schema)),
         checkpoint)
    return read_window_table(spark, table_dir, keys, schema)


def stream_accuracy_windows(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                            final_only: bool = False) -> DataFrame:
    """Hourly recognition accuracy per checkpoint, kept current as the log streams in.

    With ``final_only`` each window is written once, ``FINAL_LATENESS`` after its end.
    """
    base = new_state_dir(spark, "accuracy-windows")
    w = accuracy_windows(stream_table(spark, data_dir, RECOGNITION_LOG, max_files_per_trigger),
                         lateness=FINAL_LATENESS if final_only else None)
    return run_window_table(spark, w, ["window_start", "checkpoint_name"], table_dir or f"{base}/table",
                            checkpoint or f"{base}/checkpoint", final_only)


def stream_latency_by_checkpoint(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily seconds-per-image figures per checkpoint, kept current as the log streams in."""
    base = new_state_dir(spark, "latency-windows")
    w = latency_windows(stream_table(spark, data_dir, RECOGNITION_LOG, max_files_per_trigger))
    return run_window_table(spark, w, ["day", "checkpoint_name"], table_dir or f"{base}/table",
                            checkpoint or f"{base}/checkpoint")
