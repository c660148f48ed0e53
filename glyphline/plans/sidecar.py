"""Hand-entered side-car labels: one current label per file name.

Entries arrive out of order, repeat exactly, and sometimes disagree. The
current label of a file name is decided by a commutative summary, so entries
can be folded in any order or in any number of batches with the same result:

* ``n_entries``: distinct entry rows;
* ``labeled_at``: the greatest time among entries with a non-NULL label;
* ``lo`` / ``hi``: the smallest and greatest label text at that time.

The label is ``lo`` when ``lo = hi``; otherwise the latest entries disagree,
the label is NULL and ``conflict`` is true. Every step is a grouped aggregate
with a map-side partial step, so a file name with very many entries is
combined per partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.functions.labels import file_name as file_name_of
from glyphline.functions.labels import label_drop4
from glyphline.functions.scoring import ratio
from glyphline.sources.tables import IMAGE_FILES, LABEL_SIDECAR, read_table
from glyphline.sources.versioned import exists, latest_version, read_latest, write_version

ENTRY_COLUMNS = ["file_name", "label", "annotator", "labeled_at"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("n_entries", T.LongType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("lo", T.StringType()),
    T.StructField("hi", T.StringType()),
])


def summarize(entries: DataFrame) -> DataFrame:
    """Summary per file name of a set of *distinct* entry rows."""
    return combine(_single(entries))


def _single(entries: DataFrame) -> DataFrame:
    """Every entry as the summary of itself, its annotator kept."""
    return entries.select("annotator", "file_name", F.lit(1).cast("long").alias("n_entries"), "labeled_at",
                          F.col("label").alias("lo"), F.col("label").alias("hi"))


def combine(*summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint entry sets into one row per file name.

    Two grouped aggregates and no join: per (file name, time) the entry count
    and the smallest and greatest label, then per file name the total count
    and the latest time that has a label.
    """
    u = summaries[0].select(*SUMMARY_SCHEMA.names)
    for other in summaries[1:]:
        u = u.unionByName(other.select(*SUMMARY_SCHEMA.names))
    return _latest(u, "file_name")


def _latest(summaries: DataFrame, *keys: str) -> DataFrame:
    at_time = (summaries.groupBy(*keys, "labeled_at")
               .agg(F.sum("n_entries").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    labelled = F.when(F.col("lo").isNotNull(), F.struct("labeled_at", "lo", "hi"))
    return (at_time.groupBy(*keys)
            .agg(F.sum("n").alias("n_entries"), F.max(labelled).alias("w"))
            .select(*keys, "n_entries", "w.labeled_at", "w.lo", "w.hi"))


def current_labels(summary: DataFrame) -> DataFrame:
    """The public view of a summary: label, labeled_at, n_entries and conflict."""
    agree = F.col("lo") == F.col("hi")
    return summary.select(
        "file_name", F.when(agree, F.col("lo")).alias("label"), "labeled_at",
        F.col("n_entries").cast("bigint").alias("n_entries"),
        F.coalesce(~agree, F.lit(False)).alias("conflict"))


def merge_sidecar_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current label per file name from all side-car entries; with ``out_dir``, as read back from the table written there."""
    entries = read_table(spark, data_dir, LABEL_SIDECAR, *ENTRY_COLUMNS).distinct()
    labels = current_labels(summarize(entries))
    if not out_dir:
        return labels
    labels.write.parquet(out_dir)
    return spark.read.schema(labels.schema).parquet(out_dir)


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator, how often their latest labels match the file names and the current labels.

    Entries without an annotator form one group. A file whose latest entries by
    an annotator disagree, or have no label, counts as not labelled by them.
    """
    entries = read_table(spark, data_dir, LABEL_SIDECAR, *ENTRY_COLUMNS).distinct()
    own = _latest(_single(entries), "annotator", "file_name").withColumn(
        "label", F.when(F.col("lo") == F.col("hi"), F.col("lo")))
    current = current_labels(summarize(entries)).select("file_name", F.col("label").alias("current"))
    counts = (own.join(current, "file_name", "left").groupBy("annotator").agg(
        F.sum("n_entries").alias("n_entries"), F.count("file_name").alias("n_files"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == label_drop4("file_name")).alias("name_matches"),
        F.count_if(F.col("label").isNotNull() & F.col("current").isNotNull()).alias("n_compared"),
        F.count_if(F.col("label") == F.col("current")).alias("current_matches")))
    return counts.withColumns({"name_agreement": ratio("name_matches", "n_labelled"),
                               "current_agreement": ratio("current_matches", "n_compared")})


# A persistent label table is append-only:
#   entries/batch=<n>   the entries first seen in batch n
#   parts/batch=<n>     the summary of those entries
#   base/v=<n>          optional compaction of every part up to batch n
# Batch n rewrites only its own two folders, so a replay replaces its first
# attempt, and its cost follows the batch, not the table.

ENTRY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("label", T.StringType()),
                             T.StructField("annotator", T.StringType()),
                             T.StructField("labeled_at", T.TimestampType())])


def _batches(spark: SparkSession, folder: str, schema: T.StructType, below: int | None = None,
             above: int | None = None) -> DataFrame:
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(folder)
    if below is not None:
        df = df.filter(F.col("batch") < below)
    if above is not None:
        df = df.filter(F.col("batch") > above)
    return df.drop("batch")


def upsert_entries(spark: SparkSession, entries: DataFrame, table_dir: str, batch_id: int,
                   already_new: bool = False) -> None:
    """Fold a batch of entries into the persistent label table at ``table_dir``.

    Entries already in the table are recognised by value and ignored, so
    re-applying them changes nothing; pass ``already_new`` when the caller
    has removed them (a stream does, with its deduplication state).
    Replaying a batch number replaces what its earlier attempt wrote.
    """
    entries = entries.select(*ENTRY_COLUMNS).distinct()
    if not already_new:
        touched = entries.select("file_name").distinct()
        seen = _batches(spark, f"{table_dir}/entries", ENTRY_SCHEMA, below=batch_id)
        seen = seen.join(touched, "file_name", "left_semi")
        # Entries may hold NULLs, so "already seen" compares null-safely.
        same = [entries[c].eqNullSafe(seen[c]) for c in ENTRY_COLUMNS]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        entries = entries.join(seen, cond, "left_anti")
    entries = entries.persist()
    try:
        entries.write.mode("overwrite").parquet(f"{table_dir}/entries/batch={batch_id}")
        summarize(entries).write.mode("overwrite").parquet(f"{table_dir}/parts/batch={batch_id}")
    finally:
        entries.unpersist()


def _summary(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    base_v = latest_version(spark, f"{table_dir}/base", below=None if upto is None else upto + 1)
    parts = _batches(spark, f"{table_dir}/parts", SUMMARY_SCHEMA,
                     below=None if upto is None else upto + 1, above=base_v)
    if base_v is None:
        return combine(parts)
    return combine(read_latest(spark, f"{table_dir}/base", SUMMARY_SCHEMA, below=base_v + 1), parts)


def compact_label_table(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Fold every part up to ``batch_id`` into one base version, so reads stay short."""
    write_version(_summary(spark, table_dir, upto=batch_id), f"{table_dir}/base", batch_id)


def read_label_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current labels of a persistent label table."""
    return current_labels(_summary(spark, table_dir))


def attach_sidecar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image file with its current side-car label (NULL without one)."""
    f = read_table(spark, data_dir, IMAGE_FILES, "path").withColumn("file_name", file_name_of("path"))
    cur = merge_sidecar_labels(spark, data_dir).select("file_name", "label",
                                                       F.lit(True).alias("has_entry"))
    return (f.join(cur, "file_name", "left")
            .select("path", "file_name", "label", F.coalesce("has_entry", F.lit(False)).alias("has_entry")))


def label_disagreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files whose current side-car label differs from the label in their name."""
    f = read_table(spark, data_dir, IMAGE_FILES, "path").withColumn("file_name", file_name_of("path"))
    f = f.withColumn("name_label", label_drop4("file_name"))
    cur = merge_sidecar_labels(spark, data_dir).filter(F.col("label").isNotNull())
    return (f.join(cur, "file_name")
            .filter(F.col("label") != F.col("name_label"))
            .select("path", "name_label", F.col("label").alias("sidecar_label"), "labeled_at"))


# DuckDB statement for the merged labels, over a view ``label_sidecar``.
MERGE_SIDECAR_LABELS_SQL = """
WITH e AS (SELECT DISTINCT file_name, label, annotator, labeled_at FROM label_sidecar),
t AS (SELECT file_name, max(labeled_at) FILTER (WHERE label IS NOT NULL) AS t, count(*) AS n FROM e GROUP BY 1),
w AS (SELECT e.file_name, min(label) AS lo, max(label) AS hi FROM e JOIN t USING (file_name)
      WHERE label IS NOT NULL AND labeled_at = t.t GROUP BY 1)
SELECT file_name, CASE WHEN lo = hi THEN lo END AS label, t.t AS labeled_at, n AS n_entries,
       coalesce(lo <> hi, false) AS conflict
FROM t LEFT JOIN w USING (file_name)
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH cur AS ({MERGE_SIDECAR_LABELS_SQL}),
e AS (SELECT DISTINCT file_name, label, annotator, labeled_at FROM label_sidecar),
ranked AS (SELECT *, rank() OVER (PARTITION BY annotator, file_name
                                  ORDER BY label IS NULL, labeled_at DESC NULLS LAST) AS r FROM e),
own AS (SELECT annotator, file_name, count(*) AS n,
               CASE WHEN count(DISTINCT label) FILTER (WHERE r = 1) = 1 THEN min(label) FILTER (WHERE r = 1) END AS label
        FROM ranked GROUP BY 1, 2),
c AS (SELECT own.annotator, sum(n)::BIGINT AS n_entries, count(own.file_name) AS n_files, count(own.label) AS n_labelled,
             count(*) FILTER (WHERE own.label = substr(own.file_name, 1, greatest(length(own.file_name) - 4, 0)))
               AS name_matches,
             count(*) FILTER (WHERE own.label IS NOT NULL AND cur.label IS NOT NULL) AS n_compared,
             count(*) FILTER (WHERE own.label = cur.label) AS current_matches
      FROM own LEFT JOIN cur USING (file_name) GROUP BY 1)
SELECT *, name_matches / nullif(n_labelled, 0) AS name_agreement,
       current_matches / nullif(n_compared, 0) AS current_agreement FROM c
"""

ATTACH_SIDECAR_LABELS_SQL = f"""
WITH cur AS ({MERGE_SIDECAR_LABELS_SQL})
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, cur.label, cur.file_name IS NOT NULL AS has_entry
FROM image_files LEFT JOIN cur ON cur.file_name = regexp_extract(path, '[^/]*$')
"""

LABEL_DISAGREEMENT_AUDIT_SQL = f"""
WITH cur AS ({MERGE_SIDECAR_LABELS_SQL}),
f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM image_files)
SELECT path, substr(f.file_name, 1, greatest(length(f.file_name) - 4, 0)) AS name_label,
       cur.label AS sidecar_label, cur.labeled_at
FROM f JOIN cur USING (file_name)
WHERE cur.label IS NOT NULL AND cur.label <> substr(f.file_name, 1, greatest(length(f.file_name) - 4, 0))
"""
