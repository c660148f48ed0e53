"""Reports over the recognition log: one line per image a recognition run read.

A line delivered twice keeps its ``log_id`` and is an exact copy, so every
report first keeps one line per key. That is a hash aggregate on ``log_id``
with a map-side partial step, so copies collapse before the shuffle; all
metrics after it are sums that Spark also pre-aggregates per partition, which
keeps a hot label (a tenth of all lines) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.config import REGION_LETTERS
from glyphline.functions.labels import chars
from glyphline.functions.plates import localize, plate_fields
from glyphline.functions.scoring import accuracy_aggs, ratio, with_ratios, with_scores
from glyphline.sources.tables import RECOGNITION_LOG, read_table


def distinct_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One line per ``log_id`` with the requested columns.

    Lines sharing a log_id are exact copies, so a plain ``distinct`` over the
    pruned columns is the same as keeping one line per key, and plans as a
    hash aggregate with a map-side step.
    """
    log = read_table(spark, data_dir, RECOGNITION_LOG, "log_id", *columns)
    return log.distinct()


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: exact match and positional letter hits against the label."""
    lines = distinct_lines(spark, data_dir, "label", "predicted")
    return with_scores(lines).select("log_id", "exact", "letter_hits", "letter_total")


def sequence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines read exactly right, per checkpoint and split."""
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "split", "label", "predicted")
    return (lines.groupBy("checkpoint_name", "split")
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("n_exact"))
            .withColumn("accuracy", ratio("n_exact", "n_samples")))


def letter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged positional letter accuracy per checkpoint and split."""
    lines = with_scores(distinct_lines(spark, data_dir, "checkpoint_name", "split", "label", "predicted"))
    return (lines.groupBy("checkpoint_name", "split")
            .agg(F.sum("letter_hits").cast("bigint").alias("letter_hits"),
                 F.sum("letter_total").cast("bigint").alias("letter_total"))
            .withColumn("letter_accuracy", ratio("letter_hits", "letter_total")))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average seconds per image per checkpoint and split; untimed lines counted apart."""
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "split", "elapsed_s")
    return (lines.groupBy("checkpoint_name", "split")
            .agg(F.count("elapsed_s").alias("n_timed"),
                 F.count_if(F.col("elapsed_s").isNull()).alias("n_untimed"),
                 F.avg("elapsed_s").alias("seconds_per_image")))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, letter accuracy and seconds per image for each recognition run."""
    lines = with_scores(distinct_lines(spark, data_dir, "run_id", "checkpoint_name", "split",
                                       "label", "predicted", "elapsed_s"))
    # A run reads one folder with one checkpoint, so both are grouping keys
    # (constant per run) rather than string aggregates.
    return (lines.groupBy("run_id", "checkpoint_name", "split")
            .agg(F.count(F.lit(1)).alias("n_images"),
                 F.count_if(F.col("predicted").isNull()).alias("n_failed"),
                 F.count_if("exact").alias("n_exact"),
                 F.sum("letter_hits").alias("hits"),
                 F.sum("letter_total").alias("total"),
                 F.avg("elapsed_s").alias("seconds_per_image"))
            .select("run_id", "checkpoint_name", "split", "n_images", "n_failed",
                    ratio("n_exact", "n_images").alias("accuracy"),
                    ratio("hits", "total").alias("letter_accuracy"),
                    "seconds_per_image"))


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and letter accuracy by the region letter the true plate carries."""
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "label", "predicted")
    region = F.substring("label", 1, 1)
    scored = with_scores(lines.filter(region.isin(list(REGION_LETTERS + "Z")))
                         .withColumn("region_code", region))
    return with_ratios(scored.groupBy("checkpoint_name", "region_code").agg(*accuracy_aggs()))


def character_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each true character was read as each character, same position."""
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "label", "predicted")
    pairs = (lines.filter(F.col("predicted").isNotNull())
             .select("checkpoint_name",
                     F.explode(F.arrays_zip(chars("label").alias("t"),
                                            chars("predicted").alias("p"))).alias("pair"))
             .filter(F.col("pair.t").isNotNull() & F.col("pair.p").isNotNull()))
    return (pairs.groupBy("checkpoint_name", F.col("pair.t").alias("true_char"),
                          F.col("pair.p").alias("predicted_char"))
            .agg(F.count(F.lit(1)).alias("n")))


def letter_accuracy_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional accuracy for each character position (1-based)."""
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "label", "predicted")
    p = F.coalesce(F.col("predicted"), F.lit(""))
    pos = (lines.select("checkpoint_name",
                        F.posexplode(F.arrays_zip(chars(p).alias("p"), chars("label").alias("l"))))
           .select("checkpoint_name", (F.col("pos") + 1).cast("int").alias("position"),
                   (F.col("col.p") == F.col("col.l")).alias("hit")))
    return (pos.groupBy("checkpoint_name", "position")
            .agg(F.count(F.lit(1)).alias("n_total"), F.count_if("hit").alias("n_hits"))
            .withColumn("accuracy", ratio("n_hits", "n_total")))


def hardest_labels_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per checkpoint, the k labels most often misread.

    The rank filter sits right on a row_number window, so Spark inserts a
    per-partition group limit before the window's shuffle and only k
    candidates per checkpoint and partition move.
    """
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "label", "predicted")
    wrong = F.col("predicted").isNull() | (F.col("predicted") != F.col("label"))
    per_label = (lines.groupBy("checkpoint_name", "label")
                 .agg(F.count(F.lit(1)).alias("n_seen"), F.count_if(wrong).alias("n_errors"))
                 .filter(F.col("n_errors") >= 1))
    order = Window.partitionBy("checkpoint_name").orderBy(
        F.col("n_errors").desc(), F.col("n_seen").desc(), F.col("label").asc())
    return (per_label.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("checkpoint_name", F.col("rank").cast("int"), "label", "n_seen", "n_errors"))


def latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile seconds per image.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and
    returns values of the group whose rank error is at most ``n / accuracy``.
    """
    lines = distinct_lines(spark, data_dir, "checkpoint_name", "elapsed_s")
    q = F.percentile_approx("elapsed_s", [0.5, 0.95, 0.99], accuracy)
    return (lines.filter(F.col("elapsed_s").isNotNull())
            .groupBy("checkpoint_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("checkpoint_name", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def approx_frequent_labels(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Labels making up at least ``share`` of all lines, with their counts.

    One aggregation computes per-label counts and the grand total together
    (grouping sets, each pre-aggregated per partition); the total is read
    back as a scalar subquery of that same aggregation, so no join is needed,
    and at run time the subquery reuses the aggregation's shuffle output, so
    the log is read once.
    Counts are exact, which is within any error bound, and labels under the
    share are never returned.
    """
    lines = distinct_lines(spark, data_dir, "label")
    counts = lines.rollup("label").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    total = counts.filter(F.col("g") == 1).select("n").scalar()
    return (counts.filter((F.col("g") == 0) & (F.col("n") >= F.lit(share) * total))
            .select("label", F.col("n").alias("est_count")))


def parse_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct recognised plate into its four positional fields."""
    plates = (read_table(spark, data_dir, RECOGNITION_LOG, "predicted")
              .filter(F.col("predicted").isNotNull()).distinct()
              .withColumnRenamed("predicted", "plate"))
    return plates.select("plate", *[c.alias(n) for n, c in plate_fields("plate").items()])


def localize_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Korean rendering of every distinct predicted or true plate string."""
    log = read_table(spark, data_dir, RECOGNITION_LOG, "predicted", "label")
    plates = (log.select(F.explode(F.array("predicted", "label")).alias("plate"))
              .filter(F.col("plate").isNotNull()).distinct())
    return plates.select("plate", localize("plate").alias("localized"))


def prediction_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One readable 'Predicted / True' line per recognised image, in Korean; also written as text into ``out_dir``, if given."""
    lines = distinct_lines(spark, data_dir, "run_id", "label", "predicted")
    line = F.when(F.col("predicted").isNotNull(),
                  F.concat(F.lit("Predicted: "), localize("predicted"),
                           F.lit("  /  True: "), localize("label")))
    report = lines.select("log_id", "run_id", line.alias("line"))
    if out_dir:
        write_prediction_report(report, out_dir)
    return report


def write_prediction_report(report: DataFrame, out_dir: str) -> None:
    """Write the report lines as text, one folder per run, one line per image; several tasks share a large run."""
    (report.filter(F.col("line").isNotNull()).select("run_id", "line")
     .hint("rebalance", "run_id").write.partitionBy("run_id").text(out_dir))


# DuckDB statements that state what the queries above return, over views named
# like the stored tables. Letter hits compare characters below the shorter length.
_HITS = ("len(list_filter(range(least(length({p}), length({l}))), "
         "lambda i: substr({p}, i + 1, 1) = substr({l}, i + 1, 1)))")
_P = "coalesce(predicted, '')"
_DISTINCT_LOG = "(SELECT DISTINCT ON (log_id) * FROM recognition_log)"

SCORE_PREDICTIONS_SQL = f"""
SELECT log_id, {_P} = label AS exact,
       CAST({_HITS.format(p=_P, l='label')} AS INTEGER) AS letter_hits,
       CAST(greatest(length({_P}), length(label)) AS INTEGER) AS letter_total
FROM {_DISTINCT_LOG}
"""

SEQUENCE_ACCURACY_SQL = f"""
SELECT checkpoint_name, split, count(*) AS n_samples,
       count(*) FILTER (WHERE predicted = label) AS n_exact,
       (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy
FROM {_DISTINCT_LOG} GROUP BY ALL
"""

LETTER_ACCURACY_SQL = f"""
SELECT checkpoint_name, split, CAST(sum(h) AS BIGINT) AS letter_hits, CAST(sum(t) AS BIGINT) AS letter_total,
       CASE WHEN sum(t) = 0 THEN NULL ELSE sum(h)::DOUBLE / sum(t) END AS letter_accuracy
FROM (SELECT checkpoint_name, split, {_HITS.format(p=_P, l='label')} AS h,
             greatest(length({_P}), length(label)) AS t FROM {_DISTINCT_LOG})
GROUP BY ALL
"""

MEAN_LATENCY_SQL = f"""
SELECT checkpoint_name, split, count(elapsed_s) AS n_timed,
       count(*) FILTER (WHERE elapsed_s IS NULL) AS n_untimed, avg(elapsed_s) AS seconds_per_image
FROM {_DISTINCT_LOG} GROUP BY ALL
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, min(checkpoint_name) AS checkpoint_name, min(split) AS split, count(*) AS n_images,
       count(*) FILTER (WHERE predicted IS NULL) AS n_failed,
       (count(*) FILTER (WHERE {_P} = label))::DOUBLE / count(*) AS accuracy,
       CASE WHEN sum(t) = 0 THEN NULL ELSE sum(h)::DOUBLE / sum(t) END AS letter_accuracy,
       avg(elapsed_s) AS seconds_per_image
FROM (SELECT *, {_HITS.format(p=_P, l='label')} AS h,
             greatest(length({_P}), length(label)) AS t FROM {_DISTINCT_LOG})
GROUP BY run_id
"""

ACCURACY_BY_REGION_SQL = f"""
SELECT checkpoint_name, substr(label, 1, 1) AS region_code, count(*) AS n_samples,
       count(*) FILTER (WHERE {_P} = label) AS n_exact,
       CAST(sum(h) AS BIGINT) AS letter_hits, CAST(sum(t) AS BIGINT) AS letter_total,
       (count(*) FILTER (WHERE {_P} = label))::DOUBLE / count(*) AS accuracy,
       CASE WHEN sum(t) = 0 THEN NULL ELSE sum(h)::DOUBLE / sum(t) END AS letter_accuracy
FROM (SELECT *, {_HITS.format(p=_P, l='label')} AS h,
             greatest(length({_P}), length(label)) AS t FROM {_DISTINCT_LOG})
WHERE substr(label, 1, 1) IN ('A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Z')
GROUP BY ALL
"""

CHARACTER_CONFUSION_SQL = f"""
SELECT checkpoint_name, substr(label, i + 1, 1) AS true_char, substr(predicted, i + 1, 1) AS predicted_char,
       count(*) AS n
FROM {_DISTINCT_LOG}, range(least(length(label), length(predicted))) r(i)
WHERE predicted IS NOT NULL
GROUP BY ALL
"""

LETTER_ACCURACY_BY_POSITION_SQL = f"""
SELECT checkpoint_name, CAST(i + 1 AS INTEGER) AS position, count(*) AS n_total,
       count(*) FILTER (WHERE i < least(length({_P}), length(label))
                        AND substr({_P}, i + 1, 1) = substr(label, i + 1, 1)) AS n_hits,
       (count(*) FILTER (WHERE i < least(length({_P}), length(label))
                         AND substr({_P}, i + 1, 1) = substr(label, i + 1, 1)))::DOUBLE / count(*) AS accuracy
FROM {_DISTINCT_LOG}, range(greatest(length({_P}), length(label))) r(i)
GROUP BY ALL
"""

HARDEST_LABELS_TOP_K_SQL = f"""
SELECT checkpoint_name, CAST(rank AS INTEGER) AS rank, label, n_seen, n_errors FROM (
  SELECT *, row_number() OVER (PARTITION BY checkpoint_name ORDER BY n_errors DESC, n_seen DESC, label) AS rank
  FROM (SELECT checkpoint_name, label, count(*) AS n_seen,
               count(*) FILTER (WHERE predicted IS NULL OR predicted <> label) AS n_errors
        FROM {_DISTINCT_LOG} GROUP BY ALL) WHERE n_errors >= 1)
WHERE rank <= 20
"""

PARSE_PLATES_SQL = """
SELECT DISTINCT predicted AS plate, substr(predicted, 1, 1) AS region_code, substr(predicted, 2, 2) AS class_digits,
       substr(predicted, 4, 2) AS syllable_code, substr(predicted, 6) AS serial
FROM recognition_log WHERE predicted IS NOT NULL
"""

PREDICTION_REPORT_SQL_TEMPLATE = """
SELECT log_id, run_id,
       CASE WHEN predicted IS NULL THEN NULL
            ELSE 'Predicted: ' || {loc_p} || '  /  True: ' || {loc_l} END AS line
FROM (SELECT DISTINCT ON (log_id) * FROM recognition_log)
"""


def localize_sql(col: str) -> str:
    """DuckDB expression rendering a plate column in Korean, like ``functions.plates.localize``."""
    from glyphline.config import region_map, syllable_map
    regions = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in region_map().items())
    syll = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in syllable_map().items())
    return (f"(CASE substr({col}, 1, 1) {regions} WHEN 'Z' THEN '' ELSE substr({col}, 1, 1) END"
            f" || substr({col}, 2, 2)"
            f" || CASE substr({col}, 4, 2) {syll} ELSE substr({col}, 4, 2) END"
            f" || substr({col}, 6))")


LOCALIZE_PLATES_SQL = f"""
SELECT plate, {localize_sql('plate')} AS localized FROM (
  SELECT predicted AS plate FROM recognition_log WHERE predicted IS NOT NULL
  UNION SELECT label FROM recognition_log WHERE label IS NOT NULL)
"""

PREDICTION_REPORT_SQL = PREDICTION_REPORT_SQL_TEMPLATE.format(
    loc_p=localize_sql("predicted"), loc_l=localize_sql("label"))

# The stream jobs' final tables, stated over the whole log.
DEDUPE_RECOGNITION_LOG_SQL = """
SELECT DISTINCT log_id, run_id, checkpoint_name, file_name, split, label, predicted, elapsed_s, logged_at
FROM recognition_log
"""

STREAM_ACCURACY_WINDOWS_SQL = f"""
SELECT date_trunc('hour', logged_at AT TIME ZONE 'UTC') AS window_start, checkpoint_name,
       count(*) AS n_lines, count(*) FILTER (WHERE predicted IS NULL) AS n_failed,
       count(*) FILTER (WHERE predicted = label) AS n_exact,
       CAST(coalesce(sum(CASE WHEN predicted IS NOT NULL THEN {_HITS.format(p='predicted', l='label')} END), 0)
            AS BIGINT) AS letter_hits,
       CAST(coalesce(sum(CASE WHEN predicted IS NOT NULL THEN greatest(length(predicted), length(label)) END), 0)
            AS BIGINT) AS letter_total
FROM {_DISTINCT_LOG} GROUP BY 1, 2
"""

STREAM_LATENCY_BY_CHECKPOINT_SQL = f"""
SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day, checkpoint_name, count(elapsed_s) AS n_timed,
       sum(elapsed_s) AS total_s, sum(elapsed_s) / nullif(count(elapsed_s), 0) AS seconds_per_image,
       max(elapsed_s) AS max_s
FROM {_DISTINCT_LOG} GROUP BY 1, 2
"""
