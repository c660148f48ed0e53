"""Reports over stored per-frame class scores (one matrix per checkpoint and sample).

Score matrices are the widest rows in the system, so every report reduces
them first, row by row, to a decoded text or a loss, and only then removes
repeated rows (``(checkpoint_id, sample_id)`` pairs are copies) and
aggregates. No score matrix is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.config import PLATE_ALPHABET, SKIP_FRAMES
from glyphline.functions.decode import with_best_path_text
from glyphline.functions.labels import encode_ids
from glyphline.functions.plates import localize
from glyphline.functions.scoring import accuracy_aggs, ratio, with_ratios, with_scores
from glyphline.operators.frames import ctc_loss_rows
from glyphline.plans.recognition import localize_sql
from glyphline.sources.tables import CHECKPOINTS, FRAME_SCORES, read_table

KEY = ["checkpoint_id", "sample_id"]


def decoded_frames(spark: SparkSession, data_dir: str, labelled: bool = False,
                   split: str | None = None, checkpoints: DataFrame | None = None) -> DataFrame:
    """Best-path text of every distinct scored sample, of ``checkpoints`` (by ``checkpoint_id``) only if given.

    Columns: checkpoint_id, sample_id, split, label, predicted.
    """
    fs = read_table(spark, data_dir, FRAME_SCORES, "checkpoint_id", "sample_id", "split", "label", "scores")
    fs = fs.filter(F.col("scores").isNotNull())
    if labelled:
        fs = fs.filter(F.col("label").isNotNull())
    if split is not None:
        fs = fs.filter(F.col("split") == split)
    if checkpoints is not None:
        fs = fs.join(checkpoints.select("checkpoint_id"), "checkpoint_id", "left_semi")
    # Repeated (checkpoint_id, sample_id) rows are copies: decode first, then
    # keep distinct small rows, so no score matrix is shuffled.
    return with_best_path_text(fs).drop("scores").distinct()


def write_decoded_frames(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Decode every scored sample once and keep the text, partitioned by checkpoint.

    The reports below accept this table as ``decoded``, so a set of reports
    reads the small decoded rows instead of decoding every score matrix again.
    """
    decoded_frames(spark, data_dir).write.partitionBy("checkpoint_id").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _decoded(spark: SparkSession, data_dir: str, decoded: DataFrame | None, labelled: bool = False,
             split: str | None = None, checkpoints: DataFrame | None = None) -> DataFrame:
    if decoded is None:
        return decoded_frames(spark, data_dir, labelled=labelled, split=split, checkpoints=checkpoints)
    if labelled:
        decoded = decoded.filter(F.col("label").isNotNull())
    if split is not None:
        decoded = decoded.filter(F.col("split") == split)
    return decoded


def ctc_greedy_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-path text of every scored sample: skip two frames, merge repeats, drop blanks."""
    return decoded_frames(spark, data_dir).select(*KEY, "split", "label", "predicted")


def localized_readout(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """Best-path text of every scored plate, and that text rendered in Korean."""
    d = _decoded(spark, data_dir, decoded)
    return d.select(*KEY, "predicted", localize("predicted").alias("plate_text"))


def accuracy_by_label_length(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """Exact and letter accuracy per checkpoint and true-label length."""
    d = with_scores(_decoded(spark, data_dir, decoded, labelled=True))
    d = d.withColumn("label_length", F.length("label").cast("int"))
    return with_ratios(d.groupBy("checkpoint_id", "label_length").agg(*accuracy_aggs()))


def confidence_calibration(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Exact-match accuracy per checkpoint and bucket of confidence, to see whether scores flag misreads.

    A sample's confidence is the mean over its usable frames of the highest
    class probability; one without usable frames has none and is left out.
    """
    fs = read_table(spark, data_dir, FRAME_SCORES, *KEY, "label", "scores")
    fs = with_best_path_text(fs.filter(F.col("scores").isNotNull() & F.col("label").isNotNull()))
    top = F.transform(F.slice("scores", SKIP_FRAMES + 1, F.greatest(F.size("scores"), F.lit(1))),
                      lambda f: F.array_max(f).cast("double"))
    confidence = ratio(F.aggregate(top, F.lit(0.0), lambda a, x: a + x), F.size(top))
    samples = (fs.select(*KEY, (F.col("predicted") == F.col("label")).alias("exact"), confidence.alias("confidence"))
               .dropDuplicates(KEY).filter(F.col("confidence").isNotNull()))
    bucket = F.least(F.floor(F.col("confidence") * buckets), F.lit(buckets - 1)).cast("int")
    return (samples.groupBy("checkpoint_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if("exact").alias("n_exact"),
                 F.avg("confidence").alias("mean_confidence"))
            .select("checkpoint_id", "bucket", "n_samples", "n_exact", ratio("n_exact", "n_samples").alias("accuracy"),
                    "mean_confidence"))


def compare_checkpoints_paired(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """For every two checkpoints, what each reads right and wrong of the samples both have read.

    Samples that the same checkpoints read alike are counted together first, so
    pairs are formed once per such pattern and not once per sample.
    """
    d = _decoded(spark, data_dir, decoded, labelled=True).dropDuplicates(KEY).filter(F.col("sample_id").isNotNull())
    read = F.struct("checkpoint_id", (F.col("predicted") == F.col("label")).alias("right"))
    patterns = (d.groupBy("sample_id").agg(F.array_sort(F.collect_list(read)).alias("reads"))
                .groupBy("reads").agg(F.count(F.lit(1)).alias("n")))
    pairs = (patterns.select("reads", "n", F.explode("reads").alias("a")).select("a", "n", F.explode("reads").alias("b"))
             .filter(F.col("a.checkpoint_id") < F.col("b.checkpoint_id")))

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(F.lit(0).cast("long")))

    first, second = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col("a.checkpoint_id").alias("first_id"), F.col("b.checkpoint_id").alias("second_id")).agg(
        F.sum("n").alias("n_common"), total(first & second).alias("n_both_right"),
        total(first & ~second).alias("n_only_first"), total(~first & second).alias("n_only_second"),
        total(~first & ~second).alias("n_both_wrong"))


def checkpoint_metrics(spark: SparkSession, data_dir: str, split: str | None = None,
                       decoded: DataFrame | None = None, checkpoints: DataFrame | None = None) -> DataFrame:
    """Per checkpoint: counts, exact and letter accuracy of the decoded frames."""
    d = with_scores(_decoded(spark, data_dir, decoded, labelled=True, split=split, checkpoints=checkpoints))
    return with_ratios(d.groupBy("checkpoint_id").agg(*accuracy_aggs()))


def best_checkpoint(spark: SparkSession, data_dir: str, split: str = "test",
                    decoded: DataFrame | None = None) -> DataFrame:
    """The checkpoint with the best letter accuracy on ``split`` (then accuracy, then id)."""
    m = checkpoint_metrics(spark, data_dir, split, decoded)
    best = (m.orderBy(F.col("letter_accuracy").desc_nulls_last(), F.col("accuracy").desc_nulls_last(),
                      F.col("checkpoint_id").asc()).limit(1))
    ck = read_table(spark, data_dir, CHECKPOINTS, "checkpoint_id", "name", "epoch", "val_loss")
    return (best.join(ck, "checkpoint_id", "left")
            .select("checkpoint_id", "name", "epoch", "val_loss", "accuracy", "letter_accuracy"))


def weight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint-folder entries that hold weights (name contains '.hdf5')."""
    ck = read_table(spark, data_dir, CHECKPOINTS)
    return ck.filter(F.col("name").contains(".hdf5"))


def checkpoint_sweep(spark: SparkSession, data_dir: str, split: str = "test",
                     start: int = 0, drop_last: int = 0, decoded: DataFrame | None = None) -> DataFrame:
    """Accuracy of a range of saved checkpoints, ordered by name, on the same samples.

    The folder listing is small and fixed in size, so numbering it by name is
    a single-partition window over that listing, not over samples.
    """
    cands = weight_files(spark, data_dir).select("checkpoint_id", "name")
    by_name = Window.orderBy("name")
    everything = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = cands.select("checkpoint_id", "name",
                            (F.row_number().over(by_name) - 1).cast("int").alias("position"),
                            F.count(F.lit(1)).over(everything).alias("n_cands"))
    kept = numbered.filter((F.col("position") >= start) & (F.col("position") < F.col("n_cands") - drop_last))
    m = checkpoint_metrics(spark, data_dir, split, decoded, checkpoints=kept)
    out = kept.join(m, "checkpoint_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
              ["n_samples", "n_exact", "letter_hits", "letter_total"]}
    out = out.withColumns(counts)
    return with_ratios(out.drop("accuracy", "letter_accuracy")).select(
        "checkpoint_id", "name", "position", "n_samples", "n_exact", "letter_hits", "letter_total",
        "accuracy", "letter_accuracy")


def train_test_gap(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """Exact-match accuracy on training against test samples, per checkpoint."""
    d = with_scores(_decoded(spark, data_dir, decoded, labelled=True))
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    g = d.groupBy("checkpoint_id").agg(
        F.count_if(is_train).alias("n_train"), F.count_if(is_test).alias("n_test"),
        F.count_if(is_train & F.col("exact")).alias("x_train"),
        F.count_if(is_test & F.col("exact")).alias("x_test"))
    g = g.withColumns({"train_accuracy": ratio("x_train", "n_train"),
                       "test_accuracy": ratio("x_test", "n_test")})
    return g.select("checkpoint_id", "n_train", "n_test", "train_accuracy", "test_accuracy",
                    (F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"))


def frame_losses(spark: SparkSession, data_dir: str, split: str | None = None,
                 with_text: bool = False) -> DataFrame:
    """CTC loss of every distinct labelled, scored sample.

    Columns: checkpoint_id, sample_id, split, encodable, feasible, loss (and
    predicted, when ``with_text``). The text is decoded in the JVM before the
    scores enter Python, so each matrix crosses into Python once.
    """
    fs = read_table(spark, data_dir, FRAME_SCORES, "checkpoint_id", "sample_id", "split", "label", "scores")
    fs = fs.filter(F.col("scores").isNotNull() & F.col("label").isNotNull())
    if split is not None:
        fs = fs.filter(F.col("split") == split)
    fs = fs.withColumn("label_ids", encode_ids("label", PLATE_ALPHABET))
    keep = [*KEY, "split", "label_ids"]
    if with_text:
        fs = with_best_path_text(fs)
        keep += ["label", "predicted"]
    rows = ctc_loss_rows(fs, keep)
    rows = rows.withColumn("encodable", F.col("label_ids").isNotNull()).drop("label_ids")
    rows = rows.withColumn("feasible", F.coalesce("feasible", F.lit(False)))
    return rows.distinct()


def ctc_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative log-likelihood of each sample's label over all alignments."""
    return frame_losses(spark, data_dir).select(*KEY, "split", "encodable", "feasible", "loss")


def validation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CTC loss per checkpoint and split, with infeasible and unencodable counts."""
    r = frame_losses(spark, data_dir)
    return (r.groupBy("checkpoint_id", "split")
            .agg(F.count_if("encodable").alias("n_samples"),
                 F.count_if(F.col("encodable") & ~F.col("feasible")).alias("n_infeasible"),
                 F.count_if(~F.col("encodable")).alias("n_unencodable"),
                 F.avg("loss").alias("mean_loss")))


def checkpoint_progress(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Each weight file's epoch and saved validation loss beside its measured test loss and accuracy."""
    r = with_scores(frame_losses(spark, data_dir, split=split, with_text=True))
    m = (r.groupBy("checkpoint_id")
         .agg(F.count(F.lit(1)).alias("n_samples"), F.avg("loss").alias("mean_loss"),
              F.sum("letter_hits").alias("h"), F.sum("letter_total").alias("t"))
         .withColumn("letter_accuracy", ratio("h", "t")))
    ck = weight_files(spark, data_dir).select("checkpoint_id", "name", "epoch", "val_loss")
    return ck.join(m, "checkpoint_id", "left").select(
        "checkpoint_id", "name", "epoch", "val_loss", "n_samples", "mean_loss", "letter_accuracy")


# DuckDB statement for the best-path text, over a view ``frame_scores``.
CTC_GREEDY_DECODE_SQL = """
WITH d AS (SELECT DISTINCT ON (checkpoint_id, sample_id) checkpoint_id, sample_id, split, label, scores
           FROM frame_scores WHERE scores IS NOT NULL),
top AS (SELECT checkpoint_id, sample_id, t, list_position(f, list_max(f)) - 1 AS k
        FROM (SELECT checkpoint_id, sample_id, unnest(scores[3:]) AS f,
                     generate_subscripts(scores[3:], 1) AS t FROM d)),
merged AS (SELECT *, lag(k) OVER (PARTITION BY checkpoint_id, sample_id ORDER BY t) AS prev FROM top)
SELECT d.checkpoint_id, d.sample_id, d.split, d.label,
       coalesce(string_agg(substr('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', k + 1, 1), '' ORDER BY t)
                FILTER (WHERE (prev IS NULL OR prev <> k) AND k < 41), '') AS predicted
FROM d LEFT JOIN merged m USING (checkpoint_id, sample_id)
GROUP BY d.checkpoint_id, d.sample_id, d.split, d.label
"""

COMPARE_CHECKPOINTS_PAIRED_SQL = f"""
WITH d AS (SELECT checkpoint_id, sample_id, predicted = label AS ok FROM ({CTC_GREEDY_DECODE_SQL}) WHERE label IS NOT NULL)
SELECT a.checkpoint_id AS first_id, b.checkpoint_id AS second_id, count(*) AS n_common,
       count(*) FILTER (WHERE a.ok AND b.ok) AS n_both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS n_only_first,
       count(*) FILTER (WHERE b.ok AND NOT a.ok) AS n_only_second,
       count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS n_both_wrong
FROM d a JOIN d b ON a.sample_id = b.sample_id AND a.checkpoint_id < b.checkpoint_id GROUP BY 1, 2
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH d AS ({CTC_GREEDY_DECODE_SQL}),
c AS (SELECT DISTINCT ON (checkpoint_id, sample_id) checkpoint_id, sample_id,
             list_avg(list_transform(scores[3:], lambda f: CAST(list_max(f) AS DOUBLE))) AS confidence
      FROM frame_scores WHERE scores IS NOT NULL AND label IS NOT NULL)
SELECT checkpoint_id, CAST(least(floor(confidence * 50), 49) AS INTEGER) AS bucket, count(*) AS n_samples,
       count(*) FILTER (WHERE predicted = label) AS n_exact,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy, avg(confidence) AS mean_confidence
FROM d JOIN c USING (checkpoint_id, sample_id) GROUP BY 1, 2
"""

# The best-path text of every distinct labelled, scored sample, as a DuckDB CTE body.
_DECODED_LABELLED = CTC_GREEDY_DECODE_SQL.replace(
    "FROM frame_scores WHERE scores IS NOT NULL", "FROM frame_scores WHERE scores IS NOT NULL AND label IS NOT NULL")
_HITS = ("len(list_filter(range(least(length(predicted), length(label))), "
         "lambda i: substr(predicted, i + 1, 1) = substr(label, i + 1, 1)))")
_SCORED = f"""scored AS (SELECT *, predicted = label AS exact, {_HITS} AS hits,
                         greatest(length(predicted), length(label)) AS total FROM decoded)"""

ACCURACY_BY_LABEL_LENGTH_SQL = f"""
WITH decoded AS ({_DECODED_LABELLED}), {_SCORED}
SELECT checkpoint_id, CAST(length(label) AS INTEGER) AS label_length, count(*) AS n_samples,
       count(*) FILTER (WHERE exact) AS n_exact, CAST(sum(hits) AS BIGINT) AS letter_hits,
       CAST(sum(total) AS BIGINT) AS letter_total, (count(*) FILTER (WHERE exact))::DOUBLE / count(*) AS accuracy,
       CASE WHEN sum(total) = 0 THEN NULL ELSE sum(hits)::DOUBLE / sum(total) END AS letter_accuracy
FROM scored GROUP BY 1, 2
"""

CHECKPOINT_SWEEP_SQL = f"""
WITH decoded AS ({_DECODED_LABELLED}), {_SCORED},
m AS (SELECT checkpoint_id, count(*) AS n, count(*) FILTER (WHERE exact) AS x, sum(hits) AS h, sum(total) AS t
      FROM scored WHERE split = 'test' GROUP BY 1),
c AS (SELECT checkpoint_id, name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS position
      FROM checkpoints WHERE contains(name, '.hdf5'))
SELECT c.checkpoint_id, name, position, coalesce(n, 0) AS n_samples, coalesce(x, 0) AS n_exact,
       CAST(coalesce(h, 0) AS BIGINT) AS letter_hits, CAST(coalesce(t, 0) AS BIGINT) AS letter_total,
       CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE x::DOUBLE / n END AS accuracy,
       CASE WHEN coalesce(t, 0) = 0 THEN NULL ELSE h::DOUBLE / t END AS letter_accuracy
FROM c LEFT JOIN m USING (checkpoint_id)
"""

TRAIN_TEST_GAP_SQL = f"""
WITH decoded AS ({_DECODED_LABELLED}), {_SCORED},
g AS (SELECT checkpoint_id, count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'test') AS n_test,
             count(*) FILTER (WHERE split = 'train' AND exact) AS x_train,
             count(*) FILTER (WHERE split = 'test' AND exact) AS x_test FROM scored GROUP BY 1)
SELECT checkpoint_id, n_train, n_test,
       CASE WHEN n_train = 0 THEN NULL ELSE x_train::DOUBLE / n_train END AS train_accuracy,
       CASE WHEN n_test = 0 THEN NULL ELSE x_test::DOUBLE / n_test END AS test_accuracy,
       (CASE WHEN n_train = 0 THEN NULL ELSE x_train::DOUBLE / n_train END)
         - (CASE WHEN n_test = 0 THEN NULL ELSE x_test::DOUBLE / n_test END) AS gap
FROM g
"""

BEST_CHECKPOINT_SQL = f"""
WITH decoded AS ({_DECODED_LABELLED}), {_SCORED},
m AS (SELECT checkpoint_id, (count(*) FILTER (WHERE exact))::DOUBLE / count(*) AS accuracy,
             CASE WHEN sum(total) = 0 THEN NULL ELSE sum(hits)::DOUBLE / sum(total) END AS letter_accuracy
      FROM scored WHERE split = 'test' GROUP BY 1)
SELECT m.checkpoint_id, name, epoch, val_loss, accuracy, letter_accuracy
FROM m LEFT JOIN checkpoints c USING (checkpoint_id)
ORDER BY letter_accuracy DESC NULLS LAST, accuracy DESC NULLS LAST, m.checkpoint_id LIMIT 1
"""


LOCALIZED_READOUT_SQL = f"""
WITH decoded AS ({CTC_GREEDY_DECODE_SQL})
SELECT checkpoint_id, sample_id, predicted, {localize_sql('predicted')} AS plate_text FROM decoded
"""


# The CTC loss in DuckDB: the forward recursion over frames 2-31 as a recursive
# query, one list of state probabilities per sample and frame, in plain doubles.
_CTC_LOSS_CTES = """d AS (
  SELECT DISTINCT ON (checkpoint_id, sample_id) checkpoint_id, sample_id, split, label, scores
  FROM frame_scores WHERE scores IS NOT NULL AND label IS NOT NULL),
enc AS (
  SELECT *, NOT regexp_matches(label, '[^adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789]') AS encodable,
         CASE WHEN label = '' THEN []::INTEGER[]
              ELSE list_transform(string_split(label, ''), lambda c: CAST(strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', c) - 1 AS INTEGER)) END AS ids
  FROM d),
prep AS (
  SELECT *, len(ids) AS l,
         list_transform(range(2 * len(ids) + 1), lambda s: CASE WHEN s % 2 = 0 THEN 41 ELSE ids[(s - 1) // 2 + 1] END) AS ext,
         len(ids) + len(list_filter(range(greatest(len(ids) - 1, 0)), lambda i: ids[i + 1] = ids[i + 2])) AS need
  FROM enc WHERE encodable),
fwd AS (
  SELECT checkpoint_id, sample_id, 0 AS t,
         list_transform(range(2 * l + 1), lambda s: CASE WHEN s < 2 THEN CAST(scores[3][ext[s + 1] + 1] AS DOUBLE) ELSE 0.0 END) AS alpha
  FROM prep
  UNION ALL
  SELECT f.checkpoint_id, f.sample_id, f.t + 1,
         list_transform(range(2 * p.l + 1), lambda s:
            (f.alpha[s + 1] + CASE WHEN s >= 1 THEN f.alpha[s] ELSE 0.0 END
             + CASE WHEN s >= 3 AND s % 2 = 1 AND p.ext[s + 1] <> p.ext[s - 1] THEN f.alpha[s - 1] ELSE 0.0 END)
            * CAST(p.scores[f.t + 4][p.ext[s + 1] + 1] AS DOUBLE))
  FROM fwd f JOIN prep p USING (checkpoint_id, sample_id) WHERE f.t < 29),
prob AS (
  SELECT checkpoint_id, sample_id,
         alpha[len(alpha)] + CASE WHEN len(alpha) > 1 THEN alpha[len(alpha) - 1] ELSE 0.0 END AS p
  FROM fwd WHERE t = 29)"""

_CTC_LOSS_SELECT = """SELECT e.checkpoint_id, e.sample_id, e.split, e.encodable,
       coalesce(e.encodable AND p.need <= 30 AND pr.p > 0, false) AS feasible,
       CASE WHEN e.encodable AND p.need <= 30 AND pr.p > 0 THEN -ln(pr.p) END AS loss
FROM enc e LEFT JOIN prep p USING (checkpoint_id, sample_id) LEFT JOIN prob pr USING (checkpoint_id, sample_id)"""

CTC_LOSS_SQL = f"WITH RECURSIVE {_CTC_LOSS_CTES}\n{_CTC_LOSS_SELECT}"

VALIDATION_LOSS_REPORT_SQL = f"""
WITH RECURSIVE {_CTC_LOSS_CTES},
losses AS ({_CTC_LOSS_SELECT})
SELECT checkpoint_id, split, count(*) FILTER (WHERE encodable) AS n_samples,
       count(*) FILTER (WHERE encodable AND NOT feasible) AS n_infeasible,
       count(*) FILTER (WHERE NOT encodable) AS n_unencodable, avg(loss) AS mean_loss
FROM losses GROUP BY 1, 2
"""

CHECKPOINT_PROGRESS_SQL = f"""
WITH RECURSIVE {_CTC_LOSS_CTES},
losses AS ({_CTC_LOSS_SELECT}),
decoded AS ({_DECODED_LABELLED}),
scored AS (SELECT *, {_HITS} AS hits, greatest(length(predicted), length(label)) AS total
           FROM decoded WHERE split = 'test'),
m AS (SELECT l.checkpoint_id, count(*) AS n_samples, avg(l.loss) AS mean_loss,
             sum(s.hits)::DOUBLE / nullif(sum(s.total), 0) AS letter_accuracy
      FROM losses l JOIN scored s USING (checkpoint_id, sample_id) GROUP BY 1)
SELECT c.checkpoint_id, name, epoch, val_loss, n_samples, mean_loss, letter_accuracy
FROM checkpoints c LEFT JOIN m USING (checkpoint_id) WHERE contains(name, '.hdf5')
"""
