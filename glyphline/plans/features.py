"""Jobs over prepared samples' frame features: labels, batches and evaluation.

``frame_features`` holds one row per prepared sample (repeated rows are
copies): its split, its true label and 32 frames of 16 features, the input of
the recogniser's output layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphline.config import (INPUT_LENGTH, LABEL_WIDTH, PLATE_ALPHABET, TRAIN_BATCH,
                              VALIDATION_BATCH)
from glyphline.functions.decode import with_greedy_text
from glyphline.functions.labels import decode_ids, encode_ids
from glyphline.functions.scoring import ratio, with_ratios, with_scores
from glyphline.operators.batching import assemble, epoch_positions
from glyphline.operators.frames import load_output_layer, score_features
from glyphline.sources.tables import CHECKPOINTS, FRAME_FEATURES, HEAD_WEIGHTS, read_table


def samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per sample_id with the requested columns.

    Rows sharing a sample_id are copies, so ``distinct`` over the pruned
    columns keeps one of each with a hash aggregate.
    """
    ff = read_table(spark, data_dir, FRAME_FEATURES, "sample_id", *columns)
    return ff.distinct()


def training_samples(spark: SparkSession, data_dir: str, split: str = "train",
                     max_length: int = LABEL_WIDTH, with_features: bool = True) -> DataFrame:
    """Samples a model can train on: features present, label of 1..max_length encodable characters."""
    cols = ["split", "label"] + (["features"] if with_features else [])
    ff = read_table(spark, data_dir, FRAME_FEATURES, "sample_id", *cols)
    ff = ff.filter((F.col("split") == split) & F.col("features").isNotNull() & F.col("label").isNotNull()
                   & F.length("label").between(1, max_length))
    ff = ff.withColumn("label_ids", encode_ids("label", PLATE_ALPHABET)).filter(F.col("label_ids").isNotNull())
    return ff.distinct()


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids of every distinct label, with an error flag for unknown characters."""
    labels = (read_table(spark, data_dir, FRAME_FEATURES, "label")
              .filter(F.col("label").isNotNull()).distinct())
    ids = encode_ids("label", PLATE_ALPHABET)
    return labels.select("label", ids.alias("label_ids"), F.length("label").cast("int").alias("label_length"),
                         ids.isNull().alias("error"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids back to text, keeping repeats, and whether every label round-trips."""
    labels = (read_table(spark, data_dir, FRAME_FEATURES, "label")
              .filter(F.col("label").isNotNull()).distinct()
              .withColumn("ids", encode_ids("label", PLATE_ALPHABET))
              .filter(F.col("ids").isNotNull()))
    decoded = decode_ids("ids", PLATE_ALPHABET)
    return labels.select("label", decoded.alias("decoded"), (decoded == F.col("label")).alias("round_trip"))


def class_frequency(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Occurrences of every plate class in the training labels, unused classes included."""
    s = samples(spark, data_dir, "split", "label")
    s = s.filter((F.col("split") == split) & F.col("label").isNotNull())
    s = s.withColumn("ids", encode_ids("label", PLATE_ALPHABET)).filter(F.col("ids").isNotNull())
    per_class = (s.select(F.explode(F.transform(
                    F.array_distinct("ids"),
                    lambda c: F.struct(c.alias("class_id"),
                                       F.size(F.filter("ids", lambda x: x == c)).alias("k")))).alias("e"))
                 .groupBy(F.col("e.class_id").alias("class_id"))
                 .agg(F.sum("e.k").cast("bigint").alias("n_occurrences"),
                      F.count(F.lit(1)).alias("n_samples")))
    classes = spark.createDataFrame(list(enumerate(PLATE_ALPHABET)), "class_id INT, ch STRING")
    # per_class has at most one row per class id (41), whatever the data size.
    out = (classes.join(F.broadcast(per_class), "class_id", "left")
           .withColumns({"n_occurrences": F.coalesce("n_occurrences", F.lit(0)).cast("bigint"),
                         "n_samples": F.coalesce("n_samples", F.lit(0)).cast("bigint")}))
    # The class table has one row per alphabet position, so a global window over it is small.
    total = F.sum("n_occurrences").over(Window.partitionBy())
    return out.withColumn("share", ratio(F.col("n_occurrences"), total)).select(
        "class_id", "ch", "n_occurrences", "n_samples", "share")


def epoch_plan(spark: SparkSession, data_dir: str, train_batch: int = TRAIN_BATCH,
               other_batch: int = VALIDATION_BATCH) -> DataFrame:
    """Samples, whole batches and leftovers per split."""
    s = read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split")
    per = s.groupBy("split").agg(F.count_distinct("sample_id").alias("n_samples"))
    b = F.when(F.col("split") == "train", F.lit(train_batch)).otherwise(F.lit(other_batch))
    return per.withColumn("batch_size", b.cast("int")).select(
        "split", "n_samples", "batch_size",
        F.floor(F.col("n_samples") / F.col("batch_size")).cast("bigint").alias("steps"),
        (F.col("n_samples") % F.col("batch_size")).cast("bigint").alias("remainder"))


def shuffle_epochs(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 3,
                   split: str = "train") -> DataFrame:
    """Each epoch's reproducible order of the training samples."""
    s = (read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split")
         .filter(F.col("split") == split).select("sample_id").distinct())
    return epoch_positions(s, seed, epochs).select("epoch", "sample_id", "pos")


def assemble_batches(spark: SparkSession, data_dir: str, seed: int = 0, batch_size: int = TRAIN_BATCH,
                     split: str = "train") -> DataFrame:
    """Full training batches of epoch 0: sample ids, label ids, input and label lengths."""
    s = training_samples(spark, data_dir, split, with_features=False).select(
        "sample_id", "label_ids", F.size("label_ids").cast("int").alias("label_length"),
        F.lit(INPUT_LENGTH).cast("int").alias("input_length"))
    pos = epoch_positions(s, seed, 1)
    b = assemble(pos, batch_size, ["sample_id", "label_ids", "input_length", "label_length"])
    return b.select("batch_id", F.col("sample_id").alias("sample_ids"), "label_ids",
                    F.col("input_length").alias("input_lengths"),
                    F.col("label_length").alias("label_lengths"))


def build_training_batches(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 1,
                           batch_size: int = TRAIN_BATCH, split: str = "train", out_dir: str | None = None) -> DataFrame:
    """Seeded batches of every epoch: sample ids and label lengths per batch.

    With ``out_dir``, the batches are also written there with their features; see :func:`write_training_batches`.
    """
    if out_dir:
        write_training_batches(spark, data_dir, out_dir, seed, epochs, batch_size, split)
    s = (read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split", "label", "features")
         .filter((F.col("split") == split) & F.col("label").isNotNull() & F.col("features").isNotNull())
         .select("sample_id", F.length("label").cast("int").alias("label_length"))
         .distinct())
    b = assemble(epoch_positions(s, seed, epochs), batch_size, ["sample_id", "label_length"])
    return b.select("epoch", "batch_id", F.col("sample_id").alias("sample_ids"),
                    F.col("label_length").alias("label_lengths"), "n_items")


def write_training_batches(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 0,
                           epochs: int = 1, batch_size: int = TRAIN_BATCH, split: str = "train") -> DataFrame:
    """Write batches with their features packed in, partitioned by epoch.

    Positions are computed from sample ids alone. The features are shuffled by
    sample_id once, which both drops repeated samples and joins them to their
    positions. ``out_dir`` must not exist yet. Returns, per epoch, the number
    of batches written and the samples dropped as the last partial batch.
    """
    base = (read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split", "label", "features")
            .filter((F.col("split") == split) & F.col("label").isNotNull() & F.col("features").isNotNull()))
    ids = base.select("sample_id").distinct()
    pos = epoch_positions(ids, seed, epochs)
    full = pos.join(base.dropDuplicates(["sample_id"]), "sample_id").withColumn("label_length", F.length("label").cast("int"))
    batches = assemble(full, batch_size, ["sample_id", "label", "label_length", "features"])
    batches.write.partitionBy("epoch").parquet(out_dir)
    n = ids.count()
    written = spark.read.parquet(out_dir).groupBy("epoch").agg(F.count(F.lit(1)).alias("n_batches"))
    return written.select("epoch", "n_batches",
                          (F.lit(n) - F.col("n_batches") * batch_size).alias("dropped_samples"))


def last_complete_checkpoint(spark: SparkSession, data_dir: str) -> int:
    """The weight file of the latest epoch whose save completed (name ends '.hdf5')."""
    ck = read_table(spark, data_dir, CHECKPOINTS, "checkpoint_id", "name", "epoch", "saved_at")
    row = (ck.filter(F.col("name").endswith(".hdf5") & F.col("epoch").isNotNull())
           .orderBy(F.col("epoch").desc(), F.col("saved_at").desc(), F.col("checkpoint_id")).first())
    if row is None:
        raise ValueError("no complete weight file in the checkpoint listing")
    return int(row["checkpoint_id"])


def warm_start_checkpoint(spark: SparkSession, data_dir: str) -> int:
    """The weight file without an epoch in its name: the warm-start weights."""
    ck = read_table(spark, data_dir, CHECKPOINTS, "checkpoint_id", "name", "epoch", "saved_at")
    row = (ck.filter(F.col("name").endswith(".hdf5") & F.col("epoch").isNull())
           .orderBy(F.col("saved_at").desc(), F.col("checkpoint_id")).first())
    if row is None:
        raise ValueError("no warm-start weight file in the checkpoint listing")
    return int(row["checkpoint_id"])


def _layer(spark: SparkSession, data_dir: str, checkpoint_id: int | None):
    if checkpoint_id is None:
        checkpoint_id = last_complete_checkpoint(spark, data_dir)
    hw = read_table(spark, data_dir, HEAD_WEIGHTS)
    return load_output_layer(hw, checkpoint_id)


def predict_frames(spark: SparkSession, data_dir: str, checkpoint_id: int | None = None) -> DataFrame:
    """Per-frame class probabilities of every sample under one checkpoint's output layer."""
    layer = _layer(spark, data_dir, checkpoint_id)
    s = samples(spark, data_dir, "split", "label", "features").filter(F.col("features").isNotNull())
    return score_features(s, layer, ["sample_id", "split", "label"], with_scores=True, with_top=False)


def feature_predictions(spark: SparkSession, data_dir: str, checkpoint_id: int | None = None,
                        dedupe: bool = True) -> DataFrame:
    """Decoded text of every sample with features, scored against its label."""
    layer = _layer(spark, data_dir, checkpoint_id)
    ff = read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split", "label", "features")
    ff = ff.filter(F.col("features").isNotNull())
    scored = with_greedy_text(score_features(ff, layer, ["sample_id", "split", "label"]), "top_ids")
    scored = scored.drop("top_ids")
    if dedupe:
        scored = scored.distinct()
    return with_scores(scored, null_predicted_as_empty=False)


def decode_feature_predictions(spark: SparkSession, data_dir: str,
                               checkpoint_id: int | None = None) -> DataFrame:
    """Predicted text of every prepared sample, with its exact and letter scores."""
    p = feature_predictions(spark, data_dir, checkpoint_id)
    return p.select("sample_id", "split", "label", "predicted", "exact", "letter_hits", "letter_total")


def evaluate_recognizer(spark: SparkSession, data_dir: str, checkpoint_id: int | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Exact and letter accuracy per split of one checkpoint's output layer.

    Rows without features or label are skipped and counted. With
    ``output_dir``, per-sample predictions and the metrics are written next
    to each other; neither may exist yet.
    """
    layer = _layer(spark, data_dir, checkpoint_id)
    ff = read_table(spark, data_dir, FRAME_FEATURES, "sample_id", "split", "label", "features")
    usable = F.col("features").isNotNull() & F.col("label").isNotNull()
    # Unusable rows go along with a flag, so one scan and one aggregation count both.
    preds = with_greedy_text(score_features(ff.withColumn("scored", usable), layer,
                                            ["sample_id", "split", "label", "scored"]), "top_ids")
    rows = preds.drop("top_ids").withColumn("predicted", F.when(F.col("scored"), F.col("predicted"))).distinct()
    if output_dir:
        # Write the per-sample rows once and compute the metrics from them.
        with_scores(rows).write.parquet(f"{output_dir}/predictions")
        metrics = _split_metrics(spark.read.parquet(f"{output_dir}/predictions"))
        metrics.write.parquet(f"{output_dir}/metrics")
        return spark.read.parquet(f"{output_dir}/metrics")
    return _split_metrics(with_scores(rows))


def _split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: counts and accuracies of scored rows, and the skipped rows."""
    is_scored = F.col("scored")
    return with_ratios(scored.groupBy("split").agg(
        F.count_if(is_scored).alias("n_samples"),
        F.count_if(is_scored & F.col("exact")).alias("n_exact"),
        F.coalesce(F.sum(F.when(is_scored, F.col("letter_hits"))), F.lit(0)).cast("bigint").alias("letter_hits"),
        F.coalesce(F.sum(F.when(is_scored, F.col("letter_total"))), F.lit(0)).cast("bigint").alias("letter_total"),
        F.count_if(~is_scored).alias("n_skipped"))).select(
        "split", "n_samples", "n_exact", "letter_hits", "letter_total", "accuracy", "letter_accuracy",
        "n_skipped")


# DuckDB statements for the label and batching jobs, over views named like the tables.
ENCODE_LABELS_SQL = """
SELECT label,
       CASE WHEN bool_and(strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', c) > 0) OR length(label) = 0
            THEN coalesce(list(CAST(strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', c) - 1 AS INTEGER) ORDER BY i)
                          FILTER (WHERE c IS NOT NULL), []) END AS label_ids,
       CAST(length(label) AS INTEGER) AS label_length,
       NOT (bool_and(strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', c) > 0) OR length(label) = 0) AS error
FROM (SELECT label, i, substr(label, i + 1, 1) AS c
      FROM (SELECT DISTINCT label FROM frame_features WHERE label IS NOT NULL) l
      LEFT JOIN LATERAL (SELECT * FROM range(length(l.label)) r(i)) ON true)
GROUP BY label
"""

EPOCH_PLAN_SQL = """
SELECT split, count(DISTINCT sample_id) AS n_samples,
       CAST(CASE WHEN split = 'train' THEN 32 ELSE 2 END AS INTEGER) AS batch_size,
       CAST(count(DISTINCT sample_id) // CASE WHEN split = 'train' THEN 32 ELSE 2 END AS BIGINT) AS steps,
       CAST(count(DISTINCT sample_id) % CASE WHEN split = 'train' THEN 32 ELSE 2 END AS BIGINT) AS remainder
FROM frame_features GROUP BY split
"""

SHUFFLE_EPOCHS_SQL = """
SELECT CAST(e AS INTEGER) AS epoch, sample_id,
       CAST(row_number() OVER (PARTITION BY e ORDER BY md5('0:' || e || ':' || sample_id), sample_id) - 1 AS BIGINT) AS pos
FROM (SELECT DISTINCT sample_id FROM frame_features WHERE split = 'train'), range(3) r(e)
"""

BUILD_TRAINING_BATCHES_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) sample_id, label FROM frame_features
           WHERE split = 'train' AND label IS NOT NULL AND features IS NOT NULL),
p AS (SELECT sample_id, CAST(length(label) AS INTEGER) AS len,
             row_number() OVER (ORDER BY md5('0:0:' || sample_id), sample_id) - 1 AS pos FROM s),
b AS (SELECT pos // 32 AS batch_id, list(sample_id ORDER BY pos) AS sample_ids,
             list(len ORDER BY pos) AS label_lengths, count(*) AS n FROM p GROUP BY 1)
SELECT 0 AS epoch, CAST(batch_id AS BIGINT) AS batch_id, sample_ids, label_lengths, CAST(n AS INTEGER) AS n_items
FROM b WHERE n = 32
"""

CLASS_FREQUENCY_SQL = """
WITH s AS (SELECT DISTINCT sample_id, label FROM frame_features
           WHERE split = 'train' AND label IS NOT NULL
             AND NOT regexp_matches(label, '[^adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789]')),
c AS (SELECT CAST(i AS INTEGER) AS class_id, substr('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', i + 1, 1) AS ch
      FROM range(41) r(i)),
o AS (SELECT c.class_id, c.ch,
             coalesce(sum(length(s.label) - length(replace(s.label, c.ch, ''))), 0) AS n_occ,
             count(s.sample_id) AS n_samples
      FROM c LEFT JOIN s ON contains(s.label, c.ch) GROUP BY 1, 2)
SELECT class_id, ch, CAST(n_occ AS BIGINT) AS n_occurrences, n_samples,
       n_occ::DOUBLE / nullif(sum(n_occ) OVER (), 0) AS share
FROM o
"""

DECODE_LABELS_SQL = """
SELECT DISTINCT label, label AS decoded, true AS round_trip FROM frame_features
WHERE label IS NOT NULL AND NOT regexp_matches(label, '[^adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789]')
"""

ASSEMBLE_BATCHES_SQL = """
WITH s AS (SELECT DISTINCT sample_id, label FROM frame_features
           WHERE split = 'train' AND features IS NOT NULL AND label IS NOT NULL
             AND length(label) BETWEEN 1 AND 9
             AND NOT regexp_matches(label, '[^adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789]')),
p AS (SELECT sample_id, label, row_number() OVER (ORDER BY md5('0:0:' || sample_id), sample_id) - 1 AS pos FROM s),
b AS (SELECT pos // 32 AS batch_id, count(*) AS n,
             list(sample_id ORDER BY pos) AS sample_ids,
             list(list_transform(string_split(label, ''),
                                 lambda c: CAST(strpos('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', c) - 1 AS INTEGER))
                  ORDER BY pos) AS label_ids,
             list(CAST(30 AS INTEGER) ORDER BY pos) AS input_lengths,
             list(CAST(length(label) AS INTEGER) ORDER BY pos) AS label_lengths
      FROM p GROUP BY 1)
SELECT CAST(batch_id AS BIGINT) AS batch_id, sample_ids, label_ids, input_lengths, label_lengths FROM b WHERE n = 32
"""

# Best-path text of every sample under the latest complete checkpoint's output
# layer, as DuckDB CTEs: logits in double precision, top class per frame from
# frame 2 on, repeats merged, blanks dropped.
_HITS = ("len(list_filter(range(least(length(predicted), length(label))), "
         "lambda i: substr(predicted, i + 1, 1) = substr(label, i + 1, 1)))")
_FEATURE_PREDICTIONS = """ck AS (SELECT checkpoint_id FROM checkpoints WHERE ends_with(name, '.hdf5') AND epoch IS NOT NULL
       ORDER BY epoch DESC, saved_at DESC, checkpoint_id LIMIT 1),
w AS (SELECT class_id, any_value(bias) AS bias, any_value(weights) AS weights FROM head_weights
      WHERE checkpoint_id = (SELECT checkpoint_id FROM ck) GROUP BY class_id),
layer AS (SELECT list(CAST(bias AS DOUBLE) ORDER BY class_id) AS b,
                 list(CAST(weights AS DOUBLE[]) ORDER BY class_id) AS wm FROM w),
s AS (SELECT DISTINCT ON (sample_id) sample_id, split, label, features FROM frame_features WHERE features IS NOT NULL),
frames AS (SELECT sample_id, unnest(features[3:]) AS f, generate_subscripts(features[3:], 1) AS t FROM s),
top AS (SELECT sample_id, t, list_position(z, list_max(z)) - 1 AS k FROM (
          SELECT sample_id, t, list_transform(range(42), lambda c: layer.b[c + 1]
                   + list_inner_product(layer.wm[c + 1], CAST(f AS DOUBLE[]))) AS z
          FROM frames, layer)),
merged AS (SELECT *, lag(k) OVER (PARTITION BY sample_id ORDER BY t) AS prev FROM top),
decoded AS (
  SELECT s.sample_id, s.split, s.label,
         coalesce(string_agg(substr('adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789', k + 1, 1), '' ORDER BY t)
                  FILTER (WHERE (prev IS NULL OR prev <> k) AND k < 41), '') AS predicted
  FROM s LEFT JOIN merged m USING (sample_id) GROUP BY s.sample_id, s.split, s.label)"""

DECODE_FEATURE_PREDICTIONS_SQL = f"""
WITH {_FEATURE_PREDICTIONS}
SELECT sample_id, split, label, predicted,
       CASE WHEN label IS NOT NULL THEN predicted = label END AS exact,
       CASE WHEN label IS NOT NULL THEN CAST({_HITS} AS INTEGER) END AS letter_hits,
       CASE WHEN label IS NOT NULL THEN CAST(greatest(length(predicted), length(label)) AS INTEGER) END AS letter_total
FROM decoded
"""
EVALUATE_RECOGNIZER_SQL = f"""
WITH {_FEATURE_PREDICTIONS},
all_rows AS (SELECT DISTINCT ON (sample_id) sample_id, split, features IS NOT NULL AND label IS NOT NULL AS usable
             FROM frame_features),
scored AS (SELECT sample_id, predicted = label AS exact, {_HITS} AS hits,
                  greatest(length(predicted), length(label)) AS total FROM decoded WHERE label IS NOT NULL)
SELECT split, count(*) FILTER (WHERE usable) AS n_samples,
       count(*) FILTER (WHERE usable AND exact) AS n_exact,
       CAST(coalesce(sum(hits) FILTER (WHERE usable), 0) AS BIGINT) AS letter_hits,
       CAST(coalesce(sum(total) FILTER (WHERE usable), 0) AS BIGINT) AS letter_total,
       (count(*) FILTER (WHERE usable AND exact))::DOUBLE / nullif(count(*) FILTER (WHERE usable), 0) AS accuracy,
       (sum(hits) FILTER (WHERE usable))::DOUBLE / nullif(sum(total) FILTER (WHERE usable), 0) AS letter_accuracy,
       count(*) FILTER (WHERE NOT usable) AS n_skipped
FROM all_rows LEFT JOIN scored USING (sample_id) GROUP BY split
"""

# Per-frame softmax probabilities under the latest complete checkpoint's
# output layer, computed in double precision and stored as single precision.
PREDICT_FRAMES_SQL = """
WITH ck AS (SELECT checkpoint_id FROM checkpoints WHERE ends_with(name, '.hdf5') AND epoch IS NOT NULL
            ORDER BY epoch DESC, saved_at DESC, checkpoint_id LIMIT 1),
w AS (SELECT class_id, any_value(bias) AS bias, any_value(weights) AS weights FROM head_weights
      WHERE checkpoint_id = (SELECT checkpoint_id FROM ck) GROUP BY class_id),
layer AS (SELECT list(CAST(bias AS DOUBLE) ORDER BY class_id) AS b,
                 list(CAST(weights AS DOUBLE[]) ORDER BY class_id) AS wm FROM w),
s AS (SELECT DISTINCT ON (sample_id) sample_id, split, label, features FROM frame_features WHERE features IS NOT NULL),
frames AS (SELECT sample_id, unnest(features) AS f, generate_subscripts(features, 1) AS t FROM s),
z AS (SELECT sample_id, t, list_transform(range(42), lambda c: layer.b[c + 1]
               + list_inner_product(layer.wm[c + 1], CAST(f AS DOUBLE[]))) AS z FROM frames, layer),
p AS (SELECT sample_id, t, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM z),
probs AS (SELECT sample_id, t, CAST(list_transform(e, lambda v: v / list_sum(e)) AS FLOAT[]) AS pr FROM p)
SELECT s.sample_id, s.split, s.label, list(pr ORDER BY t) AS scores
FROM s JOIN probs USING (sample_id) GROUP BY s.sample_id, s.split, s.label
"""
