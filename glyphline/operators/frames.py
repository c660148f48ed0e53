"""Operators over per-frame data: CTC loss, output-layer scoring, gradients.

Per-frame matrices are wide (32 frames x 42 classes), so they are never
shuffled: every operator here is a narrow ``mapInArrow`` pass that turns the
matrix into a few numbers per row (or per partition, for gradients), and any
deduplication or aggregation happens afterwards on those small rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.config import FRAMES, PLATE_BLANK, PLATE_CLASSES, SKIP_FRAMES
from glyphline.operators.arrow_util import CHUNK_ROWS, fixed_list_array, fixed_matrix, list_array
from glyphline.operators.ctc_math import (ctc_loss_and_grad, ctc_neg_log_likelihood,
                                          required_frames, softmax)


def _group_by_length(ids_list):
    groups: dict[int, list[int]] = {}
    for i, ids in enumerate(ids_list):
        if ids is not None:
            groups.setdefault(len(ids), []).append(i)
    return groups


def _losses(probs: np.ndarray, usable: np.ndarray, ids_list: list, blank: int, max_frames: int):
    """Per row: (feasible, loss) with the rules of infeasibility applied."""
    n = len(ids_list)
    loss = np.full(n, np.nan)
    feasible = np.zeros(n, dtype=bool)
    for _, rows in _group_by_length(ids_list).items():
        rows = [r for r in rows if usable[r]]
        if not rows:
            continue
        fits = [r for r in rows if required_frames(np.asarray(ids_list[r])) <= max_frames]
        if not fits:
            continue
        labels = np.array([ids_list[r] for r in fits], dtype=np.int64).reshape(len(fits), -1)
        nll = ctc_neg_log_likelihood(probs[fits], labels, blank)
        ok = np.isfinite(nll)
        idx = np.asarray(fits)
        feasible[idx[ok]] = True
        loss[idx[ok]] = nll[ok]
    return feasible, loss


def ctc_loss_rows(df: DataFrame, keep: list[str], scores: str = "scores", label_ids: str = "label_ids",
                  classes: int = PLATE_CLASSES, blank: int = PLATE_BLANK,
                  skip: int = SKIP_FRAMES, frames: int = FRAMES) -> DataFrame:
    """Add ``feasible`` and ``loss`` (-ln p(label | scores)) to each row.

    Only frames ``skip`` onwards count. A row is infeasible, with a NULL loss,
    when its label needs more frames than remain or its probability is 0.
    Rows with NULL label ids or unusable scores get NULL for both.

    Whole score matrices go to Python: gathering each frame's label and blank
    probabilities in the JVM first was measured and did not pay off, since
    the JVM-to-Python hop is a local copy and the gather costs about as much.
    """
    usable_frames = frames - skip

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                probs, usable = fixed_matrix(part.column(scores), frames, classes)
                ids_list = part.column(label_ids).to_pylist()
                feasible, loss = _losses(probs[:, skip:, :], usable, ids_list, blank, usable_frames)
                known = np.array([ids is not None for ids in ids_list]) & usable
                cols = [part.column(k) for k in keep]
                cols.append(pa.array(feasible, mask=~known))
                cols.append(pa.array(loss, mask=~known | ~feasible))
                yield pa.RecordBatch.from_arrays(cols, names=list(keep) + ["feasible", "loss"])

    schema = T.StructType([df.schema[k] for k in keep]
                          + [T.StructField("feasible", T.BooleanType()),
                             T.StructField("loss", T.DoubleType())])
    cols = list(dict.fromkeys(keep + [scores, label_ids]))
    return df.select(*cols).mapInArrow(run, schema)


@dataclass(frozen=True)
class OutputLayer:
    """A dense softmax layer over per-frame features: z = bias + W . f."""

    bias: np.ndarray      # (classes,)
    weights: np.ndarray   # (classes, features)

    @property
    def classes(self) -> int:
        return self.bias.shape[0]

    @property
    def features(self) -> int:
        return self.weights.shape[1]

    def logits(self, feats: np.ndarray) -> np.ndarray:
        return feats @ self.weights.T + self.bias

    def to_rows(self) -> list[tuple[int, float, list[float]]]:
        return [(c, float(self.bias[c]), [float(x) for x in self.weights[c]])
                for c in range(self.classes)]


def load_output_layer(head_weights: DataFrame, checkpoint_id: int,
                      classes: int = PLATE_CLASSES) -> OutputLayer:
    """Collect one checkpoint's output layer (at most ``classes`` small rows).

    Raises ``ValueError`` when the checkpoint has no weights or an incomplete
    set of classes. Repeated rows of a class are copies; one is kept.
    """
    rows = (head_weights.filter(F.col("checkpoint_id") == checkpoint_id)
            .groupBy("class_id")
            .agg(F.first("bias").alias("bias"), F.first("weights").alias("weights"))
            .take(classes + 1))
    if not rows:
        raise ValueError(f"checkpoint {checkpoint_id} has no output-layer weights")
    ids = sorted(r["class_id"] for r in rows)
    if ids != list(range(classes)):
        raise ValueError(f"checkpoint {checkpoint_id} does not hold exactly classes 0..{classes - 1}")
    by_class = {r["class_id"]: r for r in rows}
    dims = {len(by_class[c]["weights"]) for c in ids}
    if len(dims) != 1:
        raise ValueError(f"checkpoint {checkpoint_id} has weight vectors of different sizes")
    bias = np.array([by_class[c]["bias"] for c in ids], dtype=np.float64)
    weights = np.array([by_class[c]["weights"] for c in ids], dtype=np.float64)
    return OutputLayer(bias, weights)


def output_layers(head_weights: DataFrame, key: str) -> dict[str, OutputLayer]:
    """Every weight file's output layer by its name in ``key`` (a few dozen files at most).

    Repeated rows are copies. Raises ``ValueError`` when a file lacks a class.
    """
    rows = head_weights.select(key, "class_id", "bias", "weights").dropDuplicates([key, "class_id"]).toArrow()
    layers = {}
    for name in sorted(set(rows[key].to_pylist())):
        own = rows.filter(pc.field(key) == name).sort_by("class_id")
        if own["class_id"].to_pylist() != list(range(len(own))):
            raise ValueError(f"the weights of {name} lack a class")
        layers[name] = OutputLayer(own["bias"].to_numpy().astype(np.float64), np.array(own["weights"].to_pylist(), np.float64))
    return layers


def score_features(df: DataFrame, layer: OutputLayer, keep: list[str], features: str = "features",
                   frames: int = FRAMES, skip: int = SKIP_FRAMES,
                   with_scores: bool = False, with_top: bool = True, with_time: bool = False) -> DataFrame:
    """Apply an output layer to every frame of every row.

    Adds ``top_ids`` (the top class of each frame from ``skip`` on, lowest id
    on ties; ranked on the exact pre-softmax scores) and, optionally,
    ``scores``: the per-frame softmax probabilities in single precision, and
    ``elapsed_s``: the seconds spent on each row, an equal share of its batch's.
    Rows with unusable features get NULL.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part, begun = batch.slice(start, CHUNK_ROWS), time.perf_counter()
                feats, usable = fixed_matrix(part.column(features), frames, layer.features)
                z = layer.logits(feats)
                cols = [part.column(k) for k in keep]
                names = list(keep)
                if with_top:
                    top = np.argmax(z[:, skip:, :], axis=2).astype(np.int32)
                    cols.append(fixed_list_array(top, usable, pa.int32()))
                    names.append("top_ids")
                if with_scores:
                    p = softmax(z).astype(np.float32)
                    cols.append(fixed_list_array(p, usable, pa.float32()))
                    names.append("scores")
                if with_time:
                    share = (time.perf_counter() - begun) / part.num_rows
                    cols.append(pa.array(np.full(part.num_rows, share), mask=~usable))
                    names.append("elapsed_s")
                yield pa.RecordBatch.from_arrays(cols, names=names)

    fields = [df.schema[k] for k in keep]
    if with_top:
        fields.append(T.StructField("top_ids", T.ArrayType(T.IntegerType())))
    if with_scores:
        fields.append(T.StructField("scores", T.ArrayType(T.ArrayType(T.FloatType()))))
    if with_time:
        fields.append(T.StructField("elapsed_s", T.DoubleType()))
    cols = list(dict.fromkeys(keep + [features]))
    return df.select(*cols).mapInArrow(run, T.StructType(fields))


GRADIENT_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("n_infeasible", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("grad", T.ArrayType(T.DoubleType())),
])


def partition_gradients(df: DataFrame, layer: OutputLayer, features: str = "features",
                        label_ids: str = "label_ids", frames: int = FRAMES,
                        skip: int = SKIP_FRAMES, blank: int = PLATE_BLANK,
                        with_grad: bool = True) -> DataFrame:
    """One row per partition: row count, summed CTC loss and summed gradient.

    The gradient is taken with respect to ``[bias | weights]`` flattened
    class by class (``classes * (1 + features)`` values). Rows whose
    probability is 0 are counted in ``n_infeasible`` and left out of the sums.
    """
    C, Fdim = layer.classes, layer.features

    def run(batches):
        n = bad = 0
        loss_sum = 0.0
        g_bias = np.zeros(C)
        g_w = np.zeros((C, Fdim))
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                feats, usable = fixed_matrix(part.column(features), frames, Fdim)
                ids_list = part.column(label_ids).to_pylist()
                for _, rows in _group_by_length(ids_list).items():
                    rows = [r for r in rows if usable[r]]
                    if not rows:
                        continue
                    f = feats[rows]
                    y = softmax(layer.logits(f))
                    labels = np.array([ids_list[r] for r in rows], dtype=np.int64).reshape(len(rows), -1)
                    if with_grad:
                        nll, g, ok = ctc_loss_and_grad(y[:, skip:, :], labels, blank)
                        g_bias += g.sum(axis=(0, 1))
                        g_w += np.einsum("ntc,ntf->cf", g, f[:, skip:, :])
                    else:
                        nll = ctc_neg_log_likelihood(y[:, skip:, :], labels, blank)
                        ok = np.isfinite(nll)
                    n += int(ok.sum())
                    bad += int((~ok).sum())
                    loss_sum += float(nll[ok].sum())
        grad = np.concatenate([g_bias[:, None], g_w], axis=1).reshape(-1) if with_grad else np.zeros(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([n], pa.int64()), pa.array([bad], pa.int64()), pa.array([loss_sum]),
             list_array([grad], pa.float64())],
            names=["n", "n_infeasible", "loss_sum", "grad"])

    return df.select(features, label_ids).mapInArrow(run, GRADIENT_SCHEMA)


def mean_loss_and_gradient(df: DataFrame, layer: OutputLayer, with_grad: bool = True):
    """Mean CTC loss over all rows and its gradient, summed across partitions.

    Per-partition sums are combined with a distributed sum over gradient
    positions, so only the final ``classes * (1 + features)`` numbers reach
    the driver.
    """
    parts = partition_gradients(df, layer, with_grad=with_grad)
    if with_grad:
        summed = (parts.select("n", "loss_sum", F.posexplode("grad").alias("pos", "g"))
                  .groupBy("pos").agg(F.sum("g").alias("g"), F.sum("n").alias("n"),
                                      F.sum("loss_sum").alias("loss_sum"))
                  .collect())
        if not summed:
            return float("nan"), None, 0
        size = layer.classes * (1 + layer.features)
        grad = np.zeros(size)
        for r in summed:
            grad[r["pos"]] = r["g"]
        n = summed[0]["n"]
        loss_sum = summed[0]["loss_sum"]
    else:
        tot = parts.agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum")).collect()[0]
        n, loss_sum, grad = tot["n"] or 0, tot["loss_sum"] or 0.0, None
    if not n:
        return float("nan"), None, 0
    return loss_sum / n, (grad / n if grad is not None else None), n


def layer_table(spark: SparkSession, layer: OutputLayer) -> DataFrame:
    """The output layer as rows ``class_id, bias, weights``."""
    schema = T.StructType([T.StructField("class_id", T.IntegerType()),
                           T.StructField("bias", T.FloatType()),
                           T.StructField("weights", T.ArrayType(T.FloatType()))])
    return spark.createDataFrame(layer.to_rows(), schema)

