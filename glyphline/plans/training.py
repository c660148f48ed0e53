"""Training the recogniser's output layer with the CTC loss.

The network's body is fixed; its last layer maps 16 frame features to 42
class scores. Training runs full-batch Adadelta (Zeiler, 2012) with rate 1,
rho 0.95 and epsilon 1e-6. Each step is one Spark job: the current weights
(42 x 17 numbers) travel to the tasks inside the closure, every partition
returns one row of summed loss and gradient, a distributed sum over the 714
gradient positions combines them, and only that sum reaches the driver,
which applies the update. The training rows are cached once and reread from
memory (or local disk) by every step.

Checkpoints are Parquet folders ``epoch=<n>`` holding one row per class with
its weights, the optimiser's accumulators and the losses of every epoch since
the checkpoint before it; a stopped run resumes from the latest complete one.
An epoch's train loss is measured on the weights it starts with, as part of the
step, and its test loss on the weights it ends with.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.operators.frames import OutputLayer, layer_table, load_output_layer, mean_loss_and_gradient
from glyphline.plans.features import training_samples, warm_start_checkpoint
from glyphline.session import new_state_dir
from glyphline.sources.tables import HEAD_WEIGHTS, read_table
from glyphline.sources.versioned import complete_children

RATE, RHO, EPSILON = 1.0, 0.95, 1e-6

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("bias", T.FloatType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("acc_grad", T.ArrayType(T.DoubleType())),
    T.StructField("acc_update", T.ArrayType(T.DoubleType())),
    T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("losses", T.ArrayType(T.StructType([
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("test_loss", T.DoubleType()),
    ]))),
])


class Adadelta:
    """Adadelta state over a flat parameter vector."""

    def __init__(self, size: int, rate: float = RATE, rho: float = RHO, eps: float = EPSILON):
        self.rate, self.rho, self.eps = rate, rho, eps
        self.acc_grad = np.zeros(size)
        self.acc_update = np.zeros(size)

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.acc_grad = self.rho * self.acc_grad + (1 - self.rho) * grad ** 2
        update = grad * np.sqrt(self.acc_update + self.eps) / np.sqrt(self.acc_grad + self.eps)
        self.acc_update = self.rho * self.acc_update + (1 - self.rho) * update ** 2
        return theta - self.rate * update


def to_theta(layer: OutputLayer) -> np.ndarray:
    """The layer as one flat vector, class by class: bias, then its weights."""
    return np.concatenate([layer.bias[:, None], layer.weights], axis=1).reshape(-1)


def from_theta(theta: np.ndarray, classes: int) -> OutputLayer:
    """The inverse of ``to_theta``."""
    m = theta.reshape(classes, -1)
    return OutputLayer(m[:, 0].copy(), m[:, 1:].copy())


def _rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    rows = training_samples(spark, data_dir, split).select("features", "label_ids")
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _init_layer(spark: SparkSession, data_dir: str, init: int | None) -> OutputLayer:
    if init is None:
        init = warm_start_checkpoint(spark, data_dir)
    return load_output_layer(read_table(spark, data_dir, HEAD_WEIGHTS), init)


def ctc_head_full_batch_steps(spark: SparkSession, data_dir: str, init: int | None = None,
                              steps: int = 5) -> DataFrame:
    """Mean training loss after each of ``steps`` full-batch Adadelta steps (step 0 = start)."""
    layer = _init_layer(spark, data_dir, init)
    rows = _rows(spark, data_dir, "train")
    try:
        opt = Adadelta(to_theta(layer).size)
        theta = to_theta(layer)
        history = []
        for s in range(steps + 1):
            loss, grad, _ = mean_loss_and_gradient(rows, from_theta(theta, layer.classes), with_grad=s < steps)
            history.append((s, float(loss)))
            if s < steps and grad is not None:
                theta = opt.step(theta, grad)
    finally:
        rows.unpersist()
    return spark.createDataFrame(history, "step INT, mean_loss DOUBLE")


def _saved_epochs(spark: SparkSession, out_dir: str) -> list[int]:
    return complete_children(spark, out_dir, "epoch=")


def _save(spark: SparkSession, out_dir: str, epoch: int, theta: np.ndarray, opt: Adadelta,
          classes: int, losses: list[tuple[int, float, float]]) -> None:
    layer = from_theta(theta, classes)
    per = theta.size // classes
    known = [(e, *(None if math.isnan(x) else float(x) for x in pair)) for e, *pair in losses]
    rows = [(c, float(layer.bias[c]), [float(x) for x in layer.weights[c]],
             opt.acc_grad[c * per:(c + 1) * per].tolist(), opt.acc_update[c * per:(c + 1) * per].tolist(),
             theta[c * per:(c + 1) * per].tolist(), known)
            for c in range(classes)]
    spark.createDataFrame(rows, CHECKPOINT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir}/epoch={epoch}")


def _load(spark: SparkSession, out_dir: str, epoch: int, opt: Adadelta) -> np.ndarray:
    rows = sorted(spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{out_dir}/epoch={epoch}").collect(),
                  key=lambda r: r["class_id"])
    opt.acc_grad = np.concatenate([r["acc_grad"] for r in rows])
    opt.acc_update = np.concatenate([r["acc_update"] for r in rows])
    return np.concatenate([r["theta"] for r in rows])


def history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mean train and test loss of every epoch up to the latest checkpoint."""
    return (spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{out_dir}/epoch=*")
            .filter(F.col("class_id") == 0).select(F.inline("losses"))
            .groupBy("epoch").agg(F.first("train_loss").alias("train_loss"),
                                  F.first("test_loss").alias("test_loss")))


def _fit(spark: SparkSession, data_dir: str, init: int | None, epochs: int, save_every: int,
         out_dir: str, patience: int | None = None, min_delta: float = 0.0):
    """Shared loop of plain and early-stopped training.

    Returns (final weights, classes, epoch at which training stopped early or None,
    epoch with the lowest test loss).
    """
    layer = _init_layer(spark, data_dir, init)
    classes = layer.classes
    opt = Adadelta(to_theta(layer).size)
    theta = to_theta(layer)
    saved = [e for e in _saved_epochs(spark, out_dir) if e <= epochs]
    start = 1
    if saved:
        theta = _load(spark, out_dir, saved[-1], opt)
        start = saved[-1] + 1
    train, test = _rows(spark, data_dir, "train"), _rows(spark, data_dir, "test")
    best, best_epoch, stale = math.inf, 0, 0
    if patience is not None and saved:
        for r in history(spark, out_dir).orderBy("epoch").collect():
            if r["test_loss"] is not None and r["test_loss"] < best - min_delta:
                best, best_epoch = r["test_loss"], r["epoch"]
        stale = saved[-1] - best_epoch
    stopped, losses = None, []
    try:
        for epoch in range(start, epochs + 1):
            if patience is not None and stale >= patience:
                stopped = epoch - 1
                break
            loss, grad, _ = mean_loss_and_gradient(train, from_theta(theta, classes))
            if grad is None:
                raise ValueError("no trainable rows")
            theta = opt.step(theta, grad)
            test_loss, _, _ = mean_loss_and_gradient(test, from_theta(theta, classes), with_grad=False)
            losses.append((epoch, loss, test_loss))
            if patience is not None:
                if test_loss < best - min_delta:
                    best, best_epoch, stale = test_loss, epoch, 0
                else:
                    stale += 1
            if epoch % save_every == 0 or epoch == epochs or (patience is not None and stale >= patience):
                _save(spark, out_dir, epoch, theta, opt, classes, losses)
                losses = []
    finally:
        train.unpersist()
        test.unpersist()
    return theta, classes, stopped, best_epoch


def train_ctc_head(spark: SparkSession, data_dir: str, init: int | None = None, epochs: int = 30,
                   save_every: int = 1, out_dir: str | None = None) -> DataFrame:
    """Train the output layer from a warm start; returns the final weights per class.

    Weights and optimiser state are saved every ``save_every`` epochs under
    ``out_dir``, with the mean train and test loss of every epoch (see
    ``history``); rerunning with the same ``out_dir`` resumes after the latest
    saved epoch.
    """
    out_dir = out_dir or new_state_dir(spark, "train-head")
    theta, classes, _, _ = _fit(spark, data_dir, init, epochs, save_every, out_dir)
    return layer_table(spark, from_theta(theta, classes))


def early_stopped_training(spark: SparkSession, data_dir: str, init: int | None = None,
                           max_epochs: int = 30, patience: int = 3, min_delta: float = 0.0,
                           out_dir: str | None = None) -> DataFrame:
    """Train until the test loss has not improved for ``patience`` epochs.

    Every epoch is saved, so an interrupted run resumes from its latest
    epoch with its best-so-far bookkeeping rebuilt from the saved losses.
    Returns the loss history with the epoch whose weights are kept marked.
    """
    out_dir = out_dir or new_state_dir(spark, "early-stopped")
    _, _, _, best_epoch = _fit(spark, data_dir, init, max_epochs, 1, out_dir, patience, min_delta)
    return history(spark, out_dir).withColumn("kept", F.col("epoch") == F.lit(best_epoch))
