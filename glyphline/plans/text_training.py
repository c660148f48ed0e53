"""Training the short-text network's output layer in mini-batches.

One epoch is one Spark job. Every task starts from the same weights, takes its
own steps over its share of the samples, one for each batch, and returns the
weights it ends with; their mean, weighted by samples, starts the next epoch
(local SGD). The data is thus read once an epoch, however many steps that is, and
tasks wait for each other only between epochs. Steps follow Adam (Kingma and Ba,
2015).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.config import FRAMES, SKIP_FRAMES, TRAIN_BATCH
from glyphline.functions import labels as L
from glyphline.operators.arrow_util import fixed_matrix
from glyphline.operators.ctc_math import ctc_loss_and_grad, ctc_neg_log_likelihood, softmax
from glyphline.operators.frames import OutputLayer, output_layers
from glyphline.plans.image_files import stored_alphabet
from glyphline.plans.stored_networks import photo_labels
from glyphline.plans.training import from_theta, to_theta
from glyphline.session import new_state_dir
from glyphline.sources.tables import TEXT_FEATURES, TEXT_HEAD_WEIGHTS, read_table

RATE = 0.01
#: A task gets this many batches at least, so that means are not taken over weights that hardly moved.
BATCHES_PER_TASK = 8


class Adam:
    """Adam's running means over a flat parameter vector."""

    def __init__(self, size: int, rate: float = RATE, mean: float = 0.9, square: float = 0.999, eps: float = 1e-8):
        self.rate, self.decays, self.eps = rate, (mean, square), eps
        self.means, self.steps = np.zeros((2, size)), 0

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.steps += 1
        scaled = []
        for k, value in enumerate((grad, grad ** 2)):
            self.means[k] += (1 - self.decays[k]) * (value - self.means[k])
            scaled.append(self.means[k] / (1 - self.decays[k] ** self.steps))
        return theta - self.rate * scaled[0] / (np.sqrt(scaled[1]) + self.eps)


def text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, features, label_ids`` of every photo the network can learn from or be tested on, once each."""
    labels = photo_labels(spark, data_dir).withColumn("label_ids", L.encode_ids("label", stored_alphabet(spark, data_dir)))
    features = read_table(spark, data_dir, TEXT_FEATURES).where("features IS NOT NULL").dropDuplicates(["photo_id"])
    return features.join(labels.where("label_ids IS NOT NULL"), "photo_id").select("split", "features", "label_ids")


def _batches(batches, size: int, batch_size: int, shuffle: np.random.Generator | None = None):
    """Features and label ids, ``batch_size`` rows at a time; labels all have the same length."""
    for batch in batches:
        order = np.arange(batch.num_rows) if shuffle is None else shuffle.permutation(batch.num_rows)
        for at in range(0, len(order), batch_size):
            part = batch.take(pa.array(order[at:at + batch_size]))
            matrix, usable = fixed_matrix(part.column("features"), FRAMES, size)
            if usable.any():
                yield matrix[usable], np.array(part.column("label_ids").to_pylist(), int)[usable]


def train_epoch(samples: DataFrame, layer: OutputLayer, batch_size: int, epoch: int, rate: float) -> tuple[OutputLayer, float]:
    """The mean of all tasks' weights after one epoch, and the mean loss met on the way."""
    theta, classes, size = to_theta(layer), layer.classes, layer.features

    def run(batches):
        from pyspark import TaskContext
        own, adam, n, total = theta.copy(), Adam(theta.size, rate), 0, 0.0
        shuffle = np.random.default_rng([epoch, TaskContext.get().partitionId()])
        for features, labels in _batches(batches, size, batch_size, shuffle):
            y = softmax(from_theta(own, classes).logits(features))
            loss, slope, ok = ctc_loss_and_grad(y[:, SKIP_FRAMES:], labels, classes - 1)
            if not ok.any():
                continue
            slope, used = slope.reshape(-1, classes), features[:, SKIP_FRAMES:].reshape(-1, size)
            grad = np.concatenate([slope.sum(0)[:, None], slope.T @ used], axis=1).ravel() / ok.sum()
            own = adam.step(own, grad)
            n, total = n + int(ok.sum()), total + float(loss[ok].sum())
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "loss": [total], "theta": [own]})

    ends = samples.mapInArrow(run, "n long, loss double, theta array<double>")
    # Every place of the weights is summed over the tasks by Spark; only the sums reach the driver.
    sums = (ends.select("n", "loss", F.posexplode("theta").alias("place", "value")).groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"), F.sum(F.col("n") * F.col("value")).alias("value"))
            .orderBy("place").toArrow())
    if not len(sums):
        return layer, math.nan
    n = sums["n"].to_numpy()
    return from_theta(sums["value"].to_numpy() / n, classes), sums["loss"][0].as_py() / int(n[0])


def mean_loss(samples: DataFrame, layer: OutputLayer) -> float:
    """Mean CTC loss of all samples that have one; NaN without any."""
    def run(batches):
        n, total = 0, 0.0
        for features, labels in _batches(batches, layer.features, 64):
            loss = ctc_neg_log_likelihood(softmax(layer.logits(features))[:, SKIP_FRAMES:], labels, layer.classes - 1)
            n, total = n + int(np.isfinite(loss).sum()), total + float(loss[np.isfinite(loss)].sum())
        yield pa.RecordBatch.from_pydict({"n": [n], "loss": [total]})

    n, total = samples.mapInArrow(run, "n long, loss double").agg(F.sum("n"), F.sum("loss")).first()
    return total / n if n else math.nan


def _weights(spark: SparkSession, layer: OutputLayer) -> DataFrame:
    rows = [(c, float(layer.bias[c]), layer.weights[c].tolist()) for c in range(layer.classes)]
    return spark.createDataFrame(rows, "class_id long, bias float, weights array<float>")


def train_text_recognizer(spark: SparkSession, data_dir: str, init: str | None = None, epochs: int = 30,
                          batch_size: int = TRAIN_BATCH, rate: float = RATE, out_dir: str | None = None) -> DataFrame:
    """Train the short-text output layer on the text photos; returns the final weights per class.

    Starts from the weight file ``init`` (the first by name by default; a missing
    one raises ``ValueError``). After every epoch the weights are saved under
    ``out_dir`` as ``text_rec--<epoch>--<test loss>``, and at the end ``history``
    has each epoch's mean training and test loss. The training loss is the one met
    while training, before each step. Without training samples the weights stay as
    they are.
    """
    layers = output_layers(read_table(spark, data_dir, TEXT_HEAD_WEIGHTS), "checkpoint_name")
    if not layers or (init is not None and init not in layers):
        raise ValueError(f"no text weight file {init or 'at all'}")
    layer = layers[init or min(layers)]
    out_dir = out_dir or new_state_dir(spark, "text-training")
    stored = new_state_dir(spark, "text-samples")
    samples = text_samples(spark, data_dir)
    samples.write.partitionBy("split").parquet(stored)
    samples = spark.read.schema(samples.schema).parquet(stored)
    n = samples.where("split = 'train'").count()
    tasks = max(1, min(spark.sparkContext.defaultParallelism, n // (batch_size * BATCHES_PER_TASK)))
    train, test = samples.where("split = 'train'").coalesce(tasks), samples.where("split = 'test'")
    history = []
    for epoch in range(1, epochs + 1) if n else ():
        layer, train_loss = train_epoch(train, layer, batch_size, epoch, rate / math.sqrt(epoch))
        test_loss = mean_loss(test, layer)
        history.append((epoch, train_loss, test_loss))
        _weights(spark, layer).coalesce(1).write.parquet(f"{out_dir}/text_rec--{epoch:02d}--{test_loss:.3f}")
    spark.createDataFrame(history, "epoch int, train_loss double, test_loss double").write.parquet(f"{out_dir}/history")
    return _weights(spark, layer)
