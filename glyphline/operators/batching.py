"""Seeded epoch orders and fixed-size training batches.

Each epoch orders the samples by the hex MD5 of ``seed:epoch:sample_id``
(ties by sample_id), which any engine reproduces and which does not depend on
how the data is partitioned. The global position within an epoch is computed
without a single-partition sort: rows are bucketed by a prefix of the key,
the small table of bucket sizes is turned into running offsets, and each
row's position is its bucket offset plus its rank within the bucket. MD5 is
uniform, so buckets stay balanced however skewed the samples are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the key used to bucket rows; 16**3 = 4096 buckets per epoch.
BUCKET_DIGITS = 3


def order_key(seed: int, epoch: F.Column, sample_id: F.Column) -> F.Column:
    """Lowercase hex MD5 of ``seed:epoch:sample_id``: the sort key of one epoch."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), epoch.cast("string"), sample_id.cast("string")))


def epoch_positions(samples: DataFrame, seed: int = 0, epochs: int = 1,
                    sample_id: str = "sample_id", bucket_digits: int = BUCKET_DIGITS) -> DataFrame:
    """Every sample once per epoch with its 0-based position ``pos``.

    ``samples`` must hold each ``sample_id`` once. Adds ``epoch`` and ``pos``
    (and keeps every other column). Each epoch is cut into
    ``16 ** bucket_digits`` equal-odds buckets; raise the digits when one
    bucket (samples / 16 ** digits rows) would be too large for one task.
    The offsets table has ``epochs * 16 ** bucket_digits`` rows.
    """
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    rows = (samples.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .withColumn("_key", order_key(seed, F.col("epoch"), F.col(sample_id)))
            .withColumn("_bucket", F.substring("_key", 1, bucket_digits)))
    sizes = rows.groupBy("epoch", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy("epoch").orderBy("_bucket")
                         .rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("epoch", "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("epoch", "_bucket").orderBy("_key", sample_id)
    return (rows.join(offsets, ["epoch", "_bucket"])
            .withColumn("pos", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_key", "_bucket", "_offset"))


def assemble(positioned: DataFrame, batch_size: int, items: list[str],
             drop_last: bool = True) -> DataFrame:
    """Pack positioned samples into batches of ``batch_size`` consecutive positions.

    Returns ``epoch, batch_id, n_items`` and, for each column in ``items``, an
    array of its values in position order. Each group holds at most
    ``batch_size`` rows, so no group can grow with the data.
    """
    packed = (positioned.withColumn("batch_id", F.floor(F.col("pos") / batch_size).cast("bigint"))
              .groupBy("epoch", "batch_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", *items))).alias("_items")))
    out = packed.select("epoch", "batch_id", F.size("_items").cast("int").alias("n_items"),
                        *[F.col("_items")[c].alias(c) for c in items])
    if drop_last:
        out = out.filter(F.col("n_items") == batch_size)
    return out
