"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores are exact inner products of whole-number vectors. Components are shifted
so that none is negative, and those of several rows share one wide integer, each
in a field of bits that its sum cannot leave. One multiplication per anchor
component then serves all of these rows, and the fields hold their scores. The
wide integers stay under 2**53, so doubles carry them exactly and the matrix
library can multiply them.

Anchors and rows meet in blocks: each task scores one block of anchors against
one block of rows, and passes on only each anchor's best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.tables import saved
from glyphline.llm.vector_codes import code_matrix, component_range, whole_components

ROW_BLOCK = 1 << 17
ANCHOR_BLOCK = 1 << 16
LEAST_ROW_BLOCKS = 32  # so that small tables, too, keep many tasks busy
TILE = (256, 4096)  # anchors and rows scored at once
NONE = np.iinfo(np.int64).min


class Fields:
    """How whole numbers from ``low`` to ``high`` share wide integers when ``size`` products are added up."""

    def __init__(self, size: int, low: int, high: int):
        self.size, self.low = size, low
        self.bits = max(1, (size * (high - low) ** 2).bit_length())
        self.count = 53 // self.bits
        if self.bits > 44:
            raise ValueError(f"components from {low} to {high} are too large for exact scores of {size} products")

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Rows of ``codes``, ``count`` at a time, as one row of wide integers."""
        wide = np.zeros((ceil(len(codes) / self.count), self.size))
        for field in range(self.count):
            part = codes[field::self.count]
            wide[:len(part)] += (part - self.low) * 2.0 ** (field * self.bits)
        return wide

    def scores(self, anchors: np.ndarray, wide: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner products of all anchors with the packed rows, whose components add up to ``sums``."""
        product = ((anchors - self.low).astype(float) @ wide.T).astype(np.int64)
        out = np.empty((len(anchors), wide.shape[0] * self.count), np.int64)
        for field in range(self.count):
            out[:, field::self.count] = (product >> (field * self.bits)) & ((1 << self.bits) - 1)
        # (a - low)(x - low) summed, less what the shift has added
        return out[:, :len(sums)] + (self.low * (anchors.sum(1)[:, None] + sums) - self.size * self.low ** 2)


def _tiles(fields: Fields, anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Places of anchors and rows, and their sort keys: by score, then the earlier row first."""
    last = len(rows) - 1
    for at in range(0, len(rows), TILE[1]):
        part = rows[at:at + TILE[1]]
        wide, sums, order = fields.pack(part), part.sum(1), last - np.arange(at, at + len(part))
        for a in range(0, len(anchors), TILE[0]):
            score = fields.scores(anchors[a:a + TILE[0]], wide, sums)
            yield slice(a, a + len(score)), slice(at, at + len(part)), (score << last.bit_length()) + order


def _best(keys: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` greatest of every row."""
    return np.partition(keys, -n, axis=-1)[..., -n:] if keys.shape[-1] > n else keys


def _positives(fields: Fields, n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For blocks of rows and anchors: each anchor's ``n`` best rows of its own label."""
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels, codes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), code_matrix(rows["codes"], fields.size)
        own, label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        theirs = code_matrix(anchors["codes"], fields.size)
        found = []
        for value in np.unique(label) if len(rows) else []:
            of, among = np.flatnonzero(label == value), np.flatnonzero(labels == value)
            best = np.full((len(of), n), NONE)
            for a, r, keys in _tiles(fields, theirs[of], codes[among]):
                keys[own[of[a]][:, None] == ids[among[r]]] = NONE
                best[a] = _best(np.concatenate([best[a], keys], axis=1), n)
            at, _ = np.nonzero(best != NONE)
            keys, shift = best[best != NONE], max(len(among) - 1, 0).bit_length()
            found.append((own[of[at]], ids[among[len(among) - 1 - (keys & ((1 << shift) - 1))]], keys >> shift))
        anchor, row, score = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor_id": anchor, "positive_id": row, "positive_score": score})
    return find


def _negatives(fields: Fields, n: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For blocks of rows and anchors: the ``n`` best rows of other labels within each positive's limits."""
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels, codes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), code_matrix(rows["codes"], fields.size)
        own, label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        held = positives.value_lengths().to_numpy(zero_copy_only=False)
        most = int(held.max(initial=0))
        place = np.arange(most) < held[:, None]
        positive, score = np.zeros((2, len(own), most), np.int64)
        positive[place], score[place] = (positives.flatten().field(k).to_numpy() for k in range(2))
        shift = max(len(rows) - 1, 0).bit_length()
        ceiling = (((high * score) // 100 + 1) << shift) - 1  # the greatest key of an allowed score
        floor = -((-low * score) // 100) << shift
        best = np.full((len(own), most, n), NONE)
        for a, r, keys in _tiles(fields, code_matrix(anchors["codes"], fields.size), codes) if len(rows) else []:
            keys[label[a][:, None] == labels[r]] = NONE
            keys.sort(axis=1)
            upto = np.stack([np.searchsorted(k, c, "right") for k, c in zip(keys, ceiling[a], strict=True)])
            for back in range(1, min(n, keys.shape[1]) + 1):
                key = np.take_along_axis(keys, np.maximum(upto - back, 0), axis=1)
                key[(upto < back) | (key < floor[a]) | ~place[a]] = NONE
                # the new key takes the place of the least one kept, if it is greater
                least = best[a].argmin(axis=2)[..., None]
                kept = np.take_along_axis(best[a], least, axis=2)
                np.put_along_axis(best[a], least, np.maximum(kept, key[..., None]), axis=2)
        anchor, which, _ = np.nonzero(best != NONE)
        keys = best[best != NONE]
        return pa.table({"anchor_id": own[anchor], "positive_id": positive[anchor, which],
                         "positive_score": score[anchor, which],
                         "negative_id": ids[len(rows) - 1 - (keys & ((1 << shift) - 1))], "negative_score": keys >> shift})
    return find


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` in the allowed range.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors among them. Positives are the rows of the anchor's label with the
    highest scores; negatives are rows of other labels that score from ``low`` to
    ``high`` percent of the positive. Ties go to the smaller ``vec_id``.

    Rows take no part where ``vec_id``, ``label``, the vector or a component is
    NULL, or a component is not finite. Rows with the same ``vec_id`` count once,
    with the smallest label and vector. Shorter vectors count as ending in zeros.
    Further columns are ignored, and an empty table gives no rows. Components so
    large that scores would not be exact are refused with an error.
    """
    codes = whole_components(F.col("embedding"))
    rows = saved(vectors.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"))
                                .alias("row"), is_anchor.alias("is_anchor"))
                 .where("vec_id IS NOT NULL AND row.label IS NOT NULL AND row.codes IS NOT NULL")
                 .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                 .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                 .select("vec_id", "row.*", "is_anchor"), "vector-codes")
    n, size, least, greatest = component_range(rows)
    fields = Fields(size, min(least, 0), max(greatest, 0))
    rows = rows.withColumn("codes", F.col("codes").cast("array<int>"))
    anchors = rows.where("is_anchor")
    row_blocks = max(LEAST_ROW_BLOCKS, ceil(n / ROW_BLOCK))
    anchor_blocks = max(1, ceil(anchors.count() / ANCHOR_BLOCK))

    def met(anchors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``work`` on every block of rows with every block of anchors."""
        def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
            # Both sides need the same type of number: equal numbers of different types go to different tasks.
            return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
        left = dealt(rows.drop("is_anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks)
        right = dealt(anchors.drop("is_anchor"), "anchor_block", anchor_blocks, "row_block", row_blocks)
        return left.groupBy("row_block", "anchor_block").cogroup(
            right.groupBy("row_block", "anchor_block")).applyInArrow(work, schema)

    def first(df: DataFrame, keys: list[str], score: str, row: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    best = first(met(anchors, _positives(fields, positives), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    chosen = saved(anchors.join(lists, "vec_id"), "anchors")
    found = met(chosen, _negatives(fields, negatives, low, high),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
