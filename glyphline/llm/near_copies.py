"""Near copies by word shingles: HyperMinHash sketches find candidates, full shingle sets confirm them.

A sketch splits a document's shingle hashes into buckets and keeps of each
bucket's smallest hash its number of leading zeros and the ten bits that follow.
Bands of four such registers bring similar documents together. A Jaccard
estimate, corrected for registers that agree by chance, then joins them into
neighbourhoods, and inside a neighbourhood every pair is compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.llm.components import connected_components
from glyphline.llm.tables import saved, sifted, without_ids
from glyphline.llm.text_codes import mix, row_numbers, text_slices, word_codes

REGISTERS = 128
BAND = 4  # registers; two documents of similarity 0.8 share no band of 32 once in 20 million pairs
MANTISSA = 10  # bits
CODE = 48  # bits of a shingle's hash that are kept: 7 for the register, the rest for its value
_VALUE = CODE - 7
#: Estimated similarity from which documents share a neighbourhood, far enough below any limit of interest.
NEIGHBOURS = 0.5
#: Documents compared in one go. Larger neighbourhoods are compared block by block.
BLOCK = 512


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending, as 48-bit hashes, and their bounds.

    A shingle is ``width`` words in a row; a shorter text with words is one shingle.
    """
    words, bounds = word_codes(texts)
    n = np.diff(bounds)
    row = row_numbers(bounds)
    place = np.arange(len(words)) - bounds[:-1][row]
    value = np.zeros(len(words), np.uint64)
    for i in range(width):
        part = np.zeros(len(words), np.uint64)
        part[:max(0, len(words) - i)] = words[i:]
        part[place + i >= n[row]] = 0  # past the end of the text
        value = mix(value + part + np.uint64(i + 1))
    starts = (place + width <= n[row]) | (place == 0)
    keyed = np.sort((row[starts].astype(np.uint64) << np.uint64(CODE)) | (value[starts] >> np.uint64(64 - CODE)))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
    codes = keyed & np.uint64((1 << CODE) - 1)
    return codes, np.searchsorted(keyed >> np.uint64(CODE), np.arange(len(n) + 1, dtype=np.uint64))


def sketches(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers (leading zeros, then mantissa) per set; an empty set's are all 65535."""
    row = row_numbers(bounds)
    register = (codes >> np.uint64(_VALUE)).astype(np.int64)
    cell = row * REGISTERS + register
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else cell
    part, exponent = np.frexp((codes[first] & np.uint64((1 << _VALUE) - 1)).astype(np.float64))
    mantissa = np.where(part > 0, (part * 2 - 1) * (1 << MANTISSA), 0)
    out = np.full((len(bounds) - 1, REGISTERS), 65535, np.uint16)
    out.reshape(-1)[cell[first]] = ((_VALUE - exponent) << MANTISSA) + mantissa.astype(np.int64)
    # An empty register borrows from others, tried in an order of its own that is the same for all sets.
    given, order = out.copy(), np.random.default_rng(1)
    for _ in range(40 * REGISTERS):
        rows = np.flatnonzero((out == 65535).any(axis=1) & (np.diff(bounds) > 0))
        lender = order.integers(0, REGISTERS, REGISTERS)
        if not len(rows):
            break
        out[rows] = np.where(out[rows] == 65535, given[rows][:, lender], out[rows])
    return out


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How often registers of two sets without a common shingle agree, by the sets' sizes."""
    a, b = (np.maximum(np.asarray(n, float)[:, None] / REGISTERS, 1 / REGISTERS) for n in (n_a, n_b))
    upper = 2.0 ** -np.arange(_VALUE)
    return ((np.exp(-(a + b) * upper / 2) - np.exp(-(a + b) * upper)) * upper / 2 ** (MANTISSA + 1)
            ).sum(axis=1) * (a * b / (a + b))[:, 0]


@F.pandas_udf(T.DoubleType())
def estimated_similarity(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    """Jaccard similarity of two sets from their sketches and sizes."""
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    chance = chance_agreement(n_a, n_b)
    return pd.Series(((left == right).mean(axis=1) - chance) / (1 - chance))


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``n_shingles``, ``content`` (a digest of its set) and ``registers``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            codes, bounds = shingle_sets(part.column("text"), width)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(s)))]) for s in (1, 1 << 50)]
            digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array(np.diff(bounds)),
                "content": pa.array([x.tobytes() for x in digest], pa.binary()),
                "registers": pa.array([x.tobytes() for x in sketches(codes, bounds)], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, content binary, registers binary")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """Sets that may be similar: ``node`` and ``component`` from ``id, n_shingles, registers``.

    In each band's bucket all members are compared with the smallest id only, so
    a bucket of any size costs its own size.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND))))
    buckets = sets.select("id", F.explode(bands).alias("bucket"))
    heads = (buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    pairs = buckets.join(heads, "bucket").where("id <> head").select("id", "head").distinct()
    other = sets.select(F.col("id").alias("head"), F.col("n_shingles").alias("n_head"),
                        F.col("registers").alias("registers_head"))
    alike = pairs.join(sets, "id").join(other, "head").where(
        estimated_similarity("registers", "registers_head", "n_shingles", "n_head") >= NEIGHBOURS)
    return connected_components(alike.select(F.col("id").alias("a"), F.col("head").alias("b")))


def common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many codes each set of ``a`` shares with each set of ``b``."""
    out = np.zeros((len(a), len(b)), np.int64)
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(flat_a, flat_b)
    sides = []
    for sets, flat in ((a, flat_a), (b, flat_b)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, flat), max(0, len(shared) - 1))
        known = shared[at] == flat if len(shared) else np.zeros(len(flat), bool)
        order = np.argsort(at[known], kind="stable")
        sides.append((row[known][order], at[known][order]))
    for start in range(0, len(shared), 4096):
        grids = []
        for (row, at), n in zip(sides, out.shape, strict=True):
            lo, hi = np.searchsorted(at, [start, start + 4096])
            grid = np.zeros((n, 4096), np.float32)
            grid[row[lo:hi], at[lo:hi] - start] = 1
            grids.append(grid)
        out += (grids[0] @ grids[1].T).astype(np.int64)
    return out


def linked_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect what full sets link, from ``id, component, shingles``.

    Two sets are linked if their common shingles make up ``percent`` of all theirs.
    A neighbourhood is cut into blocks, and every two blocks meet in one task, which
    returns at most one edge per set.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = (members.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "component", "shingles", "own", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))

    def link(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        edges: list[np.ndarray] = []
        if len(left) and len(right):
            common = common_shingles([sets[k] for k in left], [sets[k] for k in right])
            size = np.array([len(s) for s in sets])
            linked = 100 * common >= percent * (size[left][:, None] + size[right] - common)
            # Spread the smallest id over what is linked; what took it from another set is tied to that id.
            lowest = ids.copy()
            while True:
                top = np.iinfo(np.int64).max
                l2 = np.minimum(lowest[left], np.where(linked, lowest[right], top).min(axis=1))
                r2 = np.minimum(lowest[right], np.where(linked, l2[:, None], top).min(axis=0))
                if (l2 == lowest[left]).all() and (r2 == lowest[right]).all():
                    break
                lowest[left] = l2
                lowest[right] = np.minimum(lowest[right], r2)
            edges = [ids[lowest != ids], lowest[lowest != ids]]
        return pa.table({"a": edges[0], "b": edges[1]} if edges else {"a": [], "b": []},
                        schema=pa.schema({"a": pa.int64(), "b": pa.int64()}))

    return meets.groupBy("component", "i", "j").applyInArrow(link, "a long, b long")


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to. Texts without words, NULL among them, are
    linked with nothing. A document without an id belongs to the component of its
    exact copies, if any. ``doc_id`` is an integer.
    """
    rows = saved(sketched(docs, width), "sketches")
    # Equal sets are one node from here on.
    sets = saved(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").cast("long").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "sets")
    near = saved(neighbourhoods(sets.drop("content")), "neighbourhoods")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            codes, bounds = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("node"), "component": part.column("component"),
                "shingles": pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
                                     pa.binary())})

    maybe, _ = sifted(docs.select("doc_id", "text"), near.select("node"))
    members = saved(maybe.join(near, F.col("doc_id") == F.col("node"))
                    .select("node", "component", "text")
                    .mapInArrow(shingle, "id long, component long, shingles binary"), "members")
    linked = connected_components(linked_blocks(members, percent))
    named = (sets.select("content", "id").join(linked, F.col("id") == F.col("node"), "left")
             .select("content", F.coalesce("component", "id").alias("component_id")))
    return rows.select("doc_id", "n_shingles", "content").join(named, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, that come first in their component.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    copies = near_copy_groups(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return without_ids(docs, saved(copies, "copies"))
