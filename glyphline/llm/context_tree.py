"""Log-probabilities of texts under a context tree of bytes, beside a plain word model.

Context-tree weighting codes a byte as eight binary decisions, from its highest
bit down. Every decision has a tree over the preceding bytes with a
Krichevsky-Trofimov estimate at each context, and mixes the estimates of all
depths by how well each explains the counts. After training the mixture is fixed,
so every byte after every context has one value.

All contexts of all texts count, so the model grows with the corpus and lives in
a table. Contexts that share their nearest bytes are weighted together in one
task; only the few that are shorter than that go to the driver. Texts are scored in slices.
Every task has the values of the most frequent bytes and words; each slice is joined
with the others that it asks for, and its texts then pass by in small batches.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved
from glyphline.llm.text_codes import counted, sums, text_bytes, text_slices, word_codes

DEPTH = 5  # preceding bytes
NEAR = 3  # of these, what contexts share that are weighted in one task
END = 255  # closes a text, and stands for what precedes it; UTF-8 has no such byte
SLICE_TEXT = 1 << 25  # bytes of text that look up the model together
WORD = np.uint64(1 << 63)  # marks the hashes of words among the keys; all others are bytes with their contexts
FREQUENT = 1 << 20  # keys whose values go to every task, at most
FOREST = 1 << 17  # keys that are weighted at once, unless more share a near context


class Lookup:
    """Places of 64-bit keys, found for a whole array at once."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            # Of keys that fall on one slot, one stays and the others go to the next table, which is smaller.
            factor = np.uint64(0x9E3779B97F4A7C15 + 0x5851F42D4C957F2E * 2 * len(self.tables) & (1 << 64) - 1)
            bits = max(10, (4 * len(left)).bit_length())
            table, shift = np.full(1 << bits, -1, np.int32), np.uint64(64 - bits)
            slot = keys[left] * factor >> shift
            table[slot] = left
            self.tables.append((factor, shift, table))
            left = left[table[slot] != left]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, or -1."""
        out = np.full(len(wanted), -1, np.int32)
        rest = np.arange(len(wanted)) if len(self.keys) else np.zeros(0, np.int64)
        for factor, shift, table in self.tables:
            at = table[wanted[rest] * factor >> shift]
            hit = (at >= 0) & (self.keys[at] == wanted[rest])
            out[rest[hit]] = at[hit]
            rest = rest[~hit & (at >= 0)]
        return out


def byte_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text and its end, each below the :data:`DEPTH` bytes before it, and where each text's lie.

    The nearest byte is in the highest place, so contexts that end alike are neighbours in order.
    """
    raw, bounds = text_bytes(texts)
    row = np.arange(len(bounds) - 1)
    data = np.full(len(raw) + (DEPTH + 1) * len(row), END, np.uint8)
    data[np.arange(len(raw)) + np.repeat(row * (DEPTH + 1) + DEPTH, np.diff(bounds))] = raw
    keys = data.astype(np.uint64)
    for i in range(1, DEPTH + 1):
        keys[i:] |= data[:-i].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - i))
    scored = np.repeat(np.tile([False, True], len(row)),
                       np.stack([np.full(len(row), DEPTH), np.diff(bounds) + 1], axis=1).ravel())
    return keys[scored], bounds + np.arange(len(bounds))


def sliced(docs: DataFrame) -> DataFrame:
    """``doc_id, text, learnt`` with ``slice``: the number of a run of rows with about :data:`SLICE_TEXT` bytes."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, size = TaskContext.get().partitionId() << 32, 0
        for part in (p for b in batches for p in text_slices(b)):
            more = part.column("text").nbytes
            if size and size + more > SLICE_TEXT:
                at, size = at + 1, 0
            size += more
            yield part.append_column("slice", pa.array(np.full(part.num_rows, at)))

    rows = docs.select("doc_id", "text", F.coalesce("learnt", F.lit(False)).alias("learnt"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(number, f"doc_id {kind}, text string, learnt boolean, slice long")


def slice_counts(texts: DataFrame, known: Broadcast | None = None) -> DataFrame:
    """The distinct keys of every slice, and how often each occurs in its learnt texts: ``slice, key, n``.

    Keys in ``known``, if given, are left out.
    """
    def found(part: pa.RecordBatch, places: Lookup | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        learnt = part.column("learnt").to_numpy(zero_copy_only=False)
        grams, words = byte_keys(part.column("text")), word_codes(part.column("text"))
        for keys, bounds in (grams, (words[0] | WORD, words[1])):
            counts = np.repeat(learnt, np.diff(bounds))
            for flag in (True, False):
                key, n = counted(keys[counts == flag])
                new = places.find(key) < 0 if places else slice(None)
                yield key[new], n[new] * flag

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Lookup(known.value[0]) if known else None
        runs = (part.slice(start, end - start) for b in batches for part in text_slices(b)
                for start, end in _equal_runs(part.column("slice").to_numpy()))
        for of, parts in itertools.groupby(runs, lambda part: part.column("slice")[0].as_py()):
            kept: list = []
            for part in parts:
                kept += found(part, places)
                if len(kept) > 64:
                    kept = [_merged(kept)]
            key, n = _merged(kept)
            for at in range(0, len(key), 1 << 18):
                some = slice(at, at + (1 << 18))
                yield pa.RecordBatch.from_pydict(
                    {"slice": np.full(len(key[some]), of), "key": key[some].view(np.int64), "n": n[some]})

    return texts.select("slice", "text", "learnt").mapInArrow(count, "slice long, key long, n long")


def _equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return zip(starts.tolist(), np.append(starts[1:], len(values)).tolist(), strict=True)


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return counted(*map(np.concatenate, zip(*counts, strict=True)))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives a run with these counts."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        shift = functools.reduce(np.multiply, (x + i for i in range(6)))
        x = x + 6
        return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - np.log(shift)

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Nodes:
    """Decisions in contexts of one length: each node is a context above the decision's number (1 to 255).

    ``below`` is the log-probability that the longer contexts give the counts.
    """

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray

    def shorter(self) -> tuple[Nodes, np.ndarray]:
        """The nodes whose contexts lack the farthest byte, and which of them each of these belongs to."""
        total = np.logaddexp(log_kt(self.zeros, self.ones), self.below) - np.log(2)
        key, up = np.unique(self.key >> np.uint64(16) << np.uint64(8) | self.key & np.uint64(255), return_inverse=True)
        return Nodes(key, *(np.bincount(up, x, minlength=len(key)) for x in (self.zeros, self.ones, total))), up

    def mixed(self, above: Mixture, up: np.ndarray) -> Mixture:
        """The mixture of all estimates down to these nodes, from that of the shorter contexts."""
        estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        stay = 1 / (1 + np.exp(np.clip(self.below - log_kt(self.zeros, self.ones), -700, 700)))
        so_far, left = above.so_far[up], above.left[up]
        one = np.where(self.zeros + self.ones > 0, so_far + left * estimate, above.one[up])
        return Mixture(so_far + left * stay * estimate, left * (1 - stay), one)


@dataclass
class Mixture:
    """Per node: the estimates mixed ``so_far``, the weight ``left`` for longer contexts, the probability of a ``one``.

    A decision never seen in a context is as likely as in the longest shorter one that saw it.
    """

    so_far: np.ndarray
    left: np.ndarray
    one: np.ndarray


def full_contexts(keys: np.ndarray, n: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes of the longest contexts, and for each key's eight decisions the node and the outcome."""
    byte, bit = keys & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    decision = np.uint64(1) << bit | byte >> np.uint64(8) - bit
    one = (byte >> np.uint64(7) - bit & np.uint64(1)).astype(bool)
    node, at = np.unique(keys & ~np.uint64(255) | decision, return_inverse=True)
    at = at.reshape(one.shape)
    ones, zeros = (np.bincount(at.ravel(), (n * side).ravel(), minlength=len(node)) for side in (one, ~one))
    return Nodes(node, zeros, ones, log_kt(zeros, ones)), at, one


def climbed(nodes: Nodes, steps: int) -> tuple[Nodes, list[tuple[Nodes, np.ndarray]]]:
    """The nodes ``steps`` bytes shorter, and the path back down: nodes, and where each belongs above."""
    path = []
    for _ in range(steps):
        above, up = nodes.shorter()
        path.append((nodes, up))
        nodes = above
    return nodes, path[::-1]


def near_mixtures(near: Nodes) -> Mixture:
    """The mixtures of contexts shorter than :data:`NEAR`, from the nodes of the longest of these."""
    top, path = climbed(near, NEAR - 1)
    start = Mixture(np.zeros(1), np.ones(1), np.full(1, 0.5))
    mixture = top.mixed(start, np.zeros(len(top.key), np.int64))
    for nodes, up in path:
        mixture = nodes.mixed(mixture, up)
    return mixture


def log_probabilities(keys: np.ndarray, n: np.ndarray, near: np.ndarray, mixture: Mixture) -> np.ndarray:
    """Log10-probability of each key's byte after its context; ``mixture`` belongs to the nodes ``near``."""
    longest, at, one = full_contexts(keys, n)
    top, path = climbed(longest, DEPTH - NEAR + 1)
    place = np.searchsorted(near, top.key)
    mixture = Mixture(mixture.so_far[place], mixture.left[place], mixture.one[place])
    for nodes, up in path:
        mixture = nodes.mixed(mixture, up)
    return np.log10(np.where(one, mixture.one[at], 1 - mixture.one[at])).sum(axis=0)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys in order and their counts, cut only between near contexts."""
    kept, size, enough = [], 0, FOREST
    for batch in batches:
        kept.append((batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()))
        size += batch.num_rows
        if size >= enough:
            key, n = map(np.concatenate, zip(*kept, strict=True))
            near = key >> np.uint64(8 * (DEPTH + 1 - NEAR))
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield key[:cut], n[:cut]
            kept, size = [(key[cut:], n[cut:])], len(key) - cut
            enough = max(FOREST, 2 * size)
    if size:
        yield tuple(map(np.concatenate, zip(*kept, strict=True)))


def byte_model(counts: DataFrame) -> DataFrame:
    """``key, n`` with ``value``, the log10-probability of the key's byte after its context.

    A task weights all contexts that share their :data:`NEAR` nearest bytes: of
    valid text at most some ten thousand, however large the corpus is. The driver
    gets the sums for shorter contexts, of which there are fewer than 65,794.
    """
    grouped = counts.repartition(F.shiftright("key", 8 * (DEPTH + 1 - NEAR))).sortWithinPartitions("key")

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _forests(batches):
            top, _ = climbed(full_contexts(key, n)[0], DEPTH - NEAR + 1)
            yield pa.RecordBatch.from_pydict(vars(top) | {"key": top.key.view(np.int64)})

    found = (grouped.mapInArrow(climb, "key long, zeros double, ones double, below double").groupBy("key")
             .agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("key").toArrow())
    near = Nodes(found["key"].to_numpy().view(np.uint64), *(found[c].to_numpy() for c in ("zeros", "ones", "below")))
    shared = counts.sparkSession.sparkContext.broadcast((near.key, vars(near_mixtures(near))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, mixture = shared.value
        for key, n in _forests(batches):
            yield pa.RecordBatch.from_pydict(
                {"key": key.view(np.int64), "n": n, "value": log_probabilities(key, n, near, Mixture(**mixture))})

    return grouped.mapInArrow(weigh, "key long, n long, value double")


def frequent_values(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent keys in ``key, n, value``, :data:`FREQUENT` at most."""
    size = F.floor(4 * F.log2("n"))
    room, least = FREQUENT, None
    for r in model.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    found = model.where((F.col("n") > 0) & (size >= F.lit(least))).select("key", "value").toArrow()
    return found["key"].to_numpy().view(np.uint64), found["value"].to_numpy()


def values_of(wanted: np.ndarray, *tables: tuple[Lookup, np.ndarray]) -> np.ndarray:
    """The value of each wanted key, from the first of the tables that has the key; one of them does."""
    out, rest = np.empty(len(wanted)), np.arange(len(wanted))
    for places, values in tables:
        at = places.find(wanted[rest])
        out[rest[at >= 0]] = values[at[at >= 0]]
        rest = rest[at < 0]
    return out


def language_scores(docs: DataFrame) -> DataFrame:
    """Log10-probabilities of every text, learnt from the rows where ``learnt`` is true.

    Per row of ``doc_id, text, learnt``: ``n_tokens`` (words and one end),
    ``n_known`` of them in the learnt texts, ``train_tokens``, ``base_score`` of the
    words' smoothed frequencies, ``score`` of the context tree for the bytes and
    the end, and ``bits_per_byte``, its code length over the bytes and the end.
    A-Z count as a-z for words only. NULL text is empty; repeated rows each count.
    With nothing learnt, every byte is as likely as any other.
    """
    texts = saved(sliced(docs), "sliced-texts")
    counts = saved(slice_counts(texts).groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("key < 0")
    learnt = texts.where("learnt").count()
    total, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, distinct = (total or 0) + learnt, distinct + (learnt > 0)
    scale = float(np.log10(total + 0.1 * (distinct + 1)))
    # A word's value is its count, a byte's its log-probability.
    model = saved(words.select("key", "n", F.col("n").cast("double").alias("value"))
                  .union(byte_model(counts.where("key >= 0"))), "language-model")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_values(model))
    answers = slice_counts(texts, frequent).select("slice", "key").join(model, "key").select("slice", "key", "value")

    kind = docs.schema["doc_id"].dataType.simpleString()
    # The values for a slice come right before its texts, so no task holds the texts of a whole slice.
    rows = (answers.selectExpr("2 * slice AS place", "key", "value", f"CAST(NULL AS {kind}) AS doc_id",
                               "CAST(NULL AS STRING) AS text")
            .union(texts.selectExpr("2 * slice + 1", "CAST(NULL AS LONG)", "CAST(NULL AS DOUBLE)", "doc_id", "text"))
            .repartition(F.shiftright("place", 1)).sortWithinPartitions("place"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Lookup(frequent.value[0]), frequent.value[1]
        runs = (batch.slice(start, end - start) for batch in batches
                for start, end in _equal_runs(batch.column("place").to_numpy()))
        for _, parts in itertools.groupby(runs, lambda part: part.column("place")[0].as_py() >> 1):
            found, own = [(np.zeros(0, np.uint64), np.zeros(0))], None
            for part in parts:
                if part.column("place")[0].as_py() % 2 == 0:
                    found.append((part.column("key").to_numpy().view(np.uint64), part.column("value").to_numpy()))
                    continue
                if own is None:
                    keys, values = map(np.concatenate, zip(*found, strict=True))
                    found, own = [], (Lookup(keys), values)
                for some in text_slices(part):
                    yield scored(some, common, own)

    def scored(part: pa.RecordBatch, *tables: tuple[Lookup, np.ndarray]) -> pa.RecordBatch:
        keys, bounds = byte_keys(part.column("text"))
        score = sums(values_of(keys, *tables), bounds)
        codes, at = word_codes(part.column("text"))
        seen = values_of(codes | WORD, *tables)
        return pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_tokens": np.diff(at) + 1,
            "n_known": sums((seen > 0).astype(np.int64), at) + (learnt > 0),
            "base_score": sums(np.log10(seen + 0.1) - scale, at) + np.log10(learnt + 0.1) - scale,
            "score": score, "bits_per_byte": -score / np.log10(2) / np.diff(bounds)})

    scores = saved(rows.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, "
                                          "score double, bits_per_byte double"), "language-scores")
    return scores.withColumn("train_tokens", F.lit(total).cast("long")).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
