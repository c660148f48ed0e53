"""Benchmark texts inside documents, verbatim or reworded.

Windows of words are compared with the benchmark in a latent space: a randomised
SVD of TF-IDF vectors of passages, scaled so that every dimension carries the
same weight. Where a document shares some successive words with a benchmark text,
the two are compared in line with each other as well, so that a verbatim text is
found however common its words are. What comes close there is confirmed on the words themselves, by the
longest common subsequence and by the benchmark text's closing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved, small_batches, without_ids
from glyphline.llm.text_codes import SIGNS, mix, row_numbers, text_slices, word_codes

BUCKETS = 1 << 14  # words are hashed into so many features
DIMENSIONS, SPARE = 64, 16
STEP = 6  # words between the starts of two windows
WINDOWS = (2, 4, 8)  # window lengths in steps; powers of two, in ascending order
PASSAGE = STEP * max(WINDOWS)  # words; frequencies are counted by passage, so they do not depend on the texts' length
#: No word weighs less, so a benchmark text that stands in many documents can still be found.
LEAST_WEIGHT = 0.3
MOST_ITEM_BYTES = 16 << 20  # benchmark text that goes to every executor at once
LEAST_WORDS = 8
CHUNK = 1 << 12  # pairs looked at together
MANY_WORDS = 1 << 19  # words whose passages are added up together
FEW, ROWS = 16, 1 << 11  # vectors that one product adds up, and vectors read at once
SLOTS = 1 << 12  # for the words of one text
STRETCH = 64  # words within which windows are first looked at as one
RUN = 5  # successive words that a document shares with a benchmark text show where to compare the two
CLOSE = 0.5  # cosine from which a window is a candidate
LEAST_COMMON = 0.6  # of the benchmark text's words, in order, for a leak
VERBATIM = 0.9  # from here on the closing words need no look of their own
ANSWER = 0.25  # the closing part of a benchmark text that holds its answer
LEAST_ANSWER = 0.5


def buckets(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(50)).astype(np.int64)


def passages(bounds: np.ndarray) -> np.ndarray:
    """Where every passage starts, and where the last one ends; each text starts a new one."""
    n = -(-np.diff(bounds) // PASSAGE)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.append(np.repeat(bounds[:-1], n) + place * PASSAGE, bounds[-1])


def passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of the texts' words and the bounds of their passages, for about :data:`MANY_WORDS` at a time."""
    features, sizes, n = [], [], 0
    for part in (p for b in batches for p in text_slices(b)):
        codes, bounds = word_codes(part.column("text"), SIGNS)
        features.append(buckets(codes))
        sizes.append(np.diff(passages(bounds)))
        n += len(codes)
        if n >= MANY_WORDS:
            yield np.concatenate(features), np.cumsum(np.concatenate([[0], *sizes]))
            features, sizes, n = [], [], 0
    if n:
        yield np.concatenate(features), np.cumsum(np.concatenate([[0], *sizes]))


def by_feature(feature: np.ndarray) -> np.ndarray:
    """The places of all words, ordered by feature and then by place."""
    return np.argsort(feature.astype(np.uint16), kind="stable")  # short integers are sorted in linear time


def word_weights(docs: DataFrame) -> np.ndarray:
    """Per feature, the logarithm of all passages over those that hold it, or :data:`LEAST_WEIGHT` if that is more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for feature, bounds in passage_words(batches):
            order = by_feature(feature)
            feature, passage = feature[order], row_numbers(bounds)[order]
            new = np.append(True, (feature[1:] != feature[:-1]) | (passage[1:] != passage[:-1]))
            seen[:-1] += np.bincount(feature[new], minlength=BUCKETS)
            seen[-1] += len(bounds) - 1
        yield pa.RecordBatch.from_pydict({"feature": np.arange(BUCKETS + 1), "n": seen})

    with small_batches(docs.sparkSession):
        found = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    seen = np.zeros(BUCKETS + 1, np.int64)
    for feature, n in found:
        seen[feature] = n
    return np.maximum(np.log((1 + seen[-1]) / (1 + seen[:-1])), LEAST_WEIGHT)


def step_sums(feature: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the features' vectors over every step of every text, the step's first word, and the steps left there.

    The last row of ``space`` is zero; it fills up the last step of a text.
    """
    n = np.diff(bounds)
    steps = -(-n // STEP)
    row = np.repeat(np.arange(len(n)), steps)
    place = np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps)
    first = bounds[:-1][row] + place * STEP
    padded = np.append(feature, np.full(STEP, len(space) - 1))
    total = np.zeros((len(first), space.shape[1]), np.float32)
    for i in range(STEP):
        total += space.take(np.where(first + i < bounds[1:][row], padded[first + i], len(space) - 1), axis=0)
    return total, first, steps[row] - place


def weighted_sums(table: np.ndarray, row: np.ndarray, weight: np.ndarray, bounds: np.ndarray, few: int = FEW) -> np.ndarray:
    """For every group of places ``bounds[i]:bounds[i + 1]``, the sum of ``weight`` times row ``row`` of the table.

    No group is empty. Each is added up in pieces of a few rows, and then its pieces are.
    """
    n = -(-np.diff(bounds) // few)
    ends = np.append(0, np.cumsum(n))
    first = np.repeat(bounds[:-1] - ends[:-1] * few, n) + np.arange(ends[-1]) * few
    last = np.repeat(bounds[1:], n)[:, None]
    out = np.empty((len(first), table.shape[1]), table.dtype)
    for at in range(0, len(first), ROWS // few):
        to = at + ROWS // few
        place = first[at:to, None] + np.arange(few)
        own = np.where(place < last[at:to], weight.take(place, mode="clip"), 0)
        vectors = table.take(row.take(place, mode="clip"), axis=0)
        np.matmul(own[:, None], vectors, out=out[at:to, None])
    if len(out) == len(n):
        return out
    return weighted_sums(out, np.arange(len(out)), np.ones(len(out), table.dtype), ends)


def passage_products(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The unit TF-IDF vectors of all passages, multiplied with themselves and then with ``basis``.

    Each task adds up its own passages. Tasks are as many as the cluster runs at
    once, and their sums are added by other tasks, so the driver gets one result.
    Vectors are in single precision, as the latent space is, and totals in double.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(basis.astype(np.float32))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shared.value.shape)
        for feature, bounds in passage_words(batches):
            weight, passage = idf[feature], row_numbers(bounds)
            weight = (weight / np.sqrt(np.bincount(passage, weight ** 2))[passage]).astype(np.float32)
            projected = weighted_sums(shared.value, feature, weight, bounds, PASSAGE)
            order, n = by_feature(feature), np.bincount(feature, minlength=BUCKETS)
            found = np.flatnonzero(n)
            out[found] += weighted_sums(projected, passage[order], weight[order], np.append(0, np.cumsum(n[found])))
        for place, total in enumerate(out.T):
            yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int32()),
                                              "sums": pa.array([total.tobytes()], pa.binary())})

    def add(columns: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS)
        for x in columns["sums"]:
            total += np.frombuffer(x.as_buffer(), float)
        return pa.table({"place": columns["place"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "place int, sums binary"
    with small_batches(texts.sparkSession):
        found = (texts.coalesce(context.defaultParallelism).mapInArrow(multiply, schema)
                 .groupBy("place").applyInArrow(add, schema).collect())
    shared.unpersist()
    return np.stack([np.frombuffer(r.sums, float) for r in sorted(found, key=lambda r: r.place)], axis=1)


def latent_space(docs: DataFrame, items: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Per feature, its idf times its row of the right singular vectors, each scaled by its singular value.

    The randomised SVD covers the passages of all documents and benchmark texts,
    in one pass (Nystrom's method; Tropp et al., 2017).
    """
    basis, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((BUCKETS, DIMENSIONS + SPARE)))
    product = passage_products(docs.select("text").union(items.select("text")), idf, basis)
    # A small shift keeps the inner matrix positive where there are fewer passages than dimensions.
    shift = 1e-6 * max(np.linalg.norm(product), 1e-9)
    product = product + shift * basis
    inner = basis.T @ product
    root = np.linalg.cholesky((inner + inner.T) / 2)
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)
    vectors, values = vectors[:, :DIMENSIONS], np.maximum(values[:DIMENSIONS] ** 2 - shift, 0)
    scale = np.where(values > 1e-5 * values.max(initial=0), 1 / np.sqrt(np.maximum(values, 1e-12)), 0)
    space = idf[:, None] * vectors * scale
    return np.concatenate([space, np.zeros((1, space.shape[1]))]).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def in_common(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence: one bit per word of the item, all updated at once for each of ``words``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for w in words:
        hit = state & places.get(w, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def compared(item: np.ndarray, counts: tuple[np.ndarray, np.ndarray], around: np.ndarray) -> tuple[float, float] | None:
    """Shares of the item, and of its closing part, that ``around`` has in order; None if that is no leak.

    ``counts`` has the item's distinct words and how often it has each. What both
    have in any order is no less than in the same order, and most pairs end there.
    """
    distinct, often = counts
    at = np.minimum(np.searchsorted(distinct, around), len(distinct) - 1)
    both = distinct[at] == around
    least = LEAST_COMMON * len(item)
    if np.minimum(np.bincount(at[both], minlength=len(distinct)), often).sum() < least:
        return None
    words = around[both].tolist()  # no other word changes the longest common subsequence
    common = in_common(item.tolist(), words)
    if common < least:
        return None
    closing = item[-max(1, round(len(item) * ANSWER)):]
    answer = in_common(closing.tolist(), words) / len(closing)
    common /= len(item)
    return (common, answer) if common >= VERBATIM or answer >= LEAST_ANSWER else None


class ItemWords:
    """Which of an item's words stand in a stretch of text, for many pairs at once.

    Each word of an item owns one of 64 bits. A table finds the bit by item and
    feature; now and then it gives one to a word that the item does not have, so
    stretches may seem to hold more of an item than they do, but never less.
    """

    def __init__(self, items: list[np.ndarray]):
        words = [np.unique(x) for x in items]
        self.length, self.distinct = np.array([len(x) for x in items]), np.array([len(x) for x in words])
        keys = self._keys(np.repeat(np.arange(len(items)), self.distinct), np.concatenate(words))
        self.shift = np.uint64(64 - max(4, (64 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.uint64)
        place = np.concatenate([np.arange(n) % 64 for n in self.distinct])
        np.bitwise_or.at(self.slots, keys >> self.shift, np.uint64(1) << place.astype(np.uint64))

        self.some = np.full((len(items), 64), SLOTS)  # up to 64 words of each item; the last slot stands for none
        for own, x in zip(self.some, words, strict=True):
            own[:len(x[:64])] = x[:64] % SLOTS

    def in_text(self, row: np.ndarray, item: np.ndarray, feature: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether whole texts (``row``) may hold enough of the items. This is quick, and enough for most short texts."""
        present = np.zeros((len(bounds) - 1, SLOTS + 1), bool)
        present[row_numbers(bounds), feature % SLOTS] = present[:, SLOTS] = True
        key = row * len(self.some) + item
        passed = np.zeros((len(bounds) - 1) * len(self.some), bool)
        passed[key] = True
        pair = np.flatnonzero(passed)
        row, item = np.divmod(pair, len(self.some))
        absent = np.concatenate([np.zeros(0, int), *(
            64 - present[row[at:at + CHUNK, None], self.some[item[at:at + CHUNK]]].sum(axis=1)
            for at in range(0, len(pair), CHUNK))])
        passed[pair] = absent <= (1 - LEAST_COMMON) * self.length[item] + 1e-9
        return passed[key]

    @staticmethod
    def _keys(item: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return (item * BUCKETS + feature).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def enough(self, item: np.ndarray, feature: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether ``feature[start:end]`` may hold so much of each item that the pair can be a leak."""
        out = np.zeros(len(item), bool)
        size, zero = end - start, np.zeros(1, np.int64)
        by_item, by_word = self._keys(item, zero), self._keys(zero, feature)  # a pair's key is their sum
        for at in range(0, len(item), CHUNK):
            of, base, first, n = (x[at:at + CHUNK] for x in (item, by_item, start, size))
            which = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(which)) + (first - np.cumsum(n) + n)[which]
            bits = np.bitwise_or.reduceat(self.slots[base[which] + by_word[place] >> self.shift], np.cumsum(n) - n)
            present = np.bitwise_count(bits) * -(-self.distinct[of] // 64)
            out[at:at + CHUNK] = self.distinct[of] - present <= (1 - LEAST_COMMON) * self.length[of] + 1e-9
        return out


def run_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every :data:`RUN` successive words."""
    out = np.zeros(max(0, len(codes) - RUN + 1), np.uint64)
    for i in range(RUN):
        out = mix(out + codes[i:i + len(out)])
    return out


def shared_runs(codes: np.ndarray, bounds: np.ndarray, runs: tuple[np.ndarray, ...]) -> np.ndarray:
    """Text, item and where the item would start, for all places where they share a run of words; each once.

    ``runs`` has the items' hashes in ascending order, the item of each and its place there.
    """
    key, item, offset = runs
    own = run_hashes(codes)
    some = np.zeros(1 << 16, bool)  # most runs are in no item, and their first bits tell
    some[key >> np.uint64(48)] = True
    place = np.flatnonzero(some[own >> np.uint64(48)])
    low = np.searchsorted(key, own[place])
    same = key[np.minimum(low, len(key) - 1)] == own[place]
    place, low = place[same], low[same]
    n = np.searchsorted(key, own[place], "right") - low
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
    row, place = np.repeat(row_numbers(bounds)[place], n), np.repeat(place, n)
    return np.unique(np.stack([row, item[at], np.maximum(place - offset[at], bounds[row])], axis=1), axis=0)


def _queries(features: list[np.ndarray], space: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By window length in steps: unit vectors to look for, and whose item each is."""
    found: dict[int, tuple[list, list]] = {s: ([], []) for s in WINDOWS}
    for i, own in enumerate(features):
        steps = next((s for s in WINDOWS if s * STEP >= len(own)), max(WINDOWS))
        size = steps * STEP
        for at in range(0, max(1, len(own) - size // 2), size // 2) if len(own) else ():
            found[steps][0].append(space[own[at:at + size]].sum(axis=0))
            found[steps][1].append(i)
    return {s: (unit(np.array(v, np.float32)), np.array(i)) for s, (v, i) in found.items() if v}


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark text it holds: ``doc_id, item_id, cosine, common, answer``.

    ``common`` is the share of the text's words that the document has in the same
    order near one place, ``answer`` that of its closing quarter. A pair is
    reported if ``common`` is 0.6 or more and, below 0.9, ``answer`` 0.5 or more.
    Case, punctuation and white space do not count. Benchmark texts of under eight
    words are too common to be leaks; NULL and empty texts hold none. A document
    is listed once per benchmark row it holds, and repeated rows are each listed.
    """
    texts = benchmark.select("item_id", "text").where("text IS NOT NULL")
    parts = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MOST_ITEM_BYTES)
    if parts > 1:  # one after another, so that no task holds more than its memory allows
        part = F.pmod(F.xxhash64("text"), F.lit(2 * parts))
        return reduce(DataFrame.union, (benchmark_leaks(docs, texts.where(part == i)) for i in range(2 * parts)))
    rows = sorted(texts.collect(), key=lambda r: (r.text, str(r.item_id)))
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, common double, answer double"
    codes, bounds = word_codes(pa.array([r.text for r in rows], pa.string()), SIGNS)
    items = [codes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    if all(len(x) < LEAST_WORDS for x in items):
        return docs.sparkSession.createDataFrame([], schema)
    idf = word_weights(docs)
    space = latent_space(docs, texts, idf)
    item_ids = pa.array([r.item_id for r in rows])
    features = [buckets(x) if len(x) >= LEAST_WORDS else buckets(x[:0]) for x in items]
    own = [run_hashes(x) if len(x) >= LEAST_WORDS else x[:0] for x in items]
    key, sizes = np.concatenate(own), np.array([len(x) for x in own])
    order = np.argsort(key, kind="stable")
    runs = (key[order], np.repeat(np.arange(len(own)), sizes)[order], np.concatenate([np.arange(n) for n in sizes])[order])
    centres = unit(np.array([space[x].sum(axis=0) for x in features]))
    shared = docs.sparkSession.sparkContext.broadcast(
        (space, _queries(features, space), ItemWords(features),
         [(x, np.unique(x, return_counts=True)) for x in items], runs, centres))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, queries, words_of, items, runs, centres = shared.value
        for part in (p for b in batches for p in text_slices(b)):
            codes, bounds = word_codes(part.column("text"), SIGNS)
            feature = buckets(codes)
            sums, first, left = step_sums(feature, bounds, space)
            row, near = row_numbers(bounds)[first], []
            length = 1
            for steps, (wanted, owner) in queries.items():
                while length < steps:  # two windows in a row make one of twice the length
                    sums[:-length] += sums[length:] * (left[:-length, None] > length)
                    length *= 2
                cosine = unit(sums) @ wanted.T
                window, query = np.divmod(np.flatnonzero(cosine >= CLOSE), len(wanted))
                near.append((-cosine[window, query], row[window], owner[query], first[window], first[window] + steps * STEP))
            doc, item, at = shared_runs(codes, bounds, runs).T
            last = np.minimum(at + words_of.length[item], bounds[doc + 1])
            cosine = [unit(space[feature[a:b]].sum(axis=0)[None])[0] @ centres[i] for i, a, b in zip(item, at, last)]
            near.append((-np.array(cosine, np.float32), doc, item, at, last))
            cosine, doc, item, at, last = map(np.concatenate, zip(*near))
            some = words_of.in_text(doc, item, feature, bounds)
            cosine, doc, item, at, last = (x[some] for x in (cosine, doc, item, at, last))
            at = np.maximum(bounds[doc], at - words_of.length[item])
            last = np.minimum(bounds[doc + 1], last + words_of.length[item])
            # Windows of one item that overlap are first looked at as one stretch, then those of stretches that pass.
            stretch = (doc * len(items) + item) * (1 + len(codes) // STRETCH) + at // STRETCH
            order = np.argsort(stretch, kind="stable")
            begins = np.flatnonzero(np.diff(stretch[order], prepend=-1))
            passed = words_of.enough(item[order][begins], feature, np.minimum.reduceat(at[order], begins),
                                     np.maximum.reduceat(last[order], begins)) if len(begins) else np.zeros(0, bool)
            some = order[np.repeat(passed, np.diff(begins, append=len(order)))]
            some = some[words_of.enough(item[some], feature, at[some], last[some])]
            near = np.rec.fromarrays([x[some] for x in (cosine, doc, item, at, last)])
            near.sort()
            found: dict[tuple[int, int], tuple[float, float, float]] = {}
            for cosine, doc, item, at, last in near.tolist():
                if (doc, item) in found:
                    continue
                shares = compared(*items[item], codes[at:last])
                if shares:
                    found[doc, item] = -cosine, *shares
            pairs, values = np.array(list(found), np.int64).reshape(-1, 2), np.array(list(found.values())).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(pairs[:, 0])), "item_id": item_ids.take(pa.array(pairs[:, 1])),
                "cosine": values[:, 0], "common": values[:, 1], "answer": values[:, 2]})

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark text; rows without a ``doc_id`` stay."""
    leaking = saved(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return without_ids(docs, leaking)
