"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors of all their words; words whose frequency differs
clearly between the two labels weigh most. Every document gets its nearest
examples by exact cosine, from an inverted index with the greatest weight of every
block of examples (block-max), and these vote by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved, small_batches, without_ids
from glyphline.llm.text_codes import SIGNS, counted, row_numbers, text_slices, word_codes

MOST_LABELLED = 20_000  # labelled documents that are learnt from, chosen by a hash of their id
MOST_EXAMPLES = 4096  # of these, whose texts every document is compared with
#: Likelihood ratio from which a word tells the labels apart and has full weight; by chance one word in a million does.
CLEAR = 24.0
LEAST_WEIGHT = 0.02  # of a word that says nothing about the label
NEAREST = 15
BLOCK = 32  # examples whose greatest weights are kept together
FREQUENT = 512  # words that are added up as a table
TOGETHER = 256  # documents in one matrix product
ROUNDING = 1e-6  # cosines closer than this may be equal
PRIOR_VOTES = 0.5  # weight of the overall rate among the votes


def _row_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and count of every distinct word of every text."""
    codes, bounds = word_codes(texts, SIGNS)
    row = row_numbers(bounds)
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    at = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (row[1:] != row[:-1]))) if len(row) else row
    return row[at], codes[at], np.diff(at, append=len(row))


def _known(codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``codes`` are in the ascending ``words``, and their places there."""
    at = np.searchsorted(words, codes)
    at[at == len(words)] = 0
    hit = words[at] == codes if len(words) else np.zeros(len(codes), bool)
    return np.flatnonzero(hit), at[hit]


def label_evidence(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, of all words in ``text, label``, and how well each tells label 1 from 0, up to 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            row, codes, _ = _row_words(part.column("text"))
            label = part.column("label").to_numpy()[row]
            for value in (0, 1):
                word, n = counted(codes[label == value])
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ones": n * value, "n": n})

    total = examples.agg(F.sum("label"), F.count("*")).first()
    ones, rows = total[0] or 0, total[1]
    with small_batches(examples.sparkSession):
        found = (examples.mapInArrow(count, "word long, ones long, n long").groupBy("word")
                 .agg(F.sum("ones").alias("ones"), F.sum("n").alias("n")).toArrow())
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    seen, n = found["ones"].to_numpy()[order], found["n"].to_numpy()[order]
    ratio = np.zeros(len(words))
    for cell, of, share in ((seen, n, ones), (n - seen, n, rows - ones),
                            (ones - seen, rows - n, ones), (rows - ones - n + seen, rows - n, rows - ones)):
        some = cell > 0
        ratio[some] += 2 * cell[some] * np.log(cell[some] * rows / (of[some] * share))
    return words[order], np.clip(ratio / CLEAR, 0, 1) ** 3


def inverse_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, float]:
    """The logarithm of all documents over those that hold the word, for each of ``words``; and for one in no example."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        seen = np.zeros(len(words) + 1, np.int64)
        for part in (p for b in batches for p in text_slices(b)):
            _, codes, _ = _row_words(part.column("text"))
            at, n = counted(_known(codes, words)[1])
            seen[at] += n
            seen[-1] += part.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"word": some, "n": seen[some]})

    with small_batches(docs.sparkSession):
        found = (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word")
                 .agg(F.sum("n").alias("n")).toArrow())
    seen = np.zeros(len(words) + 1)
    seen[found["word"].to_numpy()] = found["n"].to_numpy()
    return np.log((1 + seen[-1]) / np.minimum(1 + seen[:-1], max(seen[-1], 1))), float(np.log(max(1 + seen[-1], 2) / 2))


def tfidf(texts: pa.Array, words: np.ndarray, weights: np.ndarray, other: float) -> tuple[np.ndarray, ...]:
    """Row, word and weight of unit-length vectors. Words not in ``words`` weigh ``other``, in the length alone."""
    row, codes, n = _row_words(texts)
    hit, word = _known(codes, words)
    weight = np.full(len(codes), other)
    weight[hit] = weights[word]
    weight *= 1 + np.log(n)
    length = np.sqrt(np.bincount(row, weight ** 2, minlength=len(texts)))
    row, weight = row[hit], weight[hit]
    some = weight > 0
    return row[some], word[some].astype(np.int32), (weight[some] / length[row[some]]).astype(np.float32)


@dataclass
class ExampleIndex:
    """An inverted index of the examples in which every word's list is cut into blocks of examples.

    A list keeps the greatest weight in each block. These bound what a block's
    examples can score, so blocks that cannot hold one of the nearest are skipped.
    Examples that resemble each other share blocks, which keeps the bounds close.
    The most frequent words, whose lists would reach every block, are a table
    instead: one matrix product adds them up for many documents.
    """

    ids: np.ndarray
    labels: np.ndarray
    column: np.ndarray  # column[word] in the table of frequent words, or -1
    table: np.ndarray  # by column and example, up to a full last block
    first: np.ndarray  # first[word]: where the word's blocks begin
    block: np.ndarray
    most: np.ndarray  # the greatest weight in each of these
    start: np.ndarray  # and where its postings begin
    example: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, row: np.ndarray, word: np.ndarray, weight: np.ndarray,
              n_words: int) -> ExampleIndex:
        strongest = np.full(len(ids), -1)
        by_weight = np.argsort(weight, kind="stable")
        strongest[row[by_weight]] = word[by_weight]
        order = np.lexsort((ids, strongest, labels))
        row = np.argsort(order)[row]
        top = np.argsort(-np.bincount(word, minlength=n_words), kind="stable")[:FREQUENT]
        column = np.full(n_words, -1, np.int32)
        column[top] = np.arange(len(top))
        blocks = -(-len(ids) // BLOCK)
        table, often = np.zeros((len(top), blocks * BLOCK), np.float32), column[word] >= 0
        table[column[word[often]], row[often]] = weight[often]
        row, word, weight = row[~often], word[~often], weight[~often]
        at = np.lexsort((row, word))
        row, word, weight = row[at], word[at], weight[at]
        start = np.flatnonzero(np.diff(word.astype(np.int64) * blocks + row // BLOCK, prepend=-1))
        return cls(ids[order], labels[order], column, table, np.searchsorted(word[start], np.arange(n_words + 1)),
                   row[start] // BLOCK, np.maximum.reduceat(weight, start) if len(start) else weight,
                   np.append(start, len(row)), row, weight)

    def nearest(self, bounds: np.ndarray, word: np.ndarray, weight: np.ndarray,
                own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every document, places of the examples of highest cosine, but for ``own`` (or -1), with it.

        Document ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``. Ties go to the smaller id.
        """
        column = self.column[word]
        for begin in range(0, len(own), TOGETHER):
            many = bounds[begin:begin + TOGETHER + 1]
            part = slice(many[0], many[-1])
            often = column[part] >= 0
            frequent = np.zeros((len(many) - 1, len(self.table)), np.float32)
            frequent[row_numbers(many)[often], column[part][often]] = weight[part][often]
            for i, score in enumerate(frequent @ self.table, begin):
                some = slice(bounds[i], bounds[i + 1])
                rare = column[some] < 0
                yield self._nearest(score, word[some][rare], weight[some][rare], own[i])

    def _nearest(self, score: np.ndarray, word: np.ndarray, weight: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, where ``score`` has what the frequent words add."""
        if own >= 0:
            score[own] = -np.inf
        # The true cosines are no less, so whatever stays under the floor cannot be among the nearest.
        floor = max(np.partition(score, -NEAREST)[-NEAREST] if len(score) > NEAREST else 0.0, 0.0) - ROUNDING
        lists, of = _spans(self.first[word], self.first[word + 1])
        blocks, share = self.block[lists], weight[of]
        bound = np.bincount(blocks, self.most[lists] * share, minlength=len(score) // BLOCK)
        open_blocks = bound + score.reshape(-1, BLOCK).max(axis=1) >= floor
        some = np.flatnonzero(open_blocks[blocks])
        at, which = _spans(self.start[lists[some]], self.start[lists[some] + 1])
        score = score + np.bincount(self.example[at], self.weight[at] * share[some][which], minlength=len(score))
        near = np.flatnonzero(score[:len(self.ids)] > max(floor, 0.0))
        top = near[np.lexsort((self.ids[near], -score[near]))[:NEAREST]]
        return top, score[top]


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``start`` to its ``end``, and which of them each belongs to."""
    n = end - start
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) + (start - np.cumsum(n) + n)[which], which


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1 and its evidence, ``nearest`` and ``cosine``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a NULL count for
    nothing, and equal texts are one example. The score is the share of label 1
    among the nearest examples, weighted by cosine, with the overall rate as half
    a vote. A labelled document's own text has no vote on it. A text that shares no word with any example, an empty or NULL one among
    them, gets the overall rate, which is 0 without examples.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id")
              .agg(F.max("label").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .groupBy(F.coalesce("text", F.lit("")).alias("text"))
                     .agg(F.min("doc_id").cast("long").alias("doc_id"), F.max("label").alias("label"),
                          F.collect_set(F.col("doc_id").cast("long")).alias("members")), "examples")
    words, evidence = label_evidence(examples)
    idf, other = inverse_frequencies(docs, words)
    space = docs.sparkSession.sparkContext.broadcast((words, idf * (LEAST_WEIGHT + evidence), other * LEAST_WEIGHT))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            row, word, weight = tfidf(part.column("text"), *space.value)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c) for c in ("doc_id", "label", "members")},
                "word": pa.ListArray.from_arrays(bounds, word), "weight": pa.ListArray.from_arrays(bounds, weight)})

    compared = examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    with small_batches(docs.sparkSession):
        rows = compared.mapInArrow(vectors, "doc_id long, label long, members array<long>, word array<int>, "
                                            "weight array<float>").toArrow().combine_chunks()
    sizes = pc.list_value_length(rows["word"]).to_numpy()
    labels = rows["label"].to_numpy()
    index = ExampleIndex.build(
        rows["doc_id"].to_numpy(), labels, np.repeat(np.arange(len(sizes)), sizes),
        pc.list_flatten(rows["word"]).to_numpy(), pc.list_flatten(rows["weight"]).to_numpy(), len(words))
    rate = float(labels.mean()) if len(labels) else 0.0
    place = {i: k for k, i in enumerate(index.ids.tolist())}
    own = {m: place[i] for i, members in zip(rows["doc_id"].to_pylist(), rows["members"].to_pylist()) for m in members}
    model = docs.sparkSession.sparkContext.broadcast((vars(index), own))  # bounded by the number of examples

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, own_example = ExampleIndex(**model.value[0]), model.value[1]
        for part in (p for b in batches for p in text_slices(b)):
            row, word, weight = tfidf(part.column("text"), *space.value)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            own = np.array([own_example.get(i, -1) for i in part.column("doc_id").to_pylist()])
            scores, nearest, cosines = np.full(part.num_rows, rate), [], []
            for i, (found, cosine) in enumerate(index.nearest(bounds, word, weight, own)):
                if len(found):
                    scores[i] = min(1.0, (cosine @ index.labels[found] + PRIOR_VOTES * rate) / (cosine.sum() + PRIOR_VOTES))
                nearest.append(index.ids[found].tolist())
                cosines.append(cosine.tolist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": scores, "nearest": pa.array(nearest, pa.list_(pa.int64())),
                "cosine": pa.array(cosines, pa.list_(pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, nearest array<long>, cosine array<double>")


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, all columns, that score under ``least``; rows without a ``doc_id`` stay."""
    toxic = saved(toxicity_scores(docs, labels).where(F.col("score") >= least).select("doc_id").distinct(), "toxic")
    return without_ids(docs, toxic)
