"""The context tree against a plain recursive version, on texts made up for the test."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.llm import context_tree
from glyphline.llm.context_tree import DEPTH, END, Lookup, language_scores, values_of


def contexts(text):
    """Every byte and the end, with the bytes before it, nearest first."""
    data = [END] * DEPTH + list((text or "").encode()) + [END]
    for i in range(DEPTH, len(data)):
        yield tuple(reversed(data[i - DEPTH:i])), data[i]


def decisions(byte):
    return [((1 << k) | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8)]


class PlainTree:
    def __init__(self, texts):
        self.counts, self.children = Counter(), defaultdict(set)
        for text in texts:
            for context, byte in contexts(text):
                for decision, bit in decisions(byte):
                    for d in range(DEPTH + 1):
                        self.counts[context[:d], decision, bit] += 1
                        if d:
                            self.children[context[:d - 1], decision].add(context[:d])
        self.known = {}

    def estimated(self, context, decision):
        zeros, ones = (self.counts[context, decision, b] for b in (0, 1))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def deeper(self, context, decision):
        return sum(self.weighted(c, decision) for c in self.children[context, decision])

    def weighted(self, context, decision):
        if (context, decision) not in self.known:
            own = self.estimated(context, decision)
            if len(context) < DEPTH:
                below = self.deeper(context, decision)
                top = max(own, below)
                own = top + math.log((math.exp(own - top) + math.exp(below - top)) / 2)
            self.known[context, decision] = own
        return self.known[context, decision]

    def one(self, context, decision, d=0):
        """The probability of a one, by the contexts of ``d`` bytes and more."""
        here = context[:d]
        zeros, ones = (self.counts[here, decision, b] for b in (0, 1))
        if not zeros + ones:
            return 0.5
        estimate = (ones + 0.5) / (zeros + ones + 1)
        longer = context[:d + 1]
        if d == DEPTH or not self.counts[longer, decision, 0] + self.counts[longer, decision, 1]:
            return estimate
        stay = 1 / (1 + math.exp(min(700, self.deeper(here, decision) - self.estimated(here, decision))))
        return stay * estimate + (1 - stay) * self.one(context, decision, d + 1)

    def score(self, text):
        return sum(math.log10(p if bit else 1 - p) for context, byte in contexts(text)
                   for decision, bit in decisions(byte) for p in [self.one(context, decision)])


@pytest.mark.parametrize(("slice_text", "frequent"), [(1, 40), (1 << 25, 0), (1 << 25, 1 << 20)])
def test_scores_equal_a_recursive_context_tree(spark, monkeypatch, slice_text, frequent):
    monkeypatch.setattr(context_tree, "SLICE_TEXT", slice_text)
    monkeypatch.setattr(context_tree, "FREQUENT", frequent)
    monkeypatch.setattr(context_tree, "FOREST", 50)
    learnt = ["the cat sat on the mat", "the cat ate the rat " * 9, "", None, "é € 한글 한글", "the cat sat on the mat"]
    other = ["the rat sat", "", None, "한국 zebra €", "\x00\x7f"]
    rows = spark.createDataFrame([(i, t, i < len(learnt)) for i, t in enumerate(learnt + other)],
                                 "doc_id long, text string, learnt boolean")
    plain = PlainTree(learnt)
    got = {r.doc_id: r.score for r in language_scores(rows).collect()}
    assert got == pytest.approx({i: plain.score(t) for i, t in enumerate(learnt + other)}, rel=1e-6)


def test_without_learnt_texts_all_bytes_are_equally_likely(spark):
    rows = spark.createDataFrame([(1, "abc"), (None, None)], "doc_id long, text string").withColumn(
        "learnt", F.lit(None).cast("boolean"))
    assert {r.doc_id: round(r.bits_per_byte, 9) for r in language_scores(rows).collect()} == {1: 8, None: 8}
    assert language_scores(rows.limit(0)).count() == 0


def test_a_lookup_takes_little_more_memory_than_its_keys():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 63, 300_000).astype(np.uint64))
    some, others = Lookup(keys[::2]), Lookup(keys[1::2])
    assert sum(table.nbytes for *_, table in some.tables) < 48 * len(some.keys)
    assert (some.find(keys)[::2] == np.arange(len(keys[::2]))).all() and (some.find(keys)[1::2] == -1).all()
    assert (values_of(keys, (some, keys[::2] / 2), (others, keys[1::2] / 2)) == keys / 2).all()
