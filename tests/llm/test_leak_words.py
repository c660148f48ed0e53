"""The quick look at shared words must never reject a pair that the subsequence search would accept."""

import numpy as np
import pyarrow as pa

from glyphline.llm import benchmark_leaks, toxicity
from glyphline.llm.benchmark_leaks import (
    BUCKETS, FEW, LEAST_COMMON, ROWS, ItemWords, buckets, compared, in_common, latent_space, weighted_sums,
)
from glyphline.llm.tables import BATCH_BYTES
from glyphline.llm.text_codes import SIGNS, text_slices, word_codes


def plain_common(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


def test_pairs_that_share_enough_words_are_never_rejected():
    rng = np.random.default_rng(1)
    items = [rng.integers(0, 200, n) for n in (8, 30, 150, 9)] + [rng.integers(0, BUCKETS, 90)]
    words = ItemWords(items)
    text = np.concatenate([np.where(rng.random(len(x)) < keep, x, rng.integers(0, BUCKETS, len(x)))
                           for keep in (1, 0.8, 0.65, 0.5, 0.2) for x in items])
    start = rng.integers(0, len(text) - 10, 3000)
    end = np.minimum(len(text), start + rng.integers(1, 300, 3000))
    item = rng.integers(0, len(items), 3000)
    passed = words.enough(item, text, start, end)
    leaks = 0
    for i, a, b, ok in zip(item, start, end, passed, strict=True):
        own = items[i]
        common = in_common(own.tolist(), text[a:b].tolist())
        shares = compared(own, np.unique(own, return_counts=True), text[a:b])
        if common >= LEAST_COMMON * len(own):
            leaks += 1
            assert ok and (shares is None or shares[0] == common / len(own))
        else:
            assert shares is None
    assert leaks > 20 and passed.mean() < 0.6
    for _ in range(50):
        a, b = (rng.integers(0, 6, n).tolist() for n in (9, 14))
        assert in_common(a, b) == plain_common(a, b)


def test_the_latent_space_covers_the_passages_of_all_documents(spark):
    rng = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(20)])
    texts = [" ".join(rng.choice(vocabulary, 10, p=np.arange(1, 21) / 210)) for _ in range(2500)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = docs.limit(0).selectExpr("doc_id AS item_id", "text")
    idf = rng.random(BUCKETS) + 0.5
    space = latent_space(docs, items, idf)
    own = buckets(word_codes(pa.array(vocabulary.tolist()), SIGNS)[0])
    place = {w: i for i, w in enumerate(vocabulary)}
    rows = np.array([np.bincount([place[w] for w in t.split()], minlength=20) for t in texts if t]) * idf[own]
    # A word counts as often as it occurs, but only its squared weights make up a passage's length.
    rows /= np.sqrt([sum(idf[own[place[w]]] ** 2 for w in t.split()) for t in texts if t])[:, None]
    want = np.linalg.inv(rows.T @ rows) * np.outer(idf[own], idf[own])
    assert np.allclose(space[own] @ space[own].T, want, rtol=0.01, atol=0.01 * np.abs(want).max())


def test_groups_of_any_size_are_added_up_whole():
    rng = np.random.default_rng(4)
    sizes = np.array([1, FEW, FEW + 1, 3, FEW ** 2 + 1, 2 * ROWS, 1])
    bounds = np.append(0, np.cumsum(sizes))
    table, row, weight = rng.random((50, 7)), rng.integers(0, 50, bounds[-1]), rng.random(bounds[-1])
    want = np.zeros((len(sizes), 7))
    np.add.at(want, np.repeat(np.arange(len(sizes)), sizes), weight[:, None] * table[row])
    assert np.allclose(weighted_sums(table, row, weight, bounds), want)
    assert np.allclose(weighted_sums(table, row, weight, bounds, 5), want)


def test_counting_passes_get_long_texts_in_small_batches(spark, monkeypatch):
    most = 2 * BATCH_BYTES

    def checked(batch):
        assert batch.nbytes < most, f"{batch.nbytes} bytes in a batch"
        return text_slices(batch)

    for module in (benchmark_leaks, toxicity):
        monkeypatch.setattr(module, "text_slices", checked)
    docs = spark.range(0, 1200, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 2000) AS text", "id % 2 AS label")
    idf = benchmark_leaks.word_weights(docs)
    latent_space(docs, docs.limit(0), idf)
    words, _ = toxicity.label_evidence(docs)
    assert len(words) == 1200
    toxicity.inverse_frequencies(docs, words)
