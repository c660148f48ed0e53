"""The index of labelled examples against a search of all examples."""

import numpy as np
import pytest

from glyphline.llm import toxicity
from glyphline.llm.toxicity import ExampleIndex, toxicity_scores


@pytest.mark.parametrize("examples", [0, 1, 9, 400])
def test_nearest_examples_equal_a_full_search(monkeypatch, examples):
    monkeypatch.setattr(toxicity, "FREQUENT", 8)  # so that most words have lists
    rng = np.random.default_rng(examples)
    table = rng.random((examples, 60)) ** 4 * (rng.random((examples, 60)) < 0.2)
    table[examples // 2:examples // 2 + 3] = table[:1]  # equal examples tie
    row, word = np.nonzero(table)
    ids = rng.permutation(examples) * 3
    index = ExampleIndex.build(ids, rng.integers(0, 2, examples), row, word, table[row, word], 60)
    queries = rng.random((300, 60)) ** 4 * (rng.random((300, 60)) < 0.3)
    queries[7] = 0
    own = rng.integers(-1, examples, 300) if examples else np.full(300, -1)
    bounds = np.append(0, np.cumsum((queries > 0).sum(1)))
    got = list(index.nearest(bounds, np.nonzero(queries)[1], queries[queries > 0], own))
    assert len(got) == 300
    for query, mine, (near, found) in zip(queries, own, got, strict=True):
        cosine = table @ query
        if mine >= 0:
            cosine[np.flatnonzero(ids == index.ids[mine])] = 0
        want = [i for i in np.lexsort((ids, -np.round(cosine, 6))) if cosine[i] > 0][:toxicity.NEAREST]
        assert np.allclose(found, cosine[want], atol=1e-5)
        assert np.allclose([cosine[np.flatnonzero(ids == i)[0]] for i in index.ids[near]], cosine[want], atol=1e-5)


def test_a_labelled_text_has_no_vote_on_itself(spark):
    text = lambda i: " ".join(f"w{(i * 7 + k) % 50}" for k in range(20))  # made-up prose without telling words
    docs = spark.createDataFrame([(i, text(i)) for i in range(40)] + [(50, text(3))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == 3)) for i in range(40)], "doc_id long, label int")
    scores = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert all(i not in scores[i].nearest for i in range(40))
    assert 3 in scores[50].nearest and scores[50].score > scores[3].score
