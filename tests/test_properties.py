"""Property tests with generated inputs: round trips, idempotence and bounds."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphline.config import PLATE_ALPHABET
from glyphline.functions import labels as L
from glyphline.functions.decode import with_greedy_text
from glyphline.functions.plates import localize
from glyphline.functions.scoring import with_scores
from glyphline.operators.ctc_math import ctc_neg_log_likelihood

plate_text = st.text(alphabet=PLATE_ALPHABET, max_size=12)
any_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=25)
SETTINGS = settings(max_examples=6, deadline=None)


@SETTINGS
@given(st.lists(plate_text, min_size=1, max_size=40))
def test_encoding_round_trips(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label STRING")
    out = df.select("label", L.decode_ids(L.encode_ids("label", PLATE_ALPHABET), PLATE_ALPHABET).alias("back"))
    assert all(r["label"] == r["back"] for r in out.collect())


@SETTINGS
@given(st.lists(any_text, min_size=1, max_size=40), st.integers(min_value=1, max_value=20))
def test_width_fitting_is_idempotent_and_exact(spark, texts, width):
    df = spark.createDataFrame([(x,) for x in texts], "s STRING")
    once = L.fit_width("s", width)
    rows = df.select("s", once.alias("a"), L.fit_width(once, width).alias("b")).collect()
    for r in rows:
        assert r["a"] == r["b"] == (r["s"][:width] + " " * width)[:width]


@SETTINGS
@given(st.lists(st.tuples(any_text, any_text), min_size=1, max_size=40))
def test_hits_never_exceed_the_total(spark, pairs):
    df = spark.createDataFrame(pairs, "predicted STRING, label STRING")
    for r in with_scores(df).collect():
        p, lab = r["predicted"], r["label"]
        assert r["letter_hits"] == sum(a == b for a, b in zip(p, lab))
        assert r["letter_hits"] <= r["letter_total"] == max(len(p), len(lab))
        assert not r["exact"] or r["letter_hits"] == r["letter_total"]


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=0, max_value=41), max_size=32), min_size=1, max_size=30))
def test_best_path_merges_then_drops_blanks(spark, paths):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i INT, ids ARRAY<INT>")
    got = {r["i"]: r["predicted"] for r in with_greedy_text(df, "ids").collect()}
    for i, p in enumerate(paths):
        merged = [k for k, _ in itertools.groupby(p)]
        assert got[i] == "".join(PLATE_ALPHABET[k] for k in merged if k < 41)


@SETTINGS
@given(st.lists(plate_text, min_size=1, max_size=40))
def test_localizing_with_the_default_tables_is_the_same_as_passing_them(spark, plates):
    from glyphline.config import region_map, syllable_map
    df = spark.createDataFrame([(x,) for x in plates], "p STRING")
    rows = df.select(localize("p").alias("a"), localize("p", region_map(), syllable_map()).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=2 ** 32 - 1), st.lists(st.integers(0, 1), max_size=3))
def test_ctc_loss_equals_path_enumeration(seed, label):
    rng = np.random.default_rng(seed)
    y = rng.dirichlet(np.ones(3), size=4)[None]
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        merged = [k for k, _ in itertools.groupby(path) if k != 2]
        if merged == label:
            total += np.prod([y[0, t, path[t]] for t in range(4)])
    got = ctc_neg_log_likelihood(y, np.array([label]).reshape(1, -1), 2)[0]
    if total == 0:
        assert np.isinf(got)
    else:
        assert abs(got + np.log(total)) < 1e-9
