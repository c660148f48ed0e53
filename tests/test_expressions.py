"""Label, plate, decoding and scoring expressions on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphline.config import PLATE_ALPHABET
from glyphline.functions import labels as L
from glyphline.functions.decode import with_best_path_text
from glyphline.functions.plates import localize, plate_fields
from glyphline.functions.scoring import with_scores


def test_file_name_rules(spark):
    names = ["A18sk6897.jpg", "가나.jpg", "a+b%20#?.jpg", "a.jpeg", "U.JPG", ".hidden", "noext", "a.", "..a.jpg", ""]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    got = {r["name"]: (r["d4"], r["stem"], r["ext"]) for r in df.select(
        "name", L.label_drop4("name").alias("d4"), L.stem("name").alias("stem"),
        L.extension("name").alias("ext")).collect()}
    import os.path
    for n in names:
        stem, ext = os.path.splitext(n)
        assert got[n] == (n[:-4] if len(n) > 4 else "", stem, ext), n


def test_fit_width_and_trim(spark):
    df = spark.createDataFrame([("가나",), ("abcdefghij",), ("\t a b　",)], "s STRING")
    rows = df.select(L.fit_width("s", 9).alias("w"), L.strip_unicode("s").alias("t")).collect()
    assert [r["w"] for r in rows] == ["가나       ", "abcdefghi", "\t a b　   "]
    assert [r["t"] for r in rows] == ["가나", "abcdefghij", "a b"]


def test_encode_and_decode_ids(spark):
    df = spark.createDataFrame([("A18sk6897",), ("A1x",), ("",)], "label STRING")
    rows = df.select(L.encode_ids("label", PLATE_ALPHABET).alias("ids")).collect()
    assert rows[0]["ids"] == [14, 32, 39, 11, 7, 37, 39, 40, 38]
    assert rows[1]["ids"] is None
    assert rows[2]["ids"] == []
    dup = spark.createDataFrame([("ab ",)], "label STRING")
    assert dup.select(L.encode_ids("label", "aba ")).first()[0] == [0, 1, 3]
    back = spark.createDataFrame([([2, 1, 3],)], "ids ARRAY<INT>").select(L.decode_ids("ids", "aba "))
    assert back.first()[0] == "ab "


@pytest.mark.parametrize("plate,want", [("A18sk6897", "서울 18나6897"), ("Z12gj3456", "12허3456"),
                                        ("Q12xx3456", "Q12xx3456"), ("A1", "서울 1"), ("", "")])
def test_localize(spark, plate, want):
    df = spark.createDataFrame([(plate,)], "p STRING")
    assert df.select(localize("p")).first()[0] == want


def test_plate_fields_never_null(spark):
    df = spark.createDataFrame([("",), ("A1",)], "p STRING")
    rows = df.select(*[c.alias(n) for n, c in plate_fields("p").items()]).collect()
    assert [tuple(r) for r in rows] == [("", "", "", ""), ("A", "1", "", "")]


def _scores(ids, classes=42):
    m = np.full((len(ids), classes), 0.01, dtype=np.float32)
    for t, k in enumerate(ids):
        m[t, k] = 0.59
    return m.tolist()


@pytest.mark.parametrize("ids,want", [
    ([0, 0, 14, 14, 41, 32, 32, 41, 32], "A11"),
    ([0, 0, 32, 32, 32], "1"),
    ([14, 15, 41, 41], ""),
    ([0, 14, 14, 41], "A"),
    ([0, 0], ""),
])
def test_best_path(spark, ids, want):
    df = spark.createDataFrame([(_scores(ids),)], "scores ARRAY<ARRAY<FLOAT>>")
    assert with_best_path_text(df).select("predicted").first()[0] == want


def test_best_path_tie_takes_lowest_id(spark):
    m = _scores([0, 0, 20])
    m[2][5] = 0.59  # class 5 ties with class 20 on the last frame
    df = spark.createDataFrame([(m,)], "scores ARRAY<ARRAY<FLOAT>>")
    assert with_best_path_text(df).select("predicted").first()[0] == PLATE_ALPHABET[5]


def test_best_path_matches_python_on_random_scores(spark):
    rng = np.random.default_rng(11)
    mats = [rng.integers(0, 42, size=(32, 42)).astype(np.float32) for _ in range(40)]
    df = spark.createDataFrame([(i, m.tolist()) for i, m in enumerate(mats)], "i INT, scores ARRAY<ARRAY<FLOAT>>")
    got = {r["i"]: r["predicted"] for r in with_best_path_text(df).collect()}
    for i, m in enumerate(mats):
        best = list(np.argmax(m[2:], axis=1))
        merged = [k for j, k in enumerate(best) if j == 0 or k != best[j - 1]]
        assert got[i] == "".join(PLATE_ALPHABET[k] for k in merged if k < 41)


def test_scores_of_predictions(spark):
    pairs = [("A18sk6897", "A18sk6897", 9, 9, True), ("A18sk6897", "A18sk6890", 8, 9, False),
             ("A18sk6897", "18sk6897", 0, 9, False), ("A18sk6897", "A18sk68971", 9, 10, False),
             ("A18sk6897", "", 0, 9, False), ("가나       ", "가나", 2, 9, False),
             ("가나       ", "다라       ", 7, 9, False)]
    df = spark.createDataFrame([(l, p) for l, p, *_ in pairs], "label STRING, predicted STRING")
    rows = with_scores(df).collect()
    for r, (_, _, hits, total, exact) in zip(rows, pairs):
        assert (r["letter_hits"], r["letter_total"], r["exact"]) == (hits, total, exact)
    agg = with_scores(df).agg(F.sum("letter_hits"), F.sum("letter_total"), F.count_if("exact")).first()
    assert tuple(agg) == (35, 64, 1)
