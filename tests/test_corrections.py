"""Disputed labels and misread plates, against plain Python versions."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glyphline.config import PLATE_ALPHABET
from glyphline.plans import corrections
from glyphline.plans.corrections import arbitrate_label_conflicts, match_misread_plates, nearest_texts
from glyphline.plans.features import last_complete_checkpoint


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_nearest(text, known, most=2):
    """Match, distance and number of the nearest known texts."""
    near = [(edits(text, k), k) for k in known if abs(len(text) - len(k)) <= most]
    least = min((d for d, _ in near), default=most + 1)
    found = [k for d, k in near if d == least]
    return (None, None, 0) if least > most else (found[0] if len(found) == 1 else None, least, len(found))


def test_nearest_texts_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    made_up = ["".join(rng.choice(list("ab가𝒳 "), rng.integers(0, 8))) for _ in range(300)]
    known, texts = set(made_up[:60]), set(made_up[60:])
    for most in (1, 2, 3):
        got = {r.text: (r.nearest if r.n_nearest == 1 else None, r.distance, r.n_nearest) for r in nearest_texts(
            spark.createDataFrame([(t,) for t in [*texts, None]], "t string"),
            spark.createDataFrame([(t,) for t in [*known, None]], "t string"), most).collect()}
        want = {t: plain_nearest(t, known, most) for t in texts}
        assert got == {t: w for t, w in want.items() if w[2]}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_misread_plates_are_matched_as_in_a_full_comparison(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    log = pq.read_table(f"{data}/recognition_log.parquet", columns=["log_id", "label", "predicted"]).to_pylist()
    known = {r["label"] for r in log} - {None}
    want = {t: plain_nearest(t, known) for t in {r["predicted"] for r in log} - {None}}
    got = match_misread_plates(spark, data).collect()
    assert sorted(r.log_id for r in got) == sorted({r["log_id"] for r in log if r["predicted"] is not None})
    assert all((r.match, r.distance, r.n_nearest) == want[r.predicted] for r in got)


def log_probability(features, weights, text):
    """Summed over all alignments, frame by frame."""
    if any(c not in PLATE_ALPHABET for c in text):
        return None
    states = [41] + [s for c in text for s in (PLATE_ALPHABET.index(c), 41)]
    here = {-1: 1.0}
    for frame in features[2:]:
        z = np.array([w["bias"] + np.dot(np.array(w["weights"], float), frame) for w in weights])
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        then = {}
        for s, mass in here.items():
            steps = [0, 1] if s < 0 else [s, s + 1] + [s + 2] * (s % 2 == 1 and s + 2 < len(states) and states[s + 2] != states[s])
            for to in steps:
                if to < len(states):
                    then[to] = then.get(to, 0) + mass * p[states[to]]
        here = then
    total = sum(here.get(s, 0) for s in {len(states) - 1, max(len(states) - 2, 0)})
    return float(np.log(total)) if total else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_disputed_labels_are_decided_as_in_a_plain_run(spark, data_root, folder):
    data = os.path.join(data_root, folder)

    def rows(table, *columns):
        return pq.read_table(f"{data}/{table}.parquet", columns=list(columns) or None).to_pylist()

    checkpoint = last_complete_checkpoint(spark, data)
    weights = sorted({w["class_id"]: w for w in rows("head_weights") if w["checkpoint_id"] == checkpoint}.values(),
                     key=lambda w: w["class_id"])
    entered = {}
    for r in rows("label_sidecar", "file_name", "label"):
        if r["label"] is not None:
            entered.setdefault(r["file_name"], set()).add(r["label"].strip())
    stored = {r["path"] for r in rows("image_files", "path") if (r["path"] or "").startswith("/data/ocr/plates/")}
    features = {r["path"]: r["features"] for r in rows("image_features") if r["features"] is not None}
    want = {}
    for path in stored & set(features):
        name = path.rsplit("/", 1)[1]
        texts = {name[:-4].strip()} | entered.get(name, set())
        if len(texts) > 1:
            want |= {(path, t): log_probability(features[path], weights, t) for t in texts}
    got = {(r.path, r.label): r for r in arbitrate_label_conflicts(spark, data).collect()}
    assert want and set(got) == set(want)
    for (path, label), r in got.items():
        assert r.log_prob == (None if want[path, label] is None else pytest.approx(want[path, label], rel=1e-5))
        rivals = [x for x in got.values() if x.path == path and x.log_prob is not None]
        assert r.chosen == (r.log_prob is not None and r.log_prob == max(x.log_prob for x in rivals))


def test_shortened_texts_are_never_sent_whole_to_every_task(spark):
    texts = spark.createDataFrame([(f"made up {i}",) for i in range(50)], "t string")
    plan = nearest_texts(texts, texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest" in plan and "BroadcastHashJoin [rest" not in plan


def test_any_number_of_labels_for_one_name_is_scored_in_parts(spark, data_root, tmp_path, monkeypatch):
    for table in ("image_files", "image_features", "head_weights", "checkpoints"):
        os.symlink(f"{data_root}/odd/{table}.parquet", tmp_path / f"{table}.parquet")
    stored = {r["path"] for r in pq.read_table(f"{data_root}/odd/image_files.parquet", columns=["path"]).to_pylist()}
    path = min(r["path"] for r in pq.read_table(f"{data_root}/odd/image_features.parquet").to_pylist()
               if r["features"] and r["path"] in stored and r["path"].startswith("/data/ocr/plates/"))
    entries = pq.read_table(f"{data_root}/odd/label_sidecar.parquet")
    made_up = [entries.to_pylist()[0] | {"file_name": path.rsplit("/", 1)[1], "label": f"A{i}"} for i in range(600)]
    pq.write_table(pa.Table.from_pylist(made_up, entries.schema), tmp_path / "label_sidecar.parquet")
    asked, score = [], corrections.text_log_probabilities
    monkeypatch.setattr(corrections, "text_log_probabilities", lambda images, *a: asked.append(images) or score(images, *a))
    rows = [r for r in arbitrate_label_conflicts(spark, str(tmp_path)).collect() if r.path == path]
    assert len(rows) == 601 and sum(r.chosen for r in rows) == 1
    assert max(rows, key=lambda r: r.log_prob if r.log_prob is not None else -np.inf).chosen
    assert max(len(r.texts) for r in asked[0].select("texts").collect()) < 100
