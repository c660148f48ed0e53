"""Stored networks on stored images, against plain NumPy runs."""

import os
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from glyphline.config import PLATE_ALPHABET
from glyphline.operators.ctc_math import aligned
from glyphline.operators.png import decode_png_gray
from glyphline.plans.features import last_complete_checkpoint
from glyphline.plans.stored_networks import cut_character_images, evaluate_text_recognizer, read_image_folder
from glyphline.plans.text_training import mean_loss, text_samples, train_text_recognizer
from glyphline.operators.frames import output_layers
from glyphline.sources.tables import TEXT_HEAD_WEIGHTS, read_table


def rows(data, table):
    return pq.read_table(f"{data}/{table}.parquet").to_pylist()


def read_text(features, weights, alphabet):
    """Best-path text of one image, frame by frame."""
    text, before = "", None
    for frame in features[2:]:
        top = int(np.argmax([w["bias"] + np.dot(np.array(w["weights"], float), frame) for w in weights]))
        if top != before and top < len(alphabet):
            text += alphabet[top]
        before = top
    return text


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_images_are_read_as_in_a_plain_run(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    checkpoint = last_complete_checkpoint(spark, data)
    weights = sorted({w["class_id"]: w for w in rows(data, "head_weights") if w["checkpoint_id"] == checkpoint}.values(),
                     key=lambda w: w["class_id"])
    files = {f["path"]: f["content"] for f in rows(data, "image_files")}
    features = {f["path"]: f["features"] for f in rows(data, "image_features") if f["features"] is not None}
    some = sorted(features)[::1 if folder == "odd" else 9]
    by_content = {files[p]: p for p in sorted(features, reverse=True) if p in files}
    got = {r.path: r for r in read_image_folder(spark, data).collect()}
    assert set(got) == {p for p, c in files.items() if p.startswith("/data/ocr/plates/") and c and p.rsplit("/", 1)[1][0] not in "_."}
    for path, r in got.items():
        assert r.read_from == (path if path in features else by_content.get(files[path]))
        assert (r.predicted is None) == (r.read_from is None) and r.label == path.rsplit("/", 1)[1][:-4]
        assert r.exact == ((r.predicted or "") == r.label)
    for path in set(some) & set(got):
        assert got[path].predicted == read_text(features[path], weights, PLATE_ALPHABET)


def test_text_weight_files_score_as_in_a_plain_run(spark, data_root):
    data = os.path.join(data_root, "odd")
    alphabet = "".join(r["ch"] for r in sorted({r["class_id"]: r for r in rows(data, "text_alphabet")}.values(), key=lambda r: r["class_id"]))
    photos = {p["photo_id"]: p["path"] for p in rows(data, "text_photos") if p["path"].startswith("/data/photos/test/")}
    features = {f["photo_id"]: f["features"] for f in rows(data, "text_features") if f["features"] and f["photo_id"] in photos}
    by_file = {}
    for w in rows(data, "text_head_weights"):
        by_file.setdefault(w["checkpoint_name"], {})[w["class_id"]] = w
    want = {}
    for name, weights in by_file.items():
        read = [(read_text(f, [weights[c] for c in sorted(weights)], alphabet),
                 photos[i].rsplit("/", 1)[1].rsplit(".", 1)[0][:9].ljust(9)) for i, f in features.items()]
        want[name] = (len(read), sum(p == t for p, t in read), sum(a == b for p, t in read for a, b in zip(p, t)),
                      sum(max(len(p), len(t)) for p, t in read))
    got = evaluate_text_recognizer(spark, data).collect()
    assert {r.checkpoint_name: (r.n_samples, r.n_exact, r.letter_hits, r.letter_total) for r in got} == want


def test_alignment_equals_enumeration():
    rng = np.random.default_rng(1)
    y = rng.random((12, 5, 3))
    y[0, 2] = 0
    labels = rng.integers(0, 2, (12, 2))
    first, last, total = aligned(y, labels, 2)
    for i in range(12):
        best = 0.0
        for path in product(range(3), repeat=5):
            runs = [(c, t) for t, c in enumerate(path) if t == 0 or path[t - 1] != c]
            if [c for c, _ in runs if c != 2] == labels[i].tolist():
                best = max(best, float(np.prod(y[i, np.arange(5), path])))
        assert np.exp(total[i]) == pytest.approx(best)
        if best:
            path = np.full(5, 2)
            for k in range(2):
                path[first[i, k]:last[i, k] + 1] = labels[i, k]
            assert np.prod(y[i, np.arange(5), path]) == pytest.approx(best)


def test_characters_are_cut_where_they_lie(spark, data_root, tmp_path):
    data, out = os.path.join(data_root, "odd"), tmp_path / "characters"
    found = cut_character_images(spark, data, str(out)).collect()
    files = {f["path"]: f["content"] for f in rows(data, "image_files")}
    by_path = {}
    for r in found:
        by_path.setdefault(r.path, []).append(r)
        gray, _ = decode_png_gray(files[r.path])
        cut = gray[:, r.first_frame * gray.shape[1] // 32:(r.last_frame + 1) * gray.shape[1] // 32]
        assert (r.height, r.width) == cut.shape and bytes(r.crop) == cut.tobytes()
    for path, letters in by_path.items():
        letters.sort(key=lambda r: r.position)
        assert "".join(r.ch for r in letters) == path.rsplit("/", 1)[1][:-4]
        assert letters[0].first_frame >= 2 and all(a.last_frame < b.first_frame for a, b in zip(letters, letters[1:]))
    written = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names]
    assert len(written) == sum(r.width > 0 for r in found)
    assert {d for d in os.listdir(out)} == {r.ch for r in found}


def test_text_training_halves_both_losses(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.1")
    layers = output_layers(read_table(spark, data, TEXT_HEAD_WEIGHTS), "checkpoint_name")
    samples = text_samples(spark, data)
    before = [mean_loss(samples.where(f"split = '{s}'"), layers[min(layers)]) for s in ("train", "test")]
    final = train_text_recognizer(spark, data, epochs=4, out_dir=str(tmp_path / "run"))
    trained = output_layers(final.selectExpr("'final' AS name", "*"), "name")["final"]
    after = [mean_loss(samples.where(f"split = '{s}'"), trained) for s in ("train", "test")]
    assert all(a < b / 2 for a, b in zip(after, before))
    history = spark.read.parquet(str(tmp_path / "run" / "history")).orderBy("epoch").collect()
    assert [r.epoch for r in history] == [1, 2, 3, 4] and history[-1].test_loss == pytest.approx(after[1], rel=1e-4)
    saved = sorted(os.listdir(tmp_path / "run"))
    assert saved[1:] == [f"text_rec--{r.epoch:02d}--{r.test_loss:.3f}" for r in history]
    with pytest.raises(ValueError, match="no text weight file"):
        train_text_recognizer(spark, data, init="missing.hdf5")
