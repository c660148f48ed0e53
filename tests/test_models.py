"""Pixel layouts, loss reports and output-layer training, checked by brute force
and held-out loss on the copy of the tables with nulls and repeats."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glyphline.functions.labels import decode_ids
from glyphline.operators.frames import OutputLayer, load_output_layer, mean_loss_and_gradient
from glyphline.operators.png import decode_png_gray
from glyphline.plans import features as fe
from glyphline.plans import image_files as img
from glyphline.plans import scored_frames as sf
from glyphline.plans import training as tr


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _decoded(folder):
    out = {}
    for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist():
        if r["length"] and r["path"].rsplit("/", 1)[1][:1] not in ("_", "."):
            try:
                out[r["path"]] = decode_png_gray(r["content"])[0]
            except ValueError:
                pass
    return out


def test_normalized_and_width_major_pixels(spark, odd):
    gray = _decoded(odd)
    norm = {r["path"]: r for r in img.normalize_pixels(spark, odd).collect()}
    layout = {r["path"]: r for r in img.to_model_layout(spark, odd).collect()}
    assert set(norm) == set(layout) == set(gray)
    for p, g in gray.items():
        h, w = g.shape
        assert (norm[p]["height"], norm[p]["width"]) == (h, w) == (layout[p]["height"], layout[p]["width"])
        np.testing.assert_allclose(norm[p]["pixels"], g.reshape(-1) / 255.0 * 2 - 1, atol=1e-6)
        assert np.array_equal(np.array(layout[p]["pixels"]), g.T.reshape(-1).astype(float))


def test_loss_reports_aggregate_the_per_sample_losses(spark, odd):
    rows = sf.ctc_loss(spark, odd).collect()
    want = {}
    for r in rows:
        w = want.setdefault((r["checkpoint_id"], r["split"]), [0, 0, 0, []])
        if r["encodable"]:
            w[0] += 1
            if not r["feasible"]:
                w[1] += 1
            else:
                w[3].append(r["loss"])
        else:
            w[2] += 1
    got = {(r["checkpoint_id"], r["split"]): r for r in sf.validation_loss_report(spark, odd).collect()}
    assert set(got) == set(want)
    for key, (n, infeasible, unencodable, losses) in want.items():
        g = got[key]
        assert (g["n_samples"], g["n_infeasible"], g["n_unencodable"]) == (n, infeasible, unencodable)
        assert g["mean_loss"] == (pytest.approx(np.mean(losses)) if losses else None)
    progress = {r["checkpoint_id"]: r for r in sf.checkpoint_progress(spark, odd).collect()}
    for ck, r in progress.items():
        test_losses = [x["loss"] for x in rows if x["checkpoint_id"] == ck and x["split"] == "test"
                       and x["feasible"]]
        if r["n_samples"] is not None and test_losses:
            assert r["mean_loss"] == pytest.approx(np.mean(test_losses))


def _layer(rows):
    rows = sorted(rows, key=lambda r: r["class_id"])
    return OutputLayer(np.array([r["bias"] for r in rows], dtype=np.float64),
                       np.array([r["weights"] for r in rows], dtype=np.float64))


def test_training_lowers_held_out_loss_and_resumes(spark, odd, tmp_path):
    init = fe.warm_start_checkpoint(spark, odd)
    start = load_output_layer(spark.read.parquet(f"{odd}/head_weights.parquet"), init)
    test_rows = fe.training_samples(spark, odd, "test").select("features", "label_ids").cache()
    before = mean_loss_and_gradient(test_rows, start, with_grad=False)[0]
    straight = _layer(tr.train_ctc_head(spark, odd, epochs=4, out_dir=str(tmp_path / "a")).collect())
    tr.train_ctc_head(spark, odd, epochs=2, out_dir=str(tmp_path / "b"))
    resumed = _layer(tr.train_ctc_head(spark, odd, epochs=4, out_dir=str(tmp_path / "b")).collect())
    after = mean_loss_and_gradient(test_rows, straight, with_grad=False)[0]
    assert after < before
    np.testing.assert_allclose(resumed.weights, straight.weights, rtol=1e-6, atol=1e-6)
    hist = sorted(tr.history(spark, str(tmp_path / "b")).collect())
    assert [r["epoch"] for r in hist] == [1, 2, 3, 4]
    assert all(r["test_loss"] is not None and r["train_loss"] is not None for r in hist)


def test_every_epoch_keeps_its_losses_when_weights_are_saved_less_often(spark, odd, tmp_path):
    tr.train_ctc_head(spark, odd, epochs=5, out_dir=str(tmp_path / "each"))
    tr.train_ctc_head(spark, odd, epochs=2, save_every=2, out_dir=str(tmp_path / "some"))
    tr.train_ctc_head(spark, odd, epochs=5, save_every=2, out_dir=str(tmp_path / "some"))
    each, some = (tr.history(spark, str(tmp_path / d)).orderBy("epoch").collect() for d in ("each", "some"))
    assert [r["epoch"] for r in some] == [1, 2, 3, 4, 5]
    np.testing.assert_allclose([r[1:] for r in some], [r[1:] for r in each], rtol=1e-6)
    assert sorted(f.name for f in (tmp_path / "some").iterdir()) == ["epoch=2", "epoch=4", "epoch=5"]


def test_training_needs_existing_weights(spark, odd):
    with pytest.raises(ValueError):
        tr.train_ctc_head(spark, odd, init=424242, epochs=1)


def test_early_stopping_stops_after_patience(spark, odd, tmp_path):
    # A huge minimum improvement means no epoch after the first counts as better.
    h = tr.early_stopped_training(spark, odd, max_epochs=10, patience=2, min_delta=1e9,
                                  out_dir=str(tmp_path / "es")).collect()
    epochs = sorted(r["epoch"] for r in h)
    assert epochs == [1, 2, 3]
    assert [r["epoch"] for r in h if r["kept"]] == [1]


def test_word_training_labels_round_trip(spark, odd):
    alphabet = img.stored_alphabet(spark, odd)
    # Class ids of the trained text model; 1,125 itself is its blank.
    assert (alphabet[26], alphabet[1124], len(alphabet)) == ("A", " ", 1125)
    t = img.prepare_word_training_table(spark, odd)
    good = t.filter("error IS NULL").select("label", decode_ids("label_ids", alphabet).alias("back")).collect()
    assert good and all(r["label"] == r["back"] for r in good)
    bad = t.filter("error IS NOT NULL").filter(F.col("pixels").isNotNull()).count()
    assert bad == 0
