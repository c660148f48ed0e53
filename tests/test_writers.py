"""Writers: files and tables written from the stored tables, read back and compared."""

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from glyphline.operators.png import decode_png_gray
from glyphline.plans import features as fe
from glyphline.plans import image_files as img
from glyphline.plans import recognition as rec


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_training_batches_are_written_with_their_features(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = str(tmp_path / "batches")
    report = {r["epoch"]: r for r in fe.write_training_batches(spark, folder, out, epochs=2, batch_size=8).collect()}
    plan = {(r["epoch"], r["batch_id"]): r["sample_ids"]
            for r in fe.build_training_batches(spark, folder, epochs=2, batch_size=8).collect()}
    written = spark.read.parquet(out).collect()
    assert {(r["epoch"], r["batch_id"]): r["sample_id"] for r in written} == plan
    feats = {r["sample_id"]: r["features"] for r in pq.read_table(f"{folder}/frame_features.parquet").to_pylist()}
    for r in written:
        assert [feats[s] for s in r["sample_id"]] == [list(map(list, f)) for f in r["features"]]
    n = spark.read.parquet(f"{folder}/frame_features.parquet").filter(
        "split = 'train' AND label IS NOT NULL AND features IS NOT NULL").select("sample_id").distinct().count()
    for e in (0, 1):
        assert report[e]["n_batches"] == n // 8 and report[e]["dropped_samples"] == n % 8


def test_training_table_goes_to_samples_and_quarantine(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = str(tmp_path / "prepared")
    counts = {r["split"]: r for r in img.write_training_table(img.prepare_training_table(spark, folder), out).collect()}
    table = img.prepare_training_table(spark, folder)
    for split, r in counts.items():
        assert r["kept"] == table.filter(f"split = '{split}' AND error IS NULL").count()
        assert r["rejected"] == table.filter(f"split = '{split}' AND error IS NOT NULL").count()
    assert img.quarantined_files(spark, out).filter("error IS NULL").count() == 0
    kept = img.kept_samples(spark, out)
    assert kept.count() == table.filter("error IS NULL").count()
    assert set(kept.columns) >= {"path", "split", "label", "label_ids", "pixels"}


def test_flattened_copies_hold_the_kept_bytes(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = tmp_path / "flat"
    manifest = img.write_flattened_words(spark, folder, str(out)).filter("kept").collect()
    content = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    assert sorted(os.listdir(out)) == sorted(r["new_name"] for r in manifest)
    saved = spark.read.parquet(f"{out}-manifest")
    assert sorted(saved.collect(), key=repr) == sorted(img.flatten_word_dataset(spark, folder).collect(), key=repr)
    for r in manifest:
        assert (out / r["new_name"]).read_bytes() == content[r["path"]]


def test_renamed_plates_keep_their_folders(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = tmp_path / "renamed"
    kept = img.write_renamed_plates(spark, folder, str(out)).filter("kept").collect()
    content = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    for r in kept:
        target = out / (r["path"].rsplit("/", 1)[0].lstrip("/")) / r["new_name"]
        assert hashlib.sha256(target.read_bytes()).digest() == hashlib.sha256(content[r["path"]]).digest()


def test_canvas_pngs_decode_to_the_canvas(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = tmp_path / "canvas"
    rows = img.write_word_canvases(spark, folder, str(out)).filter("error IS NULL").collect()
    assert rows
    assert sorted(os.listdir(out)) == sorted(r["path"].rsplit("/", 1)[1] for r in rows)
    for r in rows:
        gray, _ = decode_png_gray((out / r["path"].rsplit("/", 1)[1]).read_bytes())
        assert gray.shape == (64, 1280)
        assert np.abs(gray.astype(float) - np.array(r["pixels"]).reshape(64, 1280)).max() <= 0.5 + 1e-6


def test_report_lines_are_written_per_run(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = str(tmp_path / "report")
    report = rec.prediction_report(spark, folder)
    rec.write_prediction_report(report, out)
    written = spark.read.text(out).collect()
    assert sorted(r["value"] for r in written) == sorted(r["line"] for r in report.collect() if r["line"] is not None)


def test_reports_from_a_decoded_table_equal_the_direct_ones(spark, data_root, tmp_path):
    from glyphline.plans import scored_frames as sf
    folder = _odd(data_root)
    decoded = sf.write_decoded_frames(spark, folder, str(tmp_path / "decoded"))
    for job in (sf.localized_readout, sf.accuracy_by_label_length, sf.best_checkpoint, sf.checkpoint_sweep,
                sf.train_test_gap):
        direct = job(spark, folder)
        reused = job(spark, folder, decoded=decoded).select(*direct.columns)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, reused.collect())), job.__name__


def test_image_folders_read_like_the_stored_table(spark, tmp_path):
    from glyphline.plans.image_files import training_table
    from glyphline.sources.files import read_image_folder
    from glyphline.operators.png import encode_png_gray
    root = tmp_path / "data" / "ocr" / "plates" / "train" / "b000000"
    root.mkdir(parents=True)
    img = (np.arange(40 * 90) % 256).astype(np.uint8).reshape(40, 90)
    (root / "A18sk6897.jpg").write_bytes(encode_png_gray(img))
    (root / "가나 %+#.jpg").write_bytes(encode_png_gray(img))  # a name with Hangul, a space and '%+#'
    (root / "_skipped.jpg").write_bytes(encode_png_gray(img))
    (root / "broken.jpg").write_bytes(b"made-up bytes that are not an image")
    files = read_image_folder(spark, str(tmp_path / "data"), pattern="*.jpg")
    names = sorted(r["path"].rsplit("/", 1)[1] for r in files.collect())
    assert names == sorted(["A18sk6897.jpg", "가나 %+#.jpg", "broken.jpg"])
    store_root = str(tmp_path / "data" / "ocr") + "/"
    rows = {r["label"]: r for r in training_table(files, root=store_root).collect()}
    assert rows["A18sk6897"]["error"] is None and len(rows["A18sk6897"]["pixels"]) == 128 * 64
    assert rows["broken"]["error"] is not None
    assert rows["가나 %+#"]["error"] is not None  # characters outside the plate alphabet


def test_evaluation_writes_predictions_next_to_the_metrics(spark, data_root, tmp_path):
    folder = _odd(data_root)
    out = str(tmp_path / "eval")
    written = sorted(map(tuple, fe.evaluate_recognizer(spark, folder, output_dir=out).collect()))
    assert written == sorted(map(tuple, fe.evaluate_recognizer(spark, folder).collect()))
    preds = spark.read.parquet(f"{out}/predictions")
    assert preds.filter("scored").count() == sum(r[1] for r in written)


def test_writers_leave_an_existing_folder_alone(spark, data_root, tmp_path):
    out = tmp_path / "batches"
    out.mkdir()
    (out / "notes.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fe.write_training_batches(spark, _odd(data_root), str(out))
    assert (out / "notes.txt").read_text() == "kept"


def test_jobs_write_into_a_folder_and_return_the_same_rows(spark, data_root, tmp_path):
    from glyphline.plans import sidecar as sc
    folder = _odd(data_root)
    for job in (sc.merge_sidecar_labels, rec.prediction_report, img.prepare_training_table, fe.build_training_batches):
        out = tmp_path / job.__name__
        plain, written = job(spark, folder), job(spark, folder, out_dir=str(out))
        assert written.columns == plain.columns and (out / "_SUCCESS").exists()
        assert sorted(map(str, written.collect())) == sorted(map(str, plain.collect()))
    canvases = img.pad_word_canvas(spark, folder, out_dir=str(tmp_path / "canvases"))
    assert canvases.count() == img.pad_word_canvas(spark, folder).count()
    assert len(list((tmp_path / "canvases").iterdir())) >= canvases.where("error IS NULL").count() > 0
