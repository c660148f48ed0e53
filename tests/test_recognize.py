"""Recognising images with a supplied network, end to end on images built here."""

import datetime as dt

import numpy as np

from glyphline.config import PLATE_ALPHABET, PLATE_BLANK
from glyphline.operators.png import encode_png_gray
from glyphline.plans.recognize import evaluate_word_recognizer, recognize_image_folder


def _render(label):
    """A 64 x 128 image whose 32 four-pixel-wide column strips spell the label.

    Each strip's gray level encodes one class; frames 0-1 are junk, then each
    character takes two strips followed by a blank strip.
    """
    ids = [0, 0]
    for ch in label:
        ids += [PLATE_ALPHABET.index(ch)] * 2 + [PLATE_BLANK]
    ids += [PLATE_BLANK] * (32 - len(ids))
    levels = np.array(ids[:32], dtype=np.float64) * 6.0
    return np.repeat(levels, 4)[None, :].repeat(64, axis=0).astype(np.uint8)


def _toy_factory():
    def make_model(weights):
        shift = 0 if weights in (None, "good") else 1

        def run(x):
            cols = x[..., 0].mean(axis=2)                  # (B, 128): one value per image column
            gray = (cols + 1) / 2 * 255
            strips = gray.reshape(x.shape[0], 32, 4).mean(axis=2)
            ids = np.clip(np.rint(strips / 6.0).astype(int) + shift, 0, PLATE_BLANK)
            out = np.full((x.shape[0], 32, PLATE_BLANK + 1), 0.001, dtype=np.float32)
            np.put_along_axis(out, ids[..., None], 0.9, axis=2)
            return out
        return run
    return make_model


def _write_files(spark, tmp_path, rows):
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(p, t, len(c), c) for p, c in rows],
                               "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY")
    folder = str(tmp_path / "tables")
    df.write.parquet(f"{folder}/image_files.parquet")
    return folder


def test_folder_recognition_reads_the_rendered_labels(spark, tmp_path):
    base = "/data/ocr/plates/test/b000000/"
    labels = ["A18sk6897", "Z12gj3456", "B0"]
    rows = [(base + lab + ".jpg", encode_png_gray(_render(lab))) for lab in labels]
    rows.append((base + "broken.jpg", b"not an image"))  # made up: bytes that are no image
    rows.append((base + "deeper/A1.jpg", encode_png_gray(_render("A1"))))  # not directly in the folder
    folder = _write_files(spark, tmp_path, rows)
    m = recognize_image_folder(spark, folder, _toy_factory(), base, weights="good").first()
    assert m["n_samples"] == 4 and m["n_failed"] == 1
    assert m["n_exact"] == 3
    assert m["seconds_per_image"] is not None and m["seconds_per_image"] >= 0


def test_checkpoints_are_scored_separately(spark, tmp_path):
    base = "/data/ocr/words/test/b000000/"
    rows = [(base + lab + ".jpg", encode_png_gray(_render(lab))) for lab in ["A1", "B2", "C3"]]
    folder = _write_files(spark, tmp_path, rows)
    t = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(0, "m--01.hdf5", "good", 1, 0.5, t), (1, "m--02.hdf5", "bad", 2, 0.4, t),
                           (2, "notes.txt", "x", None, None, t)],
                          "checkpoint_id INT, name STRING, path STRING, epoch INT, val_loss DOUBLE, saved_at TIMESTAMP"
                          ).write.parquet(f"{folder}/checkpoints.parquet")
    got = {r["checkpoint_id"]: r for r in
           evaluate_word_recognizer(spark, folder, _toy_factory(), alphabet=PLATE_ALPHABET).collect()}
    assert set(got) == {0, 1}
    assert got[0]["accuracy"] == 1.0 and got[0]["n_samples"] == 3
    assert got[1]["accuracy"] == 0.0


def test_sidecar_file_keeps_leading_zeros(spark, tmp_path):
    from glyphline.sources.sidecar_files import attach_labels_from_file, read_sidecar_file
    p = tmp_path / "labels.csv"
    p.write_text("file_name,label\na.jpg,0000\nb c.jpg,가나\n", encoding="utf-8")
    files = spark.createDataFrame([("/x/a.jpg",), ("/x/b c.jpg",), ("/x/z.jpg",)], "path STRING")
    got = {r["path"]: r["label"] for r in attach_labels_from_file(files, read_sidecar_file(spark, str(p))).collect()}
    assert got == {"/x/a.jpg": "0000", "/x/b c.jpg": "가나", "/x/z.jpg": None}
