"""Curated datasets, against plain versions of their rules."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glyphline.config import PLATE_ALPHABET
from glyphline.operators.image_math import resize_bilinear
from glyphline.operators.png import decode_png_gray, encode_png_gray
from glyphline.plans.datasets import build_text_canvas_dataset, curate_plate_dataset
from glyphline.plans.sidecar import merge_sidecar_labels


def plain_curation(files, entered):
    """Path -> (label, status), each rule applied to the files that the rules before it left."""
    plates = {r["path"]: r["content"] for r in files if r["path"].startswith("/data/ocr/plates/")}
    name = {p: p.rsplit("/", 1)[1] for p in plates}
    split = {p: p.split("/")[4] for p in plates}
    label = {p: (entered.get(name[p]) or name[p][:-4] if entered.get(name[p]) is None else entered[name[p]]).strip() for p in plates}
    status = {p: "hidden" for p in plates if name[p][0] in "_."}
    for p in plates.keys() - status.keys():
        try:
            decode_png_gray(plates[p])
        except ValueError:
            status[p] = "unreadable"
    for p in plates.keys() - status.keys():
        if not 1 <= len(label[p]) <= 9 or set(label[p]) - set(PLATE_ALPHABET):
            status[p] = "bad_label"
    tested = {plates[p] for p in plates if split[p] == "test" and status.get(p) != "hidden"}
    status |= {p: "leaked" for p in plates.keys() - status.keys() if split[p] == "train" and plates[p] in tested}
    seen = set()
    for p in sorted(plates.keys() - status.keys(), key=str.encode):
        status[p] = "duplicate" if (split[p], plates[p]) in seen else "kept"
        seen.add((split[p], plates[p]))
    return {p: (split[p], label[p], status[p]) for p in plates}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_curation_equals_its_rules(spark, data_root, tmp_path, folder):
    data, out = os.path.join(data_root, folder), str(tmp_path / "plates")
    files = pq.read_table(f"{data}/image_files.parquet").to_pylist()
    entered = {r.file_name: r.label for r in merge_sidecar_labels(spark, data).collect() if r.label is not None}
    got = {r.path: (r.split, r.label, r.status) for r in curate_plate_dataset(spark, data, out).collect()}
    assert got == plain_curation(files, entered)
    content = {r["path"]: r["content"] for r in files}
    kept = spark.read.parquet(out).collect()
    assert {r.path: (r.split, r.label, "kept") for r in kept} == {p: v for p, v in got.items() if v[2] == "kept"}
    assert len({hashlib.sha256(r.content).digest() for r in kept}) == len(kept)
    assert all(bytes(r.content) == content[r.path] for r in kept)
    assert sum(r["count"] for r in spark.read.parquet(f"{out}-counts").collect()) == len(got)


def test_photos_become_canvases(spark, data_root, tmp_path):
    """Photos made up for the test. They are PNGs, whose pixels are known exactly; the source decodes JPEGs alike."""
    rng = np.random.default_rng(1)
    images = [rng.integers(0, 256, (h, w)).astype(np.uint8) for h, w in [(30, 50), (64, 128), (7, 300), (20, 20)]]
    png = [encode_png_gray(i) for i in images]
    rows = [(1, "/data/photos/train/a/ab.jpg", png[0]), (2, "/data/photos/train/b/ab.jpg", png[1]),
            (3, "/data/photos/train/c/ab.jpg", b"made-up bytes that are no image"), (-4, "/x/　 c.d .jpg", png[2]),
            (5, "/x/ab.jpeg", png[0]), (6, "/x/ab.JPG", png[0]), (7, "/x/.jpg", png[0]), (8, "/x/ \t.jpg", png[0]),
            (9, f"/x/{'a' * 20}.jpg", png[3]), (10, f"/x/{'a' * 21}.jpg", png[3]), (11, "/x/empty.jpg", b""),
            (12, "/x/no ก.jpg", png[3]), (13, "/x/cut.jpg", b"\xff\xd8\xff\xe0\x00\x10JFIF")]
    ids, paths, contents = zip(*rows)
    data = tmp_path / "data"
    data.mkdir()
    pq.write_table(pa.table({"photo_id": ids, "path": paths, "content": pa.array(contents, pa.binary())}), data / "text_photos.parquet")
    alphabet = "abcda ."
    pq.write_table(pa.table({"class_id": range(len(alphabet)), "ch": list(alphabet)}), data / "text_alphabet.parquet")
    out = tmp_path / "flat"
    got = {r.photo_id: r for r in build_text_canvas_dataset(spark, str(data), str(out)).collect()}
    assert {i: r.status for i, r in got.items()} == {
        1: "replaced", 2: "kept", 3: "unreadable", -4: "kept", **dict.fromkeys([5, 6, 7, 8, 10], "rejected"), 9: "kept",
        11: "unreadable", 12: "kept", 13: "unreadable"}
    assert got[2].label_ids == [0, 1] + [5] * 18 and got[12].label_ids is None and got[1].canvas is None
    assert sorted(os.listdir(out)) == sorted(r.new_name for r in got.values() if r.status == "kept")
    for i, image, n in [(2, 1, 2), (-4, 2, 3), (9, 3, 20), (12, 3, 4)]:
        canvas = np.frombuffer(got[i].canvas, np.uint8).reshape(64, 1280)
        assert np.abs(canvas[:, :64 * n] - resize_bilinear(images[image], 64 * n, 64)).max() <= 0.5
        assert not canvas[:, 64 * n:].any()
        assert (decode_png_gray((out / got[i].new_name).read_bytes())[0] == canvas).all()


def test_stored_photos_become_canvases(spark, data_root, tmp_path):
    rows = build_text_canvas_dataset(spark, os.path.join(data_root, "sf0.1"), str(tmp_path / "flat")).collect()
    kept = [r for r in rows if r.status == "kept"]
    assert len(rows) == pq.read_table(os.path.join(data_root, "sf0.1", "text_photos.parquet")).num_rows
    assert len({r.new_name for r in kept}) == len(kept) > len(rows) / 2
    for r in kept:
        canvas, n = np.frombuffer(r.canvas, np.uint8).reshape(64, 1280), len(r.new_name[:-4].strip())
        assert canvas[:, :64 * n].std() > 1 and not canvas[:, 64 * n:].any()
