"""Single files written by tasks."""

import os

import pytest

from glyphline.plans import image_files as img
from glyphline.sources.loose_files import file_system, write_files


def test_a_lost_task_leaves_no_file(spark, tmp_path):
    out = tmp_path / "out folder"
    rows = spark.range(0, 40, numPartitions=4).selectExpr("concat('sub/', id, ' .bin') AS new_name", "encode(id, 'utf-8') AS content")

    def fail(batches):
        yield from batches
        raise OSError("made-up loss of an executor")

    with pytest.raises(Exception, match="made-up loss"):
        write_files(rows.mapInArrow(fail, rows.schema), str(out))
    assert os.listdir(out) == []
    written = write_files(rows, f"file://{out}".replace(" ", "%20")).collect()
    assert sorted(r.name for r in written) == sorted(f"sub/{i} .bin" for i in range(40))
    assert os.listdir(out) == ["sub"] and len(os.listdir(out / "sub")) == 40
    assert (out / "sub" / "17 .bin").read_bytes() == b"17"


def test_equal_names_and_unreachable_folders_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([("a", b"1"), ("a", b"2")], "new_name string, content binary")
    with pytest.raises(ValueError, match="2 rows are to be written as 'a'"):
        write_files(rows, str(tmp_path / "out"))
    assert os.listdir(tmp_path / "out") == []
    with pytest.raises(ValueError, match="cannot be written"):
        write_files(rows, "unknownfs://host/out")
    with pytest.raises(ValueError, match="cannot be written"):
        file_system("hdfs://")


def test_canvases_left_out_say_why(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    rows = img.write_word_canvases(spark, folder, str(tmp_path / "canvas")).collect()
    assert len(rows) == img.pad_word_canvas(spark, folder).count()
    names = {}
    for r in rows:
        names.setdefault(r.path.rsplit("/", 1)[1], []).append(r)
    for same in names.values():
        drawn = [r for r in same if r.pixels is not None]
        assert sum(r.error is None for r in same) == bool(drawn)
        for r in drawn:
            assert r.error in (None, f"replaced by {max(d.path for d in drawn)}")
