"""Streaming jobs fed in several arrivals, with restarts from their checkpoints."""

import os

import numpy as np
import pyarrow.parquet as pq

from glyphline.plans import image_files as img
from glyphline.plans import sidecar as sc
from glyphline.sources.tables import SCHEMAS
from glyphline.streaming import files_stream as fst
from glyphline.streaming import recognition_stream as rst


def _spread_log(folder, tmp_path, late_share=0.05):
    """The odd log with its lines spread over 48 hours (test-made times), written
    in arrival order: by time, except a share of lines that arrive three hours late."""
    import datetime as dt
    import pyarrow as pa
    log = pq.read_table(f"{folder}/recognition_log.parquet")
    ids = log.column("log_id").to_numpy()
    hours = np.abs(ids) % 48
    times = [t + dt.timedelta(hours=int(h)) for t, h in zip(log.column("logged_at").to_pylist(), hours)]
    log = log.set_column(log.schema.get_field_index("logged_at"), "logged_at",
                         pa.array(times, type=log.schema.field("logged_at").type))
    late = (np.abs(ids) % 997) < late_share * 997
    arrival = np.array([t.timestamp() for t in times]) + np.where(late, 3 * 3600, 0)
    log = log.take(np.argsort(arrival, kind="stable"))
    src = tmp_path / "spread.parquet"
    pq.write_table(log, src)
    return str(src)


def _arrivals(src, landing, parts):
    """Yield after copying each slice of ``src`` into ``landing`` as a new file."""
    table = pq.read_table(src)
    landing.mkdir(parents=True)
    for i, idx in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        pq.write_table(table.take(idx), landing / f"part-{i:03d}.parquet")
        yield


def test_accuracy_windows_count_each_line_once_across_restarts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    src = _spread_log(folder, tmp_path)
    landing = tmp_path / "recognition_log.parquet"
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    for _ in _arrivals(src, landing, 5):
        source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(landing))
        got = rst.run_window_table(spark, rst.accuracy_windows(source), ["window_start", "checkpoint_name"],
                                   table, ckpt)
    single = tmp_path / "single" / "recognition_log.parquet"
    single.mkdir(parents=True)
    pq.write_table(pq.read_table(src), single / "all.parquet")
    source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(single))
    once = rst.run_window_table(spark, rst.accuracy_windows(source), ["window_start", "checkpoint_name"],
                                str(tmp_path / "once"), str(tmp_path / "ckpt-once"))
    got, once = sorted(map(tuple, got.collect())), sorted(map(tuple, once.collect()))
    assert len(once) > 10
    assert got == once


def test_latency_windows_across_restarts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing = tmp_path / "recognition_log.parquet"
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    for _ in _arrivals(f"{folder}/recognition_log.parquet", landing, 4):
        source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(landing))
        got = rst.run_window_table(spark, rst.latency_windows(source), ["day", "checkpoint_name"], table, ckpt)
    once = rst.stream_latency_by_checkpoint(spark, folder)
    norm = lambda rows: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    assert norm(got.collect()) == norm(once.collect())


def test_label_upserts_across_restarts_equal_the_merge(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing = tmp_path / "label_sidecar.parquet"
    table, ckpt = str(tmp_path / "labels"), str(tmp_path / "ckpt")
    for _ in _arrivals(f"{folder}/label_sidecar.parquet", landing, 3):
        source = spark.readStream.schema(SCHEMAS["label_sidecar"]).parquet(str(landing))
        fst.label_upserts_to(spark, source, table, ckpt)
    got = sorted(map(tuple, sc.read_label_table(spark, table).collect()))
    assert got == sorted(map(tuple, sc.merge_sidecar_labels(spark, folder).collect()))


def test_image_ingest_across_restarts_equals_the_batch_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing = tmp_path / "image_files.parquet"
    out, ckpt = str(tmp_path / "samples"), str(tmp_path / "ckpt")
    for _ in _arrivals(f"{folder}/image_files.parquet", landing, 3):
        source = spark.readStream.schema(SCHEMAS["image_files"]).parquet(str(landing))
        fst.ingest_images_to(spark, source, out, ckpt)
    got = fst.read_ingested(spark, out).select("path", "label", "label_ids", "error").collect()
    paths = [r["path"] for r in got]
    assert len(paths) == len(set(paths))
    want = img.prepare_training_table(spark, folder).select("path", "label", "label_ids", "error").collect()
    assert sorted(map(tuple, map(lambda r: (r[0], r[1], tuple(r[2] or ()), r[3] is None), got))) == \
        sorted(map(tuple, map(lambda r: (r[0], r[1], tuple(r[2] or ()), r[3] is None), want)))


def test_final_only_windows_are_emitted_once_with_final_figures(spark, data_root, tmp_path):
    import datetime as dt
    import pyarrow as pa
    folder = os.path.join(data_root, "odd")
    log = pq.read_table(f"{folder}/recognition_log.parquet")
    # Spread the lines over 48 hours (test-made times), keeping repeated lines equal.
    hours = np.abs(log.column("log_id").to_numpy()) % 48
    times = [t + dt.timedelta(hours=int(h)) for t, h in zip(log.column("logged_at").to_pylist(), hours)]
    log = log.set_column(log.schema.get_field_index("logged_at"), "logged_at",
                         pa.array(times, type=log.schema.field("logged_at").type))
    log = log.sort_by("logged_at")
    src = tmp_path / "spread.parquet"
    pq.write_table(log, src)
    landing = tmp_path / "recognition_log.parquet"
    final, ckpt = str(tmp_path / "final"), str(tmp_path / "ckpt")
    for _ in _arrivals(str(src), landing, 4):
        source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(landing))
        got = rst.run_window_table(spark, rst.accuracy_windows(source, lateness=rst.FINAL_LATENESS),
                                   ["window_start", "checkpoint_name"], final, ckpt, final_only=True)
    emitted = got.collect()
    assert emitted
    keys = [(r["window_start"], r["checkpoint_name"]) for r in emitted]
    assert len(keys) == len(set(keys))
    source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(landing))
    complete = rst.run_window_table(spark, rst.accuracy_windows(source), ["window_start", "checkpoint_name"],
                                    str(tmp_path / "all"), str(tmp_path / "ckpt2"))
    complete = {(r["window_start"], r["checkpoint_name"]): tuple(r) for r in complete.collect()}
    assert len(complete) > len(emitted)
    for r in emitted:
        assert complete[(r["window_start"], r["checkpoint_name"])] == tuple(r)


def test_window_table_compaction_keeps_the_newest_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    src = _spread_log(folder, tmp_path)
    landing = tmp_path / "recognition_log.parquet"
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    for _ in _arrivals(src, landing, 5):
        source = spark.readStream.schema(SCHEMAS["recognition_log"]).parquet(str(landing))
        windows = rst.accuracy_windows(source)
        got = rst.run_window_table(spark, windows, ["window_start", "checkpoint_name"], table, ckpt)
    before = sorted(map(tuple, got.collect()))
    keys = ["window_start", "checkpoint_name"]
    from glyphline.sources.versioned import write_version
    write_version(rst.read_window_table(spark, table, keys, windows.schema, upto=2), f"{table}/base", 2)
    after = sorted(map(tuple, rst.read_window_table(spark, table, keys, windows.schema).collect()))
    assert after == before


def test_late_lines_and_old_files_count_after_a_restart(spark, data_root, tmp_path):
    import pyarrow.compute as pc
    log = pq.read_table(os.path.join(data_root, "odd", "recognition_log.parquet")).sort_by("logged_at")
    landing = tmp_path / "recognition_log.parquet"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = log.num_rows // 2
    # The earlier half arrives last, in a file dated ten days back.
    for n, (part, age) in enumerate(((log.slice(half), 0), (log.slice(0, half), 10 * 86400))):
        name = landing / f"{n}.parquet"
        pq.write_table(part, name)
        os.utime(name, (name.stat().st_mtime - age,) * 2)
        got = rst.dedupe_recognition_log(spark, str(tmp_path), out, ckpt)
    assert got.count() == pc.count_distinct(log["log_id"]).as_py()
