"""Jobs over the stored tables, checked against DuckDB statements, brute force
and restarts, on the small scale and on the copy with nulls and repeats."""

import datetime as dt
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glyphline.plans import features as fe
from glyphline.plans import image_files as img
from glyphline.plans import recognition as rec
from glyphline.plans import scored_frames as sf
from glyphline.plans import sidecar as sc
from glyphline.operators.ctc_math import ctc_neg_log_likelihood
from glyphline.streaming import recognition_stream as rst

TABLES = ["image_files", "label_sidecar", "checkpoints", "head_weights", "frame_features",
          "frame_scores", "recognition_log"]

CASES = [
    (rec.score_predictions, rec.SCORE_PREDICTIONS_SQL), (rec.sequence_accuracy, rec.SEQUENCE_ACCURACY_SQL),
    (rec.letter_accuracy, rec.LETTER_ACCURACY_SQL), (rec.mean_latency, rec.MEAN_LATENCY_SQL),
    (rec.run_summary, rec.RUN_SUMMARY_SQL), (rec.accuracy_by_region, rec.ACCURACY_BY_REGION_SQL),
    (rec.character_confusion, rec.CHARACTER_CONFUSION_SQL),
    (rec.letter_accuracy_by_position, rec.LETTER_ACCURACY_BY_POSITION_SQL),
    (rec.hardest_labels_top_k, rec.HARDEST_LABELS_TOP_K_SQL), (rec.parse_plates, rec.PARSE_PLATES_SQL),
    (rec.localize_plates, rec.LOCALIZE_PLATES_SQL), (rec.prediction_report, rec.PREDICTION_REPORT_SQL),
    (sf.ctc_greedy_decode, sf.CTC_GREEDY_DECODE_SQL), (fe.encode_labels, fe.ENCODE_LABELS_SQL),
    (fe.epoch_plan, fe.EPOCH_PLAN_SQL), (fe.shuffle_epochs, fe.SHUFFLE_EPOCHS_SQL),
    (fe.build_training_batches, fe.BUILD_TRAINING_BATCHES_SQL),
    (img.labels_from_filenames, img.LABELS_FROM_FILENAMES_SQL),
    (img.filter_labeled_files, img.FILTER_LABELED_FILES_SQL),
    (img.label_overlap_between_splits, img.LABEL_OVERLAP_BETWEEN_SPLITS_SQL),
    (img.duplicate_image_content, img.DUPLICATE_IMAGE_CONTENT_SQL),
    (img.train_test_leakage, img.TRAIN_TEST_LEAKAGE_SQL),
    (img.rename_plates_width9, img.RENAME_PLATES_WIDTH9_SQL),
    (img.flatten_word_dataset, img.FLATTEN_WORD_DATASET_SQL),
    (sc.merge_sidecar_labels, sc.MERGE_SIDECAR_LABELS_SQL),
    (sc.attach_sidecar_labels, sc.ATTACH_SIDECAR_LABELS_SQL),
    (sc.label_disagreement_audit, sc.LABEL_DISAGREEMENT_AUDIT_SQL),
    (fe.class_frequency, fe.CLASS_FREQUENCY_SQL), (fe.decode_labels, fe.DECODE_LABELS_SQL),
    (img.scan_images, img.SCAN_IMAGES_SQL), (img.scan_image_tree, img.SCAN_IMAGE_TREE_SQL),
    (img.infeasible_labels, img.INFEASIBLE_LABELS_SQL), (img.alphabet_coverage, img.ALPHABET_COVERAGE_SQL),
    (img.label_length_profile, img.LABEL_LENGTH_PROFILE_SQL),
    (sf.accuracy_by_label_length, sf.ACCURACY_BY_LABEL_LENGTH_SQL),
    (sf.checkpoint_sweep, sf.CHECKPOINT_SWEEP_SQL), (sf.train_test_gap, sf.TRAIN_TEST_GAP_SQL),
    (sf.best_checkpoint, sf.BEST_CHECKPOINT_SQL),
    (rst.dedupe_recognition_log, rec.DEDUPE_RECOGNITION_LOG_SQL),
    (fe.assemble_batches, fe.ASSEMBLE_BATCHES_SQL), (sf.localized_readout, sf.LOCALIZED_READOUT_SQL),
    (img.write_image_dataset, img.WRITE_IMAGE_DATASET_SQL),
    (sf.ctc_loss, sf.CTC_LOSS_SQL), (sf.validation_loss_report, sf.VALIDATION_LOSS_REPORT_SQL),
    (sf.checkpoint_progress, sf.CHECKPOINT_PROGRESS_SQL),
    (fe.decode_feature_predictions, fe.DECODE_FEATURE_PREDICTIONS_SQL),
    (fe.evaluate_recognizer, fe.EVALUATE_RECOGNIZER_SQL), (fe.predict_frames, fe.PREDICT_FRAMES_SQL),
    (rst.stream_accuracy_windows, rec.STREAM_ACCURACY_WINDOWS_SQL),
    (rst.stream_latency_by_checkpoint, rec.STREAM_LATENCY_BY_CHECKPOINT_SQL),
    (sc.annotator_agreement, sc.ANNOTATOR_AGREEMENT_SQL),
    (sf.confidence_calibration, sf.CONFIDENCE_CALIBRATION_SQL),
    (sf.compare_checkpoints_paired, sf.COMPARE_CHECKPOINTS_PAIRED_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = job(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(folder).sql(sql).fetchall()), key=repr)
    assert got == want


def test_ctc_loss_job_equals_kernel(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r["checkpoint_id"], r["sample_id"]): r for r in sf.ctc_loss(spark, folder).collect()}
    rows = (spark.read.parquet(f"{folder}/frame_scores.parquet")
            .filter(F.col("scores").isNotNull() & F.col("label").isNotNull()).collect())
    alphabet = "adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789"
    assert {(r["checkpoint_id"], r["sample_id"]) for r in rows} == set(got)
    for r in rows:
        out = got[(r["checkpoint_id"], r["sample_id"])]
        if any(c not in alphabet for c in r["label"]):
            assert not out["encodable"] and out["loss"] is None
            continue
        ids = [alphabet.index(c) for c in r["label"]]
        y = np.array(r["scores"], dtype=np.float64)[None, 2:, :]
        want = ctc_neg_log_likelihood(y, np.array([ids]).reshape(1, -1), 41)[0]
        if np.isfinite(want) and len(ids) + sum(a == b for a, b in zip(ids, ids[1:])) <= 30:
            assert out["feasible"] and out["loss"] == pytest.approx(want, rel=1e-9)
        else:
            assert not out["feasible"] and out["loss"] is None


def test_pixel_jobs_agree(spark, data_root):
    folder = os.path.join(data_root, "odd")
    resized = {r["path"]: np.array(r["pixels"]) for r in img.resize_images(spark, folder).collect()}
    prepared = img.prepare_training_table(spark, folder).filter("error IS NULL").collect()
    assert prepared
    for r in prepared:
        row_major = resized[r["path"]].reshape(64, 128)
        expect = (row_major.T.reshape(-1) / 255.0) * 2 - 1
        np.testing.assert_allclose(np.array(r["pixels"]), expect, atol=1e-5)
    decoded = img.decode_images(spark, folder)
    assert decoded.filter("error IS NOT NULL").count() > 0
    assert decoded.filter("error IS NULL AND length(data) <> height * width").count() == 0


def test_log_dedupe_survives_restart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    table = pq.read_table(f"{folder}/recognition_log.parquet")
    landing = tmp_path / "landing" / "recognition_log.parquet"
    landing.mkdir(parents=True)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    thirds = np.array_split(np.arange(table.num_rows), 3)
    for i, part in enumerate(thirds):
        pq.write_table(table.take(part), landing / f"part-{i}.parquet")
        source = spark.readStream.schema(spark.read.parquet(f"{folder}/recognition_log.parquet").schema) \
            .parquet(str(landing))
        rst.dedupe_log_to(spark, source, out, ckpt)
    result = spark.read.parquet(out)
    assert result.count() == result.select("log_id").distinct().count()
    assert result.count() == table.select(["log_id"]).to_pandas()["log_id"].nunique()


def test_top_k_plan_limits_before_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = rec.hardest_labels_top_k(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_label_jobs_stay_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (rec.letter_accuracy, sf.ctc_greedy_decode, fe.encode_labels, img.flatten_word_dataset):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def _numpy_layer(folder, checkpoint_id):
    hw = pq.read_table(f"{folder}/head_weights.parquet").to_pylist()
    rows = {r["class_id"]: r for r in hw if r["checkpoint_id"] == checkpoint_id}
    bias = np.array([rows[c]["bias"] for c in range(42)], dtype=np.float64)
    weights = np.array([rows[c]["weights"] for c in range(42)], dtype=np.float64)
    return bias, weights


def _greedy(top, alphabet="adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789"):
    merged = [k for j, k in enumerate(top) if j == 0 or k != top[j - 1]]
    return "".join(alphabet[k] for k in merged if k < 41)


def test_output_layer_jobs_match_numpy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    ck = fe.last_complete_checkpoint(spark, folder)
    bias, weights = _numpy_layer(folder, ck)
    ff = pq.read_table(f"{folder}/frame_features.parquet").to_pylist()
    want, per_split = {}, {}
    for r in ff:
        if r["features"] is None:
            continue
        z = np.array(r["features"], dtype=np.float64) @ weights.T + bias
        pred = _greedy(list(np.argmax(z[2:], axis=1)))
        want[r["sample_id"]] = pred
        if r["label"] is not None:
            l = r["label"]
            hits = sum(a == b for a, b in zip(pred, l))
            per_split.setdefault(r["split"], {})[r["sample_id"]] = (pred == l, hits, max(len(pred), len(l)))
    got = {r["sample_id"]: r["predicted"] for r in fe.decode_feature_predictions(spark, folder).collect()}
    assert got == want
    metrics = {r["split"]: r for r in fe.evaluate_recognizer(spark, folder).collect()}
    for split, rows in per_split.items():
        m = metrics[split]
        assert m["n_samples"] == len(rows)
        assert m["n_exact"] == sum(x for x, _, _ in rows.values())
        assert m["letter_hits"] == sum(h for _, h, _ in rows.values())
        assert m["letter_total"] == sum(t for _, _, t in rows.values())


def test_predicted_frames_are_softmax_of_the_layer(spark, data_root):
    folder = os.path.join(data_root, "odd")
    ck = fe.last_complete_checkpoint(spark, folder)
    bias, weights = _numpy_layer(folder, ck)
    feats = {r["sample_id"]: r["features"] for r in pq.read_table(f"{folder}/frame_features.parquet").to_pylist()
             if r["features"] is not None}
    out = fe.predict_frames(spark, folder).collect()
    assert {r["sample_id"] for r in out} == set(feats)
    for r in out:
        z = np.array(feats[r["sample_id"]], dtype=np.float64) @ weights.T + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        np.testing.assert_allclose(np.array(r["scores"]), p, rtol=1e-4, atol=1e-7)


def test_missing_checkpoint_weights_fail(spark, data_root):
    folder = os.path.join(data_root, "odd")
    with pytest.raises(ValueError):
        fe.predict_frames(spark, folder, checkpoint_id=987654)


def test_full_batch_steps_match_a_numpy_run(spark, data_root):
    from glyphline.operators.ctc_math import ctc_loss_and_grad, softmax
    from glyphline.plans import training as tr
    folder = os.path.join(data_root, "odd")
    init = fe.warm_start_checkpoint(spark, folder)
    bias, weights = _numpy_layer(folder, init)
    alphabet = "adefghjknqrstwABCDEFGHIJKLMNOPZ0123456789"
    rows = {}
    for r in pq.read_table(f"{folder}/frame_features.parquet").to_pylist():
        lab = r["label"]
        if (r["split"] == "train" and r["features"] is not None and lab is not None and 1 <= len(lab) <= 9
                and all(c in alphabet for c in lab)):
            rows[r["sample_id"]] = (np.array(r["features"], dtype=np.float64), [alphabet.index(c) for c in lab])
    theta = np.concatenate([bias[:, None], weights], axis=1)
    acc_g = np.zeros_like(theta)
    acc_u = np.zeros_like(theta)

    def loss_and_grad(theta):
        total, grad = 0.0, np.zeros_like(theta)
        for f, ids in rows.values():
            y = softmax(f @ theta[:, 1:].T + theta[:, 0])
            nll, g, _ = ctc_loss_and_grad(y[None, 2:], np.array([ids]), 41)
            total += nll[0]
            grad[:, 0] += g[0].sum(axis=0)
            grad[:, 1:] += g[0].T @ f[2:]
        return total / len(rows), grad / len(rows)

    want = []
    for step in range(6):
        loss, g = loss_and_grad(theta)
        want.append(loss)
        if step < 5:
            acc_g = 0.95 * acc_g + 0.05 * g ** 2
            u = g * np.sqrt(acc_u + 1e-6) / np.sqrt(acc_g + 1e-6)
            theta = theta - u
            acc_u = 0.95 * acc_u + 0.05 * u ** 2
    got = [r["mean_loss"] for r in sorted(tr.ctc_head_full_batch_steps(spark, folder).collect(), key=lambda r: r["step"])]
    np.testing.assert_allclose(got, want, rtol=1e-9)
    assert all(b < a for a, b in zip(got, got[1:]))


def test_image_size_profile_matches_a_python_count(spark, data_root):
    from glyphline.operators.png import decode_png_gray
    folder = os.path.join(data_root, "odd")
    want = {}
    for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist():
        parts = r["path"].split("/")
        key = (parts[3], parts[4])
        w = want.setdefault(key, {"n_files": 0, "n_hidden": 0, "n_empty": 0, "n_undecodable": 0, "n_color": 0,
                                  "widths": [], "heights": [], "total_bytes": 0})
        w["n_files"] += 1
        w["total_bytes"] += r["length"]
        w["n_hidden"] += parts[-1][:1] in ("_", ".")
        if r["length"] == 0:
            w["n_empty"] += 1
            continue
        try:
            gray, color = decode_png_gray(r["content"])
        except ValueError:
            w["n_undecodable"] += 1
            continue
        w["n_color"] += color
        w["heights"].append(gray.shape[0])
        w["widths"].append(gray.shape[1])
    got = {(r["collection"], r["split"]): r for r in img.image_size_profile(spark, folder).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for c in ("n_files", "n_hidden", "n_empty", "n_undecodable", "n_color", "total_bytes"):
            assert g[c] == w[c], (key, c)
        assert (g["min_width"], g["max_width"]) == (min(w["widths"]), max(w["widths"]))
        assert (g["min_height"], g["max_height"]) == (min(w["heights"]), max(w["heights"]))
        assert g["mean_width"] == pytest.approx(np.mean(w["widths"]))


def test_decoded_pixels_match_the_python_decoder(spark, data_root):
    from glyphline.operators.png import decode_png_gray
    folder = os.path.join(data_root, "odd")
    raw = {r["path"]: r for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    got = {r["path"]: r for r in img.decode_images(spark, folder).collect()}
    visible = {p for p, r in raw.items() if r["length"] > 0 and p.rsplit("/", 1)[1][:1] not in ("_", ".")}
    assert set(got) == visible
    for p, r in got.items():
        try:
            gray, _ = decode_png_gray(raw[p]["content"])
        except ValueError:
            assert r["error"] is not None and r["data"] is None and r["height"] is None
            continue
        assert r["error"] is None and (r["height"], r["width"]) == gray.shape
        assert bytes(r["data"]) == gray.tobytes()


def test_word_canvas_matches_numpy(spark, data_root):
    from glyphline.operators.image_math import pad_right, resize_bilinear
    from glyphline.operators.png import decode_png_gray
    folder = os.path.join(data_root, "odd")
    raw = {r["path"]: r["content"] for r in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    rows = img.pad_word_canvas(spark, folder).collect()
    assert rows
    for r in rows:
        label = r["path"].rsplit("/", 1)[1][:-4]
        n = len(label.strip())
        assert r["trimmed_length"] == n
        if n == 0 or n > 20:
            assert r["error"] is not None and r["pixels"] is None
            continue
        try:
            gray, _ = decode_png_gray(raw[r["path"]])
        except ValueError:
            assert r["error"] is not None
            continue
        want = pad_right(resize_bilinear(gray, 64 * n, 64), 1280)
        np.testing.assert_allclose(np.array(r["pixels"]).reshape(64, 1280), want, atol=1e-3)


def test_latency_quantiles_are_group_values_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = {}
    for r in pq.read_table(f"{folder}/recognition_log.parquet").to_pylist():
        lines[r["log_id"]] = r
    groups = {}
    for r in lines.values():
        if r["elapsed_s"] is not None:
            groups.setdefault(r["checkpoint_name"], []).append(r["elapsed_s"])
    got = {r["checkpoint_name"]: r for r in rec.latency_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values = sorted(values)
        n = len(values)
        assert got[name]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[name][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_label_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {}
    for r in pq.read_table(f"{folder}/image_files.parquet", columns=["path"]).to_pylist():
        parts = r["path"].split("/")
        exact.setdefault((parts[3], parts[4]), set()).add(parts[-1][:-4] if len(parts[-1]) > 4 else "")
    got = {(r["collection"], r["split"]): r for r in img.approx_distinct_labels(spark, folder).collect()}
    for key, labels in exact.items():
        assert abs(got[key]["distinct_labels"] - len(labels)) <= 0.05 * len(labels)


def test_frequent_labels_respect_both_thresholds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = {r["log_id"]: r["label"] for r in pq.read_table(f"{folder}/recognition_log.parquet").to_pylist()}
    n = len(lines)
    counts = {}
    for lab in lines.values():
        counts[lab] = counts.get(lab, 0) + 1
    got = {r["label"]: r["est_count"] for r in rec.approx_frequent_labels(spark, folder).collect()}
    assert {lab for lab, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[lab] >= 0.005 * n and abs(c - counts[lab]) <= 0.005 * n for lab, c in got.items())


def test_no_single_partition_step_over_samples(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = [fe.shuffle_epochs, fe.assemble_batches, fe.build_training_batches, fe.epoch_plan, fe.encode_labels,
            sf.ctc_greedy_decode, sf.accuracy_by_label_length, sf.train_test_gap, sf.ctc_loss,
            rec.hardest_labels_top_k, rec.run_summary, rec.character_confusion, img.flatten_word_dataset,
            img.rename_plates_width9, img.duplicate_image_content, sc.merge_sidecar_labels]
    for job in jobs:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, job.__name__
