"""A log where one label holds a third of all lines: results stay exact and
every aggregate is combined per partition before its shuffle."""

import datetime as dt

import pytest

from glyphline.plans import recognition as rec


@pytest.fixture(scope="module")
def hot_log(spark, tmp_path_factory):
    # Made-up recognition lines for the test; the first label is the hot one.
    labels = ["A18sk6897"] * 1200 + [f"B{i % 97:02d}rk{i:04d}" for i in range(2400)]
    rows = []
    t0 = dt.datetime(2026, 3, 1)
    for i, label in enumerate(labels):
        predicted = None if i % 53 == 0 else (label if i % 3 else label[:-1] + "0")
        rows.append((i, f"run-{i % 4}", f"ck-{i % 4}", label + ".jpg", "test", label, predicted,
                     0.01 * (i % 7) if i % 11 else None, t0 + dt.timedelta(seconds=i)))
    rows += rows[:300]  # repeated deliveries of the same lines
    folder = tmp_path_factory.mktemp("hot")
    spark.createDataFrame(rows, "log_id BIGINT, run_id STRING, checkpoint_name STRING, file_name STRING, "
                                "split STRING, label STRING, predicted STRING, elapsed_s DOUBLE, "
                                "logged_at TIMESTAMP").repartition(8).write.parquet(f"{folder}/recognition_log.parquet")
    lines = {r[0]: r for r in rows}
    return str(folder), list(lines.values())


def test_hot_label_reports_are_exact(spark, hot_log):
    folder, lines = hot_log
    want = {}
    for _, run, ck, _, split, label, pred, elapsed, _ in lines:
        w = want.setdefault(run, [0, 0, 0, 0, 0])
        p = pred or ""
        w[0] += 1
        w[1] += pred is None
        w[2] += p == label
        w[3] += sum(a == b for a, b in zip(p, label))
        w[4] += max(len(p), len(label))
    got = {r["run_id"]: r for r in rec.run_summary(spark, folder).collect()}
    for run, (n, failed, exact, hits, total) in want.items():
        assert (got[run]["n_images"], got[run]["n_failed"]) == (n, failed)
        assert got[run]["accuracy"] == pytest.approx(exact / n)
        assert got[run]["letter_accuracy"] == pytest.approx(hits / total)
    top = rec.hardest_labels_top_k(spark, folder, k=1).collect()
    assert {r["label"] for r in top} == {"A18sk6897"}


@pytest.mark.parametrize("job", [rec.run_summary, rec.character_confusion, rec.letter_accuracy,
                                 rec.hardest_labels_top_k, rec.accuracy_by_region])
def test_aggregates_are_partial_before_each_shuffle(spark, hot_log, job):
    folder, _ = hot_log
    lines = job(spark, folder)._jdf.queryExecution().executedPlan().toString().split("\n")
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles
    # Below every hash shuffle sits a per-partition pre-aggregation (or a per-partition top-k limit).
    for i in shuffles:
        assert any(k in lines[i + 1] for k in ("HashAggregate", "SortAggregate", "ObjectHashAggregate",
                                               "WindowGroupLimit")), lines[i:i + 2]


def _aggregation_shuffles_are_pre_aggregated(df) -> int:
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    found = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i > 0 and "Aggregate" in lines[i - 1]:
            assert "Aggregate" in lines[i + 1], lines[i - 1:i + 2]
            found += 1
    return found


def test_every_aggregation_in_the_batch_jobs_is_pre_aggregated(spark, data_root):
    import os
    from glyphline.plans import features as fe
    from glyphline.plans import image_files as img
    from glyphline.plans import scored_frames as sf
    from glyphline.plans import sidecar as sc
    folder = os.path.join(data_root, "sf0.001")
    jobs = [img.label_length_profile, img.alphabet_coverage, img.approx_distinct_labels,
            img.label_overlap_between_splits, img.duplicate_image_content, img.train_test_leakage,
            img.flatten_word_dataset, img.rename_plates_width9, img.image_size_profile,
            sc.merge_sidecar_labels, sc.attach_sidecar_labels, fe.class_frequency, fe.epoch_plan,
            fe.assemble_batches, fe.evaluate_recognizer, sf.accuracy_by_label_length, sf.checkpoint_sweep,
            sf.train_test_gap, sf.validation_loss_report, sf.checkpoint_progress, rec.mean_latency,
            rec.sequence_accuracy, rec.letter_accuracy_by_position, rec.latency_quantiles,
            rec.approx_frequent_labels]
    checked = {job.__name__: _aggregation_shuffles_are_pre_aggregated(job(spark, folder)) for job in jobs}
    assert sum(checked.values()) >= len(jobs), checked


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os
    from glyphline.plans import features as fe
    from glyphline.plans import image_files as img
    from glyphline.plans import scored_frames as sf
    from glyphline.plans import sidecar as sc
    folder = os.path.join(data_root, "odd")
    jobs = [rec.run_summary, rec.hardest_labels_top_k, sf.checkpoint_sweep, sc.merge_sidecar_labels,
            img.flatten_word_dataset, fe.assemble_batches, fe.class_frequency]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            for job in jobs:
                # Sums of doubles may differ in their last bits with the summation order.
                rows = sorted((tuple(tuple(v) if isinstance(v, list) else
                                     float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                               for r in job(spark, folder).collect()), key=repr)
                results.setdefault(job.__name__, []).append(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name, runs in results.items():
        assert runs[0] == runs[1] == runs[2], name
