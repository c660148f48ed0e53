"""Epoch orders, batches and side-car label merging on rows built here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from glyphline.operators.batching import assemble, epoch_positions
from glyphline.plans.sidecar import (ENTRY_COLUMNS, compact_label_table, current_labels, read_label_table,
                                     summarize, upsert_entries)


def test_epoch_order_is_a_seeded_permutation_independent_of_partitions(spark):
    ids = list(range(-50, 950, 7))
    want = {}
    for e in range(3):
        order = sorted(ids, key=lambda s: (hashlib.md5(f"5:{e}:{s}".encode()).hexdigest(), s))
        want.update({(e, s): p for p, s in enumerate(order)})
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(i,) for i in ids], "sample_id BIGINT").repartition(parts)
        got = {(r["epoch"], r["sample_id"]): r["pos"] for r in epoch_positions(df, seed=5, epochs=3).collect()}
        assert got == want


def test_ten_samples_in_batches_of_four(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "sample_id BIGINT")
    pos = epoch_positions(df, seed=0, epochs=1)
    batches = assemble(pos, 4, ["sample_id"]).collect()
    assert len(batches) == 2
    assert all(b["n_items"] == 4 for b in batches)
    seen = [s for b in sorted(batches, key=lambda b: b["batch_id"]) for s in b["sample_id"]]
    order = {r["sample_id"]: r["pos"] for r in pos.collect()}
    assert [order[s] for s in seen] == list(range(8))


# Made-up side-car entries for the test: repeats, a disagreement, NULL labels.
ENTRIES = [
    ("a.jpg", "A1", "ann1", "2026-01-01 00:00:00"),
    ("a.jpg", "A1", "ann1", "2026-01-01 00:00:00"),
    ("a.jpg", "A2", "ann2", "2026-01-02 00:00:00"),
    ("b.jpg", "B1", "ann1", "2026-01-03 00:00:00"),
    ("b.jpg", "B2", "ann2", "2026-01-03 00:00:00"),
    ("b.jpg", "B0", None, "2026-01-01 00:00:00"),
    ("c.jpg", None, "ann3", "2026-01-05 00:00:00"),
    ("d.jpg", "0000", "ann1", "2026-01-01 00:00:00"),
    ("d.jpg", None, None, "2026-02-01 00:00:00"),
]


def _entries(spark, rows):
    return (spark.createDataFrame(rows, "file_name STRING, label STRING, annotator STRING, labeled_at STRING")
            .withColumn("labeled_at", F.to_timestamp("labeled_at")))


def test_merge_rules(spark):
    got = {r["file_name"]: (r["label"], r["n_entries"], r["conflict"])
           for r in current_labels(summarize(_entries(spark, ENTRIES).distinct())).collect()}
    assert got == {"a.jpg": ("A2", 2, False), "b.jpg": (None, 3, True), "c.jpg": (None, 1, False),
                   "d.jpg": ("0000", 2, False)}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_upserts_in_batches_equal_one_merge(spark, tmp_path, order):
    chunks = [ENTRIES[:3], ENTRIES[3:6], ENTRIES[6:]]
    table = str(tmp_path / "labels")
    for batch_id, i in enumerate(order):
        upsert_entries(spark, _entries(spark, chunks[i]), table, batch_id)
    upsert_entries(spark, _entries(spark, chunks[order[0]]), table, len(order))  # the same entries again
    upsert_entries(spark, _entries(spark, chunks[order[1]]), table, 1)  # batch 1 replayed
    compact_label_table(spark, table, 1)
    got = sorted(tuple(r) for r in read_label_table(spark, table).collect())
    want = sorted(tuple(r) for r in current_labels(summarize(_entries(spark, ENTRIES).distinct())).collect())
    assert got == want
    assert ENTRY_COLUMNS == ["file_name", "label", "annotator", "labeled_at"]
