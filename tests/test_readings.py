"""Readings of stored frame scores."""

import os
import re

import numpy as np
import pytest

from glyphline.config import PLATE_ALPHABET, PLATE_BLANK, syllable_map
from glyphline.operators.ctc_math import ctc_neg_log_likelihood
from glyphline.plans.readings import decode_valid_plates, most_probable_text
from glyphline.plans.scored_frames import ctc_greedy_decode
from glyphline.sources.tables import FRAME_SCORES, read_table

PLATE = re.compile(rf"[A-PZ]\d\d({'|'.join(syllable_map())})\d{{4}}")
KEY = ["checkpoint_id", "sample_id"]


def by_key(df):
    rows = df.collect()
    found = {(r.checkpoint_id, r.sample_id): r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_valid_plates_are_the_best_path_where_that_is_valid(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    plates, greedy = by_key(decode_valid_plates(spark, data)), by_key(ctc_greedy_decode(spark, data))
    assert set(plates) == set(greedy)
    for key, row in plates.items():
        assert row.plate is None or PLATE.fullmatch(row.plate)
        if PLATE.fullmatch(greedy[key].predicted or ""):
            assert row.plate == greedy[key].predicted
    assert sum(r.plate == r.label for r in plates.values()) >= sum(r.predicted == r.label for r in greedy.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_most_probable_text_is_at_least_as_probable_as_the_best_path(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found, greedy = by_key(most_probable_text(spark, data)), by_key(ctc_greedy_decode(spark, data))
    assert set(found) == set(greedy)
    scores = by_key(read_table(spark, data, FRAME_SCORES, *KEY, "scores").where("scores IS NOT NULL").dropDuplicates(KEY))

    def log_prob(key, text):
        ids = np.array([[PLATE_ALPHABET.index(c) for c in text]], int).reshape(1, -1)
        return -ctc_neg_log_likelihood(np.array([scores[key].scores], float)[:, 2:], ids, PLATE_BLANK)[0]

    for key, row in found.items():
        assert row.log_prob == pytest.approx(log_prob(key, row.predicted))
        assert row.log_prob >= log_prob(key, greedy[key].predicted) - 1e-6
