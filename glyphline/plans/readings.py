"""Readings of stored frame scores that look further than each frame's top class.

The best path takes every frame by itself, so one misread frame spoils a text.
``decode_valid_plates`` looks for the best path among well-formed plates, and
``most_probable_text`` for the text whose alignments are most probable together.
Both reduce a score matrix to one short row inside its task; no matrix is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphline.config import FRAMES, PLATE_ALPHABET, PLATE_BLANK, PLATE_CLASSES, REGION_LETTERS, SKIP_FRAMES, syllable_map
from glyphline.operators.arrow_util import CHUNK_ROWS, fixed_matrix
from glyphline.operators.ctc_math import best_path_ids
from glyphline.operators.grammar import Form, best_of_form
from glyphline.operators.text_search import most_probable
from glyphline.sources.tables import FRAME_SCORES, read_table

Reader = Callable[[np.ndarray], tuple[list, np.ndarray]]


def plate_form() -> Form:
    """A region letter (or Z for none), two digits, a syllable code and four digits."""
    digits = [list("0123456789")]
    parts = [list(REGION_LETTERS + "Z"), *digits * 2, list(syllable_map()), *digits * 4]
    return Form([[[PLATE_ALPHABET.index(c) for c in text] for text in part] for part in parts], PLATE_BLANK)


def read_frames(scores: DataFrame, keep: list[str], read: Reader, text: str, log: str) -> DataFrame:
    """``keep``, the text that ``read`` finds in each row's usable frames, and its log probability.

    Both are NULL where nothing has a probability above 0, or where the scores
    are not a full matrix.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                matrix, usable = fixed_matrix(part.column("scores"), FRAMES, PLATE_CLASSES)
                found, logs = read(matrix[:, SKIP_FRAMES:])
                some = usable & np.array([ids is not None for ids in found], bool)
                texts = ["".join(PLATE_ALPHABET[k] for k in ids) if ok else None for ids, ok in zip(found, some)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keep), pa.array(texts, pa.string()), pa.array(logs, mask=~some)],
                    names=[*keep, text, log])

    fields = [scores.schema[k] for k in keep]
    fields += [T.StructField(text, T.StringType()), T.StructField(log, T.DoubleType())]
    return scores.select(*keep, "scores").mapInArrow(run, T.StructType(fields))


def _stored(spark: SparkSession, data_dir: str, read: Reader, text: str, log: str) -> DataFrame:
    keep = ["checkpoint_id", "sample_id", "split", "label"]
    scores = read_table(spark, data_dir, FRAME_SCORES, *keep, "scores").where(F.col("scores").isNotNull())
    # Repeated rows are copies; they are dropped once only the short rows are left.
    return read_frames(scores, keep, read, text, log).dropDuplicates(["checkpoint_id", "sample_id"])


def decode_valid_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable well-formed plate of every scored sample."""
    form = plate_form()
    return _stored(spark, data_dir, lambda y: best_of_form(y, form), "plate", "log_score")


def most_probable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored sample as the text that is most probable over all its alignments."""
    def read(y: np.ndarray) -> tuple[list, np.ndarray]:
        return most_probable(y, PLATE_BLANK, best_path_ids(y.argmax(axis=2), PLATE_BLANK))
    return _stored(spark, data_dir, read, "predicted", "log_prob")
