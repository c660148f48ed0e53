"""Best-path (greedy) CTC decoding as Spark expressions.

Decoding drops the first ``skip`` frames, takes each frame's top class (the
lowest id wins a tie), merges runs of equal adjacent ids, and only then drops
the blank and anything above it. So ``1, blank, 1`` reads ``11``, while
``1, 1`` reads ``1``; ``array_distinct`` would be wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.config import PLATE_ALPHABET, SKIP_FRAMES
from glyphline.functions.labels import decode_ids


def top_classes(scores: Column | str, skip: int = SKIP_FRAMES) -> Column:
    """Per usable frame, the id of the highest score (first on ties)."""
    s = F.col(scores) if isinstance(scores, str) else scores
    frames = F.slice(s, skip + 1, F.greatest(F.size(s) - skip, F.lit(0)))
    return F.transform(frames, lambda f: (F.array_position(f, F.array_max(f)) - 1).cast("int"))


def merge_repeats(ids_col: str) -> Column:
    """Keep an id only where it differs from its left neighbour."""
    ids = F.col(ids_col)
    return F.filter(ids, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(ids, i - 1)))


def with_greedy_text(df: DataFrame, ids_col: str, out: str = "predicted",
                     alphabet: str = PLATE_ALPHABET) -> DataFrame:
    """Add the decoded text of a per-frame top-class column ``ids_col``."""
    merged = f"__{out}_merged"
    n = len(alphabet)
    return (df.withColumn(merged, merge_repeats(ids_col))
              .withColumn(out, decode_ids(F.filter(F.col(merged), lambda x: x < n), alphabet))
              .drop(merged))


def with_best_path_text(df: DataFrame, scores: str = "scores", out: str = "predicted",
                        alphabet: str = PLATE_ALPHABET, skip: int = SKIP_FRAMES) -> DataFrame:
    """Decode a per-frame score matrix column into text."""
    ids = f"__{out}_top"
    return with_greedy_text(df.withColumn(ids, top_classes(scores, skip)), ids, out, alphabet).drop(ids)
