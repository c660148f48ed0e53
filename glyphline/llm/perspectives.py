"""Dialogues of several speakers, rendered once from each speaker's side.

In a rendering one speaker is the assistant whose turns are learnt, and all
others are users under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers in one row. Longer dialogues go on in further rows, so that none grows without bound.
PART_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
UNNAMED = "unknown"


def _heading(speaker: Column, perspective: Column, instructions: tuple[str, ...]) -> Column:
    name = F.regexp_replace(F.replace(F.coalesce(speaker, F.lit(UNNAMED)), F.lit("<|im_"), F.lit("<| im_")), r"[\r\n]+", " ")
    return F.when(speaker.isin(*instructions), F.concat(F.lit(OPEN), speaker, F.lit("\n"))) \
        .when(speaker.eqNullSafe(perspective), F.lit(f"{OPEN}assistant\n")) \
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n")))


def rotated_dialogues(turns: DataFrame, instructions: tuple[str, ...] = ("system",),
                      part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, part and speaker, from rows of ``conv_id, turn, role, text``.

    ``perspective`` is the speaker (a ``role``) who is the assistant in ``text``.
    ``turns`` lists the turns in order: ``speaker``, ``learnt`` (whether the loss
    counts), and ``start`` and ``end`` of the turn's own words in ``text``, in
    characters from 0, its closing mark included; all else is masked.

    Speakers in ``instructions`` stay as they are and have no perspective, so a
    conversation of instructions alone gives no row. NULL text is empty, a NULL
    role speaks as ``unknown`` without a perspective, exact repeats of a turn
    count once, and turns of equal number are ordered by speaker and text.
    A turn without a number has no place in the order and is a part of its own.
    Marks inside a text or a name are broken up, and line ends in a name are
    spaces, so that neither can end a turn or begin another.
    """
    said = turns.select(
        "conv_id", F.floor(F.col("turn") / part_turns).alias("part"),
        F.when(F.col("turn").isNull(), F.xxhash64("role", "text")).alias("unplaced"),
        F.struct("turn", F.col("role").alias("speaker"),
                 F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("words")).alias("said"))
    parts = said.groupBy("conv_id", "part", "unplaced").agg(F.array_sort(F.collect_set("said")).alias("said"))
    speakers = (turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*instructions))
                .select(F.col("conv_id").alias("of"), F.col("role").alias("perspective")).distinct())
    rows = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    perspective = F.col("perspective")
    rows = rows.withColumn("heading", F.transform("said", lambda t: _heading(t["speaker"], perspective, instructions)))
    # Ends of the turns: a running sum over at most a part's turns.
    rows = rows.withColumn("ends", F.aggregate(
        F.zip_with("heading", "said", lambda h, t: F.length(h) + F.length(t["words"]) + len(CLOSE)),
        F.array(F.lit(0)), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n))))
    spans = F.transform("said", lambda t, i: F.struct(
        t["speaker"].alias("speaker"), t["speaker"].eqNullSafe(perspective).alias("learnt"),
        (F.get("ends", i) + F.length(F.get("heading", i))).alias("start"), F.get("ends", i + 1).alias("end")))
    text = F.array_join(F.zip_with("heading", "said", lambda h, t: F.concat(h, t["words"], F.lit(CLOSE))), "")
    return rows.select("conv_id", "part", "perspective", text.alias("text"), spans.alias("turns"))
