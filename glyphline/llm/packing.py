"""Sum-of-squares packing of tokenized documents into fixed-size training sequences.

Documents are cut into pieces of at most ``size`` ids. Each piece goes where the
sum of squared counts of open sequences per remaining gap becomes smallest; this
keeps gaps of every length in supply, so few sequences end up partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved
from glyphline.llm.token_ids import encoded_texts

#: Pieces packed together. Each such group leaves a handful of sequences unfilled.
GROUP_PIECES = 400_000


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
               keep_ids: bool = True) -> DataFrame:
    """Token ids of every text, closed by ``end_id``, in pieces of at most ``size``.

    Only documents longer than ``size`` are cut; their first piece takes the
    odd length, the others are full. NULL and empty texts give one piece with
    the end id alone. Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length``, ``ids_crc32`` and, unless
    ``keep_ids`` is off, ``ids``. Repeated rows are pieces of their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, bounds in encoded_texts(batches, tokenizer_file, end_id):
            total = np.diff(bounds)
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            odd = (total - (pieces - 1) * size)[row]
            start = np.where(piece > 0, odd + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, odd)
            ends = np.cumsum(length)
            columns = {"doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start), "length": pa.array(length),
                       "ids_crc32": pa.array([zlib.crc32(ids[b - n:b]) for b, n in zip(ends, length, strict=True)],
                                             pa.int64())}
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def choose_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each piece, in this order, its sequence and its place there; and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)  # count[gap]; a full sequence is not counted
    used = 0
    for i, n in enumerate(lengths.tolist()):
        gap = size  # a new sequence
        if n < size:
            # How the sum changes when a sequence moves from gap g to g - n.
            change = 2 * (count[:size - n] - count[n:size]) + 2
            change[0] -= 1  # filled up, it no longer counts
            change[count[n:size] == 0] = 4 * len(lengths)
            best = int(change.argmin())
            if change[best] <= 2 * count[size - n] + 1:
                gap = best + n
        if gap == size:
            sequence[i], used = used, used + 1
        else:
            sequence[i] = open_by_gap[gap].pop()
            count[gap] -= 1
        offset[i] = size - gap
        if gap > n:
            open_by_gap[gap - n].append(int(sequence[i]))
            count[gap - n] += 1
    return sequence, offset, used


def place_pieces(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` of its first id there.

    ``pieces`` has ``length`` and any other columns, which are kept; pass it
    without ids, so that only narrow rows move. Pieces are dealt evenly into
    groups of about ``group_pieces``, each packed by one task, longest first.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [], arrow_schema) if arrow_schema else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([(c, "descending" if c == "length" else "ascending") for c in order])
        sequence, offset, _ = choose_sequences(table["length"].to_numpy(), size)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=100_000)

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(pieces.schema)
    order = ["length", *(c for c in ("doc_id", "piece") if c in pieces.columns)]
    return pieces.repartition(groups).mapInArrow(
        place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies: the pieces without their ids, placed."""
    pieces = saved(cut_pieces(docs, tokenizer_file, size, end_id, keep_ids=False), "pieces")
    return place_pieces(pieces, size)


def sequences(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, its ``ids`` and its ``doc_ids`` in order.

    A sequence holds at most ``size`` ids, so collecting one is bounded.
    """
    pieces = saved(cut_pieces(docs, tokenizer_file, size, end_id).withColumn("row", F.monotonically_increasing_id()),
                   "pieces")
    placed = place_pieces(pieces.select("row", "length"), size).select("row", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.join(placed, "row").groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))
