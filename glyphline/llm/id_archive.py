"""Token ids on disk: one compressed frame per document, with a shared dictionary and an offset index.

An archive is a folder of shards in ascending ``doc_id`` order. A shard is the
frames one after another, then its index (an Arrow stream of ``doc_id``,
``offset``, ``n_tokens``), then 40 closing bytes: the index's length (8 bytes,
little-endian) and the SHA-256 of the dictionary, which a reader checks. A frame
holds a document's ids as little-endian unsigned 32-bit integers. Short
documents share most of their byte patterns, which the dictionary supplies, so
each can be compressed and read alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphline.llm.shared_files import new_file, opened
from glyphline.llm.tables import saved
from glyphline.llm.token_ids import encoded_texts
from glyphline.session import new_state_dir

SAMPLE_DOCUMENTS = 500  # whose ids the dictionary is trained on,
SAMPLE_IDS = 8192  # up to so many of each
DICTIONARY_BYTES = 64 << 10
CLOSING = 40


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample; empty where there is too little to learn."""
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, bounds in encoded_texts(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_pydict({"ids": pa.array(
                [flat[a:min(b, a + SAMPLE_IDS)].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
                pa.binary())})

    sample = docs.select("text").where("text > ''").orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCUMENTS)
    rows = [bytes(r.ids) for r in sample.mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, rows)) // 8), rows).as_bytes()
    except zstandard.ZstdError:
        return b""


DICTIONARY = "shared.dictionary"


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def read_dictionary(folder: str) -> bytes:
    """The dictionary stored beside an archive's shards."""
    store, path = opened(f"{folder}/{DICTIONARY}")
    with store.open_input_file(path) as source:
        return source.read()


def write_archive(docs: DataFrame, folder: str, tokenizer_file: str, dictionary: bytes, end_id: int = 0) -> DataFrame:
    """Write every document's ids, closed by ``end_id``; return one row per shard.

    NULL and empty texts are the end id alone; a NULL ``doc_id`` sorts first;
    repeated rows are written each. Columns: ``shard`` (ascending with doc_id),
    ``path``, ``n_docs``, ``n_tokens``, and ``start``, the ids in earlier shards.
    The dictionary is stored in the folder too (see ``read_dictionary``).
    """
    store, path = opened(f"{folder}/{DICTIONARY}")
    store.create_dir(path.rsplit("/", 1)[0])
    with store.open_output_stream(path, compression=None) as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        uri, store, path = new_file(folder, ".ids")
        index, at = [], 0
        with store.open_output_stream(path, compression=None) as out:
            for part, ids, bounds in encoded_texts(batches, tokenizer_file, end_id):
                frames = [coder.compress(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                ends = at + np.cumsum([len(f) for f in frames])
                out.write(b"".join(frames))
                index.append(pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "offset": pa.array(np.append(at, ends[:-1])),
                    "n_tokens": pa.array(np.diff(bounds))}))
                at = int(ends[-1])
            if index:
                closing = pa.BufferOutputStream()
                with pa.ipc.new_stream(closing, index[0].schema) as to:
                    for part in index:
                        to.write_batch(part)
                closing = closing.getvalue().to_pybytes()
                out.write(closing + len(closing).to_bytes(8, "little") + hashlib.sha256(dictionary).digest())
        if not index:
            store.delete_file(path)
            return
        yield pa.RecordBatch.from_pylist([{
            "shard": TaskContext.get().partitionId(), "path": uri, "n_docs": sum(b.num_rows for b in index),
            "n_tokens": sum(int(b.column("n_tokens").to_numpy().sum()) for b in index)}],
            pa.schema({"shard": pa.int32(), "path": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}))

    shards = saved(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "shard int, path string, n_docs long, n_tokens long"), "shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_index(source: pa.NativeFile, dictionary: bytes) -> tuple[pa.Table, int]:
    """A shard's index and where its frames end; refuses a shard written with another dictionary."""
    source.seek(source.size() - CLOSING)
    closing = source.read(CLOSING)
    if closing[8:] != hashlib.sha256(dictionary).digest():
        raise ValueError("this shard was written with another dictionary")
    end = source.size() - CLOSING - int.from_bytes(closing[:8], "little")
    source.seek(end)
    return pa.ipc.open_stream(source.read(source.size() - CLOSING - end)).read_all(), end


def read_document(path: str, dictionary: bytes, row: int) -> np.ndarray:
    """The ids of one document of a shard, by its row in the index, without reading the others."""
    store, name = opened(path)
    with store.open_input_file(name) as source:
        index, end = read_index(source, dictionary)
        offsets = [*index["offset"].to_pylist(), end]
        source.seek(offsets[row])
        frame = source.read(offsets[row + 1] - offsets[row])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress(frame), np.uint32)


def read_archive(shards: DataFrame, dictionary: bytes, doc_id_type: str = "long") -> DataFrame:
    """Every document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for shard in (r for b in batches for r in b.to_pylist()):
            store, name = opened(shard["path"])
            with store.open_input_file(name) as source:
                index, end = read_index(source, dictionary)
                offsets = np.append(index["offset"].to_numpy(), end)
                tokens = index["n_tokens"].to_numpy()
                starts = shard["start"] + np.cumsum(tokens) - tokens
                source.seek(0)
                at = 0
                while at < len(tokens):
                    # About a million ids at a time, one document at least.
                    to = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20))))
                    data, base = source.read(int(offsets[to] - offsets[at])), offsets[at]
                    ids = [decoder.decompress(data[a - base:b - base])
                           for a, b in zip(offsets[at:to], offsets[at + 1:to + 1], strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": index["doc_id"].slice(at, to - at).combine_chunks(), "start": pa.array(starts[at:to]),
                        "n_tokens": pa.array(tokens[at:to]), "ids": pa.array(ids, pa.binary())})
                    at = to

    return (shards.select("path", "start").repartition(max(1, shards.count()))
            .mapInArrow(read, f"doc_id {doc_id_type}, start long, n_tokens long, ids binary"))


def archived_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write all documents to a new archive in the shared state folder and read them back."""
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    shards = write_archive(docs, new_state_dir(docs.sparkSession, "ids"), tokenizer_file, dictionary, end_id)
    return read_archive(shards, dictionary, docs.schema["doc_id"].dataType.simpleString())
