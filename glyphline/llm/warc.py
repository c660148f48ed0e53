"""WARC archives of web pages, written once per distinct payload and read back in chunks.

A page whose payload another page already has becomes a ``revisit`` record that
refers to that page's ``response``. The reader turns archives into a table of
chunks: a payload of any size arrives as rows of bounded size, each with the
digest of everything up to its end, so no task ever holds a whole record.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.shared_files import new_file, opened
from glyphline.llm.tables import saved
from glyphline.session import new_state_dir

#: Shorter payloads are always written in full; a reference would save nothing.
LEAST_SHARED_BYTES = 100
CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk int, data binary, "
          "end long, digest string, last boolean")
_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_copies(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages with ``payload`` (UTF-8 bytes; NULL is empty), its ``digest`` and, for copies, ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` stands for all. Pages without an id refer to it too, but
    are never referred to.
    """
    page = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur again are kept; the join carries pages only past those.
    shared = saved(page.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1 AND first IS NOT NULL").drop("n"), "shared-payloads")
    return (page.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).drop("first"))


def _header(row: dict, digest: str, size: int, unnamed: str, date: str) -> bytes:
    copied = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if copied else "response",
        "WARC-Record-ID": f"<{_PAGE}{unnamed if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else "".join(row["url"].splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{_PAGE}{row['refers_to']}>" if copied else None,
        "WARC-Profile": _SAME_PAYLOAD if copied else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if copied else size),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def write_archives(marked: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages from :func:`mark_copies` as gzipped WARC files, one per task; return their ``path`` and ``records``.

    Every record is a gzip member of its own, as the format asks for. ``date`` is
    the capture time to record, as the pages have none.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, store, path = new_file(folder, ".warc.gz")
        n = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                payloads = batch.column("payload")
                for i, row in enumerate(batch.select(["page_id", "url", "digest", "refers_to"]).to_pylist()):
                    payload = memoryview(payloads[i].as_buffer())
                    member = zlib.compressobj(5, wbits=31)
                    out.write(member.compress(_header(row, row["digest"], len(payload),
                                                      f"none-{TaskContext.get().partitionId()}-{n}", date)))
                    if row["refers_to"] is None:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            out.write(member.compress(payload[at:at + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    n += 1
        if not n:
            store.delete_file(path)
            return
        yield pa.RecordBatch.from_pydict({"path": [uri], "records": pa.array([n], pa.int64())})

    return saved(marked.mapInArrow(write, "path string, records long"), "archives")


class Unpacked(io.RawIOBase):
    """The content of all gzip members of a stream, one after another."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.packed, self.member = source, b"", zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while True:
            if self.member.eof:
                self.member = zlib.decompressobj(wbits=31)
            self.packed = self.packed or self.source.read(1 << 18)
            if not self.packed:
                return 0
            data = self.member.decompress(self.packed, len(into))
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if data:
                into[:len(data)] = data
                return len(data)


def _fields(source: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while line := source.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number.lstrip("-").isdigit() else None


def record_chunks(source: io.BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of every page record of an unpacked archive, in order; other records are passed over."""
    while start := source.readline():
        if not start.strip():
            continue
        head = _fields(source)
        left = int(head["content-length"])
        row = {"record_id": head.get("warc-record-id", "").strip("<>"), "page_id": _page(head.get("warc-record-id")),
               "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
               "refers_to": _page(head.get("warc-refers-to"))}
        if row["record_type"] not in ("response", "revisit"):
            while left:
                left -= len(source.read(min(left, chunk_bytes)))
            continue
        left -= len(source.readline())
        http = {}
        while len(line := source.readline()) > 2:
            name, _, value = line.decode("latin-1").partition(":")
            http[name.lower()] = value.strip()
            left -= len(line)
        left -= len(line)
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "end": int(http["content-length"]), "last": True,
                         "digest": head["warc-payload-digest"].removeprefix("sha256:")}
            continue
        digest, end, chunk = hashlib.sha256(), 0, 0
        while left or not chunk:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"archive ends inside {row['record_id']}")
            digest.update(data)
            left, end = left - len(data), end + len(data)
            yield row | {"chunk": chunk, "data": data, "end": end, "digest": digest.hexdigest(), "last": not left}
            chunk += 1


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives listed by ``path``.

    A row is a record's chunk number ``chunk`` (from 0): its ``data``, where it
    ends in the payload, and the SHA-256 of the payload up to there. The row
    marked ``last`` so has the digest and size of the whole payload. An empty
    payload is one empty chunk; a revisit is one row without data, with the
    digest and size that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = opened(path)
            with store.open_input_stream(name, compression=None) as packed:
                rows, held = [], 0
                for row in record_chunks(io.BufferedReader(Unpacked(packed), 1 << 20), chunk_bytes):
                    rows.append(row)
                    held += len(row["data"]) + 500
                    if held > 4 * chunk_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
                             "boolean": pa.bool_()}[k]) for n, k in (x.split() for x in CHUNKS.split(", "))])
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared state folder and read the chunks back."""
    return read_chunks(write_archives(mark_copies(pages), new_state_dir(pages.sparkSession, "warc")))
