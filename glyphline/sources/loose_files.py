"""Single files written by tasks, such as copies of images under new names.

Spark's own writers name their files themselves. Here each task attempt writes
to names that no other attempt uses, and reports them; Spark keeps the reports of
one attempt per task. Only files in these reports are then moved to their final
names. A repeated or abandoned attempt thus leaves no file behind, and readers
never see part of one.

The folder may be on any file system that Arrow can reach from the executors:
mounted folders, HDFS, S3 or Google Cloud Storage. Others are refused.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.session import new_state_dir


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there. Raises ``ValueError`` for one that cannot be reached."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    for alias in ("s3a://", "s3n://"):
        uri = uri.replace(alias, "s3://", 1) if uri.startswith(alias) else uri
    try:
        return fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as exc:
        raise ValueError(f"single files cannot be written to {uri}: {exc}") from exc


def write_files(files: DataFrame, out_dir: str, name: str = "new_name", content: str = "content") -> DataFrame:
    """Write every row's bytes to the file ``<out_dir>/<name>`` and return ``name`` and ``length`` of each.

    Names may hold folders. They must differ: two rows with one name raise
    ``ValueError`` before anything is published. NULL bytes make an empty file.
    """
    spark = files.sparkSession
    store, root = file_system(out_dir)
    attempts = posixpath.join(root, f".attempts-{uuid.uuid4().hex}")
    store.create_dir(attempts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(out_dir)
        for batch in batches:
            written = [uuid.uuid4().hex for _ in range(batch.num_rows)]
            for attempt, data in zip(written, batch.column(1)):
                with store.open_output_stream(posixpath.join(attempts, attempt)) as out:
                    out.write(data.as_buffer() or b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(written, pa.string())], names=["name", "attempt"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(out_dir)
        for batch in batches:
            names, sizes = batch.column("name").to_pylist(), []
            for name, attempt in zip(names, batch.column("attempt").to_pylist()):
                source, target = posixpath.join(attempts, attempt), posixpath.join(root, name)
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.create_dir(posixpath.dirname(target))
                    store.move(source, target)
                sizes.append(store.get_file_info(target).size)
            yield pa.RecordBatch.from_pydict({"name": names, "length": pa.array(sizes, pa.int64())})

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        folder = new_state_dir(spark, purpose)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        written = kept(files.select(name, F.col(content).cast("binary")).mapInArrow(write, "name string, attempt string"),
                       "files-written")
        twice = written.groupBy("name").count().where("count > 1 OR name IS NULL").first()
        if twice:
            raise ValueError(f"{twice['count']} rows are to be written as {twice['name']!r}")
        return kept(written.mapInArrow(publish, "name string, length long"), "files-published")
    finally:
        store.delete_dir(attempts)
