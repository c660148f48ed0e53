"""A keyed Parquet table kept as numbered versions, for idempotent upserts.

Each write produces a complete new version folder ``v=<n>``, named by the
caller's batch number, and a ``_SUCCESS`` marker that Spark writes last. A
reader takes the highest complete version. Replaying batch ``n`` after a
failure rebuilds version ``n`` from the latest version below it, so a retried
batch never applies its rows twice, and a reader never sees a half-written
version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from glyphline.session import is_local_fs, local_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def complete_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<prefix><n>`` that hold a ``_SUCCESS`` marker, sorted."""
    if is_local_fs(folder):
        root = local_path(folder)
        if not os.path.isdir(root):
            return []
        names = [n for n in os.listdir(root)
                 if n.startswith(prefix) and os.path.exists(os.path.join(root, n, "_SUCCESS"))]
    else:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)
                 if st.getPath().getName().startswith(prefix)
                 and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return sorted(int(n[len(prefix):]) for n in names if n[len(prefix):].isdigit())


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    return complete_children(spark, table_dir, "v=")


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The highest complete version number (below ``below`` when given), or None."""
    vs = [v for v in _versions(spark, table_dir) if below is None or v < below]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, table_dir: str, schema, below: int | None = None) -> DataFrame:
    """The rows of the latest complete version, or an empty table of ``schema``."""
    v = latest_version(spark, table_dir, below)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={v}")


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as version ``version``; Spark marks it complete when the job commits."""
    df.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
