"""The operators applied to stored tables: each function takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``conversations``, ``benchmark``,
``embeddings`` and ``labels`` as ``<name>.parquet``. Every query covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.llm.benchmark_leaks import benchmark_leaks
from glyphline.llm.bit_plane_clusters import clusters
from glyphline.llm.context_tree import language_scores
from glyphline.llm.id_archive import archived_ids
from glyphline.llm.line_quality import judged
from glyphline.llm.near_copies import near_copy_groups
from glyphline.llm.packing import packed_documents
from glyphline.llm.perspectives import rotated_dialogues
from glyphline.llm.secrets import secret_spans
from glyphline.llm.tables import fold_number
from glyphline.llm.toxicity import toxicity_scores
from glyphline.llm.url_rules import judge_urls
from glyphline.llm.warc import archived_pages
from glyphline.sources.tables import table_path

#: Verdict, host and path of each entry of the crawl's URL list.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record says, after archiving all pages and reading the archives in chunks."""
    last = archived_pages(_table(spark, data_dir, "pages")).where("last")
    return last.select("page_id", F.col("end").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                       "record_type", "refers_to", (F.col("chunk") + 1).alias("chunks"))


def rotate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each speaker's side, with the turns that are learnt."""
    return rotated_dialogues(_table(spark, data_dir, "conversations"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    return packed_documents(_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL list on every page."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark texts, with the texts they hold."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    learnt = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(
        fold_number("doc_id", 5) != 0)
    scores = toxicity_scores(_table(spark, data_dir, "documents"), learnt)
    return scores.select("doc_id", (fold_number("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest", "cosine")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document; lines are compared within its source."""
    return judged(_table(spark, data_dir, "documents")).drop("lost_lines")


def archive_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token ids as read back from a compressed archive: their place, number and checksum."""
    ids = archived_ids(_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document, by 2-word shingles; the first of a group is kept."""
    return near_copy_groups(_table(spark, data_dir, "documents"), width=2).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under models learnt from nine tenths of them; the rest is held out."""
    docs = _table(spark, data_dir, "documents").withColumn("learnt", fold_number("doc_id", 10) != 0)
    return language_scores(docs).withColumn("held_out", fold_number("doc_id", 10) == 0)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: how many of the three common kinds, and where all lie."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secret_spans(_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(of("assign", "access", "hex")), 256).alias("base_sha256"), written("spans").alias("spans"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, with its distance and the sums of distances."""
    return clusters(_table(spark, data_dir, "embeddings"))
