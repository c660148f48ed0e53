"""Quality rules for documents: counts of words and repetition, and lines that a host repeats across documents.

All of it is column expressions, joins and aggregates. Texts are read once;
what follows works on their counts and on 64-bit hashes of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved, sifted, words

#: A line in more distinct documents of one host than this is boilerplate there, however large the host,
MOST_DOCUMENTS = 100
#: and so is one in over this share of the host's distinct documents,
MOST_SHARE = 0.02
#: if these are more than so many.
FEW_DOCUMENTS = 5
#: A document that loses more than this share of its words with such lines is rejected, in percent.
MOST_LOST = 50
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
SYMBOLS = "[#*$%&|<>]"
_PLACE = (1 << 26) - 1  # the low bits that hold a window's place while windows are sorted


def _hashed_line(line: Column) -> Column:
    """A line's hash, blind to case and to the width of its gaps, and its number of words."""
    return F.transform(F.array(words(line)), lambda w: F.struct(
        F.xxhash64(F.lower(F.array_join(w, " "))).alias("line"), F.size(w).alias("words")))[0]


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in 3-word windows that ``words`` holds twice or more.

    Windows are sorted by hash with their places, so equal ones stand side by side.
    """
    def same(a: Column, b: Column) -> Column:
        hashes = [F.get("windows", x.bitwiseAND(F.lit(_PLACE)).cast("int")) for x in (a, b)]
        return F.coalesce(hashes[0] == hashes[1], F.lit(False))

    df = df.withColumn("windows", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
        .otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
            "windows", lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))))
        .otherwise(F.array().cast("array<bigint>")))
    repeated = F.filter("ranked", lambda p, k: same(p, F.get("ranked", k - 1)) | same(p, F.get("ranked", k + 1)))
    places = F.sort_array(F.transform(repeated, lambda p: p.bitwiseAND(F.lit(_PLACE))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"),
                                  (at + 3).alias("end")), lambda seen: seen["n"])
    return df.withColumn("n_repeat_words", covered).drop("windows", "ranked")


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts per document, and its ``lines`` as hashes with their word counts; see :func:`judged`."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), text.alias("text"))
    df = df.withColumn("words", words(F.col("text")))
    df = _with_repeat_words(df)
    df = df.withColumn("solid", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return df.select(
        "doc_id", "host", F.xxhash64("host", "text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("solid") - F.size(F.array_distinct("solid"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.transform("solid", _hashed_line).alias("lines"))


def frequent_lines(counts: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Lines that too many documents of their ``host`` have, for each document that loses them.

    Too many are over :data:`MOST_SHARE` of the host's documents, but not
    :data:`FEW_DOCUMENTS` or less; and always more than ``most_documents``.
    Documents of equal host and text count once, so copying a page does not make
    its lines boilerplate; and the document with the smallest id keeps a line, so
    one full text stays of a family of near copies. Columns: ``content`` (host
    and text, hashed), ``line`` and ``words`` (of all its occurrences there).
    """
    contents = counts.groupBy("host", "content").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    contents = saved(contents, "contents")
    hosts = contents.groupBy("host").agg(F.count("*").alias("host_documents"))
    lines = (contents.select("host", "content", "doc_id", F.explode("lines").alias("l"))
             .select("host", "content", "doc_id", "l.line", "l.words"))
    # A document's repeats of a line are counted once by comparing with its distinct lines.
    frequent = (lines.groupBy("host", "line", "content").agg(F.min("doc_id").alias("doc_id"))
                .groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
                .where(F.col("documents") > min(most_documents, FEW_DOCUMENTS)).join(hosts, "host")
                .where((F.col("documents") > most_documents) | (F.col("documents") > FEW_DOCUMENTS)
                       & (F.col("documents") > MOST_SHARE * F.col("host_documents"))).drop("host_documents"))
    return (lines.join(frequent, ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("content", "line").agg(F.sum("words").alias("words")))


def judged(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS,
           most_lost: int = MOST_LOST) -> DataFrame:
    """One row per document with its counts and whether it is ``kept``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    3-word windows that occur again in the text; ``base_failed``, for under 50
    words or over half of them repeated; ``lost_words``, in lines of
    :func:`frequent_lines`; ``lost_lines``, their hashes. A document is kept
    unless ``base_failed`` or depleted, having lost over ``most_lost`` percent of
    its words. NULL texts have no words; documents without a host share one.
    Repeated rows get a row each.
    """
    counts = saved(measured(docs, host), "line-counts")
    lost = (frequent_lines(counts, most_documents).groupBy("content")
            .agg(F.sum("words").alias("lost_words"), F.collect_list("line").alias("lost_lines")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (counts.drop("lines", "host").join(lost, "content", "left").drop("content")
            .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("lost_words") <= most_lost * F.col("n_words"))))


def cleaned(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS,
            most_lost: int = MOST_LOST) -> DataFrame:
    """The documents that :func:`judged` keeps, all columns, with their boilerplate lines taken out of ``text``.

    Verdicts go by ``doc_id``: rows that share one are rejected together, and a
    row without one stays as it is, as no verdict can name it.
    """
    verdicts = saved(judged(docs, host, most_documents, most_lost).where("NOT kept OR lost_words > 0")
                .groupBy(F.col("doc_id").alias("judged_id"))
                .agg(F.min("kept").alias("passed"), F.flatten(F.collect_set("lost_lines")).alias("cut")), "verdicts")
    maybe, others = sifted(docs, verdicts.select("judged_id"))
    joined = maybe.select(F.struct("*").alias("d")).join(verdicts, F.col("d.doc_id") == F.col("judged_id"), "left")
    rest = F.array_join(F.filter(F.split("d.text", "\n", -1),
                                 lambda x: ~F.array_contains("cut", _hashed_line(x)["line"])), "\n")
    text = F.when(F.size("cut") > 0, rest).otherwise(F.col("d.text"))
    return (joined.where(F.coalesce("passed", F.lit(True)))
            .select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]).union(others))
