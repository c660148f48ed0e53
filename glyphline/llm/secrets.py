"""Passwords, keys and tokens in texts, found through an inverted index of trigrams.

Each rule's regular expression gives a Boolean query over the trigrams that its
matches must hold. The index lists, for every trigram and segment of the table,
the documents that have it; the query's lists are intersected and united, and
only the documents left are searched with the expression itself. Rules without
a mandatory trigram, such as runs of hexadecimal digits, search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved, sifted
from glyphline.llm.text_codes import counted, text_bytes, text_slices
from glyphline.llm.trigram_queries import Query, trigram_query, trigrams


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)

SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] += 32


def _number(trigram: str) -> int:
    return int.from_bytes(trigram.encode("ascii"), "big")


def trigram_index(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """For every segment of texts, the documents that hold each wanted trigram.

    A row is one segment of about 256 KB of text (one document at least): its
    ``trigrams`` and, for each, an ascending list in ``doc_ids``. No list grows with
    the table. Trigrams that nobody asks about have no lists.
    """
    numbers = np.unique([_number(t) for t in wanted]).astype(np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.zeros(1 << 24, bool)
        asked[numbers] = True
        for part in (p for b in batches for p in text_slices(b)):
            raw, bounds = text_bytes(part.column("text"))
            byte = _FOLD[raw]
            number = (byte[:-2] << 16) | (byte[1:-1] << 8) | byte[2:]
            at = np.flatnonzero(asked[number])
            row = np.searchsorted(bounds, at, "right") - 1
            inside = at + 3 <= bounds[row + 1]  # not across the end of a text
            ids = part.column("doc_id").cast(pa.int64()).to_numpy()
            found = np.unique(np.stack([number[at[inside]], ids[row[inside]]]), axis=1)
            trigram, first = np.unique(found[0], return_index=True)
            lists = pa.ListArray.from_arrays(np.append(first, found.shape[1]).astype(np.int32), found[1])
            yield pa.RecordBatch.from_pydict({
                "trigrams": pa.ListArray.from_arrays([0, len(trigram)], trigram),
                "doc_ids": pa.ListArray.from_arrays([0, len(trigram)], lists)})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        index, "trigrams array<long>, doc_ids array<array<long>>")


def fulfilling(query: Query, lists: Mapping[int, np.ndarray]) -> np.ndarray:
    """The ids, ascending, that fulfil a query with at least one trigram."""
    if isinstance(query, str):
        return lists.get(_number(query), np.zeros(0, np.int64))
    combine = np.intersect1d if query[0] == "and" else np.union1d
    return reduce(combine, (fulfilling(part, lists) for part in query[1]))


def candidates(index: DataFrame, queries: list[Query]) -> DataFrame:
    """``candidate_id`` and ``rules``: a bit for every query that the document fulfils, where any is."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (s for b in batches for s in b.to_pylist()):
            lists = {t: np.array(ids) for t, ids in zip(segment["trigrams"], segment["doc_ids"], strict=True)}
            found = [(k, fulfilling(q, lists)) for k, q in enumerate(queries) if q is not True]
            ids, rules = counted(np.concatenate([ids for _, ids in found]).astype(np.int64),
                                 np.concatenate([np.full(len(ids), 1 << k) for k, ids in found]))
            yield pa.RecordBatch.from_pydict({"candidate_id": ids, "rules": rules})

    return index.mapInArrow(look_up, "candidate_id long, rules long").groupBy("candidate_id").agg(
        F.bit_or("rules").alias("rules"))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, where secrets lie in its text.

    A span has the ``kind`` of its rule, and ``start`` and ``end`` (exclusive) in
    characters. Matches of one rule do not overlap: the leftmost counts, and one
    that is too short still uses up its characters. Spans are in order of start,
    then of the rules. An empty or NULL text has none. Repeated rows, and rows whose
    ``doc_id`` is NULL, are searched like any other; further columns are ignored.
    Patterns that ignore case must do so for ASCII letters alone (``(?ai:...)``).
    """
    queries = [trigram_query(r.pattern) for r in rules]
    always = sum(1 << k for k, q in enumerate(queries) if q is True)
    docs = docs.select("doc_id", "text")
    if any(q is not True for q in queries):
        index = saved(trigram_index(docs, [t for q in queries for t in trigrams(q)]), "trigrams")
        found = saved(candidates(index, queries), "secret-candidates")
        maybe, others = sifted(docs, found.select("candidate_id"))
        docs = maybe.join(found, F.col("doc_id") == F.col("candidate_id"), "left").select("doc_id", "text", "rules").union(
            others.select("doc_id", "text", F.lit(None).cast("long")))
    else:
        docs = docs.withColumn("rules", F.lit(None).cast("long"))
    unlisted = F.lit((1 << len(rules)) - 1)  # no list names a row without an id
    docs = docs.withColumn("rules", F.when(F.col("doc_id").isNull(), unlisted).otherwise(
        F.coalesce("rules", F.lit(0)).bitwiseOR(F.lit(always))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(r.pattern) for r in rules]
        for part in (p for b in batches for p in text_slices(b)):
            spans = []
            for text, mask in zip(part.column("text").to_pylist(), part.column("rules").to_pylist(), strict=True):
                spans.append(sorted(
                    (m.start(), k, m.end()) for k, rule in enumerate(rules) if text and mask >> k & 1
                    for m in patterns[k].finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least))
            rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in row] for row in spans]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "spans": pa.array(rows, SPANS)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
