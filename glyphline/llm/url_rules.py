"""Allow and block lists for URLs, looked up in one trie with the longest match winning.

The trie runs over host labels from the last to the first (``com``, ``example``,
``www``) and then over path segments. An entry covers its host with all
subdomains, and every path that starts with the entry's own.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
#: Most entries sent to every executor; a longer list belongs in a join.
MOST_RULES = 1_000_000
_PATH, _RULE = "/", ""  # keys that are never host labels


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """A trie of ``(verdict, host, path)`` entries; ``path`` starts with a slash.

    Each entry ends at the node of its last whole segment, under the text that
    the next segment must start with. Of equal entries the first counts.
    """
    trie: dict = {}
    for n, (verdict, host, path) in enumerate(rules):
        if verdict not in (ALLOW, BLOCK) or not path.startswith("/"):
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        if n >= MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, start = path[1:].split("/")
        node = node.setdefault(_PATH, {})
        for segment in whole:
            node = node.setdefault("/" + segment, {})
        node.setdefault(_RULE, {}).setdefault(start, (host + path, verdict))
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The entry with the most host labels, then the longest path, that covers this address."""
    node, best = trie, None
    for label in [None, *reversed(host.split("."))]:
        if label is not None:
            node = node.get(label)
            if node is None:
                break
        at = node.get(_PATH) if path.startswith("/") else None
        found = None
        for segment in path[1:].split("/") if at else ():
            starts = at.get(_RULE, {})
            fitting = [s for s in starts if segment.startswith(s)] if len(starts) <= len(segment) else [
                segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts]
            if fitting:
                found = starts[max(fitting, key=len)]
            at = at.get("/" + segment)
            if at is None:
                break
        best = found or best
    return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> DataFrame:
    """All columns of ``pages`` but those named here, with ``host``, ``path``, ``rule`` and ``verdict`` of its ``url``.

    A URL that no entry covers, a NULL one and one without ``://`` among them,
    gets the verdict ``otherwise`` and a NULL ``rule``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(T.StructType().add("rule", "string").add("verdict", "string"))
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, h, p) or (None, otherwise) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    url = F.col("url")
    return (pages.withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumn("rule", judge("host", "path"))
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}))
