"""Which runs of three bytes a regular expression's matches must hold.

A query is ``True`` (any text may match), a trigram, or ``("and" | "or", parts)``.
Letters count as lower case, so one query serves patterns with and without case.
"""

from __future__ import annotations

import re._constants as op
from collections.abc import Collection, Iterable, Iterator
from itertools import product
from re._parser import SubPattern, parse

Query = bool | str | tuple[str, tuple]

MOST_STRINGS = 64  # alternatives that are spelt out; beyond these a part of the pattern counts as unknown
MOST_CHARACTERS = 4  # of a set such as [:=] that is spelt out


def _joined(kind: str, parts: Iterable[Query]) -> Query:
    """All of the parts, or any of them, without what says nothing."""
    found = set(parts)
    if kind == "or" and (True in found or not found):
        return True
    found.discard(True)
    if not found:
        return True
    return found.pop() if len(found) == 1 else (kind, tuple(sorted(found, key=repr)))


def _holds(strings: Collection[str]) -> Query:
    """What a text must hold that has one of ``strings`` in it."""
    return _joined("or", (_joined("and", (s[i:i + 3] for i in range(len(s) - 2))) for s in strings))


def _strings(node: tuple) -> set[str] | None:
    """All texts that a part of a pattern can match, in lower case; None if they are too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is op.AT:
        return {""}
    if kind is op.IN:
        if len(value) > MOST_CHARACTERS or any(k is not op.LITERAL or v > 127 for k, v in value):
            return None
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is op.BRANCH:
        found = [_sequence_strings(p) for p in value[1]]
        return None if None in found or sum(map(len, found)) > MOST_STRINGS else set().union(*found)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        found = _sequence_strings(value[2])
        return found and (found | {""} if value[0] == 0 else found)
    return None


def _sequence_strings(pattern: SubPattern) -> set[str] | None:
    whole = {""}
    for node in pattern:
        found = _strings(node)
        if found is None or len(whole) * len(found) > MOST_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, found)}
    return whole


def _part(node: tuple) -> Query:
    """What a match of a part that has no list of strings must hold."""
    kind, value = node
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        return _joined("or", map(_sequence, value[1]))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
        return _sequence(value[2])
    return True


def _sequence(pattern: SubPattern) -> Query:
    parts, run = [], {""}
    for node in pattern:
        found = _strings(node)
        if found is not None and len(run) * len(found) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, found)}
            continue
        parts += [_holds(run), True if found is not None else _part(node)]
        run = found or {""}
    return _joined("and", [*parts, _holds(run)])


def trigram_query(pattern: str) -> Query:
    """The query that every text with a match of ``pattern`` fulfils."""
    return _sequence(parse(pattern))


def trigrams(query: Query) -> Iterator[str]:
    """Every trigram a query asks about."""
    if isinstance(query, str):
        yield query
    elif isinstance(query, tuple):
        for part in query[1]:
            yield from trigrams(part)
