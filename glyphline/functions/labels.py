"""Column expressions for file names and labels.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation (array lambdas run interpreted, but still in the JVM).
Lengths and positions are in code points, as Spark counts string characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension of a name: the last dot and what follows, when some character other
# than a dot comes before it (so ".hidden" has no extension).
_EXT_PATTERN = r"(?s)^\.*[^.].*(\.[^./]*)$"
# Unicode whitespace at either end (spaces, tabs, ideographic spaces ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str) -> Column:
    """Path before the last '/'."""
    p = _col(path)
    return F.substring(p, F.lit(1), F.length(p) - F.length(file_name(p)) - 1)


def is_hidden(name: Column | str) -> Column:
    """Names that directory scans skip: those starting with '_' or '.'."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


def path_segment_after(path: Column | str, root: str, index: int) -> Column:
    """The ``index``-th folder (0-based) below ``root``, or NULL outside it."""
    p = _col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    seg = F.substring_index(F.substring_index(rest, "/", index + 1), "/", -1)
    return F.when(p.startswith(root), seg)


def label_drop4(name: Column | str) -> Column:
    """The loader's rule: the name without its last four characters."""
    n = _col(name)
    return F.substring(n, F.lit(1), F.greatest(F.length(n) - 4, F.lit(0)))


def extension(name: Column | str) -> Column:
    """The renaming rule's extension ('' when there is none)."""
    return F.regexp_extract(_col(name), _EXT_PATTERN, 1)


def stem(name: Column | str) -> Column:
    """The name without its extension."""
    n = _col(name)
    return F.substring(n, F.lit(1), F.length(n) - F.length(extension(n)))


def strip_unicode(s: Column | str) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(_col(s), _OUTER_SPACE, "")


def fit_width(s: Column | str, width: int) -> Column:
    """Truncate or right-pad with spaces to exactly ``width`` characters."""
    return F.rpad(_col(s), width, " ")


def chars(s: Column | str) -> Column:
    """The code points of a string as an array ('' gives [])."""
    return F.regexp_extract_all(_col(s), F.lit("(?s)."), 0)


def adjacent_repeats(s: Column | str) -> Column:
    """Number of positions i where character i equals character i + 1."""
    cs = chars(s)
    return F.when(_col(s).isNotNull(), F.size(F.filter(cs, lambda c, i: (i > 0) & (c == F.get(cs, i - 1)))))


def encode_ids(label: Column | str, alphabet: str) -> Column:
    """Class ids of a label's characters: first position in ``alphabet``.

    NULL when any character is outside the alphabet (or the label is NULL).
    """
    ids = F.transform(chars(label), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return F.when(~F.exists(ids, lambda i: i < 0), ids)


def unknown_characters(label: Column | str, alphabet: str) -> Column:
    """Characters of a label that the alphabet cannot encode (repeats kept)."""
    return F.filter(chars(label), lambda c: F.instr(F.lit(alphabet), c) == 0)


def decode_ids(ids: Column | str, alphabet: str) -> Column:
    """Text of a class-id sequence, keeping repeats; ids outside map to ''."""
    return F.array_join(
        F.transform(_col(ids), lambda i: F.substring(F.lit(alphabet), i + 1, 1)), "")
