"""Scoring a predicted text against its label, and the metric aggregates.

Letter accuracy is positional, not an edit distance: hits are equal characters
at equal positions below the shorter length, and the total is the longer
length. Metrics are ratios of sums, never means of per-row ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphline.functions.labels import chars


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_hits(predicted: Column | str, label: Column | str) -> Column:
    """Positions where both strings hold the same character; NULL when either is NULL."""
    p, l = _col(predicted), _col(label)
    pairs = F.zip_with(chars(p), chars(l), lambda a, b: a == b)
    return F.when(p.isNotNull() & l.isNotNull(), F.size(F.filter(pairs, lambda x: x)))


def letter_total(predicted: Column | str, label: Column | str) -> Column:
    """The longer of the two lengths; NULL when either side is NULL."""
    p, l = _col(predicted), _col(label)
    return F.when(p.isNotNull() & l.isNotNull(), F.greatest(F.length(p), F.length(l)))


def exact(predicted: Column | str, label: Column | str) -> Column:
    """Whether the prediction equals the label exactly (case, spaces and forms count)."""
    return _col(predicted) == _col(label)


def with_scores(df, predicted: str = "predicted", label: str = "label",
                null_predicted_as_empty: bool = True):
    """Add ``exact``, ``letter_hits`` and ``letter_total`` for each row."""
    p = F.coalesce(F.col(predicted), F.lit("")) if null_predicted_as_empty else F.col(predicted)
    return df.withColumns({
        "exact": exact(p, label),
        "letter_hits": letter_hits(p, label).cast("int"),
        "letter_total": letter_total(p, label).cast("int"),
    })


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def accuracy_aggs() -> list[Column]:
    """Partial-aggregatable sums of scored rows (n, exact, hits, total)."""
    return [
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("exact")).alias("n_exact"),
        F.coalesce(F.sum("letter_hits"), F.lit(0)).cast("bigint").alias("letter_hits"),
        F.coalesce(F.sum("letter_total"), F.lit(0)).cast("bigint").alias("letter_total"),
    ]


def with_ratios(df):
    """Add ``accuracy`` and ``letter_accuracy`` from the summed counts (NULL on a zero divisor)."""
    return df.withColumns({
        "accuracy": ratio("n_exact", "n_samples"),
        "letter_accuracy": ratio("letter_hits", "letter_total"),
    })
