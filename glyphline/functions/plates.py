"""Plate strings: positional fields and Korean rendering.

A plate is read by position: character 1 is the region letter, characters 2-3
the class digits, 4-5 a two-letter syllable code and the rest the serial.
Nothing is validated; unknown codes pass through unchanged.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphline.config import region_map, syllable_map


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def plate_fields(plate: Column | str) -> dict[str, Column]:
    """region_code, class_digits, syllable_code and serial ('' when missing)."""
    p = _col(plate)
    return {
        "region_code": F.substring(p, 1, 1),
        "class_digits": F.substring(p, 2, 2),
        "syllable_code": F.substring(p, 4, 2),
        "serial": F.substring(p, 6, 1 << 30),
    }


def localize(plate: Column | str, regions: dict[str, str] | None = None,
             syllables: dict[str, str] | None = None) -> Column:
    """Korean rendering: region name (Z: none), digits, syllable, serial.

    ``regions`` (letter -> name with its trailing space) and ``syllables``
    (two-letter code -> syllable) replace the built-in code tables; both are
    small literal maps evaluated inside the expression.
    """
    f = plate_fields(plate)
    regions = _map_literal(region_map() if regions is None else regions)
    syllables = _map_literal(syllable_map() if syllables is None else syllables)
    region = (F.when(f["region_code"] == "Z", F.lit(""))
              .otherwise(F.coalesce(F.try_element_at(regions, f["region_code"]), f["region_code"])))
    syllable = F.coalesce(F.try_element_at(syllables, f["syllable_code"]), f["syllable_code"])
    return F.concat(region, f["class_digits"], syllable, f["serial"])
