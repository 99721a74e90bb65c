"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def blocks(rows: Column) -> Column:
    """``rows`` cut into about as many blocks as each has rows; none for an empty array."""
    size = F.ceil(F.sqrt(F.size(rows))).cast("int")
    return F.when(F.size(rows) > 0, F.transform(F.sequence(F.lit(1), F.size(rows), size), lambda i: F.slice(rows, i, size)))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's values, it and all before it joined by ``add``.

    An array grows by a copy per value, so it is built block by block; time grows with the
    power 1.5 of the array, not with its square.
    """
    last = lambda a: F.get(a, F.size(a) - 1)

    def grown(part: Column) -> Column:
        return F.aggregate(F.slice(part, 2, F.size(part)), F.slice(part, 1, 1), lambda sofar, v: F.array_append(sofar, add(last(sofar), v)))

    def joined(parts: Column) -> Column:
        whole = lambda ends: F.flatten(F.transform(parts, lambda part, i: F.when(i > 0, F.transform(part, lambda v: add(F.get(ends, i - 1), v))).otherwise(part)))
        return let(grown(F.transform(parts, last)), whole)

    return F.when(F.size(values) > 1, let(F.transform(blocks(values), grown), joined)).otherwise(values)
