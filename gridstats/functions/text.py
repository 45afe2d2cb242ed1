"""Small text and number helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnOrName, col


def split_field(text: ColumnOrName, sep: str, index: int) -> Column:
    """Element ``index`` (0-based) of ``text`` split on the literal ``sep``; NULL when out of range."""
    return F.get(F.split(col(text), _regex_literal(sep)), F.lit(index))


def parse_measure(text: ColumnOrName, strict: bool = False) -> Column:
    """Text to double. NULL for unreadable text, or a failed job when ``strict``."""
    c = col(text)
    return c.cast("double") if strict else c.try_cast("double")


def run_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` rounded to three decimals."""
    return F.round(col(end) - col(start), 3)


def snapshot_of(source_file: ColumnOrName) -> Column:
    """Delivery snapshot date: the text between 'snapshots/' and the next '/'; NULL if absent."""
    s = F.regexp_extract(col(source_file), r"snapshots/([^/]*)/", 1)
    return F.when(col(source_file).contains("snapshots/") & col(source_file).rlike(r"snapshots/[^/]*/"), s)


def fingerprint(*columns: ColumnOrName) -> Column:
    """A 64-bit number that stands for the values of several columns; a NULL differs from every value."""
    values = [col(c) for c in columns]
    return F.xxhash64(*values, *[c.isNull() for c in values])


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in sep)
