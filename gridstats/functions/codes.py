"""Country codes used in the yearly report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnOrName, col

# Stored country names that the yearly report shortens to a code; the match is
# exact and case-sensitive, and every other name passes through unchanged.
COUNTRY_CODES = {"Italy": "IT", "Sweden": "SE"}


def country_code(country: ColumnOrName, codes: dict[str, str] | None = None) -> Column:
    """Short code of a country name, or the name itself when it has no code.

    Built from ``CASE WHEN`` so it stays inside generated code; no Python UDF.
    """
    c = col(country)
    mapping = COUNTRY_CODES if codes is None else codes
    expr = None
    for name, code in mapping.items():
        expr = (F.when(c == name, F.lit(code))) if expr is None else expr.when(c == name, F.lit(code))
    return c if expr is None else expr.otherwise(c)
