"""Lists packed into strings: categories, friends and elite years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_LITERAL = "None"


def split_list(col: Column, sep: str = ",", none_literal: str | None = NONE_LITERAL) -> Column:
    """Split on ``sep``, trim each element and drop empty ones.

    A null value (and ``none_literal``, the dump's marker for an empty list)
    gives an empty array, so the result is never null and ``size`` counts the
    listed elements.
    """
    parts = F.transform(F.split(col, sep), lambda x: F.trim(x))
    cleaned = F.filter(parts, lambda x: x != "")
    empty = col.isNull()
    if none_literal is not None:
        empty = empty | (col == none_literal)
    return F.when(empty, F.array().cast("array<string>")).otherwise(cleaned)


def is_listed(col: Column) -> Column:
    """True when a packed list is present: not null and not the literal None."""
    return col.isNotNull() & (col != NONE_LITERAL)
