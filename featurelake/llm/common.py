"""Column helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space and the characters 0x09 to 0x0D.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    Without it, an expression used inside a higher-order function is computed again for
    every element.
    """
    return F.transform(F.array(value), body)[0]


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """These names for working columns, with underscores in front until no column of ``docs`` has them."""
    taken, mark = {name.lower() for name in docs.columns}, "_"
    while any(mark + name.lower() in taken for name in names):
        mark += "_"
    return [mark + name for name in names]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.filter(F.split(trimmed, SPACE_RUN), lambda word: word != "")

