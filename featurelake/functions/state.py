"""Canonical state codes from free-text state values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_state(state: Column, aliases: dict[str, str]) -> Column:
    """Map a state spelling to its code, ignoring case but not white space; else NULL.

    A single map lookup keeps one copy of the expression in pushed-down filters, where a
    chain of ``when`` branches would be repeated once per branch.
    """
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in aliases.items()))
    return F.try_element_at(lookup, F.upper(state))
