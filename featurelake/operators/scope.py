"""State canonicalisation and the in-scope filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product
from featurelake.functions.state import canonical_state


def canonicalize(df: DataFrame, product: Product = CHAPTERS, column: str = "state", out: str = "state_code") -> DataFrame:
    """Add ``state_code``: the in-scope code a raw state spells, ignoring case only; else NULL."""
    return df.withColumn(out, canonical_state(F.col(column), product.aliases()))


def scope_filter(df: DataFrame, product: Product = CHAPTERS, column: str = "state_code") -> DataFrame:
    """Keep rows whose code is in scope.  Other rows are dropped, not quarantined."""
    return df.where(F.col(column).isin(list(product.scope)))
