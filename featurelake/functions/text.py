"""Text forms used when comparing values across versions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurelake.session import ship_package


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column) -> Column:
    """Unicode NFC form, computed in Arrow batches; Spark has no built-in normaliser."""
    ship_package()
    return _nfc(text)


@F.pandas_udf(StringType())
def _double_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: repr(float(v)))


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double (Python ``repr``).

    NaN is written ``nan`` and infinities ``inf`` / ``-inf``; NULL stays NULL.
    """
    ship_package()
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(_double_text(value))
