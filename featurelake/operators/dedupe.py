"""Latest version per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The order that decides the latest version: the landing time, then the run and the payload
# text (code-point order), the last two only to break ties.
LATEST_FIRST = ("ingest_date", "run_id", "raw_payload")


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("chapter_id",), order_by: Sequence[str | Column] = LATEST_FIRST) -> DataFrame:
    """One row per key: the greatest by ``order_by``.  NULL keys form one group.

    ``row_number() == 1`` is planned with a partial window group limit before the shuffle,
    so each map task forwards at most one row per key: a key holding a third of all rows
    costs one row per input partition in the shuffle, not a third of the data in one task.
    """
    order = [F.col(c).desc() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
