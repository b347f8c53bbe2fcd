"""Moving the bronze history into another storage format, checked row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.sinks.tables import Lakehouse, materialize
from featurelake.sources.bronze import BRONZE_COLUMNS


def compare_histories(original: DataFrame, copy: DataFrame, columns: list[str] = BRONZE_COLUMNS, by: str = "ingest_date") -> DataFrame:
    """Per ``by`` value: ``rows``, ``copied`` and ``differing``, the rows of either side without an equal partner.

    Repeats count: a row stored three times needs three equal rows on the other side.  Equal
    rows are summed up before the shuffle, under a digest of all their columns.
    """
    fields = [F.col(c) if c != by else F.unix_micros(c).alias(c) for c in columns]
    digest = F.sha2(F.to_json(F.struct(*fields)), 256)
    sides = original.select(by, digest.alias("row"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        copy.select(by, digest.alias("row"), F.lit(0).alias("a"), F.lit(1).alias("b")))
    equal = sides.groupBy(by, "row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return equal.groupBy(by).agg(F.sum("a").alias("rows"), F.sum("b").alias("copied"), F.sum(F.abs(F.col("a") - F.col("b"))).alias("differing"))


def migrate_history(lake: Lakehouse, history: DataFrame, storage: str) -> DataFrame:
    """Copy a bronze history into a table of the format ``storage`` and report the comparison.

    Readers and later landings of the lakehouse move to the copy only if nothing differs; until
    then, and after a failed copy, they stay with the table they had.
    """
    target = lake.new_history_table(storage)
    rows = history.select(*BRONZE_COLUMNS).hint("rebalance", *lake.product.partition_by)
    lake.append_history(rows, target, lake.product.partition_by, storage)
    report = materialize(compare_histories(history, lake.table(target)))
    if report.where("differing > 0").isEmpty():
        lake.use_history(target)
    return report
