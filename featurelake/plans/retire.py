"""Taking chapters that the feed no longer carries out of the gold table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product
from featurelake.plans.refine import flattened
from featurelake.sinks.tables import Lakehouse, materialize

GRACE = timedelta(days=90)


def active_keys(bronze: DataFrame, grace: timedelta = GRACE, product: Product = CHAPTERS) -> DataFrame | None:
    """Keys landed within the grace period before the newest landing; None for an empty history.

    The period's start is a constant in the plan, so older partitions are neither read nor parsed.
    """
    newest = bronze.agg(F.unix_micros(F.max("ingest_date"))).first()[0]
    if newest is None:
        return None
    start = F.timestamp_micros(F.lit(newest - grace // timedelta(microseconds=1)))
    return flattened(bronze.where(F.col("ingest_date") >= start), product).select(product.key).where(F.col(product.key).isNotNull()).distinct()


def retire_inactive(lake: Lakehouse, bronze: DataFrame, grace: timedelta = GRACE) -> None:
    """Move inactive chapters from gold to the archive table ``<gold>_retired``.

    The archive is written first and gold second, and a chapter that the archive already holds
    with the same values isn't written again.  After a stop at any point every chapter is in
    gold or in the archive, and running the job again completes it.  Only the buckets of gold
    that lose a chapter are rewritten.
    """
    product = lake.product
    active = active_keys(bronze, grace, product)
    if active is None:
        return
    gold, archive = lake.table(product.gold_table), product.table(product.gold_layer, "_retired")
    retired = materialize(gold.join(active, product.key, "left_anti").select(*gold.columns))
    fresh = retired
    if lake.exists(archive):
        kept = lake.table(archive)
        same = [retired[c].eqNullSafe(kept[c]) for c in gold.columns]
        fresh = retired.join(kept, same, "left_anti")
    lake.append_table(fresh, archive)
    key = product.key
    lake.merge_snapshot(retired, product.gold_table, lambda rows, gone: rows.join(
        gone.select(F.col(key).alias("_gone")), F.col(key).eqNullSafe(F.col("_gone")), "left_anti"))
