"""Replaying refine and publish once per landing date, oldest first, in one pass.

Replaying step by step re-refines a growing prefix of bronze once per date.  The same result
has a closed form that needs a single pass: at step ``d`` a key's winner is its best row
among those with the greatest ingest date not after ``d``, so the winner only changes at
the key's own ingest dates.  For each key and each of its dates ``e_i`` take that winner
``W_i``; it is merged at every step in ``[e_i, e_{i+1})``.  The last step that accepts the
key is therefore the last date before ``e_{i+1}`` (or the last date overall) for the
greatest accepted ``i``, and the key carries ``W_i`` with that date as ``lastloaddate``.
Every key never accepted keeps its published row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product
from featurelake.operators.dedupe import latest_per_key
from featurelake.operators.merge import GOLD_COLUMNS, coordinate_ratio, upsert
from featurelake.operators.quality import QUARANTINED_STATUS
from featurelake.plans.refine import LATEST_COLUMNS, in_scope, tag


# Stands for "no later date" so the last step joins like any other.
_END = "9999-12-31 00:00:00"


def replay_by_date(bronze: DataFrame, published: DataFrame, product: Product = CHAPTERS) -> DataFrame:
    """The gold table after one refine-and-merge step per distinct ingest date, ascending."""
    key = product.key
    scoped = in_scope(bronze, product)
    # W_i: the best row of each key on each of its ingest dates (partial limit before shuffle).
    winners = tag(latest_per_key(scoped, [key, "ingest_date"]).select(*LATEST_COLUMNS))
    per_key = Window.partitionBy(key).orderBy("ingest_date")
    winners = winners.withColumn("next_date", F.lead("ingest_date").over(per_key))
    accepted = winners.where(F.col("dq_status") != QUARANTINED_STATUS)
    last_accepted = latest_per_key(accepted, [key], [F.col("ingest_date").desc()])
    # Step dates: every distinct ingest date of bronze with the one following it.  This is
    # one small window over the distinct dates (one per landing), not over rows.
    dates = bronze.select("ingest_date").distinct()
    steps = dates.select(
        F.col("ingest_date").alias("lastloaddate"),
        F.lead("ingest_date").over(Window.orderBy("ingest_date")).alias("_following"),
    )
    end = F.lit(_END).cast("timestamp")
    stamped = last_accepted.join(
        steps, F.coalesce(F.col("next_date"), end) == F.coalesce(F.col("_following"), end)
    )
    source = stamped.select(
        key,
        "chapter_name",
        "city",
        "state",
        coordinate_ratio(F.col("longitude"), F.col("latitude")).alias("lon_lat_ratio"),
        "lastloaddate",
        "state_code",
        "dq_warnings",
        "dq_status",
    )
    return upsert(published.select(*GOLD_COLUMNS), source)
