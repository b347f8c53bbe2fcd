"""Incremental refine: merge newly landed runs into a stored per-key winner state.

Instead of rereading the whole history, each batch of new bronze rows is reduced to its
in-scope versions and merged with the stored winners; the greatest version per key wins,
so a backfill batch holding older ingest dates never displaces a newer winner.  The merge is
idempotent (the greatest of a set does not change when the same rows are merged again), the
state is switched atomically, and a ledger records applied batches, so a stop between
batches neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.operators.dedupe import latest_per_key
from featurelake.plans.refine import LATEST_COLUMNS, in_scope, tag
from featurelake.sinks.tables import Lakehouse


class IncrementalRefine:
    """Per-key winner state for one product inside a lakehouse."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.state_table = lake.product.table(lake.product.silver_layer, "_winners")
        self.batches_table = lake.product.table(lake.product.silver_layer, "_refined_batches")

    def applied(self) -> DataFrame | None:
        return self.lake.spark.table(self.batches_table) if self.lake.exists(self.batches_table) else None

    def is_applied(self, batch_id: str) -> bool:
        done = self.applied()
        return done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty()

    def state(self) -> DataFrame | None:
        return self.lake.spark.table(self.state_table) if self.lake.exists(self.state_table) else None

    def apply(self, batch_id: str, bronze_batch: DataFrame) -> bool:
        """Merge one batch (read once); returns False when it was already applied."""
        if self.is_applied(batch_id):
            return False
        fresh = in_scope(bronze_batch, self.lake.product).select(*LATEST_COLUMNS)
        key = self.lake.product.key
        winners = latest_per_key(fresh, [key]).select(*LATEST_COLUMNS)
        if self.state() is None:
            self.lake.replace_snapshot(winners, self.state_table, keyed=True)
        else:
            self.lake.merge_snapshot(winners, self.state_table, lambda state, new: latest_per_key(state.unionByName(new), [key]))
        marker = self.lake.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("applied_at"))
        self.lake.append_table(marker, self.batches_table)
        return True

    def tagged(self) -> DataFrame:
        """Tagged chapters of everything merged so far."""
        current = self.state()
        if current is None:
            raise RuntimeError("no batch has been applied yet")
        return tag(current.select(*LATEST_COLUMNS))
