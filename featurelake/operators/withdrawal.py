"""What taking one landing run out of the history would do to the current chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.dedupe import LATEST_FIRST, latest_per_key
from featurelake.operators.quality import QUARANTINED_STATUS, apply_rules

COMPARED = ["chapter_name", "city", "state_code", "longitude", "latitude"]


def withdrawal_impact(scoped: DataFrame, runs: DataFrame, key: str = "chapter_id") -> DataFrame:
    """Per run of ``runs(run_id)``: the chapters it decides and what becomes of them without it.

    A chapter's row without its deciding run is the best row of any other run.  One best row per
    chapter and run therefore answers for every run at once: the second of them succeeds the
    first.  A chapter has at most one such row per run, however many rows share its key.
    """
    per_run = apply_rules(latest_per_key(scoped, [key, "run_id"]))
    version = F.struct("dq_status", *COMPARED)
    order = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in LATEST_FIRST])
    ranked = per_run.select("run_id", version.alias("now"), F.row_number().over(order).alias("n"), F.lead(version).over(order).alias("then"))
    fails_now, fails_then = (F.col(f"{side}.dq_status") == QUARANTINED_STATUS for side in ("now", "then"))
    differs = ~F.struct(*[f"now.{c}" for c in COMPARED]).eqNullSafe(F.struct(*[f"then.{c}" for c in COMPARED]))
    fate = (
        F.when(F.col("then").isNull(), "gone").when(fails_then & ~fails_now, "quarantined").when(fails_now & ~fails_then, "recovered")
        .when(~fails_now & differs, "changed")
    )
    wins = ranked.where("n = 1").select("run_id", fate.alias("fate")).groupBy("run_id").agg(
        F.count("*").alias("wins"), *[F.count_if(F.col("fate") == f).alias(f) for f in ("gone", "quarantined", "recovered", "changed")])
    return runs.select("run_id").distinct().join(wins, "run_id", "left").na.fill(0).select(
        "run_id", "wins", "gone", "quarantined", "recovered", "changed")
