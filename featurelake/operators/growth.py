"""Month by month, how chapters enter, change and leave each state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.dedupe import latest_per_key

COUNTS = ["active", "joined", "returned", "moved_in", "dropped", "moved_out"]


def utc_month(at: Column) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int")), "month")


def growth_by_month(scoped: DataFrame, states: DataFrame) -> DataFrame:
    """``(month, state_code, ...)``: active chapters and the moves that led there, for every state and month.

    A chapter is active in the months it was landed in, in the state of that month's newest
    row.  Its history is a list of such months, and each one contributes to two rows of the
    report: to its own month (active, and joined, returned or moved in) and to the next
    (dropped or moved out).  Months without any landing appear with zeros and drop everyone.
    """
    months = latest_per_key(
        scoped.where("chapter_id != ''").withColumn("month", utc_month(F.col("ingest_date"))), ["chapter_id", "month"]
    ).select("chapter_id", "month", "state_code")
    history = Window.partitionBy("chapter_id").orderBy("month")
    before, after = (F.struct(step("month").over(history).alias("month"), step("state_code").over(history).alias("state")) for step in (F.lag, F.lead))
    steps = months.select("month", "state_code", before.alias("before"), after.alias("after"))
    follows = F.col("before.month") == F.add_months("month", -1)
    stays = F.col("after.month") == F.add_months("month", 1)

    def counted(month: Column, **marks: Column | bool) -> Column:
        return F.struct(month.alias("month"), *[F.coalesce(F.lit(marks.get(c, False)).cast("int"), F.lit(0)).alias(c) for c in COUNTS])

    moves = F.array(
        counted(F.col("month"), active=True, joined=F.col("before.month").isNull(), returned=~follows,
                moved_in=follows & (F.col("before.state") != F.col("state_code"))),
        counted(F.add_months("month", 1).alias("month"), dropped=~F.coalesce(stays, F.lit(False)),
                moved_out=stays & (F.col("after.state") != F.col("state_code"))))
    totals = steps.select("state_code", F.inline(moves)).groupBy("month", "state_code").agg(*[F.sum(c).alias(c) for c in COUNTS])
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    calendar = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("INTERVAL 1 MONTH"))
    return states.select("state_code", F.explode(calendar).alias("month")).join(totals, ["month", "state_code"], "left").select(
        "month", "state_code", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])
