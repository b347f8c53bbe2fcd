"""Publishing: the gold projection and the keyed upsert into the published table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.text import double_text

GOLD_COLUMNS = [
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "lon_lat_ratio",
    "lastloaddate",
    "state_code",
    "dq_warnings",
    "dq_status",
]
VIEW_COLUMNS = GOLD_COLUMNS[:7]
COMPARED_COLUMNS = ["chapter_name", "city", "state", "lon_lat_ratio", "state_code", "dq_warnings", "dq_status"]


def coordinate_ratio(x: Column, y: Column) -> Column:
    """Longitude divided by latitude, one quotient; NULL when latitude is 0."""
    return F.try_divide(x, F.when(y != 0, y))


def gold_projection(accepted: DataFrame, at: datetime) -> DataFrame:
    """The nine published columns, stamped with the run's load time."""
    return accepted.select(
        "chapter_id",
        "chapter_name",
        "city",
        "state",
        coordinate_ratio(F.col("longitude"), F.col("latitude")).alias("lon_lat_ratio"),
        F.lit(at).cast("timestamp").alias("lastloaddate"),
        "state_code",
        "dq_warnings",
        "dq_status",
    )


def unique_keys(source: DataFrame, key: str = "chapter_id") -> DataFrame:
    """Pass the source through, failing the job if any key occurs twice.

    The check is a window count on the key; the source of a merge is already partitioned by
    the key after deduplication, so this adds no shuffle.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    flagged = source.withColumn(
        "_dup",
        F.when(n > 1, F.raise_error(F.concat(F.lit("duplicate merge source key: "), F.coalesce(F.col(key), F.lit("NULL"))))),
    )
    return flagged.where(F.col("_dup").isNull()).drop("_dup")


def upsert(target: DataFrame, source: DataFrame, key: str = "chapter_id", columns: list[str] | None = None) -> DataFrame:
    """Keyed merge: matches take the source row, new keys are inserted, the rest is kept.

    Keys compare as exact text and NULL never matches, so a NULL-key target row is kept and a
    NULL-key source row is inserted.  Nothing is deleted.  Duplicate source keys fail.
    """
    columns = columns or target.columns
    src = unique_keys(source.select(*columns), key)
    kept = target.select(*columns).join(src.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.unionByName(src)


def upsert_actions(target: DataFrame, source: DataFrame, key: str = "chapter_id") -> DataFrame:
    """Per key of the merged table: 'updated', 'inserted' or 'kept'."""
    t = target.select(F.col(key), F.lit(True).alias("_t"))
    s = source.select(F.col(key), F.lit(True).alias("_s"))
    j = t.join(s, key, "full")
    action = (
        F.when(F.col("_t") & F.col("_s"), F.lit("updated"))
        .when(F.col("_s"), F.lit("inserted"))
        .otherwise(F.lit("kept"))
    )
    return j.select(key, action.alias("action"))


def upsert_change_counts(target: DataFrame, actions: DataFrame) -> DataFrame:
    """Gold rows before and after the merge and the rows per action, in one aggregate."""
    tags = target.select(F.lit("before").alias("_a")).unionByName(actions.select(F.col("action").alias("_a")))

    def n(cond) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    a = F.col("_a")
    return tags.agg(
        n(a == "before").alias("gold_before"),
        n(a == "updated").alias("updated"),
        n(a == "inserted").alias("inserted"),
        n(a == "kept").alias("kept"),
        n(a != "before").alias("gold_after"),
    )


def value_changes(target: DataFrame, source: DataFrame, key: str = "chapter_id", columns: list[str] = COMPARED_COLUMNS) -> DataFrame:
    """For matched keys, one row per compared column whose value the merge changes.

    NULL equals NULL; doubles compare exactly and are shown as their shortest decimal text.
    Text columns are compared and shown in the JVM; the Python text form of a double is
    computed only for the exploded rows of a changed double column.
    """
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in columns])
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in columns])
    j = t.join(s, key)
    types = dict(target.dtypes)

    def entry(c: str) -> Column:
        is_double = types[c] == "double"
        return F.when(
            ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(None).cast("string") if is_double else F.col(f"t_{c}").cast("string")).alias("old_text"),
                (F.lit(None).cast("string") if is_double else F.col(f"s_{c}").cast("string")).alias("new_text"),
                (F.col(f"t_{c}") if is_double else F.lit(None)).cast("double").alias("old_double"),
                (F.col(f"s_{c}") if is_double else F.lit(None)).cast("double").alias("new_double"),
                F.lit(is_double).alias("is_double"),
            ),
        )

    changes = j.select(key, F.explode(F.filter(F.array(*[entry(c) for c in columns]), lambda e: e.isNotNull())).alias("_c"))
    is_double = F.col("_c.is_double")
    return changes.select(
        key,
        "_c.column_name",
        F.when(is_double, double_text(F.col("_c.old_double"))).otherwise(F.col("_c.old_text")).alias("old_value"),
        F.when(is_double, double_text(F.col("_c.new_double"))).otherwise(F.col("_c.new_text")).alias("new_value"),
    )


def change_feed(target: DataFrame, source: DataFrame, key: str = "chapter_id", columns: list[str] = COMPARED_COLUMNS) -> DataFrame:
    """What a merge changes, one row per updated or inserted key, for consumers of the view.

    ``changed`` lists the compared columns whose value differs (NULL equal to NULL), in
    column order; every column for an inserted key; empty when a match only gets a new load
    time.  Keys the merge keeps are absent.
    """
    t = target.select(key, F.lit(True).alias("_t"), *[F.col(c).alias(f"t_{c}") for c in columns])
    s = source.select(key, F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in columns])
    j = t.join(s, key, "right")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    matched = F.col("_t").isNotNull()
    return j.select(
        key,
        F.when(matched, F.lit("updated")).otherwise(F.lit("inserted")).alias("action"),
        F.when(matched, differing).otherwise(F.array(*[F.lit(c) for c in columns])).alias("changed"),
    )
