"""Which keys of the feed belong to one real chapter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.components import connected_components
from featurelake.operators.dedupe import latest_per_key
from featurelake.operators.profile import normalized_key
from featurelake.sinks.tables import materialize


def key_facts(scoped: DataFrame) -> DataFrame:
    """Every distinct combination of normalized key, raw key, source object and run, stored once."""
    named = scoped.withColumn("normalized", normalized_key(F.col("chapter_id"))).where("normalized != ''")
    return materialize(named.select("normalized", "chapter_id", "source_object_id", "run_id").distinct())


def placeholder_keys(facts: DataFrame) -> DataFrame:
    """Normalized keys that stand for several source objects within one run."""
    several: Column = F.min("source_object_id") != F.max("source_object_id")
    return facts.groupBy("normalized", "run_id").agg(several.alias("several")).where("several").select("normalized").distinct()


def key_groups(scoped: DataFrame) -> DataFrame:
    """``(chapter_id, group)``: raw keys of one chapter share a group, placeholders have none.

    Keys belong together when they differ only in case or outer white space, or when one source
    object carried both, in whatever runs; such links chain to any length.
    """
    facts = key_facts(scoped)
    keys = materialize(facts.join(placeholder_keys(facts), "normalized", "left_anti").select("normalized", "chapter_id", "source_object_id").distinct())
    shared = keys.where("source_object_id IS NOT NULL").select("normalized", "source_object_id").distinct()
    # Linking every key of an object to its smallest one connects them all.
    smallest = shared.groupBy("source_object_id").agg(F.min("normalized").alias("a"))
    links = shared.join(smallest, "source_object_id").select("a", F.col("normalized").alias("b"))
    components = connected_components(links)
    return keys.select("normalized", "chapter_id").distinct().join(components, F.col("normalized") == F.col("node"), "left").select(
        "chapter_id", F.coalesce("component", "normalized").alias("group"))


def unified_chapters(scoped: DataFrame, publishable: DataFrame) -> DataFrame:
    """One row per real chapter that has a publishable row, named after the first of its keys.

    ``member_ids`` lists all its keys in the feed; the other columns are those of the newest
    publishable row among them.
    """
    groups = materialize(key_groups(scoped))
    members = groups.groupBy("group").agg(F.array_sort(F.collect_set("chapter_id")).alias("member_ids"))
    newest = latest_per_key(publishable.join(groups, "chapter_id"), ["group"])
    return newest.drop("chapter_id").join(members, "group").select(
        F.col("member_ids")[0].alias("chapter_id"), "member_ids", "chapter_name", "city", "state_code", "longitude", "latitude", "ingest_date")
