"""Connected components of a link table, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.sinks.tables import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not its own root.

    ``component`` is the smallest node that links reach.  Each pass first ties every node's
    larger neighbours to its smallest one and then its smaller neighbours likewise, until
    only stars around the smallest nodes remain; long chains shrink by half or more per
    pass.  Self-links, repeated links and NULLs are ignored; an empty table gives none.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        tied = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = tied.groupBy("u").agg(F.min("v").alias("low"))
        small = tied.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = materialize(small.union(lowest.select("u", "low")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
