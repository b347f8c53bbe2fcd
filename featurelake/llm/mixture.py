"""Mix sources to target weights with a hierarchical token budget.

The budget flows from the root down a tree such as domain, language, source.  Siblings share
their parent's budget by weight; one that cannot use its share leaves the rest to its
siblings, and only what a whole branch cannot supply reaches the branches beside it.  Each
leaf then takes whole seeded passes over its documents and a prefix of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import free_names, words
from featurelake.sinks.tables import materialize

#: Buckets of the shuffle order; only one bucket per leaf has to be sorted.
ORDER_BUCKETS = 4096


def _weight(path: list[str], weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(part) for item in weights.items() for part in item])
    return F.coalesce(table[F.concat_ws("/", *path)].cast("double"), F.lit(1.0))


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, float], budget: float, max_epochs: int) -> DataFrame:
    """``supply(*levels, tokens)`` with the ``budget`` of each leaf, in tokens.

    Among siblings the shares are ``min(capacity, weight * level)`` for the one water level
    that spends the parent's budget.
    """
    for depth in range(1, len(levels) + 1):  # what is left out supplies nothing to its parents either
        supply = supply.where(_weight(levels[:depth], weights) > 0)
    parents = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = supply.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(path, weights))
        nodes = nodes.join(parents, path[:-1]) if parents is not None else nodes.withColumn("above", F.lit(float(budget)))
        siblings = Window.partitionBy(*path[:-1])
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("above") - full) / open_weight)
        share = F.least("capacity", F.col("weight") * F.max("level").over(siblings))
        parents = nodes.select(*path, share.alias("above"))
    return supply.join(parents.withColumnRenamed("above", "budget"), levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, float] | None = None, share: float = 0.5,
                max_epochs: int = 2, seed: int = 7) -> DataFrame:
    """``(doc_id, *levels, n_tokens, epochs)`` for every document the mixture takes.

    ``weights`` maps tree paths such as ``web/en`` to weights (1 where absent, 0 leaves a
    branch out); ``share`` is the budget as a share of all tokens, which are words; no
    document is taken more than ``max_epochs`` times.  ``epochs`` says how often it is taken.
    A leaf overshoots its budget by less than one document.  NULL levels form one leaf
    called ``none``; documents without words are never taken; repeated rows are documents of
    their own; an empty table gives an empty mixture.
    """
    counted = materialize(docs.select(
        "doc_id", *[F.coalesce(F.col(name).cast("string"), F.lit("none")).alias(name) for name in levels],
        F.size(words(F.col("text"))).cast("long").alias("n_tokens")).where("n_tokens > 0"))
    supply = materialize(counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")))
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    passes = F.floor(F.col("budget") / F.col("tokens"))
    plan = materialize(leaf_budgets(supply, levels, weights or {}, total * share, max_epochs).select(
        *levels, passes.alias("passes"), (F.col("budget") - passes * F.col("tokens")).alias("rest")))

    placed = counted.join(plan, levels).withColumn("turn", F.xxhash64(F.lit(seed), "passes", "doc_id"))
    placed = placed.withColumn("bucket", F.pmod("turn", F.lit(ORDER_BUCKETS)))
    leaf = Window.partitionBy(*levels)
    before = leaf.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*levels, "bucket", "rest").agg(F.sum("n_tokens").alias("held"))
    buckets = buckets.withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    edge = materialize(buckets.where((F.col("start") < F.col("rest")) & (F.col("start") + F.col("held") >= F.col("rest")))
                       .select(*levels, F.col("bucket").alias("edge"), (F.col("rest") - F.col("start")).alias("left")))
    placed = placed.join(edge, levels, "left")
    whole = placed.where("edge IS NULL OR bucket != edge").withColumn(
        "epochs", F.col("passes") + F.coalesce(F.col("bucket") < F.col("edge"), F.lit(False)).cast("long"))
    running = leaf.orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    partial = placed.where("bucket = edge").withColumn(
        "epochs", F.col("passes") + (F.coalesce(F.sum("n_tokens").over(running), F.lit(0)) < F.col("left")).cast("long"))
    columns = ["doc_id", *levels, "n_tokens", "epochs"]
    return whole.select(*columns).union(partial.select(*columns)).where("epochs > 0")


def take_mixture(docs: DataFrame, levels: list[Column], weights: dict[str, float] | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it has epochs.

    ``levels`` are the tree's levels as columns of ``docs``; ``options`` are those of
    ``mix_sources``.  Rows that share an id, a text and their levels share their epochs.
    """
    row_key, epochs, epoch = free_names(docs, "row", "epochs", "epoch")
    names = [f"level_{i}" for i in range(len(levels))]
    row = F.struct("doc_id", F.xxhash64("text", *levels).alias("content"))
    keyed = docs.select(row.alias("doc_id"), "text", *[level.alias(name) for level, name in zip(levels, names, strict=True)])
    taken = mix_sources(keyed, names, weights, **options).groupBy(F.col("doc_id").alias(row_key)).agg(F.sum("epochs").alias(epochs))
    rows = docs.withColumn(row_key, row).dropDuplicates([row_key]).join(taken, row_key)
    return rows.withColumn(epoch, F.explode(F.sequence(F.lit(1).cast("long"), epochs))).select(*docs.columns)
