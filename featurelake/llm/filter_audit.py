"""How quality filters interact: what each one removes alone, after others and in every order.

Every document is reduced to the mask of the filters it fails, and the masks of one part of the
corpus to a decision diagram with one level per filter and counts at its ends.  Swapping two
neighbouring levels gives the diagram of another filter order; swap by swap, every order is
reached.  The path along which all filters pass then tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import let, words
from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

Counts = tuple[int, ...]


def _sum(a: Counts, b: Counts) -> Counts:
    return tuple(x + y for x, y in zip(a, b, strict=True))


class MaskDiagram:
    """Counts by failure mask, as a diagram that tests the filters in ``order``.

    A node leads to one node for documents that pass its filter and to one for those that
    fail it.  Nodes of a level with the same two successors are one node, and ``weight`` holds
    the sum of the counts below each node.
    """

    def __init__(self, counts: Mapping[int, Counts], filters: int):
        self.order = list(range(filters))
        self.weight: dict[int, Counts] = {}
        self._names = count()
        nothing = (0,) * len(next(iter(counts.values())))
        ends: dict[Counts, int] = {}
        row = []
        for mask in range(1 << filters):
            value = counts.get(mask, nothing)
            if value not in ends:
                ends[value] = next(self._names)
                self.weight[ends[value]] = value
            row.append(ends[value])
        # The highest bit is tested last, so each halving of the row takes off the last level.
        self.levels: list[dict[int, tuple[int, int]]] = []
        while len(row) > 1:
            known: dict[tuple[int, int], int] = {}
            half = len(row) // 2
            row = [self._node(known, pair) for pair in zip(row[:half], row[half:], strict=True)]
            self.levels.insert(0, {node: pair for pair, node in known.items()})
        self.root = row[0]

    def _node(self, known: dict[tuple[int, int], int], pair: tuple[int, int]) -> int:
        if pair not in known:
            known[pair] = next(self._names)
            self.weight[known[pair]] = _sum(self.weight[pair[0]], self.weight[pair[1]])
        return known[pair]

    def swap(self, level: int) -> None:
        """Exchange the filters of this level and the next; no other level changes."""
        upper, lower = self.levels[level], self.levels[level + 1]
        known: dict[tuple[int, int], int] = {}
        for node, (passing, failing) in upper.items():
            (both_pass, second_fails), (first_fails, both_fail) = lower[passing], lower[failing]
            upper[node] = (self._node(known, (both_pass, first_fails)), self._node(known, (second_fails, both_fail)))
        for node in lower:
            del self.weight[node]
        self.levels[level + 1] = {node: pair for pair, node in known.items()}
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, Counts, Counts]]:
        """``(filter, kept, removed)`` along the path on which every filter passes."""
        out, node = [], self.root
        for level, tested in zip(self.levels, self.order, strict=True):
            node, removed = level[node]
            out.append((tested, self.weight[node], self.weight[removed]))
        return out


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that ``n`` things pass through all their orders."""
    if n < 2:
        return
    others, leftward = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if leftward else range(n - 1)
        place = next(others, None)
        if place is None:
            return
        yield place + leftward
        leftward = not leftward


def every_order(counts: Mapping[int, Counts], names: str) -> list[tuple]:
    """``(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``
    for all orders of the filters, from ``(documents, good, toxic)`` by failure mask."""
    diagram = MaskDiagram(counts, len(names))
    orders = [(tuple(diagram.order), diagram.steps())]
    for place in neighbour_swaps(len(names)):
        diagram.swap(place)
        orders.append((tuple(diagram.order), diagram.steps()))
    fails, alone, shared = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        fails[steps[0][0]] = steps[0][2][0]
        alone[steps[-1][0]] = steps[-1][2][0]
        for tested, _, removed in steps:
            shared[tested] += removed[0]
    return [
        ("".join(names[i] for i in order), step, kept[0], removed[0], fails[tested] - removed[0], alone[tested],
         removed[1], removed[2], shared[tested])
        for order, steps in sorted(orders) for step, (tested, kept, removed) in enumerate(steps, 1)
    ]


_REPORT = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()} | dict.fromkeys(
    ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"), pa.int64())
_REPORT_DDL = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in list(_REPORT)[3:])


def _reports(names: str):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch.column("part").to_pylist(), batch.column("masks").to_pylist(), strict=True):
                counts = {m["mask"]: (m["n"], m["good"], m["toxic"]) for m in masks}
                columns = zip(*[(part, *row) for row in every_order(counts, names)], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _REPORT.values(), strict=True)], list(_REPORT))

    return report


def text_measures(text: Column) -> dict[str, Column]:
    """What filter conditions may refer to besides ``text``: words, distinct words, capitals, code points."""
    counted = let(words(text), lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct")))
    return {"counted": counted, "n_capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")), "n_points": F.length(text)}


def failure_counts(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, str], copies: str | None) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents by source and by the set of filters they fail.

    Bit ``i`` of ``mask`` stands for the ``i``-th condition; ``copies`` adds a last bit for texts that a
    smaller ``doc_id`` has too.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).cast("string").alias("part"), text.alias("text"))
    measured = read.withColumns(text_measures(F.col("text"))).select("*", F.col("counted.all").alias("n_words"), F.col("counted.distinct").alias("n_distinct"))
    mask = sum((F.when(F.expr(failed), 1 << i).otherwise(0) for i, failed in enumerate(conditions.values())), F.lit(0))
    facts = measured.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("content"))
    if copies:
        facts = materialize(facts)
        firsts = materialize(facts.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
        facts = facts.join(firsts, "content", "left").withColumn(
            "mask", F.col("mask") + F.when(F.col("doc_id") > F.col("first"), 1 << len(conditions)).otherwise(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return facts.select("doc_id", "part", "mask").join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, str], copies: str | None = None) -> DataFrame:
    """What each step of every filter order does to each source of ``docs(doc_id, text, source)``.

    ``conditions`` maps one-letter filter names to the SQL condition on which a document fails; it
    may use ``text``, ``n_words``, ``n_distinct``, ``n_capitals`` and ``n_points``.  ``copies`` names one
    more filter, which fails every text that a document with a smaller ``doc_id`` has as well.
    The result grows with the factorial of the filters, so it suits up to seven.

    One row per ``part`` (a source; NULL counts as ''), ``filter_order`` and ``step``: documents ``kept``
    after the step and ``removed`` by it, ``redundant`` ones that fail its filter but went earlier,
    ``unique_fails`` that fail no other filter, ``good_lost`` and ``toxic_lost`` among the removed by
    ``labels(doc_id, quality, toxic)``, and ``shapley``, the filter's removals summed over all orders.

    NULL texts count as empty, and a condition that is NULL as passed.  Repeated rows all
    count, but are no copies of each other.  Repeated labels count once, and as good or toxic
    if one of them says so.  No documents give no rows.
    """
    ship_package(docs.sparkSession)
    found = failure_counts(docs, labels, conditions, copies)
    masks = found.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return masks.mapInArrow(_reports("".join(conditions) + (copies or "")), _REPORT_DDL)
