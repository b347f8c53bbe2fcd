"""The filter audit against removing documents one filter after another, in every order."""

from __future__ import annotations

import itertools
import re

from featurelake.llm.filter_audit import MaskDiagram, audit_filters, neighbour_swaps
from featurelake.llm.queries import AUDITED_FILTERS
from tests.llm.rows import documents, prose, texts

LABELS = "doc_id long, quality int, toxic int, text string"


def failures(rows):
    """The filters that each ``(doc_id, text)`` fails."""
    out = []
    for name, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(other < name and (t or "") == text for other, t in rows)}
        out.append({f for f, failed in fails.items() if failed})
    return out


def plain_audit(rows, labels):
    fails = failures([(r.doc_id, r.text) for r in rows])
    good = {i for i, quality, _, _ in labels if quality == 1}
    toxic = {i for i, _, bad, _ in labels if bad == 1}
    out = {}
    for part in {r.source or "" for r in rows}:
        own = [(r.doc_id, f) for r, f in zip(rows, fails, strict=True) if (r.source or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                          sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    made = texts() + [prose(i, 60 + i) for i in range(20)] + [prose(i, 55) for i in range(12)] + [prose(3, 55), "", None, prose(9, 70) + " # A&B"] * 3
    docs = documents(spark, made).withColumnRenamed("kept", "part")
    labels = [(i, i % 2, int(i % 5 == 0), "t") for i in range(0, len(made), 3)] + [(3, 1, 1, None), (None, 1, 1, None), (6, None, None, None)]
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in
             audit_filters(docs, spark.createDataFrame(labels, LABELS), AUDITED_FILTERS, copies="E").collect()}
    assert found == plain_audit(docs.collect(), labels)


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    docs = documents(spark, ["same text"])
    rows = audit_filters(docs.union(docs), labels, {"A": "n_words > 5"}, copies="E").collect()
    assert {(r.filter_order, r.step, r.kept, r.removed) for r in rows} == {("AE", 1, 2, 0), ("AE", 2, 2, 0), ("EA", 1, 2, 0), ("EA", 2, 2, 0)}
    assert audit_filters(docs.limit(0), labels, AUDITED_FILTERS, copies="E").count() == 0


def test_swaps_reach_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        for place in [None, *neighbour_swaps(n)]:
            if place is not None:
                order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n)))) == 1 + len(list(neighbour_swaps(n)))


def test_equal_parts_of_a_diagram_are_shared():
    diagram = MaskDiagram({0: (5,), 31: (2,)}, 5)
    assert sum(map(len, diagram.levels)) < 31
    diagram.swap(1)
    assert diagram.weight[diagram.root] == (7,)
