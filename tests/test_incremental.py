"""Incremental refine: batches merged into stored winners equal one full refine."""

from __future__ import annotations

import math

from featurelake.plans import refine
from featurelake.plans.incremental import IncrementalRefine
from featurelake.sinks.tables import Lakehouse
from tests.rows import bronze, feature


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


def test_batches_with_backfill_equal_full_refine(spark):
    early = bronze(spark, [(feature(City="Old"), 3), (feature(ChapterID="B"), 3)])
    late = bronze(spark, [(feature(City="New"), 5), (feature(ChapterID="B", geometry=None), 6)])
    backfill = bronze(spark, [(feature(City="Backfill"), 1), (feature(ChapterID="C"), 2)])
    lake = Lakehouse.scratch(spark)
    refiner = IncrementalRefine(lake)
    for i, batch in enumerate([early, late, backfill]):
        assert refiner.apply(f"b{i}", batch)
    whole = early.unionByName(late).unionByName(backfill)
    assert _rows(refiner.tagged()) == _rows(refine.tagged_chapters(whole))
    cities = {r.chapter_id: (r.city, r.dq_status) for r in refiner.tagged().collect()}
    assert cities["A"] == ("New", "OK") and cities["B"][1] == "QUARANTINED"


def test_replayed_batch_is_skipped_and_state_survives_a_new_session_object(spark):
    lake = Lakehouse.scratch(spark)
    batch = bronze(spark, [feature()])
    assert IncrementalRefine(lake).apply("b0", batch)
    again = IncrementalRefine(lake)
    assert not again.apply("b0", batch)
    assert again.apply("b1", bronze(spark, [(feature(City="Later"), 2)]))
    assert [r.city for r in again.tagged().collect()] == ["Later"]
