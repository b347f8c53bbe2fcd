"""Properties that hold for any input: order and partitioning do not matter, the split
into accepted and quarantined rows is exact, and merging is idempotent and loses no key."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelake.operators.merge import gold_projection, upsert
from featurelake.operators.metrics import quality_summary
from featurelake.plans import refine
from featurelake.sources.bronze import BRONZE_SCHEMA
from tests.rows import feature

KEYS = st.sampled_from(["A", "B", "a", " A", "", None])
STATES = st.sampled_from(["CA", "or", "Washington", "NV", None])
GEOMS = st.sampled_from([{"x": -120.0, "y": 40.0}, {"x": 181, "y": 1}, {"x": 1, "y": 0}, None, {"x": "NaN", "y": 2}])
CITIES = st.sampled_from(["Davis", "", "UNKNOWN", None, " "])
ROW = st.tuples(KEYS, STATES, GEOMS, CITIES, st.integers(1, 5), st.sampled_from(["r1", "r2"]))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [
        (feature(geometry=g, ChapterID=k, State=s, City=c), "u", run, datetime(2026, 1, d, tzinfo=timezone.utc), None)
        for k, s, g, c, d, run in rows
    ]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def _key(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


def _set(df):
    return sorted((_key(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(ROW, max_size=25))
def test_result_ignores_order_and_partitioning(spark, rows):
    df = _frame(spark, rows)
    base = _set(refine.tagged_chapters(df))
    assert _set(refine.tagged_chapters(df.repartition(5))) == base
    assert _set(refine.tagged_chapters(_frame(spark, list(reversed(rows))).coalesce(1))) == base


@SETTINGS
@given(rows=st.lists(ROW, max_size=25))
def test_accepted_and_quarantined_partition_the_tagged_rows(spark, rows):
    tagged = refine.tagged_chapters(_frame(spark, rows))
    accepted = tagged.where("dq_status != 'QUARANTINED'").count()
    quarantined = refine.quarantine_rows(tagged, refine.Run()).count()
    s = quality_summary(tagged).collect()[0]
    assert accepted + quarantined == s.rows_in == tagged.count()
    assert s.rows_ok + s.rows_warned + s.rows_quarantined == s.rows_in
    keys = [r.chapter_id for r in tagged.collect()]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(rows=st.lists(ROW, max_size=25), published=st.lists(st.sampled_from(["A", "B", "C", "a"]), unique=True))
def test_upsert_is_idempotent_and_keeps_every_key(spark, rows, published):
    at = datetime(2027, 1, 1, tzinfo=timezone.utc)
    target = spark.createDataFrame(
        [(k, "old", "c", "CA", 1.0, datetime(2025, 1, 1), "CA", None, None) for k in published],
        "chapter_id string, chapter_name string, city string, state string, lon_lat_ratio double, "
        "lastloaddate timestamp, state_code string, dq_warnings string, dq_status string",
    )
    source = gold_projection(refine.publishable_chapters(_frame(spark, rows)), at)
    once = upsert(target, source)
    twice = upsert(once, source)
    assert _set(once) == _set(twice)
    merged = {r.chapter_id for r in once.collect()}
    assert set(published) <= merged
    assert {r.chapter_id for r in source.collect()} <= merged
    assert once.groupBy("chapter_id").count().where(F.col("count") > 1).count() == 0
