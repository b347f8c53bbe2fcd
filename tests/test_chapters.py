"""Neighbours, split keys, withdrawn runs, retired chapters and moved histories on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators.growth import growth_by_month
from featurelake.operators.identity import unified_chapters
from featurelake.operators.nearest import EARTH_RADIUS_M, nearest_neighbours
from featurelake.operators.withdrawal import withdrawal_impact
from featurelake.plans import jobs, refine
from featurelake.plans.migrate import compare_histories, migrate_history
from featurelake.plans.retire import retire_inactive
from featurelake.sinks.tables import Lakehouse
from featurelake.sources.bronze import BRONZE_COLUMNS
from tests.rows import at, bronze, feature


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))) + 0.5)


def all_pairs(points, k=5):
    out = set()
    for name, *here in points:
        others = sorted((metres(here, there), other) for other, *there in points if other != name)
        out |= {(name, rank, other, d) for rank, (d, other) in enumerate(others[:k], 1)}
    return out


def neighbours(spark, points):
    return {tuple(r) for r in nearest_neighbours(spark.createDataFrame(points, "chapter_id string, longitude double, latitude double")).collect()}


def test_neighbours_equal_all_pairs_everywhere(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(60)]  # all over the globe
    places += [(rng.choice([-180.0, 180.0, 179.9999, -179.9999]), rng.uniform(-1, 1)) for _ in range(20)]  # along the date line
    places += [(rng.uniform(-180, 180), rng.choice([90.0, -90.0, 89.9999])) for _ in range(20)]  # around the poles
    places += [(-121.5 + rng.gauss(0, 1e-4), 38.5 + rng.gauss(0, 1e-4)) for _ in range(150)]  # one crowded town
    places += [(-120.0, 40.0)] * 80  # one address
    points = [(f"K{i * 7919 % 1000:03d}", lon, lat) for i, (lon, lat) in enumerate(places)]
    assert neighbours(spark, points) == all_pairs(points)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_points_have_few_neighbours(spark, n):
    points = [(f"K{i}", 60.0 * i, 0.0) for i in range(n)]
    assert neighbours(spark, points) == all_pairs(points)


def test_chains_of_split_keys_form_one_chapter(spark):
    chain = [(feature(ChapterID=f"C{i:02d}", OBJECTID=100 + i + step, City=f"c{i}"), 2 * i + 1 + step) for i in range(12) for step in (0, 1)]
    placeholder = [(feature(ChapterID="none ", OBJECTID=o), 1) for o in (100, 500, 501)]
    spelled = [(feature(ChapterID=" c05", OBJECTID=900, City="old"), 1), (feature(ChapterID="Z", OBJECTID=901), 1)]
    history = bronze(spark, chain + placeholder + spelled)
    found = {r.chapter_id: (r.member_ids, r.city) for r in unified_chapters(refine.in_scope(history), refine.publishable_chapters(history)).collect()}
    assert found == {" c05": ([" c05"] + [f"C{i:02d}" for i in range(12)], "c11"), "Z": (["Z"], "Davis")}


def test_impact_equals_refining_without_each_run(spark):
    rng = random.Random(6)
    rows = [(feature(ChapterID=rng.choice(["A", "B", "C", "D", None, ""]), City=rng.choice("xy"), geometry=rng.choice([None, {"x": 1, "y": 2}])), rng.randint(1, 6)) for _ in range(40)]
    history = bronze(spark, rows)
    found = {r.run_id: tuple(r)[1:] for r in withdrawal_impact(refine.in_scope(history), history).collect()}
    now = {r.chapter_id: r for r in refine.tagged_chapters(history).collect()}
    for run in {f"run-{day:02d}" for _, day in rows}:
        then = {r.chapter_id: r for r in refine.tagged_chapters(history.where(F.col("run_id") != run)).collect()}
        fates = []
        for key, row in now.items():
            if row.run_id == run:
                fails = row.dq_status == "QUARANTINED"
                after = then.get(key)
                fails_after = after is not None and after.dq_status == "QUARANTINED"
                fates.append("gone" if after is None else "quarantined" if fails_after and not fails else "recovered" if fails and not fails_after
                             else "changed" if not fails and (after.city, after.longitude) != (row.city, row.longitude) else "same")
        assert found[run] == (len(fates), *(fates.count(f) for f in ("gone", "quarantined", "recovered", "changed")))


def test_growth_follows_its_law_without_landings(spark):
    states = spark.createDataFrame([("CA",), ("OR",)], "state_code string")
    assert growth_by_month(refine.in_scope(bronze(spark, [])), states).count() == 0
    # One chapter moves to another state, is absent for a month and returns.
    rows = bronze(spark, [feature(), feature(ChapterID="B")]).unionByName(bronze(spark, [feature(State="OR")]).withColumn("ingest_date", F.expr("ingest_date + INTERVAL 1 MONTH")))
    rows = rows.unionByName(bronze(spark, [feature(State="OR")]).withColumn("ingest_date", F.expr("ingest_date + INTERVAL 3 MONTH")))
    found = {(r.month.month, r.state_code): tuple(r)[2:] for r in growth_by_month(refine.in_scope(rows), states).collect()}
    assert found == {(1, "CA"): (2, 2, 0, 0, 0, 0), (1, "OR"): (0,) * 6, (2, "CA"): (0, 0, 0, 0, 1, 1), (2, "OR"): (1, 0, 0, 1, 0, 0),
                     (3, "CA"): (0,) * 6, (3, "OR"): (0, 0, 0, 0, 1, 0), (4, "CA"): (0,) * 6, (4, "OR"): (1, 0, 1, 0, 0, 0)}


def test_retiring_survives_a_stop(spark, monkeypatch):
    lake = Lakehouse.scratch(spark)
    p = lake.product
    rows = [(k, "n", None, "CA", 1.0, None, "CA", None, None) for k in ("A", "B", "C")]
    jobs.seed_gold(lake, spark.createDataFrame(rows, jobs.GOLD_SCHEMA_DDL))
    history = bronze(spark, [feature(), (feature(ChapterID="B", State="NV"), 2)])
    retire_inactive(lake, bronze(spark, []))
    assert spark.table(p.gold_table).count() == 3
    with monkeypatch.context() as stopped:
        stopped.setattr(Lakehouse, "merge_snapshot", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped after the archive")))
        with pytest.raises(RuntimeError):
            retire_inactive(lake, history)
    archive = p.table(p.gold_layer, "_retired")
    assert spark.table(p.gold_table).count() == 3 and spark.table(archive).count() == 1
    for _ in range(2):
        retire_inactive(lake, history)
        assert sorted(map(tuple, spark.table(p.gold_table).collect())) == rows[:2]
        assert [tuple(r) for r in spark.table(archive).collect()] == rows[2:]


def test_comparison_finds_one_altered_copy_of_a_repeated_row(spark):
    rows = bronze(spark, [feature(), feature(), feature(), "", "é", "é\n"])
    altered = bronze(spark, [feature(), feature(), feature(City="x"), "", "é", "é"])
    assert [tuple(r)[1:] for r in compare_histories(rows, rows).collect()] == [(6, 6, 0)]
    assert [tuple(r)[1:] for r in compare_histories(rows, altered).collect()] == [(6, 6, 4)]
    named = rows.withColumn("source_name", F.lit(""))
    assert [tuple(r)[1:] for r in compare_histories(rows, named).collect()] == [(6, 6, 12)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_readers_move_only_to_an_equal_copy(spark, monkeypatch, zone):
    lake = Lakehouse.scratch(spark)
    jobs.declare_tables(lake)
    rows = bronze(spark, [feature(), feature(), "tail\r\n "]).withColumn("ingest_date", F.expr("ingest_date + INTERVAL 1.000001 SECOND"))
    lake.append_history(rows, lake.history_table)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        before = lake.history_table
        with monkeypatch.context() as lossy:
            write = Lakehouse.append_history
            lossy.setattr(Lakehouse, "append_history", lambda self, df, *a: write(self, df.where("raw_payload LIKE '{%'"), *a))
            assert [tuple(r)[1:] for r in migrate_history(lake, lake.bronze(), "orc").collect()] == [(3, 2, 1)]
        assert lake.history_table == before
        assert [tuple(r)[1:] for r in migrate_history(lake, lake.bronze(), "orc").collect()] == [(3, 3, 0)]
        assert lake.history_table != before
        lake.append_history(bronze(spark, [feature()], day=9), lake.history_table)
        assert lake.bronze().select(*BRONZE_COLUMNS).count() == 4 and lake.bronze().agg(F.max("ingest_date") == F.lit(at(9))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
