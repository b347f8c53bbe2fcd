"""Multi-run behaviour of the tables: history, schema growth, snapshots, merges, the view."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from featurelake.config import Run
from featurelake.operators.merge import GOLD_COLUMNS, VIEW_COLUMNS, gold_projection, upsert
from featurelake.plans import jobs, refine
from featurelake.sinks.tables import Lakehouse, materialize
from tests.rows import bronze, feature

T1 = Run("r1", datetime(2026, 2, 1, tzinfo=timezone.utc))
T2 = Run("r2", datetime(2026, 3, 1, tzinfo=timezone.utc))


def fresh(spark) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    jobs.declare_tables(lake)
    return lake


def test_declared_tables_are_typed_empty_and_kept(spark):
    lake = fresh(spark)
    p = lake.product
    assert spark.table(p.silver_table).columns == refine.SILVER_COLUMNS
    assert spark.table(p.gold_table).columns == GOLD_COLUMNS
    comments = {r.name: r.description for r in spark.catalog.listColumns(p.silver_table)}
    assert comments["chapter_id"] .startswith("Deduplication and merge key")
    jobs.seed_gold(lake, spark.createDataFrame([("A", None, None, None, None, None, "CA", "", "OK")], jobs.GOLD_SCHEMA_DDL))
    jobs.declare_tables(lake)
    assert spark.table(p.gold_table).count() == 1


def test_same_batch_twice_doubles_history_not_silver(spark):
    lake = fresh(spark)
    batch = bronze(spark, [feature(), feature(ChapterID="B")])
    lake.append_history(batch.withColumn("run_id", F.lit("run-a")), lake.product.bronze_table)
    lake.append_history(batch.withColumn("run_id", F.lit("run-b")), lake.product.bronze_table)
    assert lake.bronze().count() == 4
    report = jobs.refine(lake, T1)
    assert sorted(r.chapter_id for r in report.silver.collect()) == ["A", "B"]


def test_appended_column_reads_null_on_older_rows(spark):
    lake = fresh(spark)
    t = lake.product.bronze_table
    lake.append_history(bronze(spark, [feature()], day=1), t)
    lake.append_history(bronze(spark, [feature()], day=2).withColumn("fetch_scan_id", F.lit("s")), t)
    rows = {r.ingest_date.day: r.fetch_scan_id for r in lake.bronze().collect()}
    assert rows == {1: None, 2: "s"}
    with pytest.raises(ValueError):
        lake.append_history(bronze(spark, [feature()], day=3).withColumn("fetch_scan_id", F.lit(1)), t)
    assert lake.bronze().count() == 2


def test_empty_history_reads_with_schema(spark):
    lake = fresh(spark)
    assert lake.bronze().count() == 0
    report = jobs.refine(lake, T1)
    assert report.silver.count() == 0 and report.quarantine.count() == 0
    assert report.quality.collect()[0].asDict() == {"rows_in": 0, "rows_quarantined": 0, "rows_warned": 0, "rows_ok": 0}


def test_quarantine_refresh_and_skip_empty(spark):
    lake = fresh(spark)
    t = lake.product.bronze_table
    lake.append_history(bronze(spark, [feature(geometry=None)], day=1), t)
    assert jobs.refine(lake, T1).quarantine.count() == 1
    lake.append_history(bronze(spark, [feature()], day=2), t)
    assert jobs.refine(lake, T2, skip_empty_quarantine=True).quarantine.count() == 1
    assert jobs.refine(lake, T2).quarantine.count() == 0


def test_missing_required_state_fails_verdict_but_loads(spark):
    lake = fresh(spark)
    lake.append_history(bronze(spark, [feature(State="WA")]), lake.product.bronze_table)
    report = jobs.refine(lake, T1)
    verdicts = {r.state_code: r.verdict for r in report.verdicts.collect()}
    assert verdicts == {"CA": "FAIL — CA missing when historically present", "OR": "OK (zero is acceptable)", "WA": "OK (1 rows)"}
    assert report.silver.count() == 1


def test_quarantined_chapter_keeps_gold_row(spark):
    lake = fresh(spark)
    t = lake.product.bronze_table
    lake.append_history(bronze(spark, [feature()], day=1), t)
    jobs.refine(lake, T1)
    jobs.publish(lake, T1)
    before = spark.table(lake.product.gold_table).collect()
    lake.append_history(bronze(spark, [feature(geometry=None)], day=2), t)
    jobs.refine(lake, T2)
    jobs.publish(lake, T2)
    assert spark.table(lake.product.gold_table).collect() == before


def test_merging_again_moves_only_load_time(spark):
    lake = fresh(spark)
    lake.append_history(bronze(spark, [feature(), feature(ChapterID="B", City="Unknown")]), lake.product.bronze_table)
    jobs.refine(lake, T1)
    jobs.publish(lake, T1)
    first = {r.chapter_id: r.asDict() for r in spark.table(lake.product.gold_table).collect()}
    message = jobs.publish(lake, T2)
    second = {r.chapter_id: r.asDict() for r in spark.table(lake.product.gold_table).collect()}
    assert set(first) == set(second)
    for k in first:
        assert {c: v for c, v in first[k].items() if c != "lastloaddate"} == {c: v for c, v in second[k].items() if c != "lastloaddate"}
        assert second[k]["lastloaddate"] == T2.at.replace(tzinfo=None)
    assert message == f"Gold view {lake.product.view_name} created with 2 rows"


def test_view_shows_later_merges_without_quality_columns(spark):
    lake = fresh(spark)
    lake.append_history(bronze(spark, [feature(City="Unknown")]), lake.product.bronze_table)
    jobs.refine(lake, T1)
    jobs.publish(lake, T1)
    view = lake.product.view_name
    assert spark.table(view).columns == VIEW_COLUMNS
    assert spark.table(view).count() == 1
    lake.append_history(bronze(spark, [feature(ChapterID="B")], day=2), lake.product.bronze_table)
    jobs.refine(lake, T2)
    jobs.publish(lake, T2)
    assert spark.table(view).count() == 2


def test_publish_requires_gold(spark):
    lake = Lakehouse.scratch(spark)
    with pytest.raises(RuntimeError):
        jobs.publish(lake, T1, refine.publishable_chapters(bronze(spark, [feature()])))


def test_duplicate_source_keys_fail_and_leave_gold(spark):
    lake = fresh(spark)
    target = spark.table(lake.product.gold_table)
    source = gold_projection(refine.publishable_chapters(bronze(spark, [feature()])), T1.at)
    with pytest.raises(Exception):
        lake.replace_snapshot(upsert(target, source.unionByName(source)), lake.product.gold_table)
    assert spark.table(lake.product.gold_table).count() == 0


def test_stopped_replacement_leaves_table(spark):
    lake = fresh(spark)
    jobs.seed_gold(lake, spark.createDataFrame([("A", "n", "c", "CA", 1.0, None, "CA", "", "OK")], jobs.GOLD_SCHEMA_DDL))
    broken = spark.table(lake.product.gold_table).withColumn("chapter_name", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        lake.replace_snapshot(broken, lake.product.gold_table)
    assert [r.chapter_name for r in spark.table(lake.product.gold_table).collect()] == ["n"]


def files(spark, table: str) -> set[str]:
    return set(spark.table(table).inputFiles())


def test_small_merge_leaves_other_buckets_alone(spark):
    lake = fresh(spark)
    gold = lake.product.gold_table
    rows = [(f"K{i}", "n", "c", "CA", 1.0, None, "CA", "", "OK") for i in range(200)] + [(None, "n", "c", "CA", 1.0, None, "CA", "", "OK")]
    jobs.seed_gold(lake, spark.createDataFrame(rows, jobs.GOLD_SCHEMA_DDL))
    before = files(spark, gold)
    jobs.publish(lake, T1, refine.publishable_chapters(bronze(spark, [feature(ChapterID="K7", City="Yreka"), feature(ChapterID="new")])))
    after = files(spark, gold)
    assert lake.product.buckets - 2 <= len(before & after) < len(before)
    found = {r.chapter_id: r.city for r in spark.table(gold).collect()}
    assert found == {r[0]: "c" for r in rows} | {"K7": "Yreka", "new": "Davis"}
    jobs.publish(lake, T2, refine.publishable_chapters(bronze(spark, [])))
    assert files(spark, gold) == after


def test_new_columns_appear_with_their_rows(spark, monkeypatch):
    lake = fresh(spark)
    table = lake.product.silver_table
    first = spark.createDataFrame([("A", 1)], "chapter_id string, n int")
    lake.replace_snapshot(first, table)
    reader = spark.table(table)
    statements = []
    run = type(spark).sql

    def stopped(self, text, *args, **options):
        statements.append(text)
        if text.startswith("ALTER VIEW"):
            raise RuntimeError("stopped before the switch")
        return run(self, text, *args, **options)

    second = spark.createDataFrame([("B", "x", 2.5)], "chapter_id string, n string, m double")
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopped)
        with pytest.raises(RuntimeError):
            lake.replace_snapshot(second, table)
    assert not any(text.startswith("DROP") for text in statements)
    assert [tuple(r) for r in spark.table(table).collect()] == [("A", 1)]
    lake.replace_snapshot(second, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("B", "x", 2.5)]
    assert [tuple(r) for r in reader.collect()] == [("A", 1)]


def test_replaced_versions_go_after_the_retention(spark, tmp_path):
    lake = Lakehouse.scratch(spark)
    gold = lake.product.gold_table
    rows = spark.createDataFrame([(f"K{i}", "n", "c", "CA", 1.0, None, "CA", "", "OK") for i in range(50)], jobs.GOLD_SCHEMA_DDL)
    change = rows.limit(1).withColumn("city", F.lit("d"))
    jobs.seed_gold(lake, rows)
    earlier = spark.table(gold)
    lake.merge_snapshot(change, gold, upsert)
    assert earlier.where("city = 'c'").count() == 50 and len(lake.snapshots.superseded(gold)) == 1
    other = Lakehouse(spark, lake.root, lake.product)
    other.snapshots.retention = lake.snapshots.retention = timedelta(0)
    shared = files(spark, gold)
    other.merge_snapshot(change, gold, upsert)
    other.merge_snapshot(change, gold, upsert)
    # The second lakehouse deletes its own replaced bucket, but none that the first one wrote.
    assert len(lake.snapshots.superseded(gold)) == 2
    assert all(os.path.exists(urlparse(file).path) for file in shared | files(spark, gold))
    assert spark.table(gold).where("city = 'd'").count() == 1 and spark.table(gold).count() == 50
    folder = f"{lake.root.removeprefix('file:')}/{gold.replace('.', '/')}"
    assert len(os.listdir(folder)) == 3


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    rows = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert not shuffled() - before
    assert rows.count() == 10
