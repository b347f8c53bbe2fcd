"""Latest version per key, and values at the edges of parsing, time and scope."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featurelake.functions.json import coordinate
from featurelake.operators.dedupe import latest_per_key
from featurelake.operators.profile import volume_by_run
from featurelake.plans import refine
from featurelake.sinks import Lakehouse
from featurelake.sources.bronze import read_bronze
from featurelake.streaming.jobs import row_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_per_key_is_the_greatest_row(spark, data_root, folder):
    scoped = refine.in_scope(read_bronze(spark, os.path.join(data_root, folder, "bronze_features.parquet")))
    columns = ["chapter_id", "ingest_date", "run_id", "raw_payload"]
    best = {}
    for row in scoped.select(*columns).collect():
        rank = tuple((value is not None, value) if value is not None else (False,) for value in row[1:])
        best[row[0]] = max(best.get(row[0], rank), rank)
    found = {r[0]: r[1:] for r in latest_per_key(scoped).select(*columns).collect()}
    assert {key: tuple(part[-1] or None for part in rank) for key, rank in best.items()} == {key: tuple(v or None for v in row) for key, row in found.items()}


def test_row_key_tells_microseconds_apart(spark):
    times = [datetime(2024, 1, 1, 0, 0, 0, us) for us in (1000, 1543)]
    rows = spark.createDataFrame([(t,) for t in times], "ingest_date timestamp")
    assert rows.select(row_key(["ingest_date"])).distinct().count() == 2


def test_only_decimal_numbers_are_coordinates(spark):
    texts = ["12.5", " -1e2 ", ".5", "12.5d", "0x1p3", "Infinity", "", "n/a", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", coordinate(F.col("t"))).orderBy("i")
    assert [r[1] for r in found.collect()] == [12.5, -100.0, 0.5] + [None] * 6


def test_landing_times_do_not_depend_on_the_session_time_zone(spark):
    lake = Lakehouse.scratch(spark)
    table = lake.product.table(lake.product.bronze_layer, "time_zone_check")
    lake.append_history(spark.sql("SELECT 'x' AS v, timestamp'2024-03-01 12:00:00.000001' AS ingest_date"), table)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        found = spark.table(table).select(F.unix_micros("ingest_date")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == 1709294400000001


def test_no_states_in_scope_give_no_volumes(spark):
    bronze = spark.sql("SELECT 'r' AS run_id, timestamp'2024-01-01' AS ingest_date, 'CA' AS state_code")
    scope = spark.createDataFrame([], "state_code string, required boolean")
    assert volume_by_run(bronze, bronze, scope).count() == 0
