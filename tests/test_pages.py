"""Scan walks over recorded pages against a plain-Python walk of the same records."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import pytest

from featurelake.config import Run
from featurelake.plans import jobs
from featurelake.sinks.tables import Lakehouse
from featurelake.sources import pages as P
from featurelake.sources.bronze import BRONZE_SCHEMA


def _walk(records: list[dict]) -> dict:
    """The read of one scan, step by step, as the paged reader does it."""
    counted: dict[int, dict] = {}
    for r in sorted(records, key=lambda r: r["fetched_at"]):
        counted[r["request_offset"]] = r
    size = min(r["page_size"] for r in records)
    read, fail = [], None
    k = 0
    while True:
        off = k * size
        if off not in counted:
            fail = (off, "missing_page", None)
            break
        r = counted[off]
        try:
            obj = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            obj = None
        is_obj = isinstance(obj, dict)
        bad = None
        if r["http_status"] != 200:
            bad = "http_status"
        elif not is_obj:
            bad = "bad_body"
        elif "error" in obj:
            bad = "error_body"
        n = len(obj.get("features") or []) if (r["http_status"] == 200 and is_obj) else None
        read.append((off, r, n, obj))
        if bad:
            fail = (off, bad, r["http_status"])
            break
        if n < r["page_size"]:
            break
        k += 1
    return {"read": read, "fail": fail, "counted": counted}


def _records(spark, folder):
    rows = P.read_pages(spark, f"{folder}/feature_pages.parquet").collect()
    by_scan: dict[str, list[dict]] = {}
    for r in rows:
        by_scan.setdefault(r["scan_id"], []).append(r.asDict())
    return {s: _walk(rs) for s, rs in by_scan.items()}


FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_scan_and_failures_match_walk(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    walks = _records(spark, path)
    pages = P.read_pages(spark, f"{path}/feature_pages.parquet")
    got = sorted(tuple(r) for r in P.paged_scan(pages).collect())
    want = []
    for scan, w in walks.items():
        for i, (off, r, n, _) in enumerate(w["read"]):
            want.append((scan, off, r["page_size"], r["http_status"], n, i == len(w["read"]) - 1))
    assert got == sorted(want)
    got_fail = sorted(tuple(r) for r in P.failed_scans(pages).collect())
    want_fail = sorted((s, *w["fail"]) for s, w in walks.items() if w["fail"])
    assert got_fail == want_fail


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_summary_matches_walk(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    walks = _records(spark, path)
    pages = P.read_pages(spark, f"{path}/feature_pages.parquet")
    got = {r["scan_id"]: r.asDict() for r in P.scan_summary(pages).collect()}
    assert set(got) == set(walks)
    for scan, w in walks.items():
        g = got[scan]
        last = w["read"][-1][0] if w["read"] else -1
        features = sum(n or 0 for _, _, n, _ in w["read"])
        assert g["pages_read"] == len(w["read"])
        assert g["pages_ignored"] == sum(1 for off in w["counted"] if off > last)
        assert g["features"] == features
        assert g["status"] == ("FAILED" if w["fail"] else "OK")
        assert g["rows_landed"] == (0 if w["fail"] else features)


def _canonical(text: str) -> str:
    def fix(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        if isinstance(v, list):
            return [fix(x) for x in v]
        return v

    return json.dumps(fix(json.loads(text)), sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_matches_walk(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    walks = _records(spark, path)
    pages = P.read_pages(spark, f"{path}/feature_pages.parquet")
    lake = Lakehouse.scratch(spark)
    report = jobs.ingest(lake, pages)
    landed = report.landed.collect()
    want = []
    for scan, w in walks.items():
        if w["fail"]:
            continue
        at = max(r["fetched_at"] for _, r, _, _ in w["read"])
        for _, r, _, obj in w["read"]:
            for f in obj.get("features") or []:
                want.append((_canonical(json.dumps(f)), r["source_url"], at))
    got = sorted((_canonical(r["raw_payload"]), r["source_url"], r["ingest_date"]) for r in landed)
    assert got == sorted(want)
    # One fresh run ID per landed scan.
    assert len({r["run_id"] for r in landed}) == len({(r["source_url"], r["ingest_date"]) for r in landed}) or landed == []
    # Landing the same pages again adds nothing: every scan is already landed.
    again = jobs.ingest(lake, pages)
    assert again.landed.count() == 0
    assert lake.bronze().count() == len(want)


def test_zero_row_scan_keeps_bronze_schema(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # A made-up scan whose only page has no features member.
    rows = [("s1", "https://service.example/query", "State IN ('CA')", 0, 5, 200, '{"fields": []}', at)]
    pages = spark.createDataFrame(rows, P.PAGES_SCHEMA)
    lake = Lakehouse.scratch(spark)
    report = jobs.ingest(lake, pages)
    assert report.landed.count() == 0
    assert [f.name for f in lake.bronze().schema.fields][:4] == ["raw_payload", "source_url", "run_id", "ingest_date"]
    summary = report.per_scan.collect()[0]
    assert summary["status"] == "OK" and summary["pages_read"] == 1 and summary["rows_landed"] == 0


def test_short_page_then_full_page_is_ignored(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    feat = '{"attributes": {"ChapterID": "A"}, "geometry": {"x": 1, "y": 2}}'
    # Made-up scan: a short page at 2, then a full page and an error recorded after the stop.
    rows = [
        ("s", "u", "w", 0, 2, 200, '{"features": [%s, %s]}' % (feat, feat), at),
        ("s", "u", "w", 2, 2, 200, '{"features": [%s]}' % feat, at),
        ("s", "u", "w", 4, 2, 200, '{"features": [%s, %s]}' % (feat, feat), at),
        ("s", "u", "w", 6, 2, 500, "<html>boom</html>", at),
    ]
    pages = spark.createDataFrame(rows, P.PAGES_SCHEMA)
    assert [r["request_offset"] for r in P.paged_scan(pages).orderBy("request_offset").collect()] == [0, 2]
    assert P.failed_scans(pages).count() == 0
    assert P.landing_rows(pages).count() == 3


def test_odd_bodies_and_features(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # Made-up bodies: text after the object, no array, features that are no objects, single quotes.
    bodies = ['{"features": []} junk', '{"features": {"a": 1}}', '{"features": ["x", null, {"b":1.0}]}', "{'features': []}"]
    pages = spark.createDataFrame([(f"s{i}", "u", "w", 0, 9, 200, body, at) for i, body in enumerate(bodies)], P.PAGES_SCHEMA)
    assert {(r["scan_id"], r["reason"]) for r in P.failed_scans(pages).collect()} == {("s0", "bad_body"), ("s3", "bad_body")}
    features = ['"x"', "null", '{"b":1.0}']
    assert [r["feature"] for r in P.page_features(pages).orderBy("position").collect()] == features
    assert sorted(r["raw_payload"] for r in P.landing_rows(pages).collect()) == sorted(features)


def test_walk_stores_no_bodies(spark, data_root):
    counted = P.counted_pages(P.read_pages(spark, f"{data_root}/sf0.001/feature_pages.parquet"))
    assert not {"body", "features"} & set(counted.columns)


def test_pipeline_by_hand(spark):
    def feature(key: str, name: str) -> str:
        return json.dumps({"attributes": {"ChapterID": key, "University_Chapter": name, "City": "Bend", "State": "OR"},
                           "geometry": {"x": -121.3, "y": 44.1}})

    old, new = datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 2, 1, tzinfo=timezone.utc)
    # Made-up chapters: A is landed anew, B only stands in the history, C comes from a scan that fails.
    history = spark.createDataFrame([(feature("A", "old"), "u", "r0", old, None), (feature("B", "kept"), "u", "r0", old, None)], BRONZE_SCHEMA)
    pages = spark.createDataFrame([
        ("good", "u", "w", 0, 5, 200, '{"features": [%s]}' % feature("A", "new"), new),
        ("bad", "u", "w", 0, 1, 200, '{"features": [%s]}' % feature("C", "lost"), new),
        ("bad", "u", "w", 1, 1, 500, "", new),
    ], P.PAGES_SCHEMA)
    lake = Lakehouse.scratch(spark)
    with pytest.raises(RuntimeError):  # no gold table to publish into
        jobs.run_pipeline(lake, pages, Run("run", new), history)
    assert not lake.exists(lake.product.view_name)
    jobs.seed_gold(lake, spark.createDataFrame([], jobs.GOLD_SCHEMA_DDL))
    jobs.run_pipeline(lake, pages, Run("run", new), history)
    gold = spark.table(lake.product.gold_table).select("chapter_id", "chapter_name", "dq_status")
    assert sorted(map(tuple, gold.collect())) == [("A", "new", "OK"), ("B", "kept", "OK")]
