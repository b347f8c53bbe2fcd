"""The live paged reader over page files: waves, the stop rule and failed scans."""

from __future__ import annotations

import json
import os

import pytest

from featurelake.plans import jobs
from featurelake.sinks.tables import Lakehouse, materialize
from featurelake.sources import live
from featurelake.sources.live import Scan, fetch_scan, fetch_scans, request_params, source_filter
from featurelake.sources.pages import failed_scans, paged_scan


def _service(root: str, n_features: int, size: int, broken: dict[int, tuple[int, str]] | None = None) -> None:
    """Made-up page files of a service holding ``n_features`` features."""
    os.makedirs(root, exist_ok=True)
    feats = [{"attributes": {"OBJECTID": i, "ChapterID": f"C{i}", "State": "CA"}, "geometry": {"x": -120, "y": 40}} for i in range(n_features)]
    for offset in range(0, n_features + size, size):
        page = (200, json.dumps({"features": feats[offset:offset + size]}))
        status, body = (broken or {}).get(offset, page)
        with open(os.path.join(root, f"{offset}.json"), "w", encoding="utf-8") as fh:
            json.dump({"http_status": status, "body": body}, fh)


def _fetch(spark, root, size, wave):
    return fetch_scan(spark, "https://service.example/query", source_filter("State", ("CA", "OR", "WA")),
                      page_size=size, wave=wave, transport="files", root=root)


def test_request_parameters():
    assert source_filter("State", ("CA", "OR", "WA")) == "State IN ('CA','OR','WA')"
    assert request_params("w", 1000, 2000) == {
        "where": "w", "outFields": "*", "returnGeometry": "true", "f": "json", "resultRecordCount": 1000, "resultOffset": 2000,
    }


def test_short_last_page_ends_the_scan(spark, tmp_path):
    root = str(tmp_path / "svc")
    _service(root, 5, 2)
    pages = _fetch(spark, root, 2, wave=2)
    read = [(r.request_offset, r.n_features, r.is_last) for r in paged_scan(pages).orderBy("request_offset").collect()]
    assert read == [(0, 2, False), (2, 2, False), (4, 1, True)]
    lake = Lakehouse.scratch(spark)
    assert jobs.ingest(lake, pages).landed.count() == 5


def test_exact_multiple_ends_on_empty_page(spark, tmp_path):
    root = str(tmp_path / "svc")
    _service(root, 4, 2)
    read = [(r.request_offset, r.n_features) for r in paged_scan(_fetch(spark, root, 2, wave=4)).orderBy("request_offset").collect()]
    assert read == [(0, 2), (2, 2), (4, 0)]


def test_error_page_fails_the_scan_and_lands_nothing(spark, tmp_path):
    root = str(tmp_path / "svc")
    # Made-up failure: the second page answers with an HTTP 500.
    _service(root, 6, 2, broken={2: (500, "<html>Internal Server Error</html>")})
    pages = _fetch(spark, root, 2, wave=1)
    assert [(r.first_bad_offset, r.reason, r.http_status) for r in failed_scans(pages).collect()] == [(2, "http_status", 500)]
    lake = Lakehouse.scratch(spark)
    assert jobs.ingest(lake, pages).landed.count() == 0


def test_error_member_fails_the_scan(spark, tmp_path):
    root = str(tmp_path / "svc")
    # Made-up failure: the first page answers 200 with an error member.
    _service(root, 3, 2, broken={0: (200, json.dumps({"error": {"code": 400}}))})
    assert [r.reason for r in failed_scans(_fetch(spark, root, 2, wave=2)).collect()] == ["error_body"]


def test_product_filter_matches_recorded_scans(spark, data_root):
    from featurelake.config import CHAPTERS
    from featurelake.sources.pages import read_pages

    assert CHAPTERS.where_clause() == "State IN ('CA','OR','WA')"
    recorded = read_pages(spark, os.path.join(data_root, "sf0.01", "feature_pages.parquet"))
    assert {r.where_clause for r in recorded.select("where_clause").distinct().collect()} == {CHAPTERS.where_clause()}


def test_a_stopped_scan_goes_on_with_the_next_page(spark, tmp_path):
    """Made-up service that changes between two fetches, which shows what is asked for again."""
    root, lake = str(tmp_path / "svc"), Lakehouse.scratch(spark)

    def fetch(**options):
        return fetch_scan(spark, "https://service.example/query", "1=1", page_size=2, wave=2, transport="files", root=root,
                          scan_id="scan", lake=lake, **options)

    _service(root, 9, 2, broken={6: (500, "")})
    with pytest.raises(RuntimeError):
        fetch(max_waves=1)
    for offset in (0, 2):
        os.remove(os.path.join(root, f"{offset}.json"))
    # The second wave holds a failed page, so it is fetched but not noted.
    assert [r.first_bad_offset for r in failed_scans(fetch()).collect()] == [6]
    _service(root, 9, 2)
    os.remove(os.path.join(root, "0.json"))
    for _ in range(2):
        pages = fetch()
        assert sorted(r.request_offset for r in pages.collect()) == [0, 2, 4, 6, 8, 10]
        assert failed_scans(pages).count() == 0
        _service(root, 0, 2)
    assert jobs.ingest(lake, pages).landed.count() == 9


def test_long_scans_take_few_waves_together(spark, tmp_path, monkeypatch):
    """Waves grow with what was read, and all scans share them."""
    waves = []
    monkeypatch.setattr(live, "materialize", lambda df: waves.append(df) or materialize(df))
    sizes = {"empty": 0, "short": 3, "long": 80}
    for scan_id, n_features in sizes.items():
        _service(str(tmp_path / scan_id), n_features, 2)
    scans = [Scan(scan_id, "https://service.example/query", "1=1", 2, str(tmp_path / scan_id)) for scan_id in sizes]
    pages = fetch_scans(spark, scans, wave=2, transport="files")
    read = {scan_id: [] for scan_id in sizes}
    for r in paged_scan(pages).orderBy("request_offset").collect():
        read[r.scan_id].append((r.request_offset, r.n_features))
    assert read == {scan_id: [(at, min(2, n - at)) for at in range(0, n + 1, 2)] for scan_id, n in sizes.items()}
    assert len(waves) == 5
    # No lane asks for a second page behind the end.
    assert pages.where("scan_id = 'long' AND request_offset > 80").count() <= 1
