"""Building small bronze rows for tests.  Every value here is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from featurelake.sources.bronze import BRONZE_SCHEMA

BASE_ATTRS = {"OBJECTID": 1, "ChapterID": "A", "University_Chapter": "Alpha", "City": "Davis", "State": "CA"}
BASE_GEOM = {"x": -120.0, "y": 40.0}


def feature(geometry="keep", **attrs) -> str:
    """A feature's JSON text: the base feature with attributes replaced (None drops a key)."""
    a = dict(BASE_ATTRS)
    for k, v in attrs.items():
        if v is ...:
            a.pop(k, None)
        else:
            a[k] = v
    g = BASE_GEOM if geometry == "keep" else geometry
    return json.dumps({"attributes": a, "geometry": g})


def at(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def bronze(spark, payloads: list, day: int = 1, run: str | None = None):
    """Bronze rows; each item is a payload text or a (payload, day) pair."""
    rows = []
    for item in payloads:
        text, d = (item if isinstance(item, tuple) else (item, day))
        rows.append((text, "https://service.example/query", run or f"run-{d:02d}", at(d), None))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
