"""The stored tables read as streams give what the batch jobs give."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from featurelake.sinks.tables import Lakehouse
from featurelake.sources import pages
from featurelake.streaming import PagesStream
from featurelake.plans import queries as q
from featurelake.plans import stream_queries as s


def _rows(df, *ignored):
    return sorted(str(tuple(row)) for row in df.drop(*ignored).collect())


@pytest.mark.parametrize("stream, batch, ignored", [
    (s.bronze_stream_to_silver, q.publishable_chapters, ()),
    (s.quality_counts_stream, q.quality_summary, ()),
    (s.pages_stream_to_bronze, q.ingest_pages_to_bronze, ("run_id",)),
    (s.gold_stream_upsert, q.gold_upsert, ("lastloaddate",)),
])
def test_stream_equals_batch(spark, data_root, stream, batch, ignored):
    path = f"{data_root}/sf0.001"
    assert _rows(stream(spark, path), *ignored) == _rows(batch(spark, path), *ignored)


def test_a_batch_of_pages_reads_only_its_own_scans(spark, monkeypatch):
    """Made-up scans: one arrives in two batches, in between others arrive and wait for a missing page."""
    walked = []
    counted = pages.counted_pages
    monkeypatch.setattr(pages, "counted_pages", lambda rows: walked.append({r.scan_id for r in rows.collect()}) or counted(rows))
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def batch(*records):
        return spark.createDataFrame([(scan, "u", "w", offset, 1, 200, body, at) for scan, offset, body in records], pages.PAGES_SCHEMA)

    job = PagesStream(Lakehouse.scratch(spark))
    full, last = '{"features": [{"a": 1}]}', '{"features": []}'
    for n, records in enumerate([[("s1", 0, full)], [(f"w{i}", 1, last) for i in range(5)], [("s1", 1, last)], [("s1", 1, last)]]):
        job.merge_batch(batch(*records), n)
    assert walked == [{"s1"}, {f"w{i}" for i in range(5)}, {"s1"}, set()]
    assert [r.raw_payload for r in job.lake.bronze().collect()] == ['{"a":1}']
