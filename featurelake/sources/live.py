"""The live paged feature service as a Spark data source, read in parallel waves.

The service has no known total: a client asks for offsets 0, page_size, 2 x page_size, ...
until a page comes back short.  Here each wave is one Spark read of the next pages of all
scans that still go on.  A wave's pages are dealt to a fixed number of lanes per scan, which
run in parallel on the executors; a lane asks for one page after the other and stops at the
scan's end.  Every wave has twice the pages of the one before, so a scan ten times as long
takes three or four waves more.  The pages of a wave are checkpointed to the shared
checkpoint folder as they arrive, and only the scans that ended come back to the driver.  The
landing then checks every page a scan reads before it writes any row (see
``featurelake.plans.jobs.ingest``).  The number of lanes bounds the load put on the service;
Spark's task retry covers transient request failures.

Transports map request parameters to ``(http_status, body)``: ``http`` (the default) sends
a GET request; ``files`` reads ``<root>/<offset>.json`` holding ``{"http_status": ..,
"body": ..}``, which lets recorded responses be replayed without a network.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import reduce
from urllib import error, parse, request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from featurelake.sinks.tables import Lakehouse, materialize
from featurelake.sources.pages import PAGES_SCHEMA, page_facts

#: Most tasks of one wave; with more lanes than that, a task takes several in turn.
MOST_TASKS = 256


@dataclass(frozen=True)
class Scan:
    """What one scan asks the service for, and the id that its pages are recorded under."""

    scan_id: str
    url: str
    where: str
    page_size: int = 1000
    root: str = ""


def source_filter(field: str, values: tuple[str, ...]) -> str:
    """The source-side filter sent with every request, e.g. ``State IN ('CA','OR','WA')``."""
    quoted = ",".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"{field} IN ({quoted})"


def request_params(where: str, page_size: int, offset: int, out_fields: str = "*", geometry: bool = True) -> dict:
    """Query parameters of one page request."""
    return {
        "where": where,
        "outFields": out_fields,
        "returnGeometry": "true" if geometry else "false",
        "f": "json",
        "resultRecordCount": page_size,
        "resultOffset": offset,
    }


def http_fetch(url: str, params: dict, timeout: float) -> tuple[int, str]:
    try:
        with request.urlopen(f"{url}?{parse.urlencode(params)}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def files_fetch(root: str, params: dict) -> tuple[int, str]:
    path = os.path.join(root, f"{params['resultOffset']}.json")
    if not os.path.exists(path):
        return 404, ""
    with open(path, encoding="utf-8") as fh:
        page = json.load(fh)
    return int(page["http_status"]), page["body"]


def ends_scan(status: int, body: str, page_size: int) -> bool:
    """Whether a scan surely reads no further than this page; in doubt ``page_facts`` decides later."""
    if status != 200:
        return True
    try:
        page = json.loads(body)
    except (ValueError, RecursionError):
        return False
    features = page.get("features") if isinstance(page, dict) else None
    return not isinstance(features, list) or len(features) < page_size or "error" in page


class PageRequests(InputPartition):
    """Lanes of scans: ``(scan, number of the lane)``."""

    def __init__(self, lanes: list[tuple[dict, int]]):
        self.lanes = lanes


class FeatureServiceReader(DataSourceReader):
    """Up to ``pages`` pages of a scan in ``wave`` lanes; lane i has the pages i, i + wave, i + 2 x wave, ...

    ``scans`` may list several scans as JSON objects, whose members go before the options.
    """

    def __init__(self, options: dict):
        scan = {
            "scan_id": options.get("scan_id"),
            "url": options.get("url", ""),
            "where": options.get("where", "1=1"),
            "page_size": int(options.get("page_size", "1000")),
            "first_offset": int(options.get("first_offset", "0")),
            "root": options.get("root", ""),
        }
        self.scans = [scan | own for own in json.loads(options.get("scans", "[{}]"))]
        self.pages = int(options.get("pages", "1"))
        self.wave = int(options.get("wave", self.pages))
        self.transport = options.get("transport", "http")
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        lanes = [(scan, lane) for lane in range(self.wave) for scan in self.scans]
        return [PageRequests(lanes[i::MOST_TASKS]) for i in range(min(MOST_TASKS, len(lanes)))]

    def read(self, partition: PageRequests):
        for scan, lane in partition.lanes:
            size = scan["page_size"]
            for page in range(lane, self.pages, self.wave):
                params = request_params(scan["where"], size, scan["first_offset"] + page * size)
                if self.transport == "files":
                    status, body = files_fetch(scan["root"], params)
                else:
                    status, body = http_fetch(scan["url"], params, self.timeout)
                yield (scan["scan_id"], scan["url"], scan["where"], params["resultOffset"], size, status, body, datetime.now(timezone.utc))
                if ends_scan(status, body, size):
                    break


class FeatureServiceSource(DataSource):
    """``spark.read.format("featureservice")``: one wave of page requests, as recorded pages."""

    @classmethod
    def name(cls) -> str:
        return "featureservice"

    def schema(self) -> StructType:
        return PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeatureServiceReader(self.options)


def register(spark: SparkSession) -> None:
    from featurelake.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeatureServiceSource)


def fetch_scan(
    spark: SparkSession,
    url: str,
    where: str,
    page_size: int = 1000,
    wave: int = 8,
    transport: str = "http",
    root: str = "",
    timeout: float = 60,
    scan_id: str | None = None,
    max_waves: int | None = None,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Fetch one scan of the service; see ``fetch_scans``."""
    scan = Scan(scan_id or str(uuid.uuid4()), url, where, page_size, root)
    return fetch_scans(spark, [scan], wave, transport, timeout, max_waves, lake)


def fetch_scans(
    spark: SparkSession,
    scans: Iterable[Scan],
    wave: int = 8,
    transport: str = "http",
    timeout: float = 60,
    max_waves: int | None = None,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Fetch scans of the service together; returns their page records in the recorded-page schema.

    Each scan has at most ``wave`` requests under way at a time.  It goes on until a wave holds
    a short, failed or non-JSON page (a later one can never be read).  ``max_waves`` guards
    against a service that never ends a scan: when that many waves bring no end, the fetch fails.

    With a ``lake``, scans survive a stop: every complete wave of a scan is noted in the
    lakehouse, and fetching the same scan again goes on with the page behind the last one.  A
    wave with a failed page is not noted, so its pages are asked for again.
    """
    register(spark)
    going = {scan.scan_id: scan for scan in scans}
    offsets = dict.fromkeys(going, 0)
    waves: list[DataFrame] = []
    if lake and (paths := _follow_notes(lake, offsets)):
        waves.append(spark.read.schema(PAGES_SCHEMA).parquet(*paths).where(F.col("scan_id").isin(list(going))))
        for scan_id in _ended(waves[0]):
            del going[scan_id]
    fetched, pages = 0, wave
    while going:
        if fetched == max_waves:
            raise RuntimeError(f"the scan did not end within {max_waves} waves")
        asked = [asdict(scan) | {"first_offset": offsets[scan_id]} for scan_id, scan in going.items()]
        got = materialize(
            spark.read.format("featureservice")
            .option("scans", json.dumps(asked))
            .option("pages", pages)
            .option("wave", wave)
            .option("transport", transport)
            .option("timeout", timeout)
            .load()
        )
        waves.append(got)
        fetched += 1
        ended = _ended(got)
        behind = {scan_id: offsets[scan_id] + pages * scan.page_size for scan_id, scan in going.items()}
        if lake:
            _note_wave(lake, [(i, offsets[i], behind[i]) for i in going if not ended.get(i)], got)
        offsets |= behind
        going = {scan_id: scan for scan_id, scan in going.items() if scan_id not in ended}
        pages *= 2
    return reduce(DataFrame.unionByName, waves) if waves else spark.createDataFrame([], PAGES_SCHEMA)


def _ended(wave: DataFrame) -> dict[str, bool]:
    """Scans that read no further than this wave, as it holds a short or bad page, and whether it holds a bad one."""
    facts = page_facts(wave).select("scan_id", "n_features", "bad_reason", "page_size")
    bad = F.col("bad_reason").isNotNull()
    ends = facts.where(bad | (F.col("n_features") < F.col("page_size"))).groupBy("scan_id").agg(F.max(bad).alias("bad"))
    return {r.scan_id: r.bad for r in ends.collect()}


def _waves_table(lake: Lakehouse) -> str:
    return lake.product.table(lake.product.bronze_layer, "_fetched_waves")


def _follow_notes(lake: Lakehouse, offsets: dict[str, int]) -> list[str]:
    """Move each scan's offset behind its noted waves; returns where the pages of those are stored."""
    table = _waves_table(lake)
    if not lake.exists(table):
        return []
    noted = {(r.scan_id, r.first_offset): r for r in lake.table(table).where(F.col("scan_id").isin(list(offsets))).collect()}
    paths = set()
    for scan_id in offsets:
        while wave := noted.get((scan_id, offsets[scan_id])):
            paths.add(wave.path)
            offsets[scan_id] = wave.next_offset
    return sorted(paths)


def _note_wave(lake: Lakehouse, scans: list[tuple[str, int, int]], pages: DataFrame) -> None:
    """Store the pages of these scans for good, then note them: a stop in between only costs fetching them again."""
    if not scans:
        return
    path = f"{lake.root}/_fetched_pages/{uuid.uuid4().hex}"
    pages.where(F.col("scan_id").isin([scan_id for scan_id, _, _ in scans])).write.parquet(path)
    rows = [(*scan, path) for scan in scans]
    lake.append_table(lake.spark.createDataFrame(rows, "scan_id string, first_offset long, next_offset long, path string"), _waves_table(lake))
