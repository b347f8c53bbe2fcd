"""Fetch scans of a paged feature service, as recorded page responses.

A scan requests offsets 0, page_size, 2 x page_size, ... and stops after the first page that
holds fewer than page_size features.  It fails, landing nothing, when a page it reads is an
HTTP error, a body that is not a JSON object, a body with an ``error`` member, or when an
offset before the stop was never recorded.  Records after the stop are ignored.

Everything here is aggregates and equi-joins keyed by ``(scan_id, page index)``: no window
runs over a whole scan, so one huge scan does not land in a single task.  The walk works on a
slim table of page facts; bodies are only read again, page by page, when their features land.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from featurelake.functions.json import parse_object, with_parsed
from featurelake.sources.bronze import LANDED_SCHEMA
from featurelake.sinks.tables import materialize

PAGES_SCHEMA = StructType(
    [
        StructField("scan_id", StringType()),
        StructField("source_url", StringType()),
        StructField("where_clause", StringType()),
        StructField("request_offset", LongType()),
        StructField("page_size", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

_BODY_SCHEMA = StructType(
    [
        StructField("error", StringType()),
        StructField("features", ArrayType(StringType())),
    ]
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Recorded page responses with their declared schema."""
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def parse_body(body: Column) -> Column:
    """The members of a page that matter; a ``features`` member that is no array reads as NULL."""
    return parse_object(body, _BODY_SCHEMA)


def feature_texts(body: Column, features: Column) -> Column:
    """Each feature as JSON text: the parser strips a string's quotes and reads null as NULL."""
    whole = F.from_json(body, "features array<variant>")["features"]
    exact = F.zip_with(features, whole, lambda text, value: F.when(text.isNull(), F.lit("null")).when(
        F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(text))
    plain = F.forall(features, lambda text: F.coalesce(text.startswith("{"), F.lit(False)))
    return F.when(plain, features).otherwise(F.coalesce(exact, features))


def _record_hash() -> Column:
    return F.xxhash64(*PAGES_SCHEMA.names)


def page_facts(pages: DataFrame) -> DataFrame:
    """Classify every record: status, body shape, feature count and bad-page reason.

    The body is dropped here; a hash of the record stands for it, to break ties between
    differing repeats and to find the body again when its features land.
    """
    b = F.col("_b")
    is_object = b.isNotNull()
    has_error = is_object & (
        b["error"].isNotNull() | F.coalesce(F.array_contains(F.json_object_keys("body"), "error"), F.lit(False))
    )
    ok = F.col("http_status") == 200
    return with_parsed(pages, parse_body(F.col("body")), "_b").select(
        "scan_id",
        "source_url",
        "where_clause",
        "request_offset",
        "page_size",
        "http_status",
        "fetched_at",
        _record_hash().alias("record_hash"),
        F.when(ok & is_object, F.coalesce(F.size(b["features"]), F.lit(0))).alias("n_features"),
        F.when(~ok | F.col("http_status").isNull(), F.lit("http_status"))
        .when(~is_object, F.lit("bad_body"))
        .when(has_error, F.lit("error_body"))
        .alias("bad_reason"),
    )


def _counted_records(facts: DataFrame) -> DataFrame:
    """One record per (scan_id, request_offset): the one fetched last.

    Repeated records of an offset that are equal count once; when they differ the later
    ``fetched_at`` counts.  Groups are single offsets, so they stay tiny whatever the skew.
    """
    w = Window.partitionBy("scan_id", "request_offset").orderBy(
        F.col("fetched_at").desc(), F.col("http_status").desc(), F.col("record_hash").desc()
    )
    return facts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def counted_pages(pages: DataFrame) -> DataFrame:
    """Facts of the de-duplicated page records, materialised once in the checkpoint folder.

    Every later step of a scan walk (gaps, stops, reads) reads this one slim copy.
    """
    return materialize(_counted_records(page_facts(pages)))


def scan_reads(pages: DataFrame, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The walk of every scan.

    Returns ``(read_pages, scans)``: the counted records a scan reads, with their facts and
    ``is_last``, and one row per scan with its end, failure reason and failing offset.
    ``counted`` may pass an already materialised ``counted_pages(pages)``.
    """
    facts = counted if counted is not None else counted_pages(pages)
    step = F.col("page_size").cast("long")
    on_path = (F.col("request_offset") >= 0) & (step > 0) & (F.col("request_offset") % step == 0)
    path = facts.where(on_path).withColumn("k", (F.col("request_offset") / step).cast("long"))
    is_stop = F.col("bad_reason").isNotNull() | (F.col("n_features") < F.col("page_size"))

    present = path.select("scan_id", "k")
    candidates = present.select("scan_id", (F.col("k") + 1).alias("k")).unionByName(
        facts.select("scan_id").distinct().select("scan_id", F.lit(0).cast("long").alias("k"))
    )
    gaps = candidates.join(present, ["scan_id", "k"], "left_anti").groupBy("scan_id").agg(F.min("k").alias("gap_k"))
    stops = path.groupBy("scan_id").agg(
        F.min(F.when(is_stop, F.col("k"))).alias("stop_k"),
        F.min("page_size").alias("scan_page_size"),
    )
    ends = (
        gaps.join(stops, "scan_id", "left")
        .withColumn(
            "end_k",
            F.when(F.col("stop_k").isNotNull() & (F.col("stop_k") < F.col("gap_k")), F.col("stop_k")).otherwise(
                F.col("gap_k") - 1
            ),
        )
        .withColumn("ended_by_gap", F.col("stop_k").isNull() | (F.col("stop_k") >= F.col("gap_k")))
    )
    read = path.join(ends.select("scan_id", "end_k"), "scan_id").where(F.col("k") <= F.col("end_k"))
    read = read.withColumn("is_last", F.col("k") == F.col("end_k"))
    last = read.where("is_last").select(
        "scan_id", F.col("bad_reason").alias("last_bad_reason"), F.col("http_status").alias("last_status")
    )
    scans = ends.join(last, "scan_id", "left").select(
        "scan_id",
        "end_k",
        F.when(F.col("ended_by_gap"), F.lit("missing_page")).otherwise(F.col("last_bad_reason")).alias("reason"),
        F.when(F.col("ended_by_gap"), F.col("gap_k") * F.coalesce(F.col("scan_page_size").cast("long"), F.lit(0)))
        .when(F.col("last_bad_reason").isNotNull(), F.col("end_k") * F.col("scan_page_size").cast("long"))
        .alias("first_bad_offset"),
        F.when(~F.col("ended_by_gap"), F.col("last_status")).alias("fail_status"),
    )
    return read, scans


def paged_scan(pages: DataFrame) -> DataFrame:
    """One row per page each scan reads, with its feature count and whether it ends the read."""
    read, _ = scan_reads(pages)
    return read.select("scan_id", "request_offset", "page_size", "http_status", "n_features", "is_last")


def failed_scans(pages: DataFrame) -> DataFrame:
    """Scans whose read meets a bad or missing page, with the first bad offset and reason."""
    _, scans = scan_reads(pages)
    return scans.where(F.col("reason").isNotNull()).select(
        "scan_id", "first_bad_offset", "reason", F.col("fail_status").alias("http_status")
    )


def scan_request_params(pages: DataFrame) -> DataFrame:
    """The request parameters sent for each page a scan reads."""
    read, _ = scan_reads(pages)
    return read.select(
        "scan_id",
        F.col("where_clause").alias("where_filter"),
        F.lit("*").alias("out_fields"),
        F.lit("true").alias("return_geometry"),
        F.lit("json").alias("format"),
        F.col("page_size").alias("result_record_count"),
        F.col("request_offset").alias("result_offset"),
    )


def scan_summary(pages: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Per scan: pages read and ignored, features, landing status and time span."""
    counted = counted if counted is not None else counted_pages(pages)
    read, scans = scan_reads(pages, counted)
    per_read = read.groupBy("scan_id").agg(
        F.count("*").cast("int").alias("pages_read"),
        F.sum(F.coalesce(F.col("n_features"), F.lit(0))).cast("long").alias("features"),
        F.max("request_offset").alias("last_offset"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
    )
    offsets = counted.select("scan_id", "request_offset")
    base = scans.join(per_read, "scan_id", "left")
    ignored = (
        offsets.join(base.select("scan_id", "last_offset"), "scan_id")
        .where(F.col("request_offset") > F.coalesce(F.col("last_offset"), F.lit(-1)))
        .groupBy("scan_id")
        .agg(F.count("*").cast("int").alias("pages_ignored"))
    )
    failed = F.col("reason").isNotNull()
    features = F.coalesce(F.col("features"), F.lit(0).cast("long"))
    return base.join(ignored, "scan_id", "left").select(
        "scan_id",
        F.coalesce(F.col("pages_read"), F.lit(0)).alias("pages_read"),
        F.coalesce(F.col("pages_ignored"), F.lit(0)).alias("pages_ignored"),
        features.alias("features"),
        F.when(failed, F.lit(0).cast("long")).otherwise(features).alias("rows_landed"),
        F.when(failed, F.lit("FAILED")).otherwise(F.lit("OK")).alias("status"),
        "started_at",
        "ended_at",
    )


def page_features(pages: DataFrame) -> DataFrame:
    """One JSON text per feature of every HTTP-200 JSON page, read or not."""
    distinct = pages.where(F.col("http_status") == 200).dropDuplicates(["scan_id", "request_offset", "body"])
    parsed = with_parsed(distinct.select("scan_id", "request_offset", "body"), parse_body(F.col("body")), "_b")
    return parsed.select(
        "scan_id", "request_offset",
        F.posexplode(feature_texts(F.col("body"), F.col("_b")["features"])).alias("position", "feature")
    )


def run_uuid(nonce: str, key: Column) -> Column:
    """A UUID-shaped run ID derived from a per-landing nonce and a scan key.

    Deterministic within one landing, so a retried task computes the same ID, and fresh for
    every landing because the nonce is new each time.
    """
    h = F.sha2(F.concat(F.lit(nonce), F.lit(":"), key), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def landing_runs(pages: DataFrame, nonce: str, counted: DataFrame | None = None) -> DataFrame:
    """``scan_id, run_id`` of every scan that lands, including scans with no features."""
    _, scans = scan_reads(pages, counted)
    return scans.where(F.col("reason").isNull()).select("scan_id", run_uuid(nonce, F.col("scan_id")).alias("run_id"))


def landing_rows(pages: DataFrame, nonce: str | None = None, with_scan_id: bool = False,
                 counted: DataFrame | None = None) -> DataFrame:
    """Bronze rows of every scan that lands: one per feature of the pages it reads.

    ``ingest_date`` is the latest ``fetched_at`` among the pages read and ``run_id`` is one
    fresh UUID per scan.  Failed scans contribute nothing.
    """
    nonce = nonce or uuid.uuid4().hex
    read, scans = scan_reads(pages, counted)
    good = scans.where(F.col("reason").isNull()).select("scan_id")
    read_ok = read.join(good, "scan_id", "left_semi")
    landed_at = read_ok.groupBy("scan_id").agg(F.max("fetched_at").alias("ingest_date"))
    wanted = read_ok.select("scan_id", "request_offset", "record_hash").join(landed_at, "scan_id")
    page = ["scan_id", "request_offset"]
    bodies = pages.select(*page, _record_hash().alias("record_hash"), "source_url", "body").join(
        wanted, [*page, "record_hash"]
    ).dropDuplicates(page)
    parsed = with_parsed(bodies, parse_body(F.col("body")), "_b")
    rows = parsed.select("scan_id", "source_url", "ingest_date",
                         F.explode(feature_texts(F.col("body"), F.col("_b")["features"])).alias("raw_payload"))
    cols = [
        F.col("raw_payload"),
        F.col("source_url"),
        run_uuid(nonce, F.col("scan_id")).alias("run_id"),
        F.col("ingest_date"),
    ]
    if with_scan_id:
        cols.append(F.col("scan_id"))
    out = rows.select(*cols)
    return out if with_scan_id else out.select([f.name for f in LANDED_SCHEMA.fields])
