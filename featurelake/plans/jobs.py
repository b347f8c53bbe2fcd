"""The three stages as jobs over a ``Lakehouse``: ingest, refine and publish, and their chain.

Each stage reads its input layer, writes its output tables and returns small report
frames.  One ``Run`` (ID and clock) is used for every output of a stage, so the silver
table, the quarantine table and the reports agree.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import Run
from featurelake.operators.merge import GOLD_COLUMNS, VIEW_COLUMNS, gold_projection, upsert
from featurelake.operators.metrics import expected_states, group_volume, quality_summary, status_histogram, volume_check
from featurelake.plans.refine import quarantine_rows, silver_rows, tagged_chapters
from featurelake.sinks.tables import Lakehouse
from featurelake.sources.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from featurelake.sources.pages import counted_pages, landing_rows, landing_runs, scan_summary
from featurelake.sinks.tables import materialize

GOLD_SCHEMA_DDL = (
    "chapter_id string, chapter_name string, city string, state string, lon_lat_ratio double, "
    "lastloaddate timestamp, state_code string, dq_warnings string, dq_status string"
)


@dataclass
class IngestReport:
    landed: DataFrame  # the rows this landing appended
    per_scan: DataFrame  # scan_summary of the pages


@dataclass
class RefineReport:
    silver: DataFrame
    quarantine: DataFrame
    quality: DataFrame
    histogram: DataFrame
    verdicts: DataFrame


def ingest(lake: Lakehouse, pages: DataFrame, extra: dict[str, F.Column] | None = None) -> IngestReport:
    """Land every scan that reads cleanly into bronze, each scan exactly once.

    All pages a scan reads are checked before any of its rows is written; a failed scan
    lands nothing and the rest go on.  Scans the landing ledger already records as landed
    are skipped, so rerunning after a stop neither repeats nor half-exposes a scan.
    """
    product = lake.product
    nonce = uuid.uuid4().hex
    counted = counted_pages(pages)
    rows = lake.without_landed_scans(landing_rows(pages, nonce=nonce, with_scan_id=True, counted=counted))
    rows = materialize(rows)
    runs = lake.without_landed_scans(landing_runs(pages, nonce, counted))
    batch = rows.select(*[c for c in rows.columns if c != "scan_id"], *[v.alias(k) for k, v in (extra or {}).items()])
    lake.land(runs, batch, lake.history_table, product.partition_by)
    # The appended rows themselves (already materialised), not a scan of the whole history.
    return IngestReport(landed=batch, per_scan=scan_summary(pages, counted))


def refine(lake: Lakehouse, run: Run, bronze: DataFrame | None = None, skip_empty_quarantine: bool = False) -> RefineReport:
    """Rebuild silver and quarantine from all of bronze and report quality and volumes.

    The tagged rows are computed once and checkpointed, so every output sees one winner per
    key, and the scan, parse and shuffle of bronze run once however many outputs read them.
    """
    product = lake.product
    bronze = bronze if bronze is not None else lake.bronze()
    tagged = materialize(tagged_chapters(bronze, product))
    lake.replace_snapshot(silver_rows(tagged, run), product.silver_table)
    lake.write_quarantine(quarantine_rows(tagged, run), product.quarantine_table, skip_empty=skip_empty_quarantine)
    verdicts = volume_check(group_volume(tagged), expected_states(lake.spark, product))
    return RefineReport(
        silver=lake.spark.table(product.silver_table),
        quarantine=lake.spark.table(product.quarantine_table),
        quality=quality_summary(tagged),
        histogram=status_histogram(tagged),
        verdicts=verdicts,
    )


def publish(lake: Lakehouse, run: Run, silver: DataFrame | None = None) -> str:
    """Merge silver into gold, point the consumer view at it and report its size.

    The gold table must exist.  Only the buckets of gold that hold a key of silver are written
    again, completely before gold shows them; no gold row is ever deleted.
    """
    product = lake.product
    if not lake.exists(product.gold_table):
        raise RuntimeError(f"gold table {product.gold_table} must exist before publishing")
    silver = silver if silver is not None else lake.spark.table(product.silver_table)
    lake.merge_snapshot(gold_projection(silver, run.at), product.gold_table, upsert)
    lake.publish_view(product.view_name, product.gold_table, VIEW_COLUMNS)
    n = lake.spark.table(product.view_name).count()
    return f"Gold view {product.view_name} created with {n} rows"


@dataclass
class PipelineReport:
    ingest: IngestReport
    refine: RefineReport
    message: str
    layer_counts: DataFrame
    view: DataFrame


def run_pipeline(lake: Lakehouse, pages: DataFrame, run: Run, history: DataFrame | None = None) -> PipelineReport:
    """Ingest, refine and publish in this order; a failing stage stops the later ones.

    ``history`` holds earlier bronze rows that are stored elsewhere; they are read in place.
    """
    from featurelake.operators.metrics import layer_counts

    product = lake.product
    landed = ingest(lake, pages)
    bronze = lake.bronze()
    if history is not None:
        bronze = history.unionByName(bronze, allowMissingColumns=True)
    refined = refine(lake, run, bronze)
    message = publish(lake, run)
    counts = layer_counts(
        lake.spark,
        {
            "bronze": bronze,
            "accepted": lake.spark.table(product.silver_table),
            "quarantined": lake.spark.table(product.quarantine_table),
            "view": lake.spark.table(product.view_name),
        },
    )
    return PipelineReport(landed, refined, message, counts, lake.spark.table(product.view_name))


def seed_history(lake: Lakehouse, bronze: DataFrame) -> None:
    """Load an existing bronze history into the lakehouse's bronze table."""
    # Rebalance groups rows by partition value so each partition folder gets few files,
    # while adaptive execution splits a partition value that holds a large share of rows.
    rows = bronze.select(*BRONZE_COLUMNS).hint("rebalance", *lake.product.partition_by)
    lake.append_history(rows, lake.product.bronze_table, lake.product.partition_by)


def seed_gold(lake: Lakehouse, gold: DataFrame) -> None:
    """Load the published table as it stands into the lakehouse's gold table."""
    lake.replace_snapshot(gold.select(*GOLD_COLUMNS), lake.product.gold_table, keyed=True)


# What a reader of the silver table needs to know about each column.
SILVER_COMMENTS = {
    "raw_payload": "The feature exactly as the service sent it (JSON text); breaks ties between versions",
    "source_url": "Endpoint that was read, without query parameters",
    "run_id": "Landing that brought this version; one UUID per fetch scan",
    "ingest_date": "UTC time of that landing; the newest one wins per chapter",
    "source_name": "NULL for rows landed before the envelope had this column",
    "chapter_id": "Deduplication and merge key, compared as received: neither trimmed nor upper-cased",
    "chapter_name": "NULL or empty only with a warning in dq_warnings",
    "city": "As received; may be empty or UNKNOWN, which dq_warnings reports",
    "state": "Free text from the feed; use state_code for grouping",
    "source_object_id": "OBJECTID of the feature as text; the service may reassign it",
    "longitude": "Geometry x in decimal degrees, east positive",
    "latitude": "Geometry y in decimal degrees, north positive",
    "lastloaddate": "UTC start of the refine run that wrote this row",
    "ingest_run_id": "Refine run that wrote this row, not the landing run",
    "state_code": "CA, OR or WA, derived from state; never NULL here",
    "dq_fail": "Always empty here, as failing rows go to quarantine",
    "dq_warnings": "Rules this row breaks without being held back, joined with semicolons",
    "dq_status": "OK or WARNING",
}


def declare_tables(lake: Lakehouse, replace: bool = False) -> None:
    """Create the layer schemas and the typed, empty silver and gold tables.

    Existing tables are left alone unless ``replace`` is set, so running this again never
    empties a published table by accident.  The bronze history is never emptied.
    """
    from pyspark.sql.types import StructType

    from featurelake.plans.refine import SILVER_COLUMNS

    product = lake.product
    silver_types = dict(
        [(f.name, f.dataType) for f in BRONZE_SCHEMA.fields]
        + [(c, "string") for c in ("chapter_id", "chapter_name", "city", "state", "source_object_id", "ingest_run_id",
                                   "state_code", "dq_fail", "dq_warnings", "dq_status")]
        + [("longitude", "double"), ("latitude", "double"), ("lastloaddate", "timestamp")]
    )
    silver = StructType.fromDDL(", ".join(
        f"{c} {t if isinstance(t, str) else t.simpleString()}" for c, t in ((c, silver_types[c]) for c in SILVER_COLUMNS)
    ))
    lake.declare_snapshot(product.silver_table, silver, SILVER_COMMENTS, replace=replace)
    lake.declare_snapshot(product.gold_table, StructType.fromDDL(GOLD_SCHEMA_DDL), keyed=True, replace=replace)
    lake.declare_history(product.bronze_table, BRONZE_SCHEMA, product.partition_by)
