"""Ready-made queries over a folder holding the product's tables.

Each function takes a session and the folder that holds ``bronze_features``,
``feature_pages``, ``published_chapters`` and ``scope_states`` as Parquet, and returns a
DataFrame.  Queries that write (landing, refining, publishing) do so into a fresh,
isolated lakehouse under the session's shared checkpoint folder and return what they read
back.  Jobs that need a clock or a run ID use ``REPORT_RUN`` so that results are
reproducible; production callers pass their own ``Run``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.config import Run
from featurelake.operators import merge, metrics, profile
from featurelake.operators.growth import growth_by_month
from featurelake.operators.identity import unified_chapters
from featurelake.operators.nearest import nearest_neighbours
from featurelake.operators.withdrawal import withdrawal_impact
from featurelake.plans import jobs, refine
from featurelake.plans.migrate import migrate_history
from featurelake.plans.replay import replay_by_date
from featurelake.plans.retire import retire_inactive
from featurelake.sinks.tables import Lakehouse
from featurelake.sources import bronze as bronze_src
from featurelake.sources import pages as pages_src
from featurelake.sinks.tables import materialize

# The fixed run identity and clock of the ready-made queries.
REPORT_RUN = Run(run_id="00000000-0000-4000-8000-000000000001", at=datetime(2027, 1, 1, tzinfo=timezone.utc))
# A second, later clock for the repeated merge.
RERUN_AT = datetime(2027, 1, 2, tzinfo=timezone.utc)


def _bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze_src.read_bronze(spark, f"{sf_dir}/bronze_features.parquet")


def _pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.read_pages(spark, f"{sf_dir}/feature_pages.parquet")


def _published(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/published_chapters.parquet").select(*merge.GOLD_COLUMNS)


def _scope_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/scope_states.parquet")


# ---- bronze history ---------------------------------------------------------------------
def read_bronze_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _bronze(spark, sf_dir)


def bronze_preview(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The latest few raw rows, by ingest date, run and payload, all descending."""
    b = _bronze(spark, sf_dir)
    return b.orderBy(F.col("ingest_date").desc(), F.col("run_id").desc(), F.col("raw_payload").desc()).limit(n)


def exact_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.exact_duplicates(_bronze(spark, sf_dir), bronze_src.BRONZE_COLUMNS)


def duplicate_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.duplicate_landings(_bronze(spark, sf_dir))


def payload_parse_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.parse_failures(_bronze(spark, sf_dir))


def attribute_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.attribute_key_drift(_bronze(spark, sf_dir))


def run_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = refine.coded(_bronze(spark, sf_dir), object_flag=refine.OBJECT_FLAG)
    return profile.run_inventory(rows, F.col(refine.OBJECT_FLAG))


def approx_payload_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.payload_length_quantiles(_bronze(spark, sf_dir))


# ---- flatten, scope, dedupe, rules --------------------------------------------------------
def flattened_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refine.flattened(_bronze(spark, sf_dir))


def state_canonical_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.state_spellings(refine.coded(_bronze(spark, sf_dir)))


def scope_drop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = refine.coded(_bronze(spark, sf_dir), object_flag=refine.OBJECT_FLAG)
    return profile.scope_drops(rows, F.col(refine.OBJECT_FLAG))


def latest_per_chapter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refine.latest_chapters(_bronze(spark, sf_dir))


def tagged_chapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refine.tagged_chapters(_bronze(spark, sf_dir))


def publishable_chapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which in-scope chapters are publishable now, and with what warnings."""
    return refine.publishable_chapters(_bronze(spark, sf_dir))


def null_key_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.null_key_collapse(refine.in_scope(_bronze(spark, sf_dir)))


def moved_out_of_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = refine.coded(_bronze(spark, sf_dir), object_flag=refine.OBJECT_FLAG)
    return profile.moved_out_of_scope(rows, F.col(refine.OBJECT_FLAG))


def hidden_valid_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _bronze(spark, sf_dir)
    return profile.hidden_valid_versions(refine.tagged_chapters(b), refine.in_scope(b))


# ---- quality reports -------------------------------------------------------------------------
def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.quality_summary(refine.tagged_chapters(_bronze(spark, sf_dir)))


def status_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.status_histogram(refine.tagged_chapters(_bronze(spark, sf_dir)))


def state_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.group_volume(refine.tagged_chapters(_bronze(spark, sf_dir)))


def state_volume_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    volumes = metrics.group_volume(refine.tagged_chapters(_bronze(spark, sf_dir)))
    expected = _scope_states(spark, sf_dir).select("state_code", "required")
    return metrics.volume_check(volumes, expected)


def dq_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.reason_counts(refine.tagged_chapters(_bronze(spark, sf_dir)))


def state_volume_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _bronze(spark, sf_dir)
    return profile.volume_by_run(b, refine.coded(b), _scope_states(spark, sf_dir))


# ---- history profiles --------------------------------------------------------------------------
def quarantine_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Since which landing each currently quarantined chapter has stayed quarantined."""
    return profile.quarantine_age(refine.in_scope(_bronze(spark, sf_dir)))


def chapter_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.version_history(refine.in_scope(_bronze(spark, sf_dir)))


def chapter_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.change_log(refine.in_scope(_bronze(spark, sf_dir)))


def state_drift_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs in which a chapter's in-scope state code changed since its previous run."""
    return profile.state_drift(refine.in_scope(_bronze(spark, sf_dir)))


def chapter_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.presence(refine.in_scope(_bronze(spark, sf_dir)), _published(spark, sf_dir))


def key_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.key_variants(refine.flattened(_bronze(spark, sf_dir)))


def object_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.object_id_conflicts(refine.flattened(_bronze(spark, sf_dir)))


def city_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.city_spelling_variants(refine.flattened(_bronze(spark, sf_dir)))


def approx_distinct_chapters_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.approx_distinct_keys(refine.in_scope(_bronze(spark, sf_dir)), "state_code")


def approx_distinct_chapters_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.approx_distinct_keys(refine.flattened(_bronze(spark, sf_dir)), "run_id")


def nearest_chapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other chapters of every publishable chapter."""
    return nearest_neighbours(materialize(refine.publishable_chapters(_bronze(spark, sf_dir)).select("chapter_id", "longitude", "latitude")))


def unify_split_chapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per real chapter, over all the keys that the feed has given it."""
    bronze = _bronze(spark, sf_dir)
    return unified_chapters(refine.in_scope(bronze), refine.publishable_chapters(bronze))


def run_withdrawal_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landing run, the current chapters that its withdrawal would remove, change, quarantine or recover."""
    bronze = _bronze(spark, sf_dir)
    return withdrawal_impact(refine.in_scope(bronze), bronze)


def chapter_growth_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active chapters per state and month, and how many joined, returned, moved or dropped out."""
    return growth_by_month(refine.in_scope(_bronze(spark, sf_dir)), _scope_states(spark, sf_dir))


def migrate_bronze_format(spark: SparkSession, sf_dir: str, storage: str = "orc") -> DataFrame:
    """Copy the history into another storage format; rows, copied rows and differences per landing date."""
    return migrate_history(Lakehouse.scratch(spark), _bronze(spark, sf_dir), storage)


# ---- gold -----------------------------------------------------------------------------------------
def _source(spark: SparkSession, sf_dir: str, at: datetime = REPORT_RUN.at) -> DataFrame:
    return merge.gold_projection(refine.publishable_chapters(_bronze(spark, sf_dir)), at)


def gold_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _source(spark, sf_dir)


def upsert_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.upsert_actions(_published(spark, sf_dir), _source(spark, sf_dir))


def upsert_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    target = _published(spark, sf_dir)
    return merge.upsert_change_counts(target, merge.upsert_actions(target, _source(spark, sf_dir)))


def gold_value_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge.value_changes(_published(spark, sf_dir), _source(spark, sf_dir))


def publish_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per key the merge updates or inserts: the action and the published columns it changes."""
    return merge.change_feed(_published(spark, sf_dir), _source(spark, sf_dir))


def stale_gold_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.stale_gold_rows(_published(spark, sf_dir), refine.tagged_chapters(_bronze(spark, sf_dir)))


def gold_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.gold_orphans(_published(spark, sf_dir), refine.flattened(_bronze(spark, sf_dir)))


def published_counts_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.published_counts(_published(spark, sf_dir))


def gold_replay_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replay_by_date(_bronze(spark, sf_dir), _published(spark, sf_dir))


def _lake_with_gold(spark: SparkSession, sf_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    jobs.seed_gold(lake, _published(spark, sf_dir))
    return lake


def gold_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge this run's accepted chapters into a copy of the published table."""
    lake = _lake_with_gold(spark, sf_dir)
    silver = refine.publishable_chapters(_bronze(spark, sf_dir))
    jobs.publish(lake, REPORT_RUN, silver)
    return spark.table(lake.product.gold_table).select(*merge.GOLD_COLUMNS)


def gold_merge_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same accepted chapters merged twice, the second time later."""
    lake = _lake_with_gold(spark, sf_dir)
    silver = materialize(refine.publishable_chapters(_bronze(spark, sf_dir)))
    jobs.publish(lake, REPORT_RUN, silver)
    jobs.publish(lake, Run(REPORT_RUN.run_id, RERUN_AT), silver)
    return spark.table(lake.product.gold_table).select(*merge.GOLD_COLUMNS)


def retire_inactive_chapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published table without the chapters that the feed has not carried for 90 days."""
    lake = _lake_with_gold(spark, sf_dir)
    retire_inactive(lake, _bronze(spark, sf_dir))
    return spark.table(lake.product.gold_table).select(*merge.GOLD_COLUMNS)


def consumer_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = _lake_with_gold(spark, sf_dir)
    lake.publish_view(lake.product.view_name, lake.product.gold_table, merge.VIEW_COLUMNS)
    return spark.table(lake.product.view_name)


def _refined_lake(spark: SparkSession, sf_dir: str) -> tuple[Lakehouse, jobs.RefineReport]:
    """Refine the given history (read in place as the bronze layer) into a fresh lakehouse."""
    lake = _lake_with_gold(spark, sf_dir)
    return lake, jobs.refine(lake, REPORT_RUN, bronze=_bronze(spark, sf_dir))


def refine_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the whole history into silver, quarantine and reports; return silver."""
    lake, report = _refined_lake(spark, sf_dir)
    return report.silver.select(*refine.SILVER_COLUMNS)


def quarantine_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake, report = _refined_lake(spark, sf_dir)
    return report.quarantine.select(*refine.QUARANTINE_COLUMNS)


def quarantine_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine twice into one lakehouse; the second run's snapshot replaces the first."""
    lake, _ = _refined_lake(spark, sf_dir)
    second = Run(run_id="00000000-0000-4000-8000-000000000002", at=RERUN_AT)
    report = jobs.refine(lake, second, bronze=_bronze(spark, sf_dir))
    return report.quarantine.select(*refine.QUARANTINE_COLUMNS)


def publish_silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake, _ = _refined_lake(spark, sf_dir)
    jobs.publish(lake, REPORT_RUN)
    return spark.table(lake.product.view_name)


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake, report = _refined_lake(spark, sf_dir)
    jobs.publish(lake, REPORT_RUN)
    return metrics.layer_counts(
        spark,
        {
            "bronze": _bronze(spark, sf_dir),
            "accepted": report.silver,
            "quarantined": report.quarantine,
            "view": spark.table(lake.product.view_name),
        },
    )


# ---- pages and landing -------------------------------------------------------------------------
def paged_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.paged_scan(_pages(spark, sf_dir))


def failed_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.failed_scans(_pages(spark, sf_dir))


def page_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.page_features(_pages(spark, sf_dir))


def scan_request_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.scan_request_params(_pages(spark, sf_dir))


def scan_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_src.scan_summary(_pages(spark, sf_dir))


def ingest_pages_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the recorded scans into a fresh bronze table; return the landed rows."""
    lake = Lakehouse.scratch(spark)
    report = jobs.ingest(lake, _pages(spark, sf_dir))
    return report.landed.select(*[f.name for f in bronze_src.LANDED_SCHEMA.fields])


def bronze_append_with_new_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the scans into a copy of the history with an extra ``fetch_scan_id`` column."""
    lake = Lakehouse.scratch(spark)
    jobs.seed_history(lake, _bronze(spark, sf_dir))
    jobs.ingest(lake, _pages(spark, sf_dir), extra={"fetch_scan_id": F.col("scan_id")})
    return lake.bronze().select(*bronze_src.BRONZE_COLUMNS, "fetch_scan_id")


def run_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the scans, refine them with the history read in place, publish; return the view."""
    lake = _lake_with_gold(spark, sf_dir)
    report = jobs.run_pipeline(lake, _pages(spark, sf_dir), REPORT_RUN, history=_bronze(spark, sf_dir))
    return report.view
