"""Every ready-made query against its reference SQL, on the small, medium and odd tables."""

from __future__ import annotations

import os

import pytest

from featurelake.plans import queries as q
from featurelake.plans import reference_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (q.read_bronze_history, sql.READ_BRONZE_HISTORY_SQL),
    (q.bronze_preview, sql.BRONZE_PREVIEW_SQL),
    (q.exact_duplicate_rows, sql.EXACT_DUPLICATE_ROWS_SQL),
    (q.flattened_features, sql.FLATTENED_FEATURES_SQL),
    (q.state_canonical_codes, sql.STATE_CANONICAL_CODES_SQL),
    (q.scope_drop_report, sql.SCOPE_DROP_REPORT_SQL),
    (q.latest_per_chapter, sql.LATEST_PER_CHAPTER_SQL),
    (q.tagged_chapters, sql.TAGGED_CHAPTERS_SQL),
    (q.publishable_chapters, sql.PUBLISHABLE_CHAPTERS_SQL),
    (q.quality_summary, sql.QUALITY_SUMMARY_SQL),
    (q.status_histogram, sql.STATUS_HISTOGRAM_SQL),
    (q.state_volumes, sql.STATE_VOLUMES_SQL),
    (q.state_volume_verdicts, sql.STATE_VOLUME_VERDICTS_SQL),
    (q.dq_reason_counts, sql.DQ_REASON_COUNTS_SQL),
    (q.null_key_collapse, sql.NULL_KEY_COLLAPSE_SQL),
    (q.run_inventory, sql.RUN_INVENTORY_SQL),
    (q.payload_parse_failures, sql.PAYLOAD_PARSE_FAILURES_SQL),
    (q.chapter_version_history, sql.CHAPTER_VERSION_HISTORY_SQL),
    (q.chapter_presence, sql.CHAPTER_PRESENCE_SQL),
    (q.chapter_change_log, sql.CHAPTER_CHANGE_LOG_SQL),
    (q.key_variants, sql.KEY_VARIANTS_SQL),
    (q.object_id_conflicts, sql.OBJECT_ID_CONFLICTS_SQL),
    (q.moved_out_of_scope, sql.MOVED_OUT_OF_SCOPE_SQL),
    (q.hidden_valid_versions, sql.HIDDEN_VALID_VERSIONS_SQL),
    (q.duplicate_landings, sql.DUPLICATE_LANDINGS_SQL),
    (q.gold_projection, sql.GOLD_PROJECTION_SQL),
    (q.gold_upsert, sql.GOLD_UPSERT_SQL),
    (q.upsert_actions, sql.UPSERT_ACTIONS_SQL),
    (q.upsert_change_counts, sql.UPSERT_CHANGE_COUNTS_SQL),
    (q.stale_gold_rows, sql.STALE_GOLD_ROWS_SQL),
    (q.gold_orphans, sql.GOLD_ORPHANS_SQL),
    (q.published_counts_by_state, sql.PUBLISHED_COUNTS_BY_STATE_SQL),
    (q.consumer_view, sql.CONSUMER_VIEW_SQL),
    (q.publish_silver_to_gold, sql.PUBLISH_SILVER_TO_GOLD_SQL),
    (q.refine_bronze_to_silver, sql.REFINE_BRONZE_TO_SILVER_SQL),
    (q.quarantine_snapshot, sql.QUARANTINE_SNAPSHOT_SQL),
    (q.layer_counts, sql.LAYER_COUNTS_SQL),
    (q.state_volume_by_run, sql.STATE_VOLUME_BY_RUN_SQL),
    (q.gold_merge_rerun, sql.GOLD_MERGE_RERUN_SQL),
    (q.quarantine_refresh, sql.QUARANTINE_REFRESH_SQL),
    (q.city_spelling_variants, sql.CITY_SPELLING_VARIANTS_SQL),
    (q.attribute_key_drift, sql.ATTRIBUTE_KEY_DRIFT_SQL),
    (q.gold_value_changes, sql.GOLD_VALUE_CHANGES_SQL),
    (q.publish_change_feed, sql.PUBLISH_CHANGE_FEED_SQL),
    (q.quarantine_age, sql.QUARANTINE_AGE_SQL),
    (q.state_drift_by_key, sql.STATE_DRIFT_BY_KEY_SQL),
    (q.nearest_chapters, sql.NEAREST_CHAPTERS_SQL),
    (q.unify_split_chapters, sql.UNIFY_SPLIT_CHAPTERS_SQL),
    (q.run_withdrawal_impact, sql.RUN_WITHDRAWAL_IMPACT_SQL),
    (q.chapter_growth_by_month, sql.CHAPTER_GROWTH_BY_MONTH_SQL),
    (q.retire_inactive_chapters, sql.RETIRE_INACTIVE_CHAPTERS_SQL),
    (q.migrate_bronze_format, sql.MIGRATE_BRONZE_FORMAT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, reference):
    path = os.path.join(data_root, folder)
    assert_same(query(spark, path), duck(path), reference)
