"""Physical plans: one shuffle to the tagged rows, a partial top-1 before it, no Python in
the core chain, pruned scans, and no cartesian or nested-loop join anywhere."""

from __future__ import annotations

import os

import pytest

from featurelake.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagged_rows_take_one_shuffle_with_partial_limit(spark, data_root):
    p = plan(q.publishable_chapters(spark, os.path.join(data_root, "sf0.01")))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.count("Exchange") == 1
    assert "WindowGroupLimit" in p and "Partial" in p
    assert p.index("Partial") > p.index("Exchange")  # the partial limit sits below the shuffle
    assert "EvalPython" not in p
    assert p.count("from_json") == 1


def test_projection_prunes_the_scan(spark, data_root):
    df = q.flattened_features(spark, os.path.join(data_root, "sf0.01")).select("chapter_id")
    p = plan(df)
    assert "ReadSchema: struct<raw_payload:string>" in p


PURE = [
    q.bronze_preview, q.exact_duplicate_rows, q.duplicate_landings, q.payload_parse_failures, q.attribute_key_drift,
    q.run_inventory, q.approx_payload_length_quantiles, q.flattened_features, q.state_canonical_codes,
    q.scope_drop_report, q.latest_per_chapter, q.tagged_chapters, q.publishable_chapters, q.null_key_collapse,
    q.moved_out_of_scope, q.hidden_valid_versions, q.quality_summary, q.status_histogram, q.state_volumes,
    q.state_volume_verdicts, q.dq_reason_counts, q.state_volume_by_run, q.chapter_version_history,
    q.chapter_change_log, q.chapter_presence, q.key_variants, q.object_id_conflicts, q.city_spelling_variants,
    q.approx_distinct_chapters_by_state, q.approx_distinct_chapters_by_run, q.gold_projection, q.upsert_actions,
    q.upsert_change_counts, q.gold_value_changes, q.stale_gold_rows, q.gold_orphans, q.published_counts_by_state,
    q.gold_replay_by_run, q.paged_scan, q.failed_scans, q.page_features, q.scan_request_params, q.scan_summary,
    q.publish_change_feed, q.quarantine_age, q.state_drift_by_key,
]


@pytest.mark.parametrize("query", PURE, ids=[f.__name__ for f in PURE])
def test_no_cartesian_or_nested_loop_join(spark, data_root, query):
    p = plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in p
    assert "NestedLoopJoin" not in p
