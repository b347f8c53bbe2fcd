"""DataFrame -> DataFrame operators of the refinery."""

from featurelake.operators.dedupe import LATEST_FIRST, latest_per_key
from featurelake.operators.flatten import flatten_features, flattened_columns
from featurelake.operators.merge import (
    GOLD_COLUMNS,
    VIEW_COLUMNS,
    change_feed,
    coordinate_ratio,
    gold_projection,
    unique_keys,
    upsert,
    upsert_actions,
    upsert_change_counts,
    value_changes,
)
from featurelake.operators.metrics import (
    expected_states,
    group_volume,
    layer_counts,
    quality_summary,
    reason_counts,
    status_histogram,
    volume_check,
)
from featurelake.operators.quality import (
    CHAPTER_RULES,
    QUARANTINE_COLUMNS,
    Rule,
    accepted_rows,
    apply_rules,
    classify_status,
    quarantined_rows,
    rule_city_known,
    rule_coordinates,
    rule_key_present,
    rule_name_present,
    rule_state_present,
    tag_reasons,
)
from featurelake.operators.scope import canonicalize, scope_filter

__all__ = [name for name in dir() if not name.startswith("_")]
