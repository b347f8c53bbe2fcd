"""Declarative row-level quality rules, tagging, status and routing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "FAIL"
WARN = "WARNING"

OK_STATUS = "OK"
WARNING_STATUS = "WARNING"
QUARANTINED_STATUS = "QUARANTINED"


@dataclass(frozen=True)
class Rule:
    """A quality rule: when ``condition`` holds, ``reason`` is recorded with ``severity``."""

    severity: str
    reason: str
    condition: Callable[[], Column]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def rule_key_present(column: str = "chapter_id") -> Rule:
    return Rule(FAIL, f"FAIL: {column} missing", lambda: _blank(F.col(column)))


def rule_coordinates(x: str = "longitude", y: str = "latitude") -> Rule:
    """Fails a NULL or NaN coordinate or one outside [-180, 180] x [-90, 90]; bounds pass."""

    def bad() -> Column:
        lon, lat = F.col(x), F.col(y)
        inside = lon.between(-180, 180) & lat.between(-90, 90) & ~F.isnan(lon) & ~F.isnan(lat)
        return ~F.coalesce(inside, F.lit(False))

    return Rule(FAIL, "FAIL: INVALID_COORDINATES", bad)


def rule_name_present(column: str = "chapter_name") -> Rule:
    return Rule(WARN, "MISSING_OR_UNKNOWN_CHAPTER_NAME", lambda: _blank(F.col(column)))


def rule_state_present(column: str = "state") -> Rule:
    return Rule(WARN, "MISSING_OR_UNKNOWN_STATE", lambda: F.col(column).isNull())


def rule_city_known(column: str = "city") -> Rule:
    """Warns on a NULL, '' or any-case 'UNKNOWN' city.  Nothing is trimmed."""
    return Rule(WARN, "MISSING_OR_UNKNOWN_CITY", lambda: F.col(column).isNull() | F.upper(F.col(column)).isin("", "UNKNOWN"))


CHAPTER_RULES: tuple[Rule, ...] = (
    rule_key_present(),
    rule_coordinates(),
    rule_name_present(),
    rule_state_present(),
    rule_city_known(),
)


def _joined(rules: Sequence[Rule], severity: str) -> Column:
    parts = [F.when(r.condition(), F.lit(r.reason)) for r in rules if r.severity == severity]
    return F.concat_ws("; ", *parts) if parts else F.lit("")


def tag_reasons(df: DataFrame, rules: Sequence[Rule] = CHAPTER_RULES) -> DataFrame:
    """Add ``dq_fail`` and ``dq_warnings``: the reasons that fire, in rule order, or ''."""
    return df.withColumns({"dq_fail": _joined(rules, FAIL), "dq_warnings": _joined(rules, WARN)})


def classify_status(df: DataFrame) -> DataFrame:
    """``QUARANTINED`` on any failure, else ``WARNING`` on any warning, else ``OK``."""
    status = (
        F.when(F.col("dq_fail") != "", F.lit(QUARANTINED_STATUS))
        .when(F.col("dq_warnings") != "", F.lit(WARNING_STATUS))
        .otherwise(F.lit(OK_STATUS))
    )
    return df.withColumn("dq_status", status)


def apply_rules(df: DataFrame, rules: Sequence[Rule] = CHAPTER_RULES) -> DataFrame:
    return classify_status(tag_reasons(df, rules))


def accepted_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("dq_status") != QUARANTINED_STATUS)


QUARANTINE_COLUMNS = [
    "ingest_run_id",
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "state_code",
    "source_object_id",
    "longitude",
    "latitude",
    "dq_fail",
    "dq_warnings",
    "dq_status",
    "lastloaddate",
    "raw_payload",
]


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Failed rows in the quarantine table's fourteen columns (needs ``stamp_load`` first)."""
    return tagged.where(F.col("dq_status") == QUARANTINED_STATUS).select(*QUARANTINE_COLUMNS)
