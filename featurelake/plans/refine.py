"""Bronze to silver: flatten, canonicalise, scope, keep the latest per key, apply the rules.

The order matters and is part of the result: scope comes before deduplication (an
out-of-scope version never wins, even when newer) and deduplication comes before the rules
(a failing latest version hides an older valid one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product, Run
from featurelake.operators.dedupe import latest_per_key
from featurelake.operators.flatten import flatten_features
from featurelake.operators.quality import CHAPTER_RULES, QUARANTINE_COLUMNS, Rule, accepted_rows, apply_rules
from featurelake.operators.scope import canonicalize, scope_filter
from featurelake.sources.bronze import BRONZE_COLUMNS

FLAT_COLUMNS = BRONZE_COLUMNS + [
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "source_object_id",
    "longitude",
    "latitude",
]
LATEST_COLUMNS = FLAT_COLUMNS + ["state_code"]
TAGGED_COLUMNS = LATEST_COLUMNS + ["dq_fail", "dq_warnings", "dq_status"]
SILVER_COLUMNS = FLAT_COLUMNS + [
    "lastloaddate",
    "ingest_run_id",
    "state_code",
    "dq_fail",
    "dq_warnings",
    "dq_status",
]


OBJECT_FLAG = "_is_object"


def flattened(bronze: DataFrame, product: Product = CHAPTERS, object_flag: str | None = None) -> DataFrame:
    """Every bronze row with its flattened attributes and coordinates."""
    return flatten_features(bronze.select(*BRONZE_COLUMNS), product, object_flag=object_flag)


def coded(bronze: DataFrame, product: Product = CHAPTERS, object_flag: str | None = None) -> DataFrame:
    """Flattened rows plus ``state_code`` (NULL when out of scope)."""
    return canonicalize(flattened(bronze, product, object_flag), product)


def in_scope(bronze: DataFrame, product: Product = CHAPTERS) -> DataFrame:
    return scope_filter(coded(bronze, product), product)


def latest_chapters(bronze: DataFrame, product: Product = CHAPTERS) -> DataFrame:
    """The latest in-scope version of every key (NULL and '' keys are one group each)."""
    return latest_per_key(in_scope(bronze, product), [product.key]).select(*LATEST_COLUMNS)


def tag(latest: DataFrame, rules: Sequence[Rule] = CHAPTER_RULES) -> DataFrame:
    return apply_rules(latest, rules).select(*TAGGED_COLUMNS)


def tagged_chapters(bronze: DataFrame, product: Product = CHAPTERS, rules: Sequence[Rule] = CHAPTER_RULES) -> DataFrame:
    """Latest versions with ``dq_fail``, ``dq_warnings`` and ``dq_status``."""
    return tag(latest_chapters(bronze, product), rules)


def publishable_chapters(bronze: DataFrame, product: Product = CHAPTERS) -> DataFrame:
    """The accepted (OK or WARNING) latest versions: what silver would hold now."""
    return accepted_rows(tagged_chapters(bronze, product))


def stamp_load(df: DataFrame, run: Run) -> DataFrame:
    """Add the run's ``lastloaddate`` and ``ingest_run_id``, one value each for the run."""
    return df.withColumns(
        {"lastloaddate": F.lit(run.at).cast("timestamp"), "ingest_run_id": F.lit(run.run_id)}
    )


def silver_rows(tagged: DataFrame, run: Run) -> DataFrame:
    return stamp_load(accepted_rows(tagged), run).select(*SILVER_COLUMNS)


def quarantine_rows(tagged: DataFrame, run: Run) -> DataFrame:
    return stamp_load(tagged.where(F.col("dq_status") == "QUARANTINED"), run).select(*QUARANTINE_COLUMNS)
