"""Quality and volume reports.  Each is one aggregate, planned with partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product
from featurelake.operators.quality import OK_STATUS, QUARANTINED_STATUS, WARNING_STATUS


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def quality_summary(tagged: DataFrame) -> DataFrame:
    """``rows_in`` and the rows per status, one row, zeros on empty input."""
    s = F.col("dq_status")
    return tagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        _count_if(s == QUARANTINED_STATUS).alias("rows_quarantined"),
        _count_if(s == WARNING_STATUS).alias("rows_warned"),
        _count_if(s == OK_STATUS).alias("rows_ok"),
    )


def status_histogram(tagged: DataFrame) -> DataFrame:
    """Rows per status that occurs, ordered by status."""
    return tagged.groupBy("dq_status").agg(F.count(F.lit(1)).alias("count")).orderBy("dq_status")


def group_volume(tagged: DataFrame, column: str = "state_code") -> DataFrame:
    """Non-quarantined rows per group value; a group with none is absent."""
    return (
        tagged.where(F.col("dq_status") != QUARANTINED_STATUS)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def volume_check(volumes: DataFrame, expected: DataFrame, column: str = "state_code") -> DataFrame:
    """Advisory verdict per expected group; a missing group counts 0.

    ``expected`` has ``state_code`` and ``required``.  A required group must not be empty;
    optional groups may be.  Verdicts never stop a load.
    """
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    verdict = (
        F.when(F.col("required") & (n > 0), F.lit("OK"))
        .when(F.col("required"), F.concat(F.lit("FAIL — "), F.col(column), F.lit(" missing when historically present")))
        .when(n > 0, F.concat(F.lit("OK ("), n.cast("string"), F.lit(" rows)")))
        .otherwise(F.lit("OK (zero is acceptable)"))
    )
    return expected.join(volumes, column, "left").select(column, n.alias("rows"), verdict.alias("verdict"))


def expected_states(spark, product: Product = CHAPTERS) -> DataFrame:
    """The product's scope as a small frame of ``state_code, required``."""
    rows = [(code, code in product.required_states) for code in product.scope]
    return spark.createDataFrame(rows, "state_code string, required boolean")


def reason_counts(tagged: DataFrame) -> DataFrame:
    """How often each failure and warning reason fires."""
    fails = tagged.select(F.lit("FAIL").alias("severity"), F.explode(F.split("dq_fail", "; ")).alias("reason"))
    warns = tagged.select(F.lit("WARNING").alias("severity"), F.explode(F.split("dq_warnings", "; ")).alias("reason"))
    return (
        fails.unionByName(warns)
        .where(F.col("reason") != "")
        .groupBy("severity", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def layer_counts(spark, counts: dict[str, DataFrame]) -> DataFrame:
    """Row counts per named layer, as one frame; an empty layer counts 0."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows") for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
