"""The bronze envelope: one raw feature per row per landing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Rows as a landing run writes them.
LANDED_SCHEMA = StructType(
    [
        StructField("raw_payload", StringType()),
        StructField("source_url", StringType()),
        StructField("run_id", StringType()),
        StructField("ingest_date", TimestampType()),
    ]
)

# The bronze history as read: the landing envelope plus ``source_name``, which was added to
# the envelope later and reads as NULL on older rows.
BRONZE_SCHEMA = StructType(LANDED_SCHEMA.fields + [StructField("source_name", StringType())])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]


def read_bronze(spark: SparkSession, path: str, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Read a bronze history (a file or a partitioned folder) with the declared envelope.

    The schema is supplied, never inferred, so an empty history still yields typed columns and
    files written before a column existed read it as NULL.
    """
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])
