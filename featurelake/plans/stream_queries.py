"""Ready-made queries that read the stored tables of one data folder as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.operators.merge import GOLD_COLUMNS
from featurelake.plans import jobs
from featurelake.plans.queries import REPORT_RUN, _published
from featurelake.sinks.tables import Lakehouse
from featurelake.sources.bronze import LANDED_SCHEMA
from featurelake.streaming import DedupeStream, GoldStream, PagesStream, SilverStream, bronze_stream, pages_stream


def _stored(sf_dir: str, table: str) -> str:
    """A pattern for a stored table: a stream reads folders and patterns, but no path of a single file."""
    return f"{sf_dir}/{table}.{{parquet}}"


def _bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze_stream(spark, _stored(sf_dir, "bronze_features"))


def _silver(spark: SparkSession, sf_dir: str) -> SilverStream:
    job = SilverStream(Lakehouse.scratch(spark), REPORT_RUN)
    job.start(_bronze(spark, sf_dir)).awaitTermination()
    return job


def bronze_stream_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver as the stream of bronze rows leaves it."""
    return _silver(spark, sf_dir).silver()


def quality_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counters after the last batch of the stream."""
    return _silver(spark, sf_dir).counters()


def bronze_stream_dedupe_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct bronze row once, however often it arrives."""
    job = DedupeStream(Lakehouse.scratch(spark))
    job.start(_bronze(spark, sf_dir)).awaitTermination()
    return job.rows()


def gold_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published table after the stream's accepted chapters are merged into it."""
    lake = Lakehouse.scratch(spark)
    jobs.seed_gold(lake, _published(spark, sf_dir))
    GoldStream(lake, REPORT_RUN).start(_bronze(spark, sf_dir)).awaitTermination()
    return spark.table(lake.product.gold_table).select(*GOLD_COLUMNS)


def pages_stream_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze rows of the scans that land from the stream of page records."""
    lake = Lakehouse.scratch(spark)
    PagesStream(lake).start(pages_stream(spark, _stored(sf_dir, "feature_pages"))).awaitTermination()
    return lake.bronze().select(*LANDED_SCHEMA.names)
