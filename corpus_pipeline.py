"""Training-data pipeline: filter, deduplicate, redact, mix and tokenise a document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.disclosure import redact
from featurelake.llm.line_frequency import line_frequency_filter
from featurelake.llm.mixture import take_mixture
from featurelake.llm.queries import MIXTURE_WEIGHTS, piece_model_path, text_form
from featurelake.llm.sentencepiece import decode_texts, encode_texts
from featurelake.llm.simhash import keep_one_per_group
from featurelake.sinks.tables import materialize


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the length of its changed text, in these columns."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their host repeats."""
    judged = line_frequency_filter(docs).where("kept").withColumn("text", F.col("clean_text"))
    return _with_text(judged, docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with identifiers and the terms that disclose them replaced by their kind."""
    return _with_text(redact(docs), docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the target mixture, each as often as it is to be read."""
    return take_mixture(docs, [text_form(), F.col("lang"), F.col("source")], MIXTURE_WEIGHTS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    encoded = decode_texts(encode_texts(docs, piece_model_path()), piece_model_path())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_ids"),
                          F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised documents of a data folder; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
