"""Ready-made corpus queries over the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.centroids import cluster_vectors
from featurelake.llm.disclosure import KINDS, find_personal_data, written
from featurelake.llm.filter_audit import audit_filters
from featurelake.llm.language import detect_languages
from featurelake.llm.line_frequency import line_frequency_filter
from featurelake.llm.mixture import mix_sources
from featurelake.llm.passages import remove_repeated_passages
from featurelake.llm.secrets import scan_secrets
from featurelake.llm.sentencepiece import decode_texts, encode_texts
from featurelake.llm.simhash import simhash_near_dedup
from featurelake.llm.url_reputation import filter_urls
from featurelake.llm.vector_dedup import embedding_near_dedup
from featurelake.llm.web_archive import read_packages, write_packages
from featurelake.sinks.tables import scratch_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counters, lines removed as boilerplate and the verdict for every document."""
    return line_frequency_filter(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_near_dedup(_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and keep decision of every embedding."""
    return embedding_near_dedup(_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by address rules and the reputation of its host.

    A page's address carries the number of the document it renders, whose labels say whether
    the page turned out bad: toxic, or of low quality.
    """
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]{1,18})", 1)
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", number.try_cast("bigint").alias("doc_id"))
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.greatest("toxic", 1 - F.col("quality")).cast("long").alias("bad")).groupBy("doc_id").agg(F.max("bad").alias("bad"))
    return filter_urls(pages.join(labels, "doc_id", "left")).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low", "n_labelled")


#: Long texts get twice the weight of short ones, and English twice that of each other language.
MIXTURE_WEIGHTS = {"long": 2.0, "long/en": 2.0, "short/en": 2.0}


def text_form() -> Column:
    """The domain of a document in the mixture: long or short texts."""
    return F.when(F.length("text") >= 2000, "long").otherwise("short")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of a mixture over long and short forms, languages and sources.

    Sources of one form and language weigh the same.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source", text_form().alias("domain"))
    return mix_sources(docs, ["domain", "lang", "source"], MIXTURE_WEIGHTS)


def piece_model_path() -> str:
    """The BPE model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = decode_texts(encode_texts(docs, piece_model_path()), piece_model_path())
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == F.col("text")).alias("round_trip"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page, with text likelihoods learned from the labelled documents."""
    return detect_languages(_table(spark, sf_dir, "pages"), _table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every long token in the documents with its probability of being a secret."""
    return scan_secrets(_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifiers and disclosing terms of every document, counted, digested and as spans."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] < KINDS.index("term"))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what stays."""
    return remove_repeated_passages(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as a record of a packaged web archive, read back from the packages."""
    packages = write_packages(_table(spark, sf_dir, "pages"), scratch_folder(spark, "packages"))
    page = {name: F.substring_index(name, ":", -1).try_cast("bigint") for name in ("record_id", "refers_to")}
    return read_packages(packages).select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid and how tight the clusters are."""
    centroid = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return cluster_vectors(_table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


#: When a document fails each of the audited filters.
AUDITED_FILTERS = {
    "A": "n_words < 50",
    "B": "100L * n_distinct < 65L * n_words",
    "C": "100L * n_capitals > 5L * n_points",
    "D": "text RLIKE '[#$%&*|]'",
}


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What short, repetitive, shouting, symbol and copy filters remove from each source, in every order."""
    return audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), AUDITED_FILTERS, copies="E")
