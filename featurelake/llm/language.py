"""Language of web pages by fusing evidence: text, declared language, address suffix, host.

Each source of evidence gives a likelihood or a prior per language, and Bayes' rule combines
them.  Text likelihoods come from byte trigrams of labelled texts.  How far a declared language
or an address suffix can be trusted is counted on the pages themselves, and so are the
languages of each host, smoothed towards its domain and the whole web.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.url_reputation import url_host
from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

TRIGRAMS = 1 << 15
#: Different labelled texts of each language that the trigram model is fitted on, at about this many.
TRAINING_TEXTS = 1000
#: Trigrams overlap, so a long text counts as this many independent ones at most.
TEXT_WEIGHT = 50
_OPENING = re.compile(rb"<(?:(script|style)\b|(!--))?", re.IGNORECASE)
#: What ends a script, a style, a comment and any other tag.
_CLOSING = {b"script": re.compile(rb"</script\s*>", re.IGNORECASE), b"style": re.compile(rb"</style\s*>", re.IGNORECASE),
            b"!--": re.compile(rb"-->"), b"": re.compile(rb">")}


def trigrams(text: bytes) -> np.ndarray:
    """Slots of the byte trigrams of a lower-cased text."""
    raw = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.int64)
    return (raw[:-2] * 0x9E5F + raw[1:-1] * 0x3A7 + raw[2:] * 0x11) % TRIGRAMS


def visible(html: bytes) -> bytes:
    """The text of a page without tags, scripts, styles and comments.

    What is never closed counts as a plain tag, and a tag that is never closed as text.  A
    closing mark once missed is not looked for again, so the time is linear in the page.
    """
    shown, at, missing = [], 0, set()
    while opening := _OPENING.search(html, at):
        shown.append(html[at:opening.start()])
        for mark in ((opening[1] or opening[2] or b"").lower(), b""):
            closing = None if mark in missing else _CLOSING[mark].search(html, opening.end() if mark else opening.start())
            if closing:
                break
            missing.add(mark)
        else:
            shown.append(html[opening.start():])
            break
        at = closing.end()
    else:
        shown.append(html[at:])
    return b" ".join(b" ".join(shown).split())


def fit_trigrams(texts: DataFrame, rows: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per trigram slot, from ``texts(text, lang)``.

    Every labelled language is known.  Of each, all different texts are used if there are under
    twice ``rows``, and else about ``rows`` to twice as many, picked by hash.
    """
    labelled = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("content"))
    sizes = materialize(labelled.select("lang", "content").distinct().groupBy("lang").agg(
        F.greatest(F.lit(1), F.floor(F.count("*") / rows)).alias("part")))
    langs = sorted(row["lang"] for row in sizes.select("lang").collect())
    picked = labelled.join(F.broadcast(sizes), "lang").where(F.pmod("content", "part") == 0).groupBy("lang", "content").agg(F.min("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                totals.setdefault(lang, np.zeros(TRIGRAMS, dtype=np.int64))
                totals[lang] += np.bincount(trigrams(text.encode()), minlength=TRIGRAMS)
        for lang, counts in totals.items():
            slots = counts.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": counts[slots]})

    sums = picked.select("text", "lang").mapInPandas(count, "lang string, slot int, n long")
    table = sums.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()  # languages x TRIGRAMS rows at most
    counts = np.full((len(langs), TRIGRAMS), 0.5)
    counts[table["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(dtype=int), table["slot"].to_numpy(dtype=int)] += table["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _evidence(model: np.ndarray):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for html in batch["html"]:
                slots = trigrams(visible(html or b""))
                found.append((model[:, slots].sum(axis=1) * min(1, TEXT_WEIGHT / max(len(slots), 1))).tolist())
            yield batch.drop(columns="html").assign(text_evidence=found)

    return score


def _votes(langs: list[str]) -> Column:
    return F.array(*[F.sum((F.col("vote") == lang).cast("double")) for lang in langs])


def _smoothed(counts: Column, prior: Column, pull: float) -> Column:
    """Shares of the counts, drawn towards the prior as by ``pull`` further observations."""
    total = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n) + pull
    return F.zip_with(counts, prior, lambda n, p: (n + pull * p) / total)


def detect_languages(pages: DataFrame, texts: DataFrame, pull: float = 5.0) -> DataFrame:
    """``pages(page_id, url, html)`` without ``html``, with ``language`` and its ``probability``.

    ``texts(text, lang)`` are labelled texts.  ``text_language`` is the verdict of the text
    alone.  Pages without text, declared language or address rely on what is left, at last
    on how common each language is; without labelled texts the language is NULL.  Of equally
    likely languages the first by name is taken.  Repeated rows are pages of their own; an
    empty table gives an empty result.
    """
    tag = F.regexp_extract(F.coalesce("html", F.lit("")), "(?i)<html([^>]*)", 1)
    placed = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"), url_host(F.col("url")).alias("host"),
        F.lower(F.regexp_extract(tag, r"(?i)\slang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"))
    ship_package(pages.sparkSession)
    langs, model = fit_trigrams(texts)
    if not langs:
        return placed.select("page_id", "url", "host", "declared", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("text_language", "string"), ("language", "string"), ("probability", "double"))])
    kind = pages.schema["page_id"].dataType.simpleString()
    scored = materialize(placed.mapInPandas(
        _evidence(model), f"page_id {kind}, url string, host string, declared string, text_evidence array<double>"
    ).withColumns({"vote": F.array(*[F.lit(lang) for lang in langs])[F.array_position("text_evidence", F.array_max("text_evidence")).cast("int") - 1],
                   "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}))

    even = F.array(*[F.lit(1.0 / len(langs))] * len(langs))
    hosts = materialize(scored.groupBy("host", "domain", "suffix").agg(_votes(langs).alias("host_votes")))
    summed = F.array(*[F.sum(F.col("host_votes")[i]) for i in range(len(langs))])
    common = [n or 0.0 for n in hosts.agg(summed.alias("v")).first()["v"]]
    overall = F.lit([(n + 1) / (sum(common) + len(langs)) for n in common])
    domains = hosts.groupBy("domain").agg(_smoothed(summed, overall, pull).alias("domain_prior"))
    priors = materialize(hosts.join(domains, "domain").select("host", "host_votes", "domain_prior"))

    def trust(column: str) -> DataFrame:
        """Likelihood of each value of a column given the language, relative to its share overall."""
        values = scored.groupBy(column).agg(_votes(langs).alias("seen"))
        return materialize(values.select(column, F.zip_with(
            _smoothed(F.col("seen"), overall, pull), overall, lambda p, q: F.log(p / q)).alias(f"{column}_evidence")))

    joined = scored.join(priors, "host").join(trust("declared"), "declared").join(trust("suffix"), "suffix")
    own = F.array(*[(F.col("vote") == lang).cast("double") for lang in langs])
    others = F.zip_with("host_votes", own, lambda all_votes, one: all_votes - one)
    joined = joined.withColumn("prior", _smoothed(others, F.coalesce("domain_prior", even), pull))
    total = [F.col("text_evidence")[i] + F.log(F.col("prior")[i]) + F.col("declared_evidence")[i] + F.col("suffix_evidence")[i]
             for i in range(len(langs))]
    joined = joined.withColumn("total", F.array(*total))
    best = F.array_max("total")
    return joined.select(
        "page_id", "url", "host", "declared", F.col("vote").alias("text_language"),
        F.array(*[F.lit(lang) for lang in langs])[F.array_position("total", best).cast("int") - 1].alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("probability"))
