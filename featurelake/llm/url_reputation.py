"""URL filter: fixed rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes are counted per host, registered domain and suffix.  Each level's
rate of bad pages is a beta-binomial posterior whose prior is the level above it; how
strongly the prior pulls is estimated from how much the groups of a level differ.  A host is
blocked when even the lower bound of its posterior rate is above the limit.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.sinks.tables import materialize

#: ``host/path`` prefixes and their verdicts.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this host or a parent of it and whose path starts this path."""

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")

    found = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _pull(counts: DataFrame) -> tuple[float, float]:
    """Mean rate and prior strength of one level by the method of moments, as one row."""
    seen = counts.where("n > 0")
    row = seen.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
                   F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares")).first()
    if not row["n"]:
        return 0.0, 1.0
    mean = row["bad"] / row["n"]
    noise = mean * (1 - mean)
    between = (row["squares"] / row["n"] - mean * mean) - noise * (row["groups"] - 1) / row["n"]
    return mean, min(max(noise / max(between, 1e-9) - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``(host, bad_rate, bad_rate_low, n_labelled)`` from ``outcomes(host, bad)``.

    ``bad`` is 1, 0 or NULL for a page without a label; a host without labels has the
    posterior of its domain, or of its suffix.
    """
    hosts = materialize(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")))
    rate, prior = None, None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] if above is None else [level, above]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        mean, pull = _pull(counts)
        expected = F.lit(mean)
        if above:
            counts, expected = counts.join(prior, above), F.col("rate_above")
        rate = counts.withColumn("rate", (F.col("bad") + pull * expected) / (F.col("n") + pull))
        prior = rate.select(F.col(level), F.col("rate").alias("rate_above"))
        weight = F.col("n") + pull
    low = F.col("rate") - z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (weight + 1))
    return rate.select("host", F.col("rate").alias("bad_rate"), F.greatest(low, F.lit(0.0)).alias("bad_rate_low"),
                       F.col("n").alias("n_labelled"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_bad_rate: float = 0.5) -> DataFrame:
    """``pages(url, bad, ...)`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation.

    The longest matching rule decides; other pages are blocked when the lower bound of their
    host's rate of bad pages is above ``max_bad_rate``.  NULL addresses and addresses without
    ``://`` have an empty host and path, and share one reputation.  Input columns of these
    names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low", "n_labelled")
    placed = pages.drop(*added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    reputation = materialize(host_reputation(placed.select("host", "bad")))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == key, F.lit(verdict)) for key, verdict in rules.items()],
                         F.lit(None).cast("string")) if rules else F.lit(None).cast("string")
    by_host = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    return placed.join(reputation, "host").withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host))
