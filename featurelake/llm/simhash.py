"""SimHash near-duplicates, found with a generalised pigeonhole filter.

If two 64-bit fingerprints differ in at most ``t`` bits and the bits are dealt into ``m``
parts with thresholds that sum to ``t - m + 1``, then some part differs in no more bits than
its own threshold.  Correlated bits share a part, and a dynamic programme gives each part
the threshold that makes the fewest candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from featurelake.llm.common import free_names
from featurelake.llm.components import connected_components
from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

BITS = 64
#: A bucket with more members is linked through shared neighbours instead of pair by pair.
PAIRWISE_BUCKET = 64


def text_fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of the word shingles; zero without a word.

    ``A-Z`` is lower-cased and words are split at ASCII white space.  A text with fewer
    words than ``shingle`` is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(last), 65536):
        hashes = [digest(joined[a:b], seed) for a, b in zip(first[at:at + 65536], last[at:at + 65536], strict=False)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """The signed 64-bit SimHash of a text column."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    ship_package()
    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def _pair_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints set bits i and j both, as a 64 by 64 table."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["print"].to_numpy(dtype=">i8")
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    table = np.zeros((BITS, BITS))
    sums = prints.select("print").mapInPandas(count, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # always 64 x 64 rows
        table[row["i"], row["j"]] = row["n"]
    return table


def _parts(correlation: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into ``m`` parts so that correlated bits share one."""
    free, parts = set(range(BITS)), []
    for k in range(m):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < (BITS - sum(map(len, parts))) // (m - k):
            best = max(free, key=lambda bit: (correlation[bit, part].sum(), -bit))
            part.append(best)
            free.remove(best)
        parts.append(part)
    return parts


def _estimates(part: list[int], share: np.ndarray, n: float, most: int) -> list[float]:
    """Expected work of one part for thresholds -1 (not probed), 0, 1, ...: probes and candidates."""
    exact = np.zeros(most + 1)
    exact[0] = 1.0
    for bit in part:
        agree = share[bit] ** 2 + (1 - share[bit]) ** 2
        exact = exact * agree + np.concatenate([[0.0], exact[:-1]]) * (1 - agree)
    probes = np.cumsum([comb(len(part), d) for d in range(most + 1)])
    return [0.0, *(n * probes + n * n / 2 * np.cumsum(exact))]


def plan_parts(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` per probed part, chosen for the least expected work."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    best: tuple[float, list] = (float("inf"), [])
    for m in range(1, max_bits + 2):
        parts = _parts(correlation, m)
        costs = [_estimates(part, share, n, max_bits) for part in parts]
        # reachable[s] = least work for thresholds that sum to s over the parts so far
        reachable: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (work, chosen) in reachable.items():
                for threshold in range(-1, max_bits + 1):
                    option = (work + cost[threshold + 1], [*chosen, threshold])
                    step[total + threshold] = min(step.get(total + threshold, option), option)
            reachable = step
        work, chosen = reachable[max_bits - m + 1]
        best = min(best, (work, [(part, t) for part, t in zip(parts, chosen, strict=True) if t >= 0]), key=lambda x: x[0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(bits: list[int], radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of these bits."""
    return [_signed(sum(1 << bit for bit in flip)) for d in range(radius + 1) for flip in combinations(bits, d)]


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct ``(print, id)``.  Small buckets give their verified pairs.
    Members of crowded buckets are linked through shared neighbours: two fingerprints lie
    within ``2r`` bits exactly when some value lies within ``r`` bits of both, so each value
    links all its members to the smallest one and the work stays in proportion to them.
    ``max_bits`` must be even for that.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    both = _pair_counts(prints)
    n = prints.count()
    plan = plan_parts(both, n, max_bits)

    def part_keys(k: int, bits: list[int], radius: int) -> Column:
        mask = F.lit(_signed(sum(1 << bit for bit in bits)))
        flips = F.array(*[F.lit(flip) for flip in _ball(bits, radius)])
        return F.transform(flips, lambda flip: F.struct(
            F.lit(k).alias("part"), F.col("print").bitwiseXOR(flip).bitwiseAND(mask).alias("key")))

    def keys(probe: bool) -> Column:
        return F.flatten(F.array(*[part_keys(k, bits, threshold * probe) for k, (bits, threshold) in enumerate(plan)]))

    stored = prints.select("print", "id", F.inline(keys(probe=False)))
    probing = prints.select("print", "id", F.inline(keys(probe=True)))
    sizes = materialize(stored.groupBy("part", "key").agg(F.count("*").alias("members")))
    few = stored.join(sizes.where(F.col("members") <= PAIRWISE_BUCKET), ["part", "key"])
    pairs = (
        few.select("part", "key", F.col("print").alias("other"), F.col("id").alias("a"))
        .join(probing.select("part", "key", "print", F.col("id").alias("b")), ["part", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits))
        .select("a", "b")
    )
    crowded = probing.join(sizes.where(F.col("members") > PAIRWISE_BUCKET), ["part", "key"], "left_semi").select("print", "id").distinct()
    near = materialize(crowded.select("id", F.explode(F.transform(
        F.array(*[F.lit(flip) for flip in _ball(list(range(BITS)), max_bits // 2)]),
        lambda flip: F.col("print").bitwiseXOR(flip))).alias("value")))
    shared = near.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("members")).where("members > 1")
    return pairs.union(near.join(shared, "value").where("id != a").select("a", F.col("id").alias("b")).distinct())


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, row, print, component_id)``; ``row`` is the hash of a row's id and text."""
    prints = materialize(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), fingerprint(F.col("text"), shingle).alias("print")))
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    components = connected_components(near_fingerprints(classes.where("id IS NOT NULL"), max_bits))
    named = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print")


def simhash_near_dedup(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document included.
    NULL, empty and blank texts have the fingerprint zero and link like any other.
    Repeated rows are returned as often as they come; a NULL ``doc_id`` links nothing and
    gets the component of its fingerprint.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that repeat an id and a text count as one.  Rows with a NULL ``doc_id`` only stay
    when no other row has their fingerprint.
    """
    doc, key = free_names(docs, "doc", "row")
    alone = F.when(F.col("component_id").isNull(), F.col("print"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias(doc), F.col("row").alias(key)))
    stay = _grouped(docs, shingle, max_bits).groupBy("component_id", alone).agg(first.alias("first")).select(f"first.{doc}", f"first.{key}")
    keyed = docs.withColumns({doc: F.coalesce("doc_id", F.lit(0)), key: F.xxhash64("doc_id", "text")})
    return keyed.join(materialize(stay), [doc, key], "left_semi").dropDuplicates([doc, key]).select(*docs.columns)
