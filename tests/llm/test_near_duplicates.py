"""SimHash and vector near-duplicates against all pairs."""

from __future__ import annotations

import math
import random
import re

import xxhash

from featurelake.llm.simhash import keep_one_per_group, near_fingerprints, simhash_near_dedup
from featurelake.llm.vector_dedup import embedding_near_dedup
from tests.llm.rows import documents, groups, texts


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def close_pairs(prints: dict[int, int]) -> list[tuple[int, int]]:
    return [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]


def test_simhash_groups_equal_all_pairs(spark):
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts())}
    roots = groups(close_pairs(prints), list(prints))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_near_dedup(documents(spark)).collect()}
    assert found == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_crowded_fingerprints_lose_no_link(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(3) == 0) << 7 for _ in range(400)}
    values |= {rng.getrandbits(64) for _ in range(200)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()], "print long, id long")
    links = [(r.a, r.b) for r in near_fingerprints(table, 2).collect()]
    assert groups(links, list(prints)) == groups(close_pairs(prints), list(prints))


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark)
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts())}
    kept = keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(close_pairs(prints), list(prints)).values()))
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for group in range(25):
        centre = [rng.gauss(0, 1) for _ in range(32)]
        rows += [([x + rng.gauss(0, 0.25) for x in centre], group % 3) for _ in range(12)]
    rows += [(rows[0][0], 0), (rows[0][0], 1), ([0.0] * 32, 0), (None, 0), ([], 0), (rows[1][0], None),
             ([math.nan] * 32, 0), ([math.inf] + [1.0] * 31, 0), ([None] + [1.0] * 31, 0), ([1.0], 0), ([2.0], 0)]
    table = spark.createDataFrame([(i, vector, label, "x") for i, (vector, label) in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, n_links string")
    stored = {r.vec_id: r.embedding for r in table.collect()}

    def unit(vector):
        if not vector or any(x is None or not math.isfinite(x) for x in vector) or not any(vector):
            return None
        norm = math.sqrt(math.fsum(x * x for x in vector))
        return [x / norm for x in vector]

    units = {i: unit(stored[i]) for i in stored}
    links = [(a, b) for a in units for b in units if a < b and units[a] and units[b] and rows[a][1] is not None
             and rows[a][1] == rows[b][1] and len(units[a]) == len(units[b])
             and math.fsum(x * y for x, y in zip(units[a], units[b], strict=True)) >= 0.93]
    roots = groups(links, list(units))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_near_dedup(table, recall=0.9999).collect()}
    assert found == {i: (sum(i in pair for pair in links), roots[i], roots[i] == i) for i in units}
    assert embedding_near_dedup(table.limit(0)).count() == 0


def test_vectors_without_or_with_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (3, [1.0, 0.02]), (7, [0.0, 1.0]), (7, [-1.0, 0.0]), (None, [0.0, -1.0])]
    table = spark.createDataFrame([(i, vector, 1) for i, vector in rows], "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, embedding_near_dedup(table, recall=0.9999).collect()), key=str)
    assert found == sorted([(None, 2, 3, False), (5, 2, 3, False), (3, 2, 3, True), (7, 0, 7, True), (7, 0, 7, True), (None, 0, None, True)], key=str)
