"""Near-duplicate vectors: Euclidean p-stable hashing with exact cosine checks.

Unit vectors are projected on random directions; the projections, shifted and cut into
equal steps, form one bucket key per table.  Vectors that share a bucket in any table are
compared exactly.  Identical vectors are compared once, as a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.components import connected_components
from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

#: Members that one task compares at a time; larger buckets are compared block by block.
BLOCK = 1024


def step_collision(distance: float, width: float) -> float:
    """Chance that two vectors at this distance fall into the same step of one projection."""
    ratio = width / distance
    return erf(ratio / sqrt(2)) - 2 / (sqrt(2 * pi) * ratio) * (1 - exp(-ratio * ratio / 2))


def table_plan(n: int, threshold: float, recall: float, width: float) -> tuple[int, int]:
    """``(projections, tables)``: unrelated vectors rarely fill a block, pairs at the threshold
    share a bucket with probability ``recall``."""
    near, far = step_collision(sqrt(2 - 2 * threshold), width), step_collision(sqrt(2), width)
    projections = max(1, ceil(log(max(n / BLOCK, 2)) / -log(far)))
    return projections, ceil(log(1 - recall) / log(1 - near ** projections))


def _signatures(projections: int, tables: int, width: float, seed: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            for size in {len(vector) for vector in vectors}:
                rows = [i for i, vector in enumerate(vectors) if len(vector) == size]
                unit = np.array([vectors[i] for i in rows], dtype=np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                rng = np.random.default_rng([seed, size])
                directions = rng.standard_normal((size, tables * projections))
                steps = np.floor((unit @ directions + rng.uniform(0, width, tables * projections)) / width).astype(np.int64)
                mix = rng.integers(1, 2**62, projections, dtype=np.int64) | 1
                keys = (steps.reshape(len(rows), tables, projections) * mix).sum(axis=2)
                taken = batch.take(pa.array(rows)).drop_columns(["vector"])
                yield taken.append_column("unit", pa.array(list(unit), pa.list_(pa.float64()))).append_column(
                    "keys", pa.array(list(keys), pa.list_(pa.int64())))

    return sign


def _roots(close: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links reach, for each row of a square link table."""
    roots = ids.copy()
    while True:
        lower = np.minimum(roots, np.where(close, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return roots
        roots = lower


def _compare(threshold: float):
    """Links inside each bucket: how many are new in this table, and the root they lead to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for table, own_block, members in zip(*(batch.column(c) for c in ("t", "own_block", "members")), strict=True):
                rows, table = members.values, table.as_py()
                ids, copies, side = (rows.field(c).to_numpy() for c in ("id", "copies", "side"))
                unit = rows.field("unit").flatten().to_numpy().reshape(len(ids), -1)
                close = unit @ unit.T >= threshold
                np.fill_diagonal(close, False)
                if not own_block.as_py():
                    close &= side[:, None] != side[None, :]
                if not close.any():
                    continue
                roots = _roots(close, ids)
                keys = rows.field("keys").flatten().to_numpy().reshape(len(ids), -1)
                for earlier in range(table):
                    close &= keys[:, earlier, None] != keys[None, :, earlier]
                out.append((ids, close @ copies, roots))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["id", "links", "root"])

    return compare


def embedding_near_dedup(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995, width: float = 2.0,
                         seed: int = 11) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when they have the same label and a cosine of ``threshold`` or more, worked
    out in double precision.  A pair at the threshold is found with probability ``recall``,
    closer ones with more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach.  Vectors without a label, NULL,
    empty or zero vectors and those with a NULL, NaN or infinite component link with nothing,
    nor do vectors of different length.  Repeated rows count as vectors of their own, and so
    do different vectors under one ``vec_id``.  Rows without a ``vec_id`` link like any other,
    but name a component only when it holds no id at all; its ``component_id`` is then NULL.
    """
    sound = F.coalesce(
        F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "label", "embedding", sound.alias("sound")).withColumns(
        {"k1": F.xxhash64("label", "embedding"), "k2": F.xxhash64(F.lit(seed), "embedding", "label")})
    classes = keyed.where("sound").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first(F.transform("embedding", lambda x: x.cast("double"))).alias("vector"))
    ship_package(vectors.sparkSession)
    classes = materialize(classes.withColumn("id", F.monotonically_increasing_id()))
    projections, tables = table_plan(classes.count(), threshold, recall, width)
    signed = materialize(classes.select("id", "copies", "label", "vector").mapInArrow(
        _signatures(projections, tables, width, seed), "id long, copies long, label int, unit array<double>, keys array<long>"))

    placed = signed.select("*", F.posexplode("keys").alias("t", "key")).withColumn("size", F.size("unit"))
    bucket = ["label", "size", "t", "key"]
    crowded = materialize(placed.groupBy(*bucket).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK))
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    placed = placed.join(crowded, bucket, "left").withColumns({"blocks": blocks, "side": F.pmod(F.xxhash64("id"), blocks)})
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = paired.groupBy(*bucket, F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")).agg(
        F.collect_list(F.struct("id", "copies", "side", "unit", "keys")).alias("members")).where(F.size("members") > 1)
    found = materialize(groups.select("t", (F.col("low") == F.col("high")).alias("own_block"), "members").mapInArrow(
        _compare(threshold), "id long, links long, root long"))

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "k1", "k2", "id", "first_id", "copies", F.coalesce("component", "id").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (
        joined.join(linked, "id", "left").join(smallest, "component")
        .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                "component_id", F.lit(True).alias("sound"))
    )
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return keyed.join(named, ["k1", "k2", "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
