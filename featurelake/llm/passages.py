"""Remove passages that occur earlier in the corpus, by bucket-pointer refinement.

Suffixes are put into buckets by their first 25 bytes.  A bucket is refined by sorting it on
the bucket identifiers that hold 25 and 50 bytes further on.  Identifiers are hashes of what
the bucket holds, which every task works out alone.

To sort only a few suffixes, each 100-byte string is filed under the least of the
identifiers inside it.  Neighbouring strings mostly share it and form one cell; equal strings
always do.  Cells that repeat as a whole are settled by one comparison.  A bucket that holds
different cells is refined by three of the neighbouring identifiers, one set for each part of
the string that its least identifier can stand in.  Only cells that still share a refined
bucket have their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

LENGTH = 100
GRAM = LENGTH // 4
#: How far into a 100-byte string its least identifier can stand, in three parts.  In each part
#: the string holds 75 certain bytes, which begin this many bytes before the identifier.
PARTS = {"after": (0, GRAM, 0), "around": (GRAM + 1, 2 * GRAM - 1, GRAM), "before": (2 * GRAM, 3 * GRAM, 2 * GRAM)}
#: Bytes worked on at a time, so that memory does not grow with a text.
SEGMENT = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_ODD = [np.uint64(int(x) | 1) for x in _RNG.integers(2**60, 2**63, 4, dtype=np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def identifiers(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket identifiers of the 25-byte, 50-byte and 100-byte string at each offset."""
    part = {1: _BYTE[raw]}
    for size in (1, 2, 4, 8):
        part[2 * size] = part[size][:-size] + part[size][size:] * _ODD[1] ** np.uint64(size)
    n = len(raw) - GRAM + 1
    power = [_ODD[1] ** np.uint64(k) for k in (16, 24)]
    gram = _mixed(part[16][:n] + part[8][16:16 + n] * power[0] + part[1][24:24 + n] * power[1])
    double = _mixed(gram[:-GRAM] + gram[GRAM:] * _ODD[2])
    return gram, double, _mixed(double[:-2 * GRAM] + double[2 * GRAM:] * _ODD[3])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size, out = 1, values
    while 2 * size <= width:
        out, size = pick(out[:-size], out[size:]), 2 * size
    return pick(out[:len(values) - width + 1], out[width - size:])


def _refined(gram: np.ndarray, double: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """How far behind its start each cell has its least identifier, and the cell's refined bucket for each of ``PARTS``.

    Refined buckets are numbers of 31 bits, 0 where the cell has no string of that part.
    """
    depth = np.lib.stride_tricks.sliding_window_view(gram, LENGTH - GRAM + 1)[start].argmin(axis=1)
    refined = []
    for low, high, back in PARTS.values():
        begin = np.clip(start + depth - back, 0, len(double) - GRAM - 1)
        key = _mixed(double[begin] + gram[begin + 2 * GRAM] * _ODD[3]) >> np.uint64(33) | np.uint64(1)
        refined.append(np.where((depth - count < high) & (depth >= low), key, np.uint64(0)).astype(np.int64))
    return depth, *refined


def cells(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(least, cell, start, count, folded, depth, after, around, before)`` for the 100-byte strings of one segment.

    ``least`` is the bucket, ``cell`` identifies all bytes of the cell, ``count`` is its number
    of strings, and ``folded`` marks cells that can hold one string twice.  The rest is from
    ``_refined``.
    """
    width = LENGTH - GRAM + 1
    gram, double, full = identifiers(raw)
    least = _sliding(gram, width, np.minimum)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.concatenate([[0], change])
    count = np.diff(np.concatenate([start, [len(least)]]))
    if count.max() > width:  # strings at both ends of a cell must cover it
        pieces = -(-count // width)
        offset = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = np.repeat(start + count, pieces)
        start = np.repeat(start, pieces) + offset * width
        count = np.minimum(end - start, width)
    cell = _mixed(full[start] + full[start + count - 1] * _ODD[2] + count.astype(np.uint64))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(gram == _sliding(padded, width, np.maximum))
    again = (gram[chosen][1:] == gram[chosen][:-1]) & (np.diff(chosen) < width)
    folded = np.isin(least[start], gram[chosen][1:][again]) if again.any() else np.zeros(len(start), bool)
    return least[start], cell, start, count, folded, *_refined(gram, double, start, count)


def _segments(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    raw = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(raw) - LENGTH + 1, SEGMENT):
        yield at, raw[at:at + SEGMENT + LENGTH - 1]


def _settle(first: np.ndarray, second: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows whose key stands earlier within this batch, so that only one row per key travels on."""
    order = np.lexsort((at, docs, second, first))
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    where = np.concatenate([[False], same])
    head = np.maximum.accumulate(np.where(where, 0, np.arange(len(order))))
    later = (docs[order] != docs[order[head]]) | (at[order] != at[order[head]])
    known = np.zeros(len(order), bool)
    known[order] = where & later
    return known


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, docs = [], []
        for doc, text in zip(batch.column("doc_id"), batch.column("raw"), strict=True):
            for at, raw in _segments(text.as_buffer()):
                least, cell, start, *rest = cells(raw)
                found.append((least, cell, start + at, *rest))
                docs.append(np.full(len(start), doc.as_py(), dtype=np.int64))
        if found:
            least, cell, start, count, folded, depth, after, around, before = (np.concatenate(x) for x in zip(*found, strict=True))
            doc = np.concatenate(docs)
            known = _settle(least, cell, doc, start)
            least = np.where(known, _mixed(cell + doc.astype(np.uint64) * _ODD[1] + start.astype(np.uint64)), least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(least.view(np.int64)), pa.array(cell.view(np.int64)), pa.array(doc), pa.array(start),
                 pa.array(around << 32 | depth << 16 | count * 4 + folded * 2 + known), pa.array(after << 32 | before)],
                ["least", "cell", "doc_id", "start", "packed", "sides"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 100-byte strings of the cells to look into."""
    for batch in batches:
        keys, checks, docs, at = [], [], [], []
        for doc, text, mixed in zip(batch.column("doc_id"), batch.column("raw"), batch.column("mixed"), strict=True):
            if not mixed.is_valid or not len(mixed.values):
                continue
            start, count = (mixed.values.field(name).to_numpy() for name in ("start", "count"))
            for base, raw in _segments(text.as_buffer()):
                own = (start >= base) & (start < base + SEGMENT)
                if own.any():
                    n = count[own].astype(np.int64)
                    places = np.repeat(start[own] - base - np.cumsum(n) + n, n) + np.arange(n.sum())
                    _, double, full = identifiers(raw)
                    keys.append(full[places])
                    checks.append(_mixed(double[places] * _ODD[0] + double[places + 2 * GRAM]))
                    at.append(places + base)
                    docs.append(np.full(len(places), doc.as_py(), dtype=np.int64))
        if keys:
            key, check, doc, place = (np.concatenate(x) for x in (keys, checks, docs, at))
            known = _settle(key, check, doc, place)
            key = np.where(known, _mixed(key + doc.astype(np.uint64) * _ODD[1] + place.astype(np.uint64)), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), pa.array(doc), pa.array(place), pa.array(known)],
                ["key", "check", "doc_id", "start", "known"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, whole, single in zip(*(batch.column(name) for name in ("raw", "whole", "single")), strict=True):
            raw = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            begins, ends = [], []
            if whole.is_valid:
                begins.append(whole.values.field("start").to_numpy())
                ends.append(begins[-1] + whole.values.field("count").to_numpy() + LENGTH - 1)
            if single.is_valid:
                begins.append(single.values.to_numpy())
                ends.append(begins[-1] + LENGTH)
            depth = np.zeros(len(raw) + 1, dtype=np.int32)
            for begin, end in zip(begins, ends, strict=True):
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0)
            kept.append(raw[~gone].tobytes())
        out = batch.drop_columns(["raw", "whole", "single"])
        for name, values in (("n_removed", pa.array(removed, pa.int64())), ("n_spans", pa.array(spans, pa.int64())), ("kept", pa.array(kept, pa.binary()))):
            out = out.append_column(name, values)
        yield out


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    A byte is removed when a 100-byte string covers it that also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one, overlaps included.
    Strings are judged on the texts as given and never cross documents.  ``kept`` holds the
    remaining UTF-8 bytes.  NULL counts as empty and shorter texts stay whole.  Rows that
    repeat a ``doc_id`` count as one document if their texts agree.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    ship_package(docs.sparkSession)
    found = source.where("doc_id IS NOT NULL").mapInArrow(
        _cell_rows, "least long, cell long, doc_id long, start long, packed long, sides long")
    bucket, same = Window.partitionBy("least"), Window.partitionBy("least", "cell")
    place = F.struct("doc_id", "start")
    known, folded = F.col("packed").bitwiseAND(1) > 0, F.col("packed").bitwiseAND(2) > 0
    judged = (
        found.repartition("least").withColumn("earlier", (F.min(place).over(same) < place) | known)
        .withColumn("several", F.min("cell").over(bucket) != F.max("cell").over(bucket))
        .withColumn("loose", F.max(folded).over(bucket))
        .where(F.col("earlier") | folded | F.col("several"))
    )
    start, count, depth = F.col("start"), F.shiftright(F.col("packed").bitwiseAND(0xFFFF), 2), F.shiftright("packed", 16).bitwiseAND(0xFFFF)
    cell = F.struct("start", count.alias("count"))
    refined = {"after": F.shiftright("sides", 32), "around": F.shiftright("packed", 32), "before": F.col("sides").bitwiseAND(0xFFFFFFFF)}
    parts = []
    for name, (low, high, _) in PARTS.items():
        # A repeated cell goes as a whole, so its first copy alone stands for it in the refined buckets.
        judged = judged.withColumn(name, F.when(~F.col("earlier"), refined[name]))
        first, last = F.greatest(start, start + depth - high), F.least(start + count - 1, start + depth - low)
        shared = (F.col(name) > 0) & (F.count("*").over(Window.partitionBy("least", name)) > 1)
        parts.append(F.when(shared, F.struct(first.alias("start"), (last - first + 1).alias("count"))))
    looked_into = F.when(F.col("earlier"), F.array()).when(F.col("loose"), F.array(cell)).otherwise(F.array_compact(F.array(*parts)))
    judged = judged.withColumn("mixed", looked_into).where(F.col("earlier") | (F.size("mixed") > 0))
    marked = materialize(judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("earlier"), cell)).alias("whole"), F.flatten(F.collect_list("mixed")).alias("mixed")))

    strings = source.join(marked.where(F.size("mixed") > 0).select("doc_id", "mixed"), "doc_id").mapInArrow(
        _string_rows, "key long, check long, doc_id long, start long, known boolean")
    first = F.min(place).over(Window.partitionBy("key", "check"))
    single = materialize(strings.repartition("key").withColumn("earlier", first < place).where("known OR earlier").groupBy("doc_id").agg(
        F.collect_list("start").alias("single")))
    cuts = marked.select("doc_id", "whole").join(single, "doc_id", "left").where("size(whole) > 0 OR single IS NOT NULL")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.join(cuts, "doc_id", "left").select("doc_id", F.octet_length("raw").cast("long").alias("n_bytes"), "raw", "whole", "single").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
