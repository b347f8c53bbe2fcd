"""Personal data: patterns for direct identifiers, corpus statistics for terms that give them away.

A term discloses an identifier when knowing the term leaves little uncertainty about it: most
texts with the term hold the identifier too.  The meetings must also be surprising enough to
be no accident, which is measured in bits.  One meeting never suffices, but a name written
right beside an identifier counts twice.  Such terms are generalised along with the
identifiers, wherever they stand in a document that holds the identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import free_names
from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

#: Order of kinds where spans start together.
KINDS = ("email", "ip", "card", "phone", "term")
#: Letter runs this long or longer count as terms.
TERM_LETTERS = 4
#: A capitalised term at most this many characters away stands beside an identifier.
BESIDE = 16

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(rf"[^\W\d_]{{{TERM_LETTERS},}}")
#: What parts the terms of a text, in Java's notation.
_NO_TERM = r"[^\p{L}\p{Nl}\p{No}]+"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from the ``@`` back, so that no character is read more than twice."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the direct identifiers in a text, sorted.

    Matches are leftmost and do not overlap within a kind; those that fail their check are
    dropped and not searched again.
    """
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def outer_terms(text: str, spans: list[tuple[int, int, int]]) -> dict[str, tuple[list[dict], set[str]]]:
    """For each lower-case term outside the identifiers: where it stands, and the identifiers it stands beside as a name."""
    found: dict[str, tuple[list[dict], set[str]]] = {}
    at, before = 0, ""
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        after = text[start:end].lower()
        for term in _TERM.finditer(text, at, max(at, start)):
            places, beside = found.setdefault(term[0].lower(), ([], set()))
            places.append({"start": term.start(), "kind": KINDS.index("term"), "end": term.end()})
            if term[0][0].isupper():
                beside.update(name for name, gap in ((before, term.start() - at), (after, start - term.end())) if name and gap <= BESIDE)
        if end > at:
            at, before = end, after
    return found


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_TERMS = pa.list_(pa.struct([("term", pa.string()), ("at", _SPANS), ("beside", pa.list_(pa.string()))]))
_FOUND = ("spans array<struct<start:int,kind:int,end:int>>, entities array<string>, "
          "terms array<struct<term:string,at:array<struct<start:int,kind:int,end:int>>,beside:array<string>>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers of each text and, where there are any, its terms."""
    for batch in batches:
        spans, entities, terms = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = identifiers(text)
            spans.append([{"start": a, "kind": kind, "end": b} for a, kind, b in found])
            entities.append(sorted({text[a:b].lower() for a, _, b in found}))
            terms.append([{"term": term, "at": at, "beside": sorted(beside)} for term, (at, beside) in outer_terms(text, found).items()]
                         if found else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("content"), pa.array(spans, _SPANS), pa.array(entities, pa.list_(pa.string())),
             pa.array(terms, _TERMS)], ["doc_id", "content", "spans", "entities", "terms"])


def term_counts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``(term, n_term)``: in how many different texts each term stands.

    Copies of a text share the weight of one, so only the keys of repeated texts are joined.
    """
    copies = materialize(found.groupBy("content").agg((1 / F.count("*")).alias("weight")).where("weight < 1"))
    terms = F.array_distinct(F.transform(F.split("text", _NO_TERM), lambda term: F.lower(term)))
    rows = docs.join(copies, "content", "left").select(F.coalesce("weight", F.lit(1.0)).alias("weight"), F.explode(terms).alias("term"))
    return rows.where(F.length("term") >= TERM_LETTERS).groupBy("term").agg(F.round(F.sum("weight")).cast("long").alias("n_term"))


def disclosing_terms(docs: DataFrame, found: DataFrame, certainty: float, evidence: float) -> DataFrame:
    """``(content, extra)``: spans of the terms that disclose an identifier of the same text.

    Counted are different texts.  A term and an identifier meet in each text that holds both,
    and once more where they stand side by side.  The term discloses when its meetings are at
    least the share ``certainty`` of all its occasions, one text not seen yet included, and
    together carry ``evidence`` bits: each is worth the information content of the identifier.
    """
    total = found.select("content").distinct().count()

    def discloses(both: Column, beside: Column) -> Column:
        certain = both + beside >= certainty * (F.col("n_term") + beside + 1)
        return certain & ((both + beside) * F.log2(total / F.col("n_entity")) >= evidence)

    entities = found.select("content", F.explode("entities").alias("entity")).distinct()
    # Identifiers that stand in the same texts meet every term equally often, so they count as one group.
    groups = entities.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("content")).alias("group"))
    members = materialize(entities.join(groups, "entity"))
    widest = members.agg(F.max("n_entity")).first()[0] or 0
    rare = term_counts(docs, found).where(F.col("n_term") + 1 <= widest * (2 / certainty - 1))
    terms = found.where(F.size("entities") > 0).dropDuplicates(["content"]).select("content", F.inline("terms"))
    counted = materialize(terms.join(rare, "term"))

    pair = ["content", "group", "n_entity", "term", "n_term"]
    side_by_side = counted.withColumn("entity", F.explode("beside")).join(members, ["content", "entity"]).select(*pair).distinct().select(
        *pair, F.when(F.least("n_term", "n_entity") > 1, 0).otherwise(1).alias("both"), F.lit(1).alias("beside"))
    # Apart from each other, a term and an identifier must meet in two texts at least.
    repeated = members.where("n_entity > 1").select("content", "group", "n_entity").distinct()
    apart = counted.where("n_term > 1").join(repeated, "content").select(*pair, F.lit(1).alias("both"), F.lit(0).alias("beside"))
    most = F.least("n_term", "n_entity")
    pairs = materialize(side_by_side.union(apart).where(discloses(most, most)))
    telling = pairs.groupBy(*pair[1:]).agg(F.sum("both").alias("both"), F.sum("beside").alias("beside")).where(
        discloses(F.col("both"), F.col("beside"))).select("group", "term")
    told = pairs.join(telling, ["group", "term"]).select("content", "term").distinct()
    return counted.join(told, ["content", "term"]).groupBy("content").agg(F.flatten(F.collect_list("at")).alias("extra"))


def find_personal_data(docs: DataFrame, certainty: float = 0.6, evidence: float = 16.0) -> DataFrame:
    """``(doc_id, content, spans)``: identifiers and disclosing terms of every text.

    ``spans`` holds ``start, kind, end`` in code points, ``kind`` as an index into ``KINDS``.
    ``content`` is the hash of the text.  NULL and empty texts have no spans; repeated rows
    get the same spans.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    ship_package(docs.sparkSession)
    found = materialize(read.mapInArrow(_scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content long, {_FOUND}"))
    extra = disclosing_terms(read, found, certainty, evidence)
    return found.join(materialize(extra), "content", "left").select(
        "doc_id", "content", F.when(F.col("extra").isNull(), F.col("spans")).otherwise(
            F.array_sort(F.concat("spans", "extra"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame, certainty: float = 0.6, evidence: float = 16.0) -> DataFrame:
    """``docs`` with each span of its text replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one replacement, named for the first of them.  NULL texts stay
    NULL and texts without spans stay as they are.
    """
    found = find_personal_data(docs, certainty, evidence).where(F.size("spans") > 0)
    key, content, cuts = free_names(docs, "key", "content", "spans")
    spans = materialize(found.dropDuplicates(["content"]).select(F.col("content").alias(content), F.col("spans").alias(cuts)))
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        text = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), labels[span["kind"]])
        return F.struct(F.when(span["start"] >= done["at"], text).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate(cuts, state, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return docs.withColumn(key, F.xxhash64("text")).join(spans, F.col(key) == F.col(content), "left").withColumn(
        "text", F.when(F.col(cuts).isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
