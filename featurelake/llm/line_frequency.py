"""Quality rules: text counters per document and line frequency across documents.

A line that stands in many documents of one host is boilerplate.  Lines are normalised and
hashed, distinct documents are counted per host and line, lines above the limit are removed,
and documents that keep too little are rejected.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import SPACE, free_names, let, words
from featurelake.sinks.tables import materialize

WINDOW = 5


def _joined(left: Column, right: Column, shift: int) -> Column:
    """Hashes of each left item with the right item ``shift`` places on."""
    return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = F.zip_with(rows, F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))),
                              lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
            return let(same, lambda s: F.sort_array(F.transform(
                F.filter(F.transform(rows, lambda r, k: F.struct(
                    r["i"].alias("i"), (s[k] | ((k > 0) & F.coalesce(F.get(s, k - 1), F.lit(False)))).alias("twice"))),
                    lambda r: r["twice"]),
                lambda r: r["i"])))

        def total(at: Column) -> Column:
            steps = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))),
                               lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        found = let(let(ordered, starts), total)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    def windows(hashes: Column) -> Column:
        size = F.size(hashes)
        pairs = _joined(hashes, hashes, 1)
        return let(pairs, lambda two: F.slice(_joined(_joined(two, two, 2), hashes, 4), 1, size - WINDOW + 1))

    found = let(F.transform(tokens, lambda word: F.xxhash64(word)), lambda hashes: let(windows(hashes), covered))
    return F.when(F.size(tokens) > WINDOW, found).otherwise(0)


def text_counts(text: Column) -> Column:
    """Counters of one text as a struct; NULL counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside a five-word window that occurs twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
    ))


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space, case and, beside letters, the values of its numbers."""
    plain = F.lower(F.btrim(line, F.lit(SPACE)))
    return F.xxhash64(F.when(plain.rlike(r"\p{L}"), F.regexp_replace(plain, "[0-9]+", "0")).otherwise(plain))


def frequent_lines(docs: DataFrame, max_documents: int = 10) -> DataFrame:
    """``(host, line, first_id)`` of lines in over ``max_documents`` documents of a host.

    Documents count as distinct when their texts differ, so copies do not make their own
    lines frequent.  The limit is the same for every host, however many documents it has.
    """
    base = docs.select(F.coalesce("source", F.lit("")).alias("host"), "doc_id", F.xxhash64("text").alias("content"), "text")
    lines = base.select("host", "content", "doc_id", F.explode(F.array_distinct(
        F.transform(F.split("text", "\n"), _line_key))).alias("line")).where(F.col("line") != F.xxhash64(F.lit("")))
    return (
        lines.groupBy("host", "line", "content").agg(F.min("doc_id").alias("first_id"))
        .groupBy("host", "line").agg(F.count("*").alias("found"), F.min("first_id").alias("first_id"))
        .where(F.col("found") > max_documents).select("host", "line", "first_id")
    )


def line_frequency_filter(docs: DataFrame, max_documents: int = 10, min_words: int = 10,
                          max_repeat_percent: int = 20, min_left: float = 0.3) -> DataFrame:
    """``docs`` with text counters, the text without frequent lines, and a verdict.

    Adds the fields of ``text_counts``, ``base_failed`` (under ``min_words`` words, or more
    than ``max_repeat_percent`` per cent of them in repeated windows), ``n_removed_words``,
    ``clean_text`` and ``kept``.  A document is depleted, and so not kept, when under
    ``min_words`` words or under the share ``min_left`` of them remain.  The document with
    the smallest id keeps a frequent line, so no passage leaves the corpus altogether.
    NULL and empty texts fail for want of words; documents without a source count as one
    host; repeated rows get the same verdict; input columns of these names are replaced.
    """
    frequent = materialize(frequent_lines(docs, max_documents))
    cut, cut_id, cut_content, cut_host, text_key, source_key = free_names(docs, "cut", "id", "content", "host", "text_key", "source_key")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("content"), F.coalesce("source", F.lit("")).alias("host"),
                        F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    removed = (
        keyed.withColumn("line", _line_key(F.col("raw"))).join(frequent, ["host", "line"])
        .where(~F.col("first_id").eqNullSafe(F.col("doc_id")))
        .groupBy("doc_id", "content", "host")
        .agg(F.sort_array(F.collect_set(F.struct("at", F.size(words(F.col("raw"))).alias("n")))).alias(cut))
        .select(F.col("doc_id").alias(cut_id), F.col("content").alias(cut_content), F.col("host").alias(cut_host), cut)
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counted = docs.drop(*counts).select(
        "*", F.inline(F.array(text_counts(F.col("text")))), F.xxhash64("text").alias(text_key),
        F.coalesce("source", F.lit("")).alias(source_key))
    joined = counted.join(removed, F.col("doc_id").eqNullSafe(F.col(cut_id)) & (F.col(text_key) == F.col(cut_content))
                          & (F.col(source_key) == F.col(cut_host)), "left")
    n_removed = F.coalesce(F.aggregate(cut, F.lit(0), lambda total, line: total + line["n"]), F.lit(0)).cast("long")
    left = F.col("n_words") - n_removed
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return joined.withColumns({
        "base_failed": failed,
        "n_removed_words": n_removed,
        "clean_text": F.when(F.col(cut).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(cut))),
        "kept": ~failed & (left >= min_words) & (left >= min_left * F.col("n_words")),
    }).drop(cut, cut_id, cut_content, cut_host, text_key, source_key)


def _without(text: Column, cuts: Column) -> Column:
    """The text without the lines at these sorted positions, in time linear in its lines."""

    def pieces(lines: Column) -> Column:
        ends = F.concat(F.transform(cuts, lambda cut: cut["at"]), F.array(F.size(lines)))
        starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda cut: cut["at"] + 1))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    return let(F.split(text, "\n"), pieces)
