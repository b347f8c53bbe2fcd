"""Text operators against plain versions that follow their definitions word by word."""

from __future__ import annotations

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelake.llm.disclosure import find_personal_data, identifiers, redact
from featurelake.llm.line_frequency import line_frequency_filter
from featurelake.llm.mixture import take_mixture
from featurelake.llm.passages import remove_repeated_passages
from featurelake.llm.simhash import keep_one_per_group
from tests.llm.rows import documents, prose, texts


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_text_counters(spark):
    rows = [text for text in texts() if len(text or "") < 20_000]
    found = line_frequency_filter(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found] == list(map(plain_counts, rows))
    assert not any(r.kept and r.base_failed for r in found)


def test_lines_of_many_documents_are_removed_and_depleted_documents_rejected(spark):
    footer = "All rights reserved by the publisher of this page 2020"
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in numbers count as equal
    rows = [prose(i, 60).translate(letters) + "\n" + footer for i in range(40)] + [footer + "\nonly a few more words"]
    docs = documents(spark, rows).withColumn("source", F.lit("host"))
    found = line_frequency_filter(docs).orderBy("doc_id").collect()
    assert footer in found[0].clean_text and not any(footer in r.clean_text for r in found[1:])
    assert [r.kept for r in found] == [True] * 40 + [False]
    assert line_frequency_filter(docs.limit(0)).count() == 0


def test_the_limit_of_a_line_does_not_grow_with_its_host(spark):
    footer = "All rights reserved by the publisher of this page"
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [prose(i, 40).translate(letters) + (f"\n{footer}" if i < 24 else "") for i in range(400)]
    docs = documents(spark, rows).withColumn("source", F.when((F.col("doc_id") < 12), "small").otherwise("hot"))
    found = {r.doc_id: r.clean_text for r in line_frequency_filter(docs).collect()}
    assert {i for i in found if footer in found[i]} == {0, 12}


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        total = 0
        for i, digit in enumerate(reversed(digits)):
            twice = int(digit) * (1 + i % 2)
            total += twice // 10 + twice % 10
        return total % 10 == 0

    def digits(match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m))


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(["a", "B.c", "@", "@x.y", ".", "1", "255", "0", "4111 1111 1111 1111", "-", " ", "+", "+49", "(", "%", "é", "\n"]), max_size=30).map("".join))
def test_identifiers_follow_their_patterns(text):
    assert identifiers(text) == plain_identifiers(text)


def test_terms_that_give_an_identifier_away(spark):
    rows = [f"{prose(i, 20)} please contact Zebulon at zeb@mail.example.org {i}" for i in range(6)]
    rows += [f"{prose(i, 20)} please contact someone {i}" for i in range(50, 90)] + texts()
    docs = documents(spark, rows)
    found = {r.doc_id: {rows[r.doc_id][s.start:s.end] for s in r.spans} for r in find_personal_data(docs).collect()}
    assert all(found[i] == {"Zebulon", "zeb@mail.example.org"} for i in range(6))
    clean = redact(docs)
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and len(by_id) == len(rows)
    assert by_id[0] == f"{prose(0, 20)} please contact [TERM] at [EMAIL] 0"
    assert by_id[len(rows) - 1] == "mail [EMAIL] or [PHONE] from [IP], card [CARD]"
    assert all(by_id[i] == rows[i] for i in range(6, len(rows) - 1))
    assert redact(docs.limit(0)).count() == 0


def test_terms_disclose_identifiers_that_stand_in_one_text(spark):
    rows = [f"{prose(i, 20)} please write to someone {i}" for i in range(1500)]
    rows[7] += " Quillon at quill@mail.example.org"  # made up for the test
    found = {r.doc_id: {rows[r.doc_id][s.start:s.end] for s in r.spans} for r in find_personal_data(documents(spark, rows + rows[7:8] * 3)).where("doc_id < 1500").collect()}
    assert found.pop(7) == {"Quillon", "quill@mail.example.org"} and not any(found.values())


def test_disclosing_terms_do_not_depend_on_the_size_of_the_corpus(spark):
    text = "Quillon at quill@mail.example.org bought the xylograph from a catalogue yesterday"  # made up for the test
    for size in (1_000, 100_000):
        others = spark.range(1, size).select(F.col("id").alias("doc_id"), F.concat(F.lit("please write to someone "), "id").alias("text"))
        docs = others.union(spark.createDataFrame([(0, text)], "doc_id long, text string"))
        spans = find_personal_data(docs).where("doc_id = 0").first().spans
        assert [text[s.start:s.end] for s in spans] == ["Quillon", "quill@mail.example.org"]


def test_long_words_before_an_address_take_linear_time():
    start = time.monotonic()
    assert identifiers("a" * 5_000_000 + "@ " + "b," * 2_500_000 + "@x.example") == []
    assert identifiers("a" * 5_000_000 + "@x.example") == [(0, 0, 5_000_010)]
    assert time.monotonic() - start < 20


def test_working_columns_do_not_clash_with_those_of_the_table(spark):
    names = ["_key", "_content", "_spans", "_id", "_host", "_cut", "_row", "_doc", "_epoch", "_epochs", "__key", "_text_key"]
    docs = documents(spark).withColumns({name: F.lit(name) for name in names})
    for made in (redact(docs), line_frequency_filter(docs), keep_one_per_group(docs), take_mixture(docs, [F.col("lang")])):
        rows = made.select(*names).distinct().collect()
        assert [tuple(row) for row in rows] == [tuple(names)]


def test_disclosing_terms_go_wherever_they_stand_in_the_document(spark):
    rows = [f"Zebulon\n{prose(i, 60)}\nplease write to zeb@mail.example.org\n{prose(i + 9, 60)} zebulon {i}" for i in range(6)]  # made up for the test
    rows += [f"{prose(i, 20)} please write to someone {i}" for i in range(50, 90)]
    clean = {r.doc_id: r.text for r in redact(documents(spark, rows)).collect()}
    assert all(clean[i] == rows[i].replace("Zebulon", "[TERM]").replace("zebulon", "[TERM]").replace("zeb@mail.example.org", "[EMAIL]") for i in range(6))


def plain_removal(rows: list[str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text in enumerate(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        out[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def test_passages_that_share_only_part_of_a_bucket(spark):
    """Shared runs of 95 to 130 bytes at all distances from other shared text."""
    rng, common = random.Random(8), prose(70, 4000)
    rows = []
    for _ in range(300):
        at, n = rng.randrange(400), rng.randrange(95, 131)
        rows.append(prose(rng.random(), 12, 9) + common[at:at + n] + prose(rng.random(), 12, 9) + common[at + n // 2:at + n // 2 + 99])
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain_removal(rows)


def test_repeated_passages_equal_a_byte_by_byte_scan(spark):
    shared = prose(77, 80)
    rows = texts() + [prose(i, 50) + shared[i:] + prose(i + 100, 20) for i in range(40)] + ["ab" * 300, "y" + "ab" * 200, shared[:100], shared[:99]]
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain_removal(rows)
    assert remove_repeated_passages(documents(spark, rows).limit(0)).count() == 0
