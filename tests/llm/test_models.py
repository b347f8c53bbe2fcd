"""Tokeniser round trips, mixture budgets, and accuracy of the trained judges on held-out rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from featurelake.llm.language import detect_languages, fit_trigrams, visible
from featurelake.llm.mixture import leaf_budgets, mix_sources, take_mixture
from featurelake.llm.queries import piece_model_path
from featurelake.llm.secrets import scan_secrets, secret_candidates
from featurelake.llm.sentencepiece import PieceModel, decode_texts, encode_texts, piece_model
from featurelake.llm.url_reputation import filter_urls
from tests.llm.rows import documents, prose, texts

needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokeniser files")


@needs_model
def test_ids_equal_those_of_the_model_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    found = decode_texts(encode_texts(documents(spark), piece_model_path()), piece_model_path()).collect()
    for row in found:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


@needs_model
def test_new_words_are_searched_from_where_they_differ(monkeypatch):
    """Made-up words with a long common beginning."""
    model, searched = PieceModel(piece_model_path()), []
    search = model._last_piece
    monkeypatch.setattr(model, "_last_piece", lambda *at: searched.append(at) or search(*at))
    words = [f"unbreakably{end}" for end in ("", "a", "b", "é", "st")]
    texts = [" ".join(words), "", words[0], "x" * 500]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    assert [np.frombuffer(ids, np.int32).tolist() for ids in model.encode_all(texts[:3])] == [library.encode(text) for text in texts[:3]]
    assert len(searched) == len("\u2581unbreakably") + len("abést")
    assert np.frombuffer(next(model.encode_all(texts[3:])), np.int32).tolist() == library.encode(texts[3])


@needs_model
def test_ids_leave_the_stream_before_the_text_ends():
    model, read = piece_model(piece_model_path()), []
    next(model.stream(char for char in "\u2581word" * 5000 if not read.append(char)))
    assert len(read) < 1000


def test_mixture_spends_the_budget_by_weight(spark):
    docs = documents(spark, [prose(i, 50) for i in range(900)])
    taken = mix_sources(docs.fillna("none", ["lang"]), ["lang"], {"en": 3.0}, share=0.3).collect()
    tokens = {lang: sum(r.n_tokens * r.epochs for r in taken if r.lang == lang) for lang in ("en", "fr", "none")}
    assert {lang: round(n / 2700) for lang, n in tokens.items()} == {"en": 3, "fr": 1, "none": 1}


def test_a_short_leaf_leaves_its_share_to_its_siblings_first(spark):
    rows = [("web", "en", 5)] + [("web", "fr", 50)] * 40 + [("books", "en", 50)] * 40
    docs = spark.createDataFrame([(i, prose(i, n), domain, lang) for i, (domain, lang, n) in enumerate(rows)], "doc_id long, text string, domain string, lang string")
    taken = mix_sources(docs, ["domain", "lang"], share=0.5, max_epochs=1).collect()
    spent = {d: sum(r.n_tokens for r in taken if r.domain == d) for d in ("web", "books")}
    assert abs(spent["web"] - spent["books"]) <= 100 and any(r.lang == "en" and r.domain == "web" for r in taken)


def water_levels(tree: dict, budget: float, weights: dict[str, float], path: str = "") -> dict[str, float]:
    """Budget of each leaf, poured out to siblings in small drops."""
    def capacity(node, name: str) -> float:
        if weights.get(name, 1.0) == 0:
            return 0.0
        return sum(capacity(child, f"{name}/{key}") for key, child in node.items()) if isinstance(node, dict) else node

    names = {key: f"{path}/{key}".strip("/") for key in tree}
    room, got = {key: capacity(tree[key], names[key]) for key in tree}, dict.fromkeys(tree, 0.0)
    while budget > 1e-6 and (thirsty := [key for key in tree if room[key] - got[key] > 1e-6]):
        total = sum(weights.get(names[key], 1.0) for key in thirsty)
        drop = min([budget / total, *((room[key] - got[key]) / weights.get(names[key], 1.0) for key in thirsty)])
        for key in thirsty:
            got[key] += drop * weights.get(names[key], 1.0)
        budget -= drop * total
    out = {}
    for key, node in tree.items():
        out |= water_levels(node, got[key], weights, names[key]) if isinstance(node, dict) else {names[key]: got[key]}
    return out


def test_leaf_budgets_equal_those_poured_out_drop_by_drop(spark):
    tree = {"web": {"en": 3200.0, "fr": 400.0, "de": 900.0}, "books": {"en": 2500.0, "fr": 50.0}, "code": {"en": 10.0}}
    leaves = [(domain, lang, int(n)) for domain, langs in tree.items() for lang, n in langs.items()]
    supply = spark.createDataFrame(leaves, "domain string, lang string, tokens long")
    for weights in ({}, {"web/en": 0.0}, {"web": 3.0, "books/fr": 5.0, "code": 0.0}):
        for budget in (100.0, 3600.0, 7000.0):
            found = {f"{r.domain}/{r.lang}": r.budget for r in leaf_budgets(supply, ["domain", "lang"], weights, budget, 1).collect()}
            wanted = {leaf: n for leaf, n in water_levels(tree, budget, weights).items() if n or leaf in found}
            assert found == pytest.approx(wanted, abs=0.01)


def test_visible_text_of_odd_pages():
    assert visible(b"<SCRIPT a>x < y</script >a<!-- > -->b<scripts>c<style>d</style>e<b") == b"a b c e <b"
    assert visible(b"a<!-- b > c<script> d") == b"a c d"
    start = time.monotonic()
    for piece in (b"<!--", b"<script>", b"<", b"</script ", b"<!-- >"):
        visible(piece * (10_000_000 // len(piece)))
    assert time.monotonic() - start < 60


def test_mixture_rows_keep_their_columns(spark):
    docs = documents(spark)
    taken = take_mixture(docs.union(docs), [docs["lang"], docs["source"]], share=1.0)
    assert taken.columns == docs.columns
    assert {r.doc_id for r in taken.collect()} <= set(range(3, len(texts())))
    assert take_mixture(docs.limit(0), [docs["lang"]]).count() == 0


def test_languages_of_unseen_pages(spark):
    rng = random.Random(2)
    roots = {"aa": ["kalo", "miru", "seto", "nabi"], "bb": ["grunt", "schlep", "kvarn", "stolp"]}

    def text(lang: str, n: int) -> str:
        return " ".join(rng.choice(roots[lang]) + rng.choice(roots[lang])[:2] for _ in range(n))

    labelled = spark.createDataFrame([(text(lang, 40), lang) for lang in roots for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://{lang}{i % 4}.example.org/{i}", f"<html lang='{lang}'><p>{text(lang, 15)}</p></html>") for i, lang in enumerate(list(roots) * 50)]
    odd = [(100, None, None), (101, "", ""), (102, "http://aa1.example.org/", "<html></html>"), (None, "x", "<p>")]
    table = spark.createDataFrame(pages + odd, "page_id long, url string, html string")
    found = {r.page_id: r for r in detect_languages(table, labelled).collect()}
    assert len(found) == 104 and all(found[i].language == ["aa", "bb"][i % 2] for i in range(100))
    assert found[102].language == "aa"
    assert detect_languages(table.limit(0), labelled).count() == 0
    assert {r.language for r in detect_languages(table, labelled.limit(0)).collect()} == {None}


def test_rare_languages_are_known_and_copies_count_once(spark):
    rows = [(prose(i, 20), "aa") for i in range(300)] + [("kvarn stolp grunt", "bb"), ("", "cc")]
    langs, model = fit_trigrams(spark.createDataFrame(rows, "text string, lang string"), rows=5)
    again, same = fit_trigrams(spark.createDataFrame(rows + rows[-2:] * 50, "text string, lang string"), rows=5)
    assert langs == again == ["aa", "bb", "cc"] and (model == same).all()


def test_secrets_of_unseen_documents(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    secrets = ["".join(rng.choices(letters, k=32)) for _ in range(200)]  # made up for the test
    paths = ["/".join(f"folder{rng.randrange(9)}" for _ in range(4)) for _ in range(200)]
    rows = [f"the api_key = {s} is set" for s in secrets] + [f"see the file {p} for more" for p in paths]
    labels = spark.createDataFrame([(s, True) for s in secrets[:100]] + [(p, False) for p in paths[:100]] + [(None, True)], "candidate string, is_secret boolean")
    found = {r.candidate: r.is_secret for r in scan_secrets(documents(spark, rows + texts()), labels).collect()}
    right = [found[s] for s in secrets[100:]] + [not found[p] for p in paths[100:] if p not in paths[:100]]
    assert sum(right) >= 0.95 * len(right)
    assert scan_secrets(documents(spark, [None, ""]), labels).count() == 0


def test_secrets_are_found_without_labels_named_or_not(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    forms = ["API_KEY={}", '{{"api_key":"{}"}}', "we saw {} there", 'token = "{}"']
    keys = ["".join(rng.choices(letters if i % 2 else "0123456789abcdef", k=40)) for i in range(80)]  # made up for the test
    rows = [f"{prose(i, 20)} " + forms[i // 2 % 4].format(key) for i, key in enumerate(keys)]
    paths = [f"/report/{'/'.join(rng.choices(['folder', 'index', 'minutes', 'summary'], k=3))}/page" for _ in range(80)]
    found = {r.candidate: r.is_secret for r in scan_secrets(documents(spark, rows + [f"see {path} {i}" for i, path in enumerate(paths)])).collect()}
    assert sum(found[key] for key in keys) >= 76
    assert sum(found[path] for path in set(paths)) <= 0.05 * len(set(paths))


def test_every_long_token_of_a_word_is_a_candidate(spark):
    a, b, c = "4f9a" * 8, "Zx81" * 6, "q7Lm" * 5 + "=="  # made up for the test
    rows = [f'{{"id":"{a}","secret":"{b}"}}', f"{a}:{b},{c}", f"http://h.example.org?id={a}&token={b}"]
    found = secret_candidates(documents(spark, rows)).orderBy("doc_id", "token_at").collect()
    assert [(r.doc_id, r.candidate) for r in found if "example" not in r.candidate] == [(0, a), (0, b), (1, a), (1, b), (1, c), (2, a), (2, b)]
    assert found[1].before.endswith('"secret":"') and len({(r.doc_id, r.word_at, r.token_at) for r in found}) == len(found)


def test_urls_follow_rules_and_then_the_reputation_of_their_host(spark):
    rows = [("HTTP://A.Example.ORG/es/1?q", 0), ("x://example.org/en/12#a", 0), ("x://example.org/de", 0), ("x://b.com/de/", 0),
            ("x://com/fr/x/://y", 1), ("x://notexample.org", 0), ("nothing", None), (None, None), ("x://?a", None), ("x://h.net\n/p", None)]
    rows += [("http://bad.net/x", 1)] * 60 + [("http://good.net/x", 0)] * 60 + [("http://bad.net/new", None)]
    pages = spark.createDataFrame([(i, url, bad, "x") for i, (url, bad) in enumerate(rows)], "page_id long, url string, bad long, host string")
    found = sorted(filter_urls(pages).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule) for r in found[:10]] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/de", "org/"),
        ("b.com", "/de/", "com/de/"), ("com", "/fr/x/://y", "com/fr/"), ("notexample.org", "", None), ("", "", None), ("", "", None), ("", "", None),
        ("h.net\n", "/p", None)]
    assert [r.verdict for r in found[:5]] == ["block", "block", "allow", "block", "allow"]
    assert {r.verdict for r in found[10:70]} == {"block"} == {found[-1].verdict} and {r.verdict for r in found[70:130]} == {"allow"}
    assert filter_urls(pages.limit(0)).count() == 0


@needs_model
def test_every_stage_takes_odd_and_empty_tables(spark):
    docs = documents(spark, texts() + [prose(i, 120) for i in range(30, 60)]).select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, "")
        assert made.count() > 0, name
        assert name == "tokens" or made.columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
