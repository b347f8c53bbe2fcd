"""History profiles on small made-up rows, and the estimates against exact counts."""

from __future__ import annotations

import os

import duckdb
import pytest

from featurelake.operators import profile
from featurelake.plans import queries as q
from featurelake.plans import refine
from tests.rows import bronze, feature


def test_city_variants_by_unicode_form_case_and_space(spark):
    # Made-up city spellings: composed, decomposed, padded and differently cased.
    decomposed = "Joruño"  # 'ñ' written as n + combining tilde
    composed = "Joruño"
    rows = [feature(City=composed), feature(City=decomposed), feature(City=" joruÑo\t"), feature(City="Other"),
            feature(ChapterID="B", City=composed)]
    got = sorted((r.chapter_id, r.normalized, r.city, r.rows) for r in profile.city_spelling_variants(refine.flattened(bronze(spark, rows))).collect())
    assert got == sorted([("A", "joruño", composed, 1), ("A", "joruño", decomposed, 1), ("A", "joruño", " joruÑo\t", 1)])


def test_key_variants_split_one_chapter(spark):
    rows = [feature(ChapterID="chp-1"), feature(ChapterID="CHP-1 "), feature(ChapterID="CHP-1"), feature(ChapterID="CHP-1"), feature(ChapterID="CHP-2")]
    got = sorted(tuple(r) for r in profile.key_variants(refine.flattened(bronze(spark, rows))).collect())
    assert got == [("CHP-1", "CHP-1", 2), ("CHP-1", "CHP-1 ", 1), ("CHP-1", "chp-1", 1)]


def test_object_id_conflicts_find_placeholder_keys(spark):
    rows = [feature(OBJECTID=1, ChapterID="P"), feature(OBJECTID=2, ChapterID="P"), feature(OBJECTID=3, ChapterID="C"), feature(OBJECTID=3, ChapterID="D")]
    got = sorted(tuple(r) for r in profile.object_id_conflicts(refine.flattened(bronze(spark, rows))).collect())
    assert got == [("key_many_objects", "P", 2, 2), ("object_many_keys", "3", 2, 2)]


def test_change_log_lists_changed_columns_in_order(spark):
    rows = [(feature(City="Old"), 1), (feature(City="New", University_Chapter="Beta"), 2), (feature(City="New", University_Chapter="Beta"), 3)]
    got = [(r.run_id, r.changed) for r in profile.change_log(refine.in_scope(bronze(spark, rows))).collect()]
    assert got == [("run-02", ["chapter_name", "city"])]


def test_duplicate_landings_pair_equal_sets_only(spark):
    a = bronze(spark, [feature(), feature(ChapterID="B")], day=1, run="r1")
    b = bronze(spark, [feature(ChapterID="B"), feature(), feature()], day=2, run="r2")
    c = bronze(spark, [feature()], day=3, run="r3")
    pairs = [(r.first_run, r.second_run, r.payloads) for r in profile.duplicate_landings(a.unionByName(b).unionByName(c)).collect()]
    assert pairs == [("r1", "r2", 2)]


def _exact(path: str, sql: str) -> dict:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bronze_features AS SELECT * FROM read_parquet('{path}/bronze_features.parquet')")
    from featurelake.plans.reference_sql import FLAT_CTE

    return dict(con.execute(f"WITH {FLAT_CTE} {sql}").fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    by_state = _exact(path, "SELECT state_code, count(DISTINCT chapter_id) FROM scoped GROUP BY 1")
    got = {r[0]: r[1] for r in q.approx_distinct_chapters_by_state(spark, path).collect()}
    assert set(got) == set(by_state)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in by_state.items())
    by_run = _exact(path, "SELECT run_id, count(DISTINCT chapter_id) FROM flat GROUP BY 1")
    got = {r[0]: r[1] for r in q.approx_distinct_chapters_by_run(spark, path).collect()}
    assert set(got) == set(by_run)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in by_run.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    lengths: dict[str, list[int]] = {}
    for url, n in con.execute(f"SELECT source_url, length(raw_payload) FROM read_parquet('{path}/bronze_features.parquet')").fetchall():
        lengths.setdefault(url, []).append(n)
    for r in q.approx_payload_length_quantiles(spark, path).collect():
        values = sorted(lengths[r.source_url])
        assert r.rows == len(values)
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(k - qv * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_double_text_is_shortest_round_trip(spark):
    from featurelake.functions.text import double_text

    values = [(-2.933529691075086,), (100.0,), (1e-05,), (float("nan"),), (None,), (-0.0,), (0.1 + 0.2,)]
    df = spark.createDataFrame(values, "v double")
    got = [r[0] for r in df.select(double_text(df.v)).collect()]
    assert got == ["-2.933529691075086", "100.0", "1e-05", "nan", None, "-0.0", "0.30000000000000004"]
