"""The one-pass replay against a literal step-by-step replay in DuckDB."""

from __future__ import annotations

import os

import pytest

from featurelake.plans import queries as q
from featurelake.plans import reference_sql as sql
from tests.compare import _norm, duck, rows_of_spark


def _step_by_step(folder: str) -> list[tuple]:
    con = duck(folder)
    con.execute("CREATE TABLE gold AS SELECT * FROM published_chapters")
    dates = [r[0] for r in con.execute("SELECT DISTINCT ingest_date FROM bronze_features ORDER BY 1").fetchall()]
    step = sql.FLAT_CTE.replace("FROM bronze_features", "FROM bronze_step")
    for d in dates:
        con.execute("CREATE OR REPLACE TEMP TABLE bronze_step AS SELECT * FROM bronze_features WHERE ingest_date <= ?", [d])
        src = con.execute(
            f"WITH {step} SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, state_code, dq_warnings, dq_status FROM source"
        ).fetchall()
        con.execute("CREATE OR REPLACE TEMP TABLE src (chapter_id VARCHAR, chapter_name VARCHAR, city VARCHAR, state VARCHAR, "
                    "lon_lat_ratio DOUBLE, state_code VARCHAR, dq_warnings VARCHAR, dq_status VARCHAR)")
        if src:
            con.executemany("INSERT INTO src VALUES (?, ?, ?, ?, ?, ?, ?, ?)", src)
        con.execute(
            """CREATE OR REPLACE TABLE gold AS
               SELECT * FROM gold WHERE chapter_id NOT IN (SELECT chapter_id FROM src)
               UNION ALL
               SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, CAST(? AS TIMESTAMPTZ),
                      state_code, dq_warnings, dq_status FROM src""",
            [d],
        )
    return [tuple(_norm(x) for x in r) for r in con.execute("SELECT * FROM gold").fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_step_by_step(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = sorted(rows_of_spark(q.gold_replay_by_run(spark, path)), key=repr)
    assert got == sorted(_step_by_step(path), key=repr)
