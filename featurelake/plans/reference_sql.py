"""Reference SQL for the ready-made queries, written for DuckDB over the same tables.

Each constant states, independently of the Spark plan, what one query in ``queries``
returns; the tests run both and compare.  Tables are views under their own names
(``bronze_features``, ``feature_pages``, ``published_chapters``, ``scope_states``).
The shared common table expressions below spell out flattening, scope, deduplication and
the rules once.  DuckDB keeps the first of two repeated JSON keys where the feed's rule
is the last, so attribute values are looked up in the key/value list and the last match
is taken.
"""

from __future__ import annotations

# The fixed run of the ready-made queries: its ID and clock (UTC).
RUN_ID = "00000000-0000-4000-8000-000000000001"
RUN_AT = "2027-01-01 00:00:00+00"


def _last(kv: str, name: str) -> str:
    return f"json_extract_string(list_last(list_filter({kv}, lambda e: e[1] = '{name}'))[2], '$')"


FLAT_CTE = f"""
flat_src AS (
  SELECT raw_payload, source_url, run_id, ingest_date, source_name,
         CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'
              THEN CAST(raw_payload AS JSON) END AS j
  FROM bronze_features
),
flat_kv AS (
  SELECT *,
    CASE WHEN json_type(j, '$.attributes') = 'OBJECT'
         THEN list_zip(json_keys(j, '$.attributes'), json_extract(j, '$.attributes.*')) END AS attrs,
    CASE WHEN json_type(j, '$.geometry') = 'OBJECT'
         THEN list_zip(json_keys(j, '$.geometry'), json_extract(j, '$.geometry.*')) END AS geo
  FROM flat_src
),
flat AS (
  SELECT raw_payload, source_url, run_id, ingest_date, source_name,
    {_last('attrs', 'ChapterID')} AS chapter_id,
    {_last('attrs', 'University_Chapter')} AS chapter_name,
    {_last('attrs', 'City')} AS city,
    {_last('attrs', 'State')} AS state,
    {_last('attrs', 'OBJECTID')} AS source_object_id,
    TRY_CAST({_last('geo', 'x')} AS DOUBLE) AS longitude,
    TRY_CAST({_last('geo', 'y')} AS DOUBLE) AS latitude,
    j IS NOT NULL AS is_object
  FROM flat_kv
),
coded AS (
  SELECT *, CASE upper(state)
      WHEN 'CA' THEN 'CA' WHEN 'CALIFORNIA' THEN 'CA'
      WHEN 'OR' THEN 'OR' WHEN 'OREGON' THEN 'OR'
      WHEN 'WA' THEN 'WA' WHEN 'WASHINGTON' THEN 'WA' END AS state_code
  FROM flat
),
scoped AS (SELECT * FROM coded WHERE state_code IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chapter_id
                                 ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC) AS rn
    FROM scoped) WHERE rn = 1
),
tagged AS (
  SELECT raw_payload, source_url, run_id, ingest_date, source_name, chapter_id, chapter_name,
         city, state, source_object_id, longitude, latitude, state_code, dq_fail, dq_warnings,
         CASE WHEN dq_fail <> '' THEN 'QUARANTINED' WHEN dq_warnings <> '' THEN 'WARNING'
              ELSE 'OK' END AS dq_status
  FROM (
    SELECT *,
      concat_ws('; ',
        CASE WHEN chapter_id IS NULL OR chapter_id = '' THEN 'FAIL: chapter_id missing' END,
        CASE WHEN longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)
                  OR longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90
             THEN 'FAIL: INVALID_COORDINATES' END) AS dq_fail,
      concat_ws('; ',
        CASE WHEN chapter_name IS NULL OR chapter_name = '' THEN 'MISSING_OR_UNKNOWN_CHAPTER_NAME' END,
        CASE WHEN state IS NULL THEN 'MISSING_OR_UNKNOWN_STATE' END,
        CASE WHEN city IS NULL OR city = '' OR upper(city) = 'UNKNOWN' THEN 'MISSING_OR_UNKNOWN_CITY' END)
        AS dq_warnings
    FROM latest)
),
accepted AS (SELECT * FROM tagged WHERE dq_status <> 'QUARANTINED'),
source AS (
  SELECT chapter_id, chapter_name, city, state,
         longitude / NULLIF(latitude, 0) AS lon_lat_ratio,
         TIMESTAMPTZ '{RUN_AT}' AS lastloaddate, state_code, dq_warnings, dq_status
  FROM accepted
),
gold_after AS (
  SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, lastloaddate, state_code,
         dq_warnings, dq_status
  FROM published_chapters WHERE chapter_id NOT IN (SELECT chapter_id FROM source)
  UNION ALL SELECT * FROM source
)
"""


def _with(body: str) -> str:
    return f"WITH {FLAT_CTE}\n{body}"


FLAT_COLS = (
    "raw_payload, source_url, run_id, ingest_date, source_name, chapter_id, chapter_name, city, "
    "state, source_object_id, longitude, latitude"
)

READ_BRONZE_HISTORY_SQL = "SELECT raw_payload, source_url, run_id, ingest_date, source_name FROM bronze_features"

BRONZE_PREVIEW_SQL = (
    "SELECT raw_payload, source_url, run_id, ingest_date, source_name FROM bronze_features "
    "ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC LIMIT 5"
)

EXACT_DUPLICATE_ROWS_SQL = """
SELECT raw_payload, source_url, run_id, ingest_date, source_name, count(*) AS copies
FROM bronze_features GROUP BY ALL HAVING count(*) > 1
"""

FLATTENED_FEATURES_SQL = _with(f"SELECT {FLAT_COLS} FROM flat")

STATE_CANONICAL_CODES_SQL = _with("SELECT state, state_code, count(*) AS rows FROM coded GROUP BY ALL")

SCOPE_DROP_REPORT_SQL = _with("""
SELECT reason, state, count(*) AS rows FROM (
  SELECT CASE WHEN NOT is_object THEN 'unparsed' WHEN state IS NULL THEN 'state_missing'
              ELSE 'out_of_scope' END AS reason,
         CASE WHEN is_object AND state IS NOT NULL THEN state END AS state
  FROM coded WHERE state_code IS NULL) GROUP BY ALL
""")

LATEST_PER_CHAPTER_SQL = _with(f"SELECT {FLAT_COLS}, state_code FROM latest")

TAGGED_CHAPTERS_SQL = _with("SELECT * FROM tagged")

PUBLISHABLE_CHAPTERS_SQL = _with("SELECT * FROM accepted")

QUALITY_SUMMARY_SQL = _with("""
SELECT count(*) AS rows_in,
       CAST(coalesce(sum(CASE WHEN dq_status = 'QUARANTINED' THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_quarantined,
       CAST(coalesce(sum(CASE WHEN dq_status = 'WARNING' THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_warned,
       CAST(coalesce(sum(CASE WHEN dq_status = 'OK' THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_ok
FROM tagged
""")

STATUS_HISTOGRAM_SQL = _with('SELECT dq_status, count(*) AS "count" FROM tagged GROUP BY ALL ORDER BY dq_status')

STATE_VOLUMES_SQL = _with("SELECT state_code, count(*) AS rows FROM accepted GROUP BY ALL")

STATE_VOLUME_VERDICTS_SQL = _with("""
SELECT s.state_code, coalesce(v.rows, 0) AS rows,
  CASE WHEN s.required AND coalesce(v.rows, 0) > 0 THEN 'OK'
       WHEN s.required THEN 'FAIL — ' || s.state_code || ' missing when historically present'
       WHEN coalesce(v.rows, 0) > 0 THEN 'OK (' || CAST(v.rows AS VARCHAR) || ' rows)'
       ELSE 'OK (zero is acceptable)' END AS verdict
FROM scope_states s
LEFT JOIN (SELECT state_code, count(*) AS rows FROM accepted GROUP BY ALL) v USING (state_code)
""")

DQ_REASON_COUNTS_SQL = _with("""
SELECT severity, reason, count(*) AS rows FROM (
  SELECT 'FAIL' AS severity, unnest(string_split(dq_fail, '; ')) AS reason FROM tagged
  UNION ALL
  SELECT 'WARNING', unnest(string_split(dq_warnings, '; ')) FROM tagged)
WHERE reason <> '' GROUP BY ALL
""")

NULL_KEY_COLLAPSE_SQL = _with("""
SELECT k.key_kind, coalesce(a.rows_before, 0) AS rows_before, coalesce(a.runs, 0) AS runs,
       CASE WHEN coalesce(a.rows_before, 0) > 0 THEN 1 ELSE 0 END AS rows_after
FROM (VALUES ('null'), ('empty')) k(key_kind)
LEFT JOIN (
  SELECT CASE WHEN chapter_id IS NULL THEN 'null' ELSE 'empty' END AS key_kind,
         count(*) AS rows_before, count(DISTINCT run_id) AS runs
  FROM scoped WHERE chapter_id IS NULL OR chapter_id = '' GROUP BY ALL) a USING (key_kind)
""")

RUN_INVENTORY_SQL = _with("""
SELECT run_id, min(ingest_date) AS ingest_date, min(source_url) AS source_url, count(*) AS rows,
       count(DISTINCT raw_payload) AS distinct_payloads,
       CAST(sum(CASE WHEN is_object THEN 0 ELSE 1 END) AS BIGINT) AS unparsed,
       CAST(sum(CASE WHEN state_code IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS in_scope,
       count(DISTINCT CASE WHEN state_code IS NOT NULL THEN chapter_id END) AS distinct_chapters
FROM coded GROUP BY run_id
""")

PAYLOAD_PARSE_FAILURES_SQL = _with("""
SELECT run_id, ingest_date, raw_payload,
       CASE WHEN raw_payload = '' THEN 'empty' WHEN json_valid(raw_payload) THEN 'not_object'
            ELSE 'malformed' END AS kind
FROM coded WHERE NOT is_object
""")

CHAPTER_VERSION_HISTORY_SQL = _with("""
SELECT chapter_id, chapter_name, city, state_code, longitude, latitude,
       min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
       count(DISTINCT run_id) AS runs, count(*) AS rows
FROM scoped WHERE chapter_id IS NOT NULL AND chapter_id <> '' GROUP BY ALL
""")

CHAPTER_PRESENCE_SQL = _with("""
SELECT s.chapter_id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
       count(DISTINCT run_id) AS runs, count(*) AS rows,
       s.chapter_id IN (SELECT chapter_id FROM published_chapters) AS in_gold
FROM scoped s WHERE s.chapter_id IS NOT NULL AND s.chapter_id <> '' GROUP BY s.chapter_id
""")

CHAPTER_CHANGE_LOG_SQL = _with("""
, one AS (
  SELECT * FROM (
    SELECT chapter_id, run_id, ingest_date, chapter_name, city, state_code, longitude, latitude,
           row_number() OVER (PARTITION BY chapter_id, run_id ORDER BY raw_payload DESC) AS rn
    FROM scoped WHERE chapter_id IS NOT NULL AND chapter_id <> '') WHERE rn = 1
), pairs AS (
  SELECT *,
    lag(chapter_name) OVER w AS p_name, lag(city) OVER w AS p_city, lag(state_code) OVER w AS p_code,
    lag(longitude) OVER w AS p_lon, lag(latitude) OVER w AS p_lat,
    row_number() OVER w AS n
  FROM one WINDOW w AS (PARTITION BY chapter_id ORDER BY ingest_date, run_id)
), diffs AS (
  SELECT chapter_id, run_id, ingest_date,
    list_filter([
      CASE WHEN chapter_name IS DISTINCT FROM p_name THEN 'chapter_name' END,
      CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
      CASE WHEN state_code IS DISTINCT FROM p_code THEN 'state_code' END,
      CASE WHEN longitude IS DISTINCT FROM p_lon THEN 'longitude' END,
      CASE WHEN latitude IS DISTINCT FROM p_lat THEN 'latitude' END], lambda x: x IS NOT NULL) AS changed
  FROM pairs WHERE n > 1
)
SELECT * FROM diffs WHERE len(changed) > 0
""")

KEY_VARIANTS_SQL = _with("""
SELECT normalized, chapter_id, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS n FROM (
    SELECT chapter_id, upper(regexp_replace(chapter_id, '^\\s+|\\s+$', '', 'g')) AS normalized,
           count(*) AS rows
    FROM flat WHERE chapter_id IS NOT NULL GROUP BY chapter_id)) WHERE n > 1
""")

OBJECT_ID_CONFLICTS_SQL = _with("""
, pairs AS (
  SELECT source_object_id, chapter_id, count(*) AS n FROM flat
  WHERE source_object_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY ALL)
SELECT 'object_many_keys' AS kind, source_object_id AS value, count(*) AS linked, sum(n) AS rows
FROM pairs GROUP BY source_object_id HAVING count(*) > 1
UNION ALL
SELECT 'key_many_objects', chapter_id, count(*), sum(n) FROM pairs GROUP BY chapter_id HAVING count(*) > 1
""")

MOVED_OUT_OF_SCOPE_SQL = _with("""
, newest AS (
  SELECT * FROM (
    SELECT chapter_id, state, state_code, ingest_date,
           row_number() OVER (PARTITION BY chapter_id ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC) AS rn
    FROM coded WHERE is_object AND chapter_id IS NOT NULL) WHERE rn = 1)
SELECT n.chapter_id, n.state AS latest_state, n.ingest_date AS latest_ingest_date,
       l.ingest_date AS kept_ingest_date
FROM newest n JOIN latest l ON l.chapter_id = n.chapter_id
WHERE n.state_code IS NULL
""")

HIDDEN_VALID_VERSIONS_SQL = _with("""
SELECT t.chapter_id, t.ingest_date AS winner_ingest_date, t.dq_fail AS winner_fail,
       max(s.ingest_date) AS latest_valid_ingest_date
FROM tagged t JOIN scoped s ON s.chapter_id = t.chapter_id
WHERE t.dq_status = 'QUARANTINED' AND t.chapter_id <> ''
  AND s.longitude BETWEEN -180 AND 180 AND s.latitude BETWEEN -90 AND 90
  AND NOT isnan(s.longitude) AND NOT isnan(s.latitude)
GROUP BY ALL
""")

DUPLICATE_LANDINGS_SQL = """
WITH sets AS (
  SELECT run_id, list_sort(list(DISTINCT raw_payload)) AS payload_set, min(ingest_date) AS d
  FROM bronze_features GROUP BY run_id)
SELECT a.run_id AS first_run, b.run_id AS second_run, a.d AS first_ingest_date,
       b.d AS second_ingest_date, CAST(len(a.payload_set) AS BIGINT) AS payloads
FROM sets a JOIN sets b ON a.payload_set = b.payload_set
WHERE len(a.payload_set) > 0 AND (a.d < b.d OR (a.d = b.d AND a.run_id < b.run_id))
"""

GOLD_PROJECTION_SQL = _with("SELECT * FROM source")

GOLD_UPSERT_SQL = _with("SELECT * FROM gold_after")

UPSERT_ACTIONS_SQL = _with("""
SELECT coalesce(t.chapter_id, s.chapter_id) AS chapter_id,
       CASE WHEN t.chapter_id IS NOT NULL AND s.chapter_id IS NOT NULL THEN 'updated'
            WHEN s.chapter_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS action
FROM published_chapters t FULL OUTER JOIN source s ON t.chapter_id = s.chapter_id
""")

UPSERT_CHANGE_COUNTS_SQL = _with("""
SELECT (SELECT count(*) FROM published_chapters) AS gold_before,
  (SELECT count(*) FROM published_chapters WHERE chapter_id IN (SELECT chapter_id FROM source)) AS updated,
  (SELECT count(*) FROM source WHERE chapter_id NOT IN (SELECT chapter_id FROM published_chapters)) AS inserted,
  (SELECT count(*) FROM published_chapters WHERE chapter_id NOT IN (SELECT chapter_id FROM source)) AS kept,
  (SELECT count(*) FROM gold_after) AS gold_after
""")

STALE_GOLD_ROWS_SQL = _with("""
SELECT g.chapter_id, g.chapter_name, g.lastloaddate, t.dq_fail
FROM published_chapters g JOIN tagged t ON t.chapter_id = g.chapter_id
WHERE t.dq_status = 'QUARANTINED'
""")

GOLD_ORPHANS_SQL = _with("""
SELECT chapter_id, state_code, lastloaddate FROM published_chapters
WHERE chapter_id NOT IN (SELECT chapter_id FROM flat WHERE chapter_id IS NOT NULL)
""")

PUBLISHED_COUNTS_BY_STATE_SQL = """
SELECT state_code, dq_status, count(*) AS chapters, count(lon_lat_ratio) AS with_ratio,
       max(lastloaddate) AS latest_load
FROM published_chapters GROUP BY ALL
"""

CONSUMER_VIEW_SQL = """
SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, lastloaddate, state_code
FROM published_chapters
"""

PUBLISH_SILVER_TO_GOLD_SQL = _with("""
SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, lastloaddate, state_code FROM gold_after
""")

REFINE_BRONZE_TO_SILVER_SQL = _with(f"""
SELECT {FLAT_COLS}, TIMESTAMPTZ '{RUN_AT}' AS lastloaddate, '{RUN_ID}' AS ingest_run_id,
       state_code, dq_fail, dq_warnings, dq_status
FROM accepted
""")

QUARANTINE_SNAPSHOT_SQL = _with(f"""
SELECT '{RUN_ID}' AS ingest_run_id, chapter_id, chapter_name, city, state, state_code,
       source_object_id, longitude, latitude, dq_fail, dq_warnings, dq_status,
       TIMESTAMPTZ '{RUN_AT}' AS lastloaddate, raw_payload
FROM tagged WHERE dq_status = 'QUARANTINED'
""")

LAYER_COUNTS_SQL = _with("""
SELECT 'bronze' AS layer, (SELECT count(*) FROM bronze_features) AS rows
UNION ALL SELECT 'accepted', (SELECT count(*) FROM accepted)
UNION ALL SELECT 'quarantined', (SELECT count(*) FROM tagged WHERE dq_status = 'QUARANTINED')
UNION ALL SELECT 'view', (SELECT count(*) FROM gold_after)
""")

STATE_VOLUME_BY_RUN_SQL = _with("""
, runs AS (SELECT run_id, min(ingest_date) AS ingest_date FROM bronze_features GROUP BY run_id),
counts AS (SELECT run_id, state_code, count(*) AS rows FROM scoped GROUP BY ALL),
grid AS (
  SELECT r.run_id, r.ingest_date, s.state_code, s.required, coalesce(c.rows, 0) AS rows
  FROM runs r CROSS JOIN scope_states s
  LEFT JOIN counts c ON c.run_id = r.run_id AND c.state_code = s.state_code)
SELECT g.run_id, g.ingest_date, g.state_code, g.rows,
  g.required AND g.rows = 0 AND EXISTS (
    SELECT 1 FROM grid e WHERE e.state_code = g.state_code AND e.rows > 0 AND e.ingest_date < g.ingest_date)
    AS missing_after_present
FROM grid g
""")


# The later clock and second run of the repeated merge and refresh.
RERUN_AT = "2027-01-02 00:00:00+00"
SECOND_RUN_ID = "00000000-0000-4000-8000-000000000002"

GOLD_MERGE_RERUN_SQL = GOLD_UPSERT_SQL.replace(RUN_AT, RERUN_AT)

QUARANTINE_REFRESH_SQL = QUARANTINE_SNAPSHOT_SQL.replace(RUN_AT, RERUN_AT).replace(RUN_ID, SECOND_RUN_ID)

# Leading and trailing white space: ASCII white space plus Unicode separators and NEL.
_WS = r"[\s\v\x{85}\p{Z}]"

CITY_SPELLING_VARIANTS_SQL = _with(f"""
SELECT chapter_id, normalized, city, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY chapter_id, normalized) AS n FROM (
    SELECT chapter_id, city,
           lower(regexp_replace(nfc_normalize(city), '^{_WS}+|{_WS}+$', '', 'g')) AS normalized,
           count(*) AS rows
    FROM flat WHERE chapter_id IS NOT NULL AND chapter_id <> '' AND city IS NOT NULL
    GROUP BY chapter_id, city)) WHERE n > 1
""")

ATTRIBUTE_KEY_DRIFT_SQL = """
WITH a AS (
  SELECT ingest_date, CAST(raw_payload AS JSON) AS j FROM bronze_features
  WHERE json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'
    AND json_type(raw_payload, '$.attributes') = 'OBJECT'
), kv AS (
  SELECT ingest_date, list_zip(json_keys(j, '$.attributes'), json_extract(j, '$.attributes.*')) AS z,
         list_distinct(json_keys(j, '$.attributes')) AS names
  FROM a
), per_name AS (
  SELECT ingest_date, z, unnest(names) AS attribute FROM kv
)
SELECT attribute, count(*) AS rows,
       CAST(sum(CASE WHEN CAST(list_last(list_filter(z, lambda e: e[1] = attribute))[2] AS VARCHAR) = 'null'
                     THEN 1 ELSE 0 END) AS BIGINT) AS null_rows,
       min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM per_name GROUP BY attribute
"""

GOLD_VALUE_CHANGES_SQL = _with("""
, pairs AS (
  SELECT t.chapter_id,
         t.chapter_name AS t1, s.chapter_name AS s1, t.city AS t2, s.city AS s2,
         t.state AS t3, s.state AS s3, t.lon_lat_ratio AS t4, s.lon_lat_ratio AS s4,
         t.state_code AS t5, s.state_code AS s5, t.dq_warnings AS t6, s.dq_warnings AS s6,
         t.dq_status AS t7, s.dq_status AS s7
  FROM published_chapters t JOIN source s ON s.chapter_id = t.chapter_id)
SELECT chapter_id, 'chapter_name' AS column_name, t1 AS old_value, s1 AS new_value FROM pairs WHERE t1 IS DISTINCT FROM s1
UNION ALL SELECT chapter_id, 'city', t2, s2 FROM pairs WHERE t2 IS DISTINCT FROM s2
UNION ALL SELECT chapter_id, 'state', t3, s3 FROM pairs WHERE t3 IS DISTINCT FROM s3
UNION ALL SELECT chapter_id, 'lon_lat_ratio', CAST(t4 AS VARCHAR), CAST(s4 AS VARCHAR) FROM pairs WHERE t4 IS DISTINCT FROM s4
UNION ALL SELECT chapter_id, 'state_code', t5, s5 FROM pairs WHERE t5 IS DISTINCT FROM s5
UNION ALL SELECT chapter_id, 'dq_warnings', t6, s6 FROM pairs WHERE t6 IS DISTINCT FROM s6
UNION ALL SELECT chapter_id, 'dq_status', t7, s7 FROM pairs WHERE t7 IS DISTINCT FROM s7
""")

PUBLISH_CHANGE_FEED_SQL = _with("""
SELECT s.chapter_id,
       CASE WHEN t.chapter_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       CASE WHEN t.chapter_id IS NULL
            THEN ['chapter_name', 'city', 'state', 'lon_lat_ratio', 'state_code', 'dq_warnings', 'dq_status']
            ELSE list_filter([
              CASE WHEN t.chapter_name IS DISTINCT FROM s.chapter_name THEN 'chapter_name' END,
              CASE WHEN t.city IS DISTINCT FROM s.city THEN 'city' END,
              CASE WHEN t.state IS DISTINCT FROM s.state THEN 'state' END,
              CASE WHEN t.lon_lat_ratio IS DISTINCT FROM s.lon_lat_ratio THEN 'lon_lat_ratio' END,
              CASE WHEN t.state_code IS DISTINCT FROM s.state_code THEN 'state_code' END,
              CASE WHEN t.dq_warnings IS DISTINCT FROM s.dq_warnings THEN 'dq_warnings' END,
              CASE WHEN t.dq_status IS DISTINCT FROM s.dq_status THEN 'dq_status' END], lambda x: x IS NOT NULL)
       END AS changed
FROM source s LEFT JOIN published_chapters t ON t.chapter_id = s.chapter_id
""")

QUARANTINE_AGE_SQL = _with("""
, day_best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chapter_id, ingest_date
                                 ORDER BY run_id DESC, raw_payload DESC) AS rn
    FROM scoped WHERE chapter_id IS NOT NULL AND chapter_id <> '') WHERE rn = 1
), day_status AS (
  SELECT chapter_id, ingest_date,
    CASE WHEN longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)
              OR longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90
         THEN 'FAIL: INVALID_COORDINATES' ELSE '' END AS dq_fail
  FROM day_best
), per_key AS (
  SELECT chapter_id, arg_max(dq_fail, ingest_date) AS dq_fail,
         max(CASE WHEN dq_fail = '' THEN ingest_date END) AS last_accepted
  FROM day_status GROUP BY chapter_id
)
SELECT p.chapter_id, min(d.ingest_date) AS quarantined_since, count(*) AS versions_quarantined,
       p.last_accepted AS last_accepted_ingest_date, p.dq_fail
FROM per_key p JOIN day_status d ON d.chapter_id = p.chapter_id
WHERE p.dq_fail <> '' AND (p.last_accepted IS NULL OR d.ingest_date > p.last_accepted)
GROUP BY p.chapter_id, p.last_accepted, p.dq_fail
""")

STATE_DRIFT_BY_KEY_SQL = _with("""
, one AS (
  SELECT * FROM (
    SELECT chapter_id, run_id, ingest_date, state_code,
           row_number() OVER (PARTITION BY chapter_id, run_id ORDER BY raw_payload DESC) AS rn
    FROM scoped WHERE chapter_id IS NOT NULL AND chapter_id <> '') WHERE rn = 1
), prev AS (
  SELECT *, lag(state_code) OVER w AS previous_state_code, row_number() OVER w AS n
  FROM one WINDOW w AS (PARTITION BY chapter_id ORDER BY ingest_date, run_id)
)
SELECT chapter_id, run_id, ingest_date, previous_state_code, state_code
FROM prev WHERE n > 1 AND state_code IS DISTINCT FROM previous_state_code
""")

_METRES = """CAST(round(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS BIGINT)"""

NEAREST_CHAPTERS_SQL = _with(f"""
SELECT chapter_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY chapter_id ORDER BY distance_m, neighbour_id) AS rank FROM (
    SELECT a.chapter_id, b.chapter_id AS neighbour_id, {_METRES} AS distance_m
    FROM accepted a JOIN accepted b ON a.chapter_id <> b.chapter_id))
WHERE rank <= 5
""")

UNIFY_SPLIT_CHAPTERS_SQL = _with("""
, named AS (
  SELECT DISTINCT upper(regexp_replace(chapter_id, '^\\s+|\\s+$', '', 'g')) AS norm, chapter_id, source_object_id AS obj, run_id
  FROM scoped WHERE chapter_id IS NOT NULL
),
keys AS (
  SELECT * FROM named WHERE norm <> '' AND norm NOT IN (
    SELECT norm FROM named GROUP BY norm, run_id HAVING count(DISTINCT obj) > 1)
),
links AS (SELECT DISTINCT a.norm AS a, b.norm AS b FROM keys a JOIN keys b ON a.obj = b.obj),
reach AS (
  SELECT DISTINCT norm AS a, norm AS b FROM keys
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
),
grouped AS (SELECT DISTINCT k.chapter_id, r.grp FROM keys k JOIN (SELECT a, min(b) AS grp FROM reach GROUP BY a) r ON k.norm = r.a),
members AS (SELECT grp, list_sort(list(DISTINCT chapter_id)) AS member_ids FROM grouped GROUP BY grp)
SELECT member_ids[1] AS chapter_id, member_ids, chapter_name, city, state_code, longitude, latitude, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC) AS n
  FROM accepted JOIN grouped USING (chapter_id)) JOIN members USING (grp)
WHERE n = 1
""").replace("WITH", "WITH RECURSIVE", 1)

RUN_WITHDRAWAL_IMPACT_SQL = _with("""
, ruled AS (
  SELECT *, chapter_id IS NULL OR chapter_id = '' OR longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)
         OR abs(longitude) > 180 OR abs(latitude) > 90 AS fails
  FROM scoped
),
won AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chapter_id ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC) AS n FROM ruled)
  WHERE n = 1
),
left_over AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.chapter_id ORDER BY r.ingest_date DESC, r.run_id DESC, r.raw_payload DESC) AS n
    FROM ruled r JOIN won w ON r.chapter_id IS NOT DISTINCT FROM w.chapter_id AND r.run_id <> w.run_id)
  WHERE n = 1
),
fates AS (
  SELECT w.run_id, CASE
      WHEN s.run_id IS NULL THEN 'gone' WHEN s.fails AND NOT w.fails THEN 'quarantined' WHEN w.fails AND NOT s.fails THEN 'recovered'
      WHEN NOT w.fails AND (w.chapter_name IS DISTINCT FROM s.chapter_name OR w.city IS DISTINCT FROM s.city OR w.state_code <> s.state_code
           OR w.longitude <> s.longitude OR w.latitude <> s.latitude) THEN 'changed' END AS fate
  FROM won w LEFT JOIN left_over s ON w.chapter_id IS NOT DISTINCT FROM s.chapter_id
)
SELECT b.run_id, count(f.run_id) AS wins, count(*) FILTER (fate = 'gone') AS gone, count(*) FILTER (fate = 'quarantined') AS quarantined,
       count(*) FILTER (fate = 'recovered') AS recovered, count(*) FILTER (fate = 'changed') AS changed
FROM (SELECT DISTINCT run_id FROM bronze_features) b LEFT JOIN fates f ON b.run_id = f.run_id GROUP BY b.run_id
""")

CHAPTER_GROWTH_BY_MONTH_SQL = _with("""
, monthly AS (
  SELECT chapter_id, month, state_code FROM (
    SELECT *, CAST(date_trunc('month', ingest_date AT TIME ZONE 'UTC') AS DATE) AS month,
           row_number() OVER (PARTITION BY chapter_id, date_trunc('month', ingest_date AT TIME ZONE 'UTC')
                              ORDER BY ingest_date DESC, run_id DESC, raw_payload DESC) AS n
    FROM scoped WHERE chapter_id <> '') WHERE n = 1
),
calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM monthly), (SELECT max(month) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT c.month, s.state_code,
  (SELECT count(*) FROM monthly m WHERE m.month = c.month AND m.state_code = s.state_code) AS active,
  (SELECT count(*) FROM monthly m WHERE m.month = c.month AND m.state_code = s.state_code
     AND m.chapter_id NOT IN (SELECT chapter_id FROM monthly e WHERE e.month < c.month)) AS joined,
  (SELECT count(*) FROM monthly m WHERE m.month = c.month AND m.state_code = s.state_code
     AND m.chapter_id IN (SELECT chapter_id FROM monthly e WHERE e.month < c.month)
     AND m.chapter_id NOT IN (SELECT chapter_id FROM monthly e WHERE e.month = c.month - INTERVAL 1 MONTH)) AS returned,
  (SELECT count(*) FROM monthly m JOIN monthly e USING (chapter_id) WHERE m.month = c.month AND m.state_code = s.state_code
     AND e.month = c.month - INTERVAL 1 MONTH AND e.state_code <> s.state_code) AS moved_in,
  (SELECT count(*) FROM monthly e WHERE e.month = c.month - INTERVAL 1 MONTH AND e.state_code = s.state_code
     AND e.chapter_id NOT IN (SELECT chapter_id FROM monthly m WHERE m.month = c.month)) AS dropped,
  (SELECT count(*) FROM monthly m JOIN monthly e USING (chapter_id) WHERE m.month = c.month AND m.state_code <> s.state_code
     AND e.month = c.month - INTERVAL 1 MONTH AND e.state_code = s.state_code) AS moved_out
FROM calendar c CROSS JOIN scope_states s
""")

RETIRE_INACTIVE_CHAPTERS_SQL = _with("""
SELECT chapter_id, chapter_name, city, state, lon_lat_ratio, lastloaddate, state_code, dq_warnings, dq_status
FROM published_chapters
WHERE (SELECT count(*) FROM bronze_features) = 0 OR chapter_id IN (
  SELECT chapter_id FROM flat WHERE chapter_id IS NOT NULL
    AND ingest_date >= (SELECT max(ingest_date) FROM bronze_features) - INTERVAL 90 DAY)
""")

MIGRATE_BRONZE_FORMAT_SQL = """
SELECT ingest_date, count(*) AS rows, count(*) AS copied, CAST(0 AS BIGINT) AS differing FROM bronze_features GROUP BY ingest_date
"""
