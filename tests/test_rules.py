"""Row-level behaviour of flattening, scope, deduplication and the quality rules."""

from __future__ import annotations

import math

import pytest

from featurelake.operators.merge import gold_projection
from featurelake.operators.profile import attribute_key_drift, parse_failures
from featurelake.plans import refine
from tests.rows import bronze, feature


def tagged(spark, payloads):
    return refine.tagged_chapters(bronze(spark, payloads)).collect()


def one(spark, payload):
    rows = tagged(spark, [payload])
    assert len(rows) == 1
    return rows[0]


def test_unchanged_feature_is_ok_with_quotient(spark):
    r = one(spark, feature())
    assert (r.dq_status, r.dq_fail, r.dq_warnings) == ("OK", "", "")
    g = gold_projection(refine.tagged_chapters(bronze(spark, [feature()])), refine.Run().at).collect()[0]
    assert g.lon_lat_ratio == -3.0


@pytest.mark.parametrize("spelling,code", [("oregon", "OR"), ("Washington", "WA"), ("ca", "CA"), ("CALIFORNIA", "CA")])
def test_state_spellings_map_to_codes(spark, spelling, code):
    assert one(spark, feature(State=spelling)).state_code == code


@pytest.mark.parametrize("state", ["NV", None, " CA", "CA ", "CA\t", ""])
def test_out_of_scope_rows_are_dropped(spark, state):
    assert tagged(spark, [feature(State=state)]) == []


def test_absent_state_is_dropped(spark):
    assert tagged(spark, [feature(State=...)]) == []


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize("payload", ['{"attributes": {"ChapterID": "A"', "", "null", "[1, 2]", '"text"'])
def test_unparsable_payload_is_dropped(spark, payload):
    assert tagged(spark, [payload]) == []
    flat = refine.flattened(bronze(spark, [payload])).collect()[0]
    assert all(flat[c] is None for c in ("chapter_id", "chapter_name", "city", "state", "source_object_id", "longitude", "latitude"))


def test_missing_name_and_unknown_city_warn(spark):
    r = one(spark, feature(University_Chapter=None, City="unknown"))
    assert r.dq_status == "WARNING"
    assert r.dq_warnings == "MISSING_OR_UNKNOWN_CHAPTER_NAME; MISSING_OR_UNKNOWN_CITY"


def test_empty_city_warns(spark):
    r = one(spark, feature(City=""))
    assert (r.dq_status, r.dq_warnings) == ("WARNING", "MISSING_OR_UNKNOWN_CITY")


@pytest.mark.parametrize("name,city", [("UNKNOWN", " "), ("Alpha", "Unknown "), ("Alpha", " unknown")])
def test_nothing_is_trimmed(spark, name, city):
    assert one(spark, feature(University_Chapter=name, City=city)).dq_status == "OK"


def test_bounds_pass(spark):
    r = one(spark, feature(geometry={"x": 180, "y": -90}))
    assert r.dq_status == "OK"


@pytest.mark.parametrize(
    "geometry",
    [{"x": -180.5, "y": 40.5}, {"x": -120.5, "y": 90.5}, None, {"x": "n/a", "y": 40.5}, {"x": "NaN", "y": 1}, {"x": "", "y": 1}, {"y": 1}],
)
def test_invalid_coordinates_quarantine(spark, geometry):
    r = one(spark, feature(geometry=geometry))
    assert (r.dq_status, r.dq_fail) == ("QUARANTINED", "FAIL: INVALID_COORDINATES")


def test_bare_nan_token_is_nan_and_quarantined(spark):
    # Made-up payload with a bare NaN number, which lenient JSON parsers accept.
    payload = '{"attributes": {"ChapterID": "A", "University_Chapter": "Alpha", "City": "Davis", "State": "CA"}, "geometry": {"x": NaN, "y": 1}}'
    r = one(spark, payload)
    assert math.isnan(r.longitude) and r.dq_status == "QUARANTINED"


def test_zero_latitude_passes_with_null_quotient(spark):
    df = refine.tagged_chapters(bronze(spark, [feature(geometry={"x": -120.5, "y": 0})]))
    assert df.collect()[0].dq_status == "OK"
    assert gold_projection(df, refine.Run().at).collect()[0].lon_lat_ratio is None


def test_key_city_and_geometry_missing(spark):
    r = one(spark, feature(ChapterID=None, City=None, geometry=None))
    assert r.dq_fail == "FAIL: chapter_id missing; FAIL: INVALID_COORDINATES"
    assert r.dq_warnings == "MISSING_OR_UNKNOWN_CITY"
    assert r.dq_status == "QUARANTINED"


def test_null_and_empty_keys_collapse_to_one_row_each(spark):
    rows = tagged(spark, [feature(ChapterID=None), feature(ChapterID=None, City="B"), feature(ChapterID=""), feature(ChapterID="", City="C")])
    assert sorted((r.chapter_id is None, r.chapter_id) for r in rows) == [(False, ""), (True, None)]


def test_latest_run_wins(spark):
    rows = tagged(spark, [(feature(City="Old"), 1), (feature(City="New"), 2)])
    assert [r.city for r in rows] == ["New"]


def test_failing_latest_hides_older_valid(spark):
    rows = tagged(spark, [(feature(), 1), (feature(geometry=None), 2)])
    assert [r.dq_status for r in rows] == ["QUARANTINED"]
    assert refine.publishable_chapters(bronze(spark, [(feature(), 1), (feature(geometry=None), 2)])).count() == 0


def test_newer_out_of_scope_row_never_wins(spark):
    rows = tagged(spark, [(feature(City="Kept"), 1), (feature(State="NV", City="Gone"), 2)])
    assert [(r.city, r.state_code) for r in rows] == [("Kept", "CA")]


def test_numeric_key_is_text(spark):
    assert one(spark, feature(ChapterID=7)).chapter_id == "7"


def test_repeated_key_takes_last_value(spark):
    # A made-up payload repeating the City key.
    payload = '{"attributes": {"ChapterID": "A", "University_Chapter": "N", "City": "First", "State": "CA", "City": "Last"}, "geometry": {"x": 1, "y": 2}}'
    assert one(spark, payload).city == "Last"


def test_unknown_state_warning_fires_without_scope(spark):
    from featurelake.operators.quality import apply_rules

    flat = refine.flattened(bronze(spark, [feature(State=None)]))
    assert apply_rules(flat).collect()[0].dq_warnings == "MISSING_OR_UNKNOWN_STATE"


def test_object_with_non_object_attributes_keeps_its_geometry(spark):
    # A made-up payload whose attributes member is an array.
    flat = refine.flattened(bronze(spark, ['{"attributes": [1], "geometry": {"x": 1, "y": 2}}']), object_flag="obj").collect()[0]
    assert flat.chapter_id is None and (flat.longitude, flat.latitude) == (1.0, 2.0) and flat.obj


# Deliberately broken texts around a sound feature, made up for the test.
@pytest.mark.parametrize("broken", ["@ zz }", "@ @", "@,@", "@}", "[@]", "@],[@", "x@", '"@', "{'a': 1}"])
def test_only_a_whole_object_is_a_feature(spark, broken):
    text = broken.replace("@", feature())
    rows = bronze(spark, [text])
    flat = refine.flattened(rows, object_flag="obj").collect()[0]
    assert not flat.obj and all(flat[c] is None for c in ("chapter_id", "city", "source_object_id", "longitude", "latitude"))
    assert [r.kind for r in parse_failures(rows).collect()] == ["not_object" if broken == "[@]" else "malformed"]
    assert attribute_key_drift(rows).count() == 0


def test_blank_space_around_an_object_is_allowed(spark):
    assert one(spark, f" \n{feature()}\r\n").dq_status == "OK"


def test_numbers_keep_their_own_text(spark):
    # Made-up identifiers that a double cannot hold or spells differently.
    attributes = '"ChapterID": 12345678901234567890.10, "OBJECTID": 1.50e2, "City": "2.50", "University_Chapter": 7, "State": "\\"City\\": 2.5"'
    flat = refine.flattened(bronze(spark, [f'{{"attributes": {{{attributes}}}, "geometry": {{}}}}'])).collect()[0]
    assert (flat.chapter_id, flat.source_object_id, flat.city, flat.chapter_name) == ("12345678901234567890.10", "1.50e2", "2.50", "7")


@pytest.mark.parametrize(("text", "value"), [('"nan"', None), ('"NAN"', None), ('"NaN"', math.nan), ("NaN", math.nan), ('" 1.5 "', 1.5), ('"1e2"', 100.0), ('"1.5f"', None)])
def test_coordinate_texts(spark, text, value):
    flat = refine.flattened(bronze(spark, [f'{{"attributes": {{}}, "geometry": {{"x": {text}}}}}'])).collect()[0]
    assert flat.longitude == value or (value is not None and math.isnan(value) and math.isnan(flat.longitude))
