"""Rejection and edge cases of the staging loads, on small made-up lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans.star import build_songplays
from starmart.sources.event_log import event_rejects, read_json_paths, stage_events
from starmart.sources.song_files import song_rejects, stage_songs

from .test_golden import PATHS

LANDED = dt.datetime(2026, 1, 2)


def log_of(spark, lines):
    return spark.createDataFrame(
        [("log-data/2026/01/2026-01-01-0000-events.json", i + 1, LANDED, line)
         for i, line in enumerate(lines)],
        "file_path string, line_no int, landed_at timestamp, line string")


def reasons(spark, lines):
    got = event_rejects(log_of(spark, lines), PATHS).orderBy("line_no").collect()
    return {r["line_no"]: r["reason"] for r in got}


def test_event_line_reasons(spark):
    # Deliberately broken log lines, made up for the test.
    lines = [
        '{"userId": 1, "ts": 5',                      # truncated
        '{"userId": 1}{"userId": 2}',                  # two objects on one line
        '[{"userId": 1}]',                             # array root
        '{"userId": "abc"}',                           # not a number
        '{"userId": 1.5}',                             # fraction
        '{"userId": 2147483648}',                      # out of int range
        '{"itemInSession": "s-1"}',                    # non-number string
        '{"gender": "' + "é" * 5 + '"}',          # 10 bytes for an 8-byte column
        '   ',                                         # blank: neither staged nor rejected
        '{"userId": "", "ts": 1541298600796.0, "registration": "1540000000000"}',  # converts
    ]
    assert reasons(spark, lines) == {1: "malformed", 2: "malformed", 3: "malformed",
                                     4: "bad_value", 5: "bad_value", 6: "bad_value",
                                     7: "bad_value", 8: "too_long"}
    staged = stage_events(log_of(spark, lines), PATHS).collect()
    assert len(staged) == 1
    row = staged[0]
    assert row["userId"] is None and row["ts"] == 1541298600796
    assert row["registration"] == 1540000000000 and row["event_id"] == 0


def test_only_whole_objects_and_exact_values_are_staged(spark):
    # Deliberately odd log lines, made up for the test.
    bad = {
        '{"userId":1}] junk': "malformed", '{"userId":1},0] junk': "malformed", "{'userId':1}": "malformed",
        '{"artist":{"a":1}}': "bad_value", '{"artist": [1,2]}': "bad_value",
        '{"userId":0.0000000000000000001}': "bad_value", '{"userId":1e-30}': "bad_value",
        '{"length":"4d"}': "bad_value", '{"length":"NaN"}': "bad_value", '{"userId":true}': "bad_value",
    }
    assert reasons(spark, list(bad)) == {i + 1: reason for i, reason in enumerate(bad.values())}
    good = ['{"artist":1.50,"song":1e3,"userId":"3"}', '{"artist":"[1,2]","song":"{}","userId":1500e-2}',
            '{"artist":true,"song":"7","userId":1,"userId":2}', '{"artist":"a ] b","song":"","userId":2.0}']
    staged = stage_events(log_of(spark, good), PATHS).orderBy("event_id").collect()
    assert [(r["artist"], r["song"], r["userId"]) for r in staged] == [
        ("1.50", "1e3", 3), ("[1,2]", "{}", 15), ("true", "7", 2), ("a ] b", "", 2)]


def test_song_files_follow_the_same_rules(spark):
    # Made-up catalog files.
    files = spark.createDataFrame([
        ("a", '{"song_id":"S1"}] junk'), ("b", '{"SONG_ID":"S2","Title":{"a":1}}'), ("c", '{"song_id":"S3","duration":"4d"}'),
        ("d", '{"song_id":"S4","TITLE":1.50,"year":2e3}'), ("e", '{"song_id":"S5","year":1,"year":1}'),
    ], "file_path string, body string")
    got = {r["file_path"]: r["reason"] for r in song_rejects(files).collect()}
    assert got == {"a": "malformed", "b": "bad_value", "c": "bad_value"}
    staged = {r["song_id"]: (r["title"], r["year"]) for r in stage_songs(files).collect()}
    assert staged == {"S4": ("1.50", 2000), "S5": (None, 1)}


def test_keys_match_exactly_in_the_event_load(spark):
    staged = stage_events(log_of(spark, ['{"UserId": 7, "userId": 8}']), PATHS).collect()
    assert staged[0]["userId"] == 8


def test_path_list_length_is_checked(spark):
    short = spark.createDataFrame([(1, "$['artist']")], "position int, json_path string")
    with pytest.raises(ValueError):
        read_json_paths(short)


def test_song_file_reasons_and_case_insensitive_keys(spark):
    # Made-up catalog files.
    files = spark.createDataFrame([
        ("a.json", '{"SONG_ID": "S1", "Title": "T", "ARTIST_ID": "A", "YEAR": "2001"}'),
        ("b.json", '{"title": "no id"}'),
        ("c.json", '{"SONGID": "S2"}'),
        ("d.json", '{"song_id": "S3", "year": 1.5}'),
        ("e.json", '{"song_id": "S4", "title": "' + "x" * 257 + '"}'),
        ("f.json", '{"song_id": "S5"'),
        ("g.json", '\n  {\n  "song_id": "S6",\n  "duration": "12.5"\n}\n'),
        ("h.json", '{"song_id": null}'),
    ], "file_path string, body string")
    got = {r["file_path"]: r["reason"] for r in song_rejects(files).collect()}
    assert got == {"b.json": "missing_song_id", "c.json": "missing_song_id",
                   "d.json": "bad_value", "e.json": "too_long", "f.json": "malformed",
                   "h.json": "missing_song_id"}
    staged = {r["song_id"]: r for r in stage_songs(files).collect()}
    assert staged["S1"]["title"] == "T" and staged["S1"]["year"] == 2001
    assert staged["S6"]["duration"] == 12.5


def test_negative_epoch_truncates_toward_zero_and_blanks_do_not_match(spark):
    events = stage_events(log_of(spark, [
        '{"artist": "A", "song": "T", "ts": -1999}',
        '{"artist": "A", "song": "T ", "ts": 0}',
    ]), PATHS)
    songs = stage_songs(spark.createDataFrame(
        [("s.json", '{"song_id": "S", "artist_name": "A", "title": "T"}')],
        "file_path string, body string"))
    plays = build_songplays(events, songs).collect()
    assert [p["start_time"] for p in plays] == [dt.datetime(1969, 12, 31, 23, 59, 59)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    log = log_of(spark, ['{"artist": "A", "song": "T", "ts": 1546300799999}'])
    songs = stage_songs(spark.createDataFrame(
        [("s.json", '{"song_id": "S", "artist_name": "A", "title": "T"}')],
        "file_path string, body string"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    out = []
    for tz in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        out.append(build_songplays(stage_events(log, PATHS), songs)
                   .select("start_time", F.hour("start_time")).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert out[0] == out[1] == [(dt.datetime(2018, 12, 31, 23, 59, 59), 23)]


def test_nested_keys_do_not_replace_values(spark):
    # Made-up lines whose nested keys share a column's name.
    lines = ['{"prev":{"song":5},"song":"12 Monkeys"}', '{"prev":{"song":{"a":1}},"song":"[live] x"}', '{"a":{"song":5},"song":7.50}']
    assert [r["song"] for r in stage_events(log_of(spark, lines), PATHS).orderBy("event_id").collect()] == ["12 Monkeys", "[live] x", "7.50"]
    files = spark.createDataFrame([("a", '{"x":{"title":5},"song_id":"S","TITLE":"12 Days"}')], "file_path string, body string")
    assert stage_songs(files).first()["title"] == "12 Days"


def test_a_time_beyond_the_calendar_gives_no_start_time(spark):
    events = stage_events(log_of(spark, ['{"artist":"A","song":"T","ts":9223372036854775807}']), PATHS)
    songs = stage_songs(spark.createDataFrame([("s", '{"song_id":"S","artist_name":"A","title":"T"}')], "file_path string, body string"))
    assert build_songplays(events, songs).first()["start_time"] is None
