"""End-to-end test on a hand-made fixture: eight log lines and nine catalog files.

The names, songs and users are made up for the test.  The rows exercise quoted and float-formatted
integers, two plays in one second, a level change, an event matching two songs, a match from a
non-play page, an anonymous play, NULL and mis-cased keys and an artist id with two names.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import refresh, builds, star
from starmart.sources.event_log import stage_events
from starmart.sources.song_files import stage_songs

SONGS = [
    '{"song_id":"S1","num_songs":1,"artist_id":"A1","artist_name":"Alder","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"title":"Dawn","duration":200.5,"year":2001}',
    '{"song_id":"S2","artist_id":"A1","artist_name":"Alder feat. Birch","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"title":"Dusk","duration":180.25,"year":2002}',
    '{"SONG_ID":"S3","Artist_Id":"A2","ARTIST_NAME":"Cedar","Title":"Dawn","duration":150.0,"year":0,"extra":true}',
    '{"song_id":"S4","artist_id":"A2","artist_name":"Cedar","title":"Rain","duration":210.0,"year":1999}',
    '{"song_id":"S5","artist_id":"A2","artist_name":"Cedar","title":"Rain","duration":305.0,"year":2005}',
    '{"song_id":"S6","artist_id":"A3","artist_name":"Elm","artist_location":"Lima","title":"Still","duration":99.0,"year":2010}',
    '{"song_id":"S6","artist_id":"A3","artist_name":"Elm","artist_location":"Lima","title":"Still","duration":99.0,"year":2010}',
    '{"song_id":"S6","artist_id":"A3","artist_name":"Elm","artist_location":"Lima","title":"Still (live)","duration":99.0,"year":2010}',
    '{"song_id":"S7","artist_id":"A3","artist_name":"Elm","artist_location":"Quito","title":"Wind","duration":120.0,"year":2011}',
]

EVENTS = [
    '{"artist":"Alder","auth":"in","firstName":"Ari","gender":"F","itemInSession":0,"lastName":"Lund","length":200.5,"level":"free","location":"Bergen","method":"PUT","page":"play","registration":1540000000000.0,"sessionId":10,"song":"Dawn","status":200,"ts":1541298600100,"userAgent":"ua/1","userId":"1"}',
    '{"artist":"Alder","song":"Dawn","ts":1541298600796,"userId":1,"firstName":"Ari","lastName":"Lund","gender":"F","level":"paid","sessionId":10,"page":"play"}',
    '{"artist":"Cedar","song":"Rain","ts":1546300799999,"userId":2,"firstName":"Bo","lastName":"Kim","gender":"M","level":"paid","sessionId":20,"page":"play"}',
    '{"artist":"Cedar","song":"Dawn","ts":1609459200000,"userId":2,"firstName":"Bo","lastName":"Kim","gender":"M","level":"paid","sessionId":21,"page":"home"}',
    '{"artist":null,"song":null,"ts":1609459201000,"userId":"","level":"free","sessionId":30,"page":"home"}',
    '{"artist":"alder","song":"Dawn","ts":1609459202000,"userId":3,"firstName":"Cy","lastName":"Roe","gender":"F","sessionId":40,"page":"play"}',
    '{"artist":"Elm","song":"Wind","ts":1609459203000,"userId":null,"level":"free","sessionId":30,"page":"play"}',
    '{"artist":"Alder feat. Birch","song":"Dusk","ts":1609466400000,"userId":3,"firstName":"Cy","lastName":"Roe","gender":"F","level":"free","sessionId":40,"page":"play"}',
]

COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
           "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
           "userAgent", "userId"]
PATHS = [f"$['{c}']" for c in COLUMNS]
LANDED = dt.datetime(2021, 1, 2, 0, 0, 0)


def golden_inputs(spark, folder):
    log = spark.createDataFrame(
        [("log-data/2018/11/2018-11-04-0000-events.json", i + 1, LANDED, line)
         for i, line in enumerate(EVENTS)],
        "file_path string, line_no int, landed_at timestamp, line string",
    )
    files = spark.createDataFrame(
        [(f"song-data/A/B/C/TK{i}.json", body) for i, body in enumerate(SONGS)],
        "file_path string, body string",
    )
    paths = spark.createDataFrame(list(enumerate(PATHS, start=1)), "position int, json_path string")
    log.write.parquet(os.path.join(folder, "listen_log.parquet"))
    files.write.parquet(os.path.join(folder, "song_files.parquet"))
    paths.write.parquet(os.path.join(folder, "log_json_paths.parquet"))
    return folder


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_inputs(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_songplays(spark, golden):
    got = rows(builds.build_songplays_job(spark, golden), "songplay_id", "start_time", "user_id",
               "level", "song_id", "artist_id")
    t = dt.datetime
    assert got == sorted([
        (0, t(2018, 11, 4, 2, 30), 1, "free", "S1", "A1"),
        (1, t(2018, 11, 4, 2, 30), 1, "paid", "S1", "A1"),
        (2, t(2018, 12, 31, 23, 59, 59), 2, "paid", "S4", "A2"),
        (2, t(2018, 12, 31, 23, 59, 59), 2, "paid", "S5", "A2"),
        (3, t(2021, 1, 1), 2, "paid", "S3", "A2"),
        (6, t(2021, 1, 1, 0, 0, 3), None, "free", "S7", "A3"),
        (7, t(2021, 1, 1, 2), 3, "free", "S2", "A1"),
    ], key=lambda r: (r[0], r[4]))


def test_time_dimension(spark, golden):
    got = rows(builds.build_time_job(spark, golden), "*")
    t = dt.datetime
    assert got == [
        (t(2018, 11, 4, 2, 30), 2, 4, 44, 11, 2018, 0),
        (t(2018, 12, 31, 23, 59, 59), 23, 31, 1, 12, 2018, 1),
        (t(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
        (t(2021, 1, 1, 0, 0, 3), 0, 1, 53, 1, 2021, 5),
        (t(2021, 1, 1, 2), 2, 1, 53, 1, 2021, 5),
    ]


def test_counts(spark, golden):
    got = dict(star.table_counts_job(spark, golden).collect())
    assert got == {"staging_events_table": 8, "staging_songs_table": 9, "songplays": 7,
                   "users": 8, "songs": 8, "artists": 5, "time": 5}


def test_dedup_variants(spark, golden):
    users = builds.build_users_dedup_job(spark, golden)
    assert rows(users, "user_id", "level") == [(1, "free"), (2, "paid"), (3, "free")]
    assert builds.build_songs_dedup_job(spark, golden).count() == 7
    assert builds.build_artists_dedup_job(spark, golden).count() == 4


def test_reports_in_order(spark, golden):
    assert [tuple(r) for r in star.top_songs_job(spark, golden).collect()] == [
        ("Dawn", 3), ("Rain", 2), ("Dusk", 1), ("Wind", 1)]
    assert [tuple(r) for r in star.top_hours_job(spark, golden).collect()] == [
        (2, 3), (0, 2), (23, 2)]
    assert [tuple(r) for r in star.top_artists_job(spark, golden).collect()] == [
        ("Alder", 3), ("Alder feat. Birch", 3), ("Cedar", 3), ("Elm", 2)]


def test_refresh_twice_gives_same_tables(spark, golden):
    first = dict(refresh.run_star_etl(spark, golden, "golden_a").collect())
    second = dict(refresh.run_star_etl(spark, golden, "golden_a").collect())
    assert first == second == dict(star.table_counts_job(spark, golden).collect())


def test_restart_after_stop(spark, golden):
    got = dict(refresh.restart_star_refresh(spark, golden, stop_before="artists",
                                            database="golden_restart").collect())
    assert got == dict(star.table_counts_job(spark, golden).collect())


def test_append_twice_multiplies(spark, golden):
    got = dict(refresh.append_etl_twice(spark, golden, "golden_append").collect())
    assert got == {"staging_events_table": 16, "staging_songs_table": 18, "songplays": 35,
                   "users": 24, "songs": 16, "artists": 10, "time": 10}


def test_required_artist_id_fails_the_build(spark):
    songs = spark.createDataFrame(
        [("p1", '{"song_id":"S9","title":"T"}')], "file_path string, body string")
    with pytest.raises(Exception, match="NOT NULL"):
        star.build_artists(stage_songs(songs)).collect()


def test_event_ids_do_not_depend_on_partitioning(spark, golden):
    log = spark.read.parquet(os.path.join(golden, "listen_log.parquet"))
    a = rows(stage_events(log.repartition(1), PATHS), "event_id", "ts")
    b = rows(stage_events(log.repartition(5), PATHS), "event_id", "ts")
    assert a == b and [r[0] for r in a] == list(range(8))
    assert rows(stage_events(log, PATHS).where(F.col("ts") == -1), "event_id") == []
