"""Shared accounts, song matching, erasure and incremental loads, on small made-up rows worked out by hand."""

import collections
import datetime as dt
import glob
import json
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans import erasure, incremental, shared_accounts, song_matching
from starmart.plans.star import build_time
from starmart.sources.warehouse import Warehouse
from .test_golden import PATHS

DAY = 86_400_000


def test_sessions_that_play_at_one_moment(spark):
    rows = [(1, 1, 0, 10.9), (1, 2, 5_000, 10.0), (1, 2, 5_000, 10.0), (1, 3, 9_000, 1.0),  # three at 9 s
            (2, 1, 0, 10.0), (2, 2, 10_000, 5.0), (2, 2, 12_000, 9.0),  # one ends as the other starts
            (3, 1, 0, 0.5), (3, 2, 0, 5.0), (4, 1, 0, 3e300), (4, 2, 7 * DAY, 2.0), (None, 1, 0, 5.0), (None, 2, 0, 5.0)]
    events = spark.createDataFrame([(*r, "play") for r in rows], "userId int, sessionId int, ts bigint, length double, page string")
    found = {r.user_id: tuple(r)[1:] for r in shared_accounts.simultaneous_sessions(events).collect()}
    assert found == {1: (3, 9_000, 5_000), 4: (2, 7 * DAY, 2_000)}


def test_the_song_closest_in_length_is_taken(spark):
    # Made-up songs of one title.
    songs = spark.createDataFrame([
        ("S3", "A", "Ann", "Hit", 100.0), ("S2", "A", "Ann", "Hit", 120.0), ("S1", "A", "Ann", "Hit", None), ("S2", "A", "Ann", "Hit", 120.0),
        ("S9", "B", "Zoë", "Été ", 50.0)], "song_id string, artist_id string, artist_name string, title string, duration double")
    events = spark.createDataFrame([
        (1, "Ann", "Hit", 104.0), (2, "Ann", "Hit", 110.0), (3, "Ann", "Hit", None), (4, "ANN ", "hit", 500.0), (5, "Zoë", " été", 1.0),
        (6, "Ann", "Miss", 1.0), (7, None, "Hit", 1.0)], "event_id bigint, artist string, song string, length double")
    found = {r.event_id: (r.match, r.song_id) for r in song_matching.resolve_played_songs(events, songs).collect()}
    assert found == {1: ("exact", "S3"), 2: ("exact", "S2"), 3: ("exact", "S1"), 4: ("loose", "S2"), 5: ("loose", "S9"), 6: ("none", None)}


def stored_files(wh, name):
    location = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified(name)}").where("col_name = 'Location'").first()["data_type"]
    return set(glob.glob(f"{location.removeprefix('file:')}/**/*.parquet", recursive=True))


def test_no_stored_file_holds_an_erased_user(spark):
    wh = Warehouse(spark, f"case_{uuid.uuid4().hex[:8]}")
    start = F.timestamp_seconds("user_id").cast("timestamp_ntz")
    people = spark.range(6).select(F.when(F.col("id") > 0, F.col("id")).cast("int").alias("user_id"), F.lit("paid").alias("level"),
                                      F.lit("Ann").alias("first_name"), F.lit("Lee").alias("last_name"))
    page = F.when(F.col("user_id") == 2, "cancel_confirmed").otherwise("play").alias("page")
    wh.replace("staging_events_table", people.select(F.col("user_id").alias("userId"), page))
    wh.replace("users", people.select("*", F.monotonically_increasing_id().alias("id")), range_sort=("user_id",))
    wh.replace("songplays", people.select(F.monotonically_increasing_id().alias("songplay_id"), start.alias("start_time"), "user_id", "level"),
               bucket_by="songplay_id", buckets=2)
    wh.replace("time", build_time(people.select(start.alias("start_time")).where("start_time is not null")))
    assert sorted(map(tuple, erasure.erase_users(wh).collect())) == [
        ("songplays", 6, 5), ("staging_events_table", 6, 5), ("time", 5, 4), ("users", 6, 5)]
    for name, column in (("staging_events_table", "userId"), ("users", "user_id"), ("songplays", "user_id")):
        assert {r[0] for r in spark.read.parquet(*stored_files(wh, name)).select(column).collect()} == {None, 1, 3, 4, 5}
    before = stored_files(wh, "songplays")
    assert all(r.rows_before == r.rows_after for r in erasure.erase_users(wh).collect()) and stored_files(wh, "songplays") == before


def log_folder(spark, folder, files):
    """A source folder of made-up log files ``(name, landed day, [(userId, day, artist)])``."""
    lines = [(name, i, dt.datetime(2026, 1, landed), json.dumps({"userId": user, "ts": day * DAY, "artist": artist, "song": "T"}))
             for name, landed, rows in files for i, (user, day, artist) in enumerate(rows, 1)]
    spark.createDataFrame(lines, "file_path string, line_no int, landed_at timestamp, line string").write.parquet(f"{folder}/listen_log.parquet")
    spark.createDataFrame(list(enumerate(PATHS, start=1)), "position int, json_path string").write.parquet(f"{folder}/log_json_paths.parquet")


def songs_named(spark, *names):
    return spark.createDataFrame([(f"{n}.json", json.dumps({"song_id": n, "artist_id": n, "artist_name": n, "title": "T"})) for n in names],
                                 "file_path string, body string")


def test_only_touched_days_and_id_ranges_are_written(spark, scratch_dir):
    log_folder(spark, scratch_dir, [("a", 1, [(1, 0, "A"), (1, 1, "A"), (2, 1, "A"), (3, 2, "A")]), ("b", 3, [(1, 1, "A"), (4, 1, "A"), (None, 3, "A")])])
    wh = Warehouse(spark, f"case_{uuid.uuid4().hex[:8]}")
    songs = incremental.stage_songs(songs_named(spark, "A")).checkpoint()

    def run(landed_before):
        incremental.load_new_log_files(spark, scratch_dir, wh, landed_before=landed_before)
        incremental.merge_daily_song_plays(wh, songs)
        incremental.upsert_songplays(wh, songs, range_size=4)
        return stored_files(wh, "daily_song_plays"), stored_files(wh, "songplays_merged")

    first, second = run("2026-01-02 00:00:00"), run(None)
    days = {r.day.day: (r.plays, r.listeners) for r in wh.table("daily_song_plays").collect()}
    assert days == {1: (1, 1), 2: (4, 3), 3: (1, 1), 4: (1, 0)}
    assert len(first[0] & second[0]) == 2 and first[1] < second[1]
    assert sorted(r.songplay_id for r in wh.table("songplays_merged").collect()) == list(range(7))
    assert run(None) == second


def test_earlier_plays_of_new_songs_are_added_once(spark, scratch_dir):
    log_folder(spark, scratch_dir, [("a", 1, [(1, 0, "A"), (1, 1, "B")]), ("b", 3, [(2, 1, "A"), (2, 2, "B")])])
    wh = Warehouse(spark, f"case_{uuid.uuid4().hex[:8]}")
    seen = []
    for names, landed_before in ((["A"], "2026-01-02 00:00:00"), (["A", "B"], None), (["A", "B"], None)):
        incremental.load_new_song_files(songs_named(spark, *names), wh)
        incremental.load_new_log_files(spark, scratch_dir, wh, landed_before=landed_before)
        incremental.backfill_songplays(wh)
        seen.append(sorted((r.songplay_id, r.song_id) for r in incremental.visible_songplays(wh).collect()))
    assert seen == [[(0, "A")], [(0, "A"), (1, "B"), (2, "A"), (3, "B")], [(0, "A"), (1, "B"), (2, "A"), (3, "B")]]
