"""Redelivered log files, lost events and the conversion curve, on small made-up rows worked out by hand."""

import collections
import datetime as dt
import json
import uuid

import pytest

from starmart.plans import conversion, lost_events, redelivery
from starmart.plans.star import build_time, build_users
from starmart.sources.song_files import stage_songs
from starmart.sources.warehouse import Warehouse
from .test_golden import PATHS
from .test_plays_over_time import songs_named

DAY = 86_400_000


def test_gaps_between_event_numbers(spark):
    rows = [(1, 0, 10), (1, 1, 20), (1, 1, 25), (1, 4, 50), (1, 4, 40), (1, 100_002, None), (2, 7, 5), (3, None, 1), (None, 3, 1), (None, 9, 1),
            (4, -2**31, 1), (4, 2**31 - 1, 2)]
    found = lost_events.lost_log_events(spark.createDataFrame(rows, "sessionId int, itemInSession int, ts bigint"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 3, 2, 25, 40), (1, 5, 100_001, 99_997, 50, None), (4, -2**31 + 1, 2**31 - 2, 2**32 - 2, 1, 2)]


def test_users_who_leave_count_only_while_they_are_seen(spark):
    rows = [(1, 0, "free"), (1, DAY, "paid"), (1, 9 * DAY, "free"),  # pays on day 1
            (2, 5, "free"), (2, 5 + 2 * DAY - 1, "free"),  # leaves on day 1
            (3, 0, "free"), (3, 0, "paid"),  # pays at once
            (4, 0, "free"), (4, 3 * DAY, "paid"), (5, 0, "paid"), (5, DAY, "free"), (6, 0, None), (None, 0, "free")]
    found = conversion.paid_conversion_curve(spark.createDataFrame(rows, "userId int, ts bigint, level string"))
    assert [(r.day, r.at_risk, r.converted, round(r.still_free, 9)) for r in found.orderBy("day").collect()] == [
        (0, 4, 1, 0.75), (1, 3, 1, 0.5), (3, 1, 1, 0.0)]


def test_a_file_that_comes_again_replaces_its_rows(spark):
    wh = Warehouse(spark, f"case_{uuid.uuid4().hex[:8]}")
    songs = stage_songs(songs_named(spark, "A", "B")).checkpoint()

    def load(**files):
        lines = [(name, i, dt.datetime(2026, 1, 1), line if isinstance(line, str) else json.dumps({"userId": line[0], "ts": line[1] * 1000, "artist": line[2], "song": "T"}))
                 for name, rows in files.items() for i, line in enumerate(rows, 1)]
        return redelivery.load_delivery(wh, spark.createDataFrame(lines, "file_path string, line_no int, landed_at timestamp, line string"), PATHS, songs)

    def plays():
        return sorted((r.songplay_id, r.user_id, r.song_id) for r in wh.table("songplays").collect())

    load(a=[(1, 1, "A"), (2, 2, "B")], b=[(3, 3, "A"), (3, 3, "A")], c=[(4, 4, "A")])
    assert plays() == [(0, 1, "A"), (1, 2, "B"), (2, 3, "A"), (3, 3, "A"), (4, 4, "A")]
    again = dict(b=[(3, 3, "A"), (5, 5, "B"), (6, 6, "none")], c=["not JSON"])
    assert load(**again)
    expected = [(0, 1, "A"), (1, 2, "B"), (5, 3, "A"), (6, 5, "B")]
    assert plays() == expected
    assert load(**again) is None and plays() == expected
    redelivery.drop_replaced_versions(wh)
    assert plays() == expected and wh.table(redelivery.PLAY_ROWS).count() == 4
    for name, built in (("users", build_users(wh.table("staging_events_table"))), ("time", build_time(wh.table("songplays")))):
        assert sorted(map(str, wh.table(name).select(built.columns).collect())) == sorted(map(str, built.collect()))
    assert load(b=[(3, 3, "A"), (3, 3, "A")])  # back to the first version
    assert plays() == [(0, 1, "A"), (1, 2, "B"), (8, 3, "A"), (9, 3, "A")]
