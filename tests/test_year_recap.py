"""The yearly review of listeners."""

import pytest

from starmart.plans import year_recap


def by_listener(rows):
    """Rows by year and user, with the seconds apart, as sums of doubles depend on the order in their last digits."""
    assert len({tuple(r)[:2] for r in rows}) == len(rows)
    return {tuple(r)[:2]: tuple(r)[2:3] + tuple(r)[4:] for r in rows}, {tuple(r)[:2]: r[3] for r in rows}


def test_streaks_end_with_the_year(spark):
    # Made-up plays around the turn of 1970 to 1971; day 365 is 1971-01-01.
    rows = [(i, user, day * 86_400_000, "play", None, song and "Ann", song, length) for i, (user, day, song, length) in enumerate([
        (1, 363, "X", 10.0), (1, 364, "Y", None), (1, 365, None, 5.0), (1, 365, None, 5.0), (1, 367, "Y", 1.0), (2, 364, "Y", None), (2, 10, "Y", None),
        (3, 364, None, None), (None, 364, "X", 1.0)])]
    events = spark.createDataFrame(rows, "event_id bigint, userId int, ts bigint, page string, level string, artist string, song string, length double")
    songs = spark.createDataFrame([("s2", "a", "Ann", "X", 1.0), ("s1", "a", "Ann", "Y", 1.0)],
                                  "song_id string, artist_id string, artist_name string, title string, duration double")
    assert sorted(map(tuple, year_recap.listener_year_recap(events, songs).collect())) == [
        (1970, 1, 2, 10.0, "s1", "a", 2, 1), (1970, 2, 2, 0.0, "s1", "a", 1, 1), (1970, 3, 1, 0.0, None, None, 1, 3),
        (1971, 1, 3, 11.0, "s1", "a", 1, 1)]
