"""The music star schema: one fact (songplays) and four dimensions (users, songs, artists, time).

Builds are plain functions of DataFrames; the ``*_job`` wrappers at the bottom read the raw inputs
from a folder and return the result.  Semantics kept on purpose:

* the fact matches events to songs by exact artist name and title, with no filter on page or user,
  so one event may match several staged songs and repeat its ``songplay_id``;
* ``users`` has one row per staged event (the live build); ``build_users_dedup`` is the variant
  that keeps known users with their alphabetically smallest level;
* ``songs`` and ``artists`` are distinct tuples, so an artist id with two names has two rows;
* ``time`` is built from the fact, one row per distinct play second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.temporal import calendar_fields, epoch_ms_to_second
from starmart.operators.model import canonicalize, distinct_dimension, equi_join, one_row_per_key
from starmart.operators.quality import require_not_null
from starmart.operators.reports import count_rows, count_then_join, top_n
from starmart.plans import inputs
from starmart.session import checkpoint_dir
from starmart.sources.event_log import stage_events, staged_lines
from starmart.sources.song_files import stage_songs

FACT_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
)


# ---------------------------------------------------------------------------------------------
# Builds
# ---------------------------------------------------------------------------------------------

def build_songplays(events: DataFrame, songs: DataFrame, with_id: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The fact: every (event, song) pair with equal artist/artist_name and song/title.

    ``with_id=False`` accepts staged events without ``event_id`` and leaves ``songplay_id`` out,
    for reports that never read it (saving the ranking pass of the event load).  ``keep`` names
    further columns of the events to append to the fact's own.
    """
    e_cols = ["artist", "song", "ts", "userId", "level", "sessionId", "location", "userAgent"]
    if with_id:
        e_cols = ["event_id"] + e_cols
    e = events.select(*e_cols, *keep)
    s = songs.select("artist_name", "title", "song_id", "artist_id")
    joined = equi_join(e, s, [("artist", "artist_name"), ("song", "title")])
    out = [
        epoch_ms_to_second(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]
    if with_id:
        out = [F.col("event_id").alias("songplay_id")] + out
    return joined.select(*out, *keep)


def build_users(events: DataFrame) -> DataFrame:
    """One row per staged event with its user fields; ``id`` is the event's dense id."""
    return events.select(
        F.col("event_id").alias("id"),
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    )


def build_songs(songs: DataFrame, with_id: bool = True) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples with dense ids."""
    return distinct_dimension(
        songs,
        [(c, c) for c in ("song_id", "title", "artist_id", "year", "duration")],
        "id" if with_id else None,
    )


_ARTIST_COLUMNS = [
    ("artist_id", "artist_id"),
    ("name", "artist_name"),
    ("location", "artist_location"),
    ("latitude", "artist_latitude"),
    ("longitude", "artist_longitude"),
]


def build_artists(songs: DataFrame, with_id: bool = True) -> DataFrame:
    """Distinct artist tuples with dense ids; a NULL artist_id fails the job."""
    checked = require_not_null(songs, "artists", ["artist_id"])
    return distinct_dimension(checked, _ARTIST_COLUMNS, "id" if with_id else None)


def build_time(songplays: DataFrame) -> DataFrame:
    """Distinct play seconds of the fact with their UTC calendar fields.

    ``distinct`` runs on the single timestamp column before the calendar fields are derived, so the
    shuffle carries one narrow column; a NULL start_time fails the job.
    """
    seconds = require_not_null(songplays.select("start_time"), "time", ["start_time"]).distinct()
    fields = calendar_fields("start_time")
    return seconds.select("start_time", *[v.alias(k) for k, v in fields.items()])


def build_users_dedup(events: DataFrame) -> DataFrame:
    """Known users, each with the smallest non-null level of the user, then distinct, with ids."""
    known = events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    # Distinct tuples first, so the join back carries users instead of events.
    canon = canonicalize(known.distinct(), "user_id", "level")
    return distinct_dimension(
        canon, [(c, c) for c in ("user_id", "first_name", "last_name", "gender", "level")]
    )


def build_songs_dedup(songs: DataFrame) -> DataFrame:
    """Each song_id given its smallest title, then distinct song tuples, with ids."""
    canon = canonicalize(songs.select("song_id", "title", "artist_id", "year", "duration"),
                         "song_id", "title")
    return distinct_dimension(
        canon, [(c, c) for c in ("song_id", "title", "artist_id", "year", "duration")]
    )


def build_artists_dedup(songs: DataFrame) -> DataFrame:
    """Each artist_id given its smallest name, then distinct artist tuples, with ids."""
    checked = require_not_null(
        songs.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                     "artist_longitude"),
        "artists",
        ["artist_id"],
    )
    canon = canonicalize(checked, "artist_id", "artist_name")
    return distinct_dimension(canon, _ARTIST_COLUMNS)


def build_songs_unique(songs: DataFrame) -> DataFrame:
    """Exactly one row per song_id, so that joining plays to songs counts each play once."""
    rows = one_row_per_key(songs, "song_id", ("title", "artist_id", "year", "duration"))
    return distinct_dimension(rows, [(c, c) for c in rows.columns])


def build_artists_unique(songs: DataFrame) -> DataFrame:
    """Exactly one row per artist_id; a NULL artist_id fails the job."""
    checked = require_not_null(songs, "artists", ["artist_id"])
    rows = one_row_per_key(checked, "artist_id", [source for _, source in _ARTIST_COLUMNS[1:]])
    return distinct_dimension(rows, _ARTIST_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reports over the star
# ---------------------------------------------------------------------------------------------

def top_songs(songplays: DataFrame, songs: DataFrame, n: int = 10) -> DataFrame:
    """Most played titles: plays per song_id joined to songs, summed per title."""
    counts = count_then_join(songplays, "song_id", songs, "song_id", "title", "song_title")
    return top_n(counts, "play_count", "song_title", n)


def top_hours(songplays: DataFrame, time: DataFrame, n: int = 5) -> DataFrame:
    """Busiest UTC hours: plays per second joined to the time dimension, summed per hour."""
    counts = count_then_join(songplays, "start_time", time, "start_time", "hour", "hour_of_day")
    return top_n(counts.select(F.col("hour_of_day").cast("int"), "play_count"),
                 "play_count", "hour_of_day", n)


def top_artists(songplays: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    """Most played artist names: plays per artist_id joined to artists, summed per name."""
    counts = count_then_join(songplays, "artist_id", artists, "artist_id", "name", "artist_name")
    return top_n(counts, "play_count", "artist_name", n)


def top_song_ids(songplays: DataFrame, songs_staged: DataFrame, n: int = 10) -> DataFrame:
    """Most played song ids, labelled with the smallest title of each id (no join multiplication)."""
    counts = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("play_count"))
    titles = songs_staged.groupBy("song_id").agg(F.min("title").alias("title"))
    best = top_n(counts, "play_count", "song_id", n)
    # Only n ids survive the top-k, so the title lookup joins n rows.
    return (
        best.join(titles, "song_id", "left")
        .select("song_id", "title", F.col("play_count").cast("bigint"))
        .orderBy(F.col("play_count").desc(), F.col("song_id").asc_nulls_last())
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of raw inputs
# ---------------------------------------------------------------------------------------------

class StarInputs:
    """Staged inputs of one run, derived lazily from the raw tables of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._paths = None
        self._events = None
        self._songs = None

    @property
    def paths(self) -> list[str]:
        if self._paths is None:
            self._paths = inputs.json_paths(self.spark, self.source_dir)
        return self._paths

    def log(self) -> DataFrame:
        return inputs.listen_log(self.spark, self.source_dir)

    def events(self) -> DataFrame:
        """Staged events with ids (the ranking pass runs once per instance)."""
        if self._events is None:
            self._events = stage_events(self.log(), self.paths)
        return self._events

    def events_unnumbered(self) -> DataFrame:
        """Staged events with their source columns and no ids (no ranking pass)."""
        return staged_lines(self.log(), self.paths)

    def songs(self) -> DataFrame:
        """Staged songs, parsed once per instance."""
        if self._songs is None:
            checkpoint_dir(self.spark)
            self._songs = stage_songs(inputs.song_files(self.spark, self.source_dir)).checkpoint()
        return self._songs

    def songplays(self) -> DataFrame:
        return build_songplays(self.events(), self.songs())

    def plays(self) -> DataFrame:
        """The fact without songplay_id, for reports."""
        return build_songplays(self.events_unnumbered(), self.songs(), with_id=False)


def top_songs_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return top_songs(s.plays(), build_songs(s.songs(), with_id=False))


def top_hours_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    # The time dimension holds exactly the distinct play seconds of this fact and its hour is a
    # function of the second, so the join reduces to reading the hour of each second: the log is
    # parsed once and the plays are counted per second before anything else.
    per_second = s.plays().where(F.col("start_time").isNotNull()).groupBy("start_time").agg(
        F.count(F.lit(1)).alias("__n"))
    counts = per_second.groupBy(calendar_fields("start_time")["hour"].alias("hour_of_day")).agg(
        F.sum("__n").cast("bigint").alias("play_count"))
    return top_n(counts, "play_count", "hour_of_day", 5)


def top_artists_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return top_artists(s.plays(), build_artists(s.songs(), with_id=False))


def top_song_ids_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return top_song_ids(s.plays(), s.songs())


def table_counts_job(spark, source_dir):
    """Row counts of the seven tables a refresh would write, computed without writing them."""
    s = StarInputs(spark, source_dir)
    events, songs = s.events(), s.songs()
    plays = build_songplays(events, songs)
    return count_rows(
        {
            "staging_events_table": events,
            "staging_songs_table": songs,
            "songplays": plays,
            "users": build_users(events),
            "songs": build_songs(songs, with_id=False),
            "artists": build_artists(songs, with_id=False),
            "time": build_time(plays),
        }
    )


# ---------------------------------------------------------------------------------------------
# Star joins, slices and rollups
# ---------------------------------------------------------------------------------------------

_FACT_KEYS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id")


def plays_join_songs(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play with title, year and duration of every songs row of its song_id."""
    dim = songs.select(F.col("song_id").alias("__sid"), "title", "year", "duration")
    joined = songplays.join(dim, songplays.song_id == dim.__sid)
    return joined.select(*_FACT_KEYS, "title", "year", "duration")


def plays_join_time(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Each play with a start_time and the calendar fields of that second."""
    dim = time.select(F.col("start_time").alias("__st"), "hour", "day", "week", "month", "year",
                      "weekday")
    joined = songplays.join(dim, songplays.start_time == dim.__st)
    return joined.select(*_FACT_KEYS, "hour", "day", "week", "month", "year", "weekday")


def plays_join_artists(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Each play with every artists row of its artist_id (several names multiply a play)."""
    dim = artists.select(F.col("artist_id").alias("__aid"), "name", "location", "latitude",
                         "longitude")
    fact = songplays.select("songplay_id", "start_time", "user_id", "song_id", "artist_id")
    joined = fact.join(dim, fact.artist_id == dim.__aid)
    return joined.select("songplay_id", "start_time", "user_id", "song_id", "artist_id", "name",
                         "location", "latitude", "longitude")


def slice_dice(star: DataFrame, slice_on: dict, dice_on: dict) -> DataFrame:
    """Keep rows equal to every ``slice_on`` value and inside every ``dice_on`` value set."""
    cond = F.lit(True)
    for col, value in slice_on.items():
        cond = cond & (F.col(col) == F.lit(value))
    for col, values in dice_on.items():
        cond = cond & F.col(col).isin(list(values))
    return star.where(F.coalesce(cond, F.lit(False)))


def slice_dice_plays(plays_time: DataFrame, level: str = "paid", months=(3, 4),
                     weekdays=(0, 6)) -> DataFrame:
    """Paid plays in March or April on weekends (parameters change the slice and the dice)."""
    cut = slice_dice(plays_time, {"level": level}, {"month": months, "weekday": weekdays})
    return cut.select("songplay_id", "start_time", "user_id", "song_id", "artist_id", "month",
                      "weekday")


def rollup_plays(plays_time: DataFrame) -> DataFrame:
    """Plays and listeners over year > month > level with subtotals and a grand total."""
    from starmart.operators.reports import ROLLUP_LEVELS

    rolled = plays_time.rollup("year", "month", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.grouping_id().alias("__gid"),
    )
    level = F.lit(None).cast("int")
    for gid, lvl in ROLLUP_LEVELS.items():
        level = F.when(F.col("__gid") == gid, F.lit(lvl)).otherwise(level)
    return rolled.select("year", "month", "level", level.alias("grouping_level"), "plays",
                         "listeners")


def cube_plays(plays_time: DataFrame) -> DataFrame:
    """Plays over every combination of weekday and level, with all subtotals."""
    return plays_time.cube("weekday", "level").agg(
        F.grouping_id().cast("int").alias("grouping_set"), F.count(F.lit(1)).alias("plays")
    ).select("weekday", "level", "grouping_set", "plays")


def _plays_time(spark, source_dir):
    s = StarInputs(spark, source_dir)
    plays = s.songplays()
    # The join keeps plays with a start time only; the time table refuses the others.
    return plays_join_time(plays, build_time(plays.where(F.col("start_time").isNotNull())))


def plays_join_songs_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return plays_join_songs(s.songplays(), build_songs(s.songs(), with_id=False))


def plays_join_time_job(spark, source_dir):
    return _plays_time(spark, source_dir)


def plays_join_artists_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return plays_join_artists(s.songplays(), build_artists(s.songs(), with_id=False))


def slice_dice_plays_job(spark, source_dir):
    return slice_dice_plays(_plays_time(spark, source_dir))


def with_calendar(plays: DataFrame) -> DataFrame:
    """Fact rows with a start_time and the calendar fields of that second.

    Equal to ``plays_join_time(plays, build_time(plays))``: the time dimension is a pure function
    of start_time built from this same fact, so attaching its fields is a projection and the fact
    is read once instead of twice.
    """
    fields = calendar_fields("start_time")
    return plays.where(F.col("start_time").isNotNull()).select(
        *plays.columns, *[v.alias(k) for k, v in fields.items()])


def _plays_time_unnumbered(spark, source_dir):
    return with_calendar(StarInputs(spark, source_dir).plays())


def rollup_plays_job(spark, source_dir):
    return rollup_plays(_plays_time_unnumbered(spark, source_dir))


def cube_plays_job(spark, source_dir):
    return cube_plays(_plays_time_unnumbered(spark, source_dir))


def plays_by_hour_weekday_job(spark, source_dir):
    from starmart.plans.activity import plays_by_hour_weekday

    return plays_by_hour_weekday(_plays_time_unnumbered(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Refused inputs
# ---------------------------------------------------------------------------------------------

def event_log_rejects_job(spark, source_dir):
    from starmart.sources.event_log import event_rejects

    s = StarInputs(spark, source_dir)
    return event_rejects(s.log(), s.paths)


def song_file_rejects_job(spark, source_dir):
    from starmart.sources.song_files import song_rejects

    return song_rejects(inputs.song_files(spark, source_dir))
