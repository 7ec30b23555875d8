"""Gives every listener a review of their year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_date
from starmart.operators.sequences import running_sum
from starmart.plans.matching_sql import RESOLVE_PLAYED_SONGS_SQL
from starmart.plans.song_matching import resolve_played_songs
from starmart.plans.star import StarInputs
from starmart.session import checkpoint_dir

_LISTENER = ["year", "user_id"]
_COUNTS_PER_TASK = 10_000  # different play counts of a year that are put in order together

LISTENER_YEAR_RECAP_SQL = RESOLVE_PLAYED_SONGS_SQL.replace("SELECT event_id, match, song_id, artist_id FROM ranked WHERE place = 1", """,
resolved AS (SELECT event_id, song_id, artist_id FROM ranked WHERE place = 1),
plays AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, "userId" AS user_id, length, song_id, artist_id
          FROM staged_events LEFT JOIN resolved USING (event_id)
          WHERE page = 'play' AND "userId" IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999),
totals AS (SELECT year(day) AS year, user_id, count(*) AS plays, coalesce(sum(length), 0) AS seconds FROM plays GROUP BY ALL),
top_songs AS (SELECT year(day) AS year, user_id, song_id FROM plays WHERE song_id IS NOT NULL GROUP BY year(day), user_id, song_id
              QUALIFY row_number() OVER (PARTITION BY year(day), user_id ORDER BY count(*) DESC, song_id) = 1),
top_artists AS (SELECT year(day) AS year, user_id, artist_id FROM plays WHERE artist_id IS NOT NULL GROUP BY year(day), user_id, artist_id
                QUALIFY row_number() OVER (PARTITION BY year(day), user_id ORDER BY count(*) DESC, artist_id) = 1),
runs AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY year(day), user_id ORDER BY day) AS INT) AS run
         FROM (SELECT DISTINCT user_id, day FROM plays)),
streaks AS (SELECT year, user_id, max(n) AS n FROM (SELECT year(day) AS year, user_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL)
SELECT year, user_id, plays, seconds, song_id AS top_song_id, artist_id AS top_artist_id, n AS longest_streak,
       rank() OVER (PARTITION BY year ORDER BY plays DESC) AS listener_rank
FROM totals JOIN streaks USING (year, user_id) LEFT JOIN top_songs USING (year, user_id) LEFT JOIN top_artists USING (year, user_id)
""")


def _favourite(plays: DataFrame, column: str) -> DataFrame:
    """The value of ``column`` that a listener played most in a year; ties go to the smallest."""
    counts = plays.where(F.col(column).isNotNull()).groupBy(*_LISTENER, column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*_LISTENER).agg(F.min(F.struct(-F.col("n"), column))[column].alias(f"top_{column}"))


def _longest_streak(plays: DataFrame) -> DataFrame:
    """The most days in a row with a play; a listener has at most 366 days in a year."""
    in_order = Window.partitionBy(*_LISTENER).orderBy("day")
    runs = plays.select(*_LISTENER, "day").distinct().withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
    return (runs.groupBy(*_LISTENER, "run").agg(F.count(F.lit(1)).alias("days"))
            .groupBy(*_LISTENER).agg(F.max("days").cast("int").alias("longest_streak")))


def _ranked(totals: DataFrame) -> DataFrame:
    """Add the rank by plays within the year, found by counting listeners per number of plays instead of sorting them."""
    levels = totals.groupBy("year", (-F.col("plays")).alias("fewer")).agg(F.count(F.lit(1)).alias("listeners")).checkpoint()
    upto = running_sum(levels, ["year"], F.floor(F.col("fewer") / _COUNTS_PER_TASK), ["fewer"], F.col("listeners"), "upto")
    ranks = upto.select("year", (-F.col("fewer")).alias("plays"), (F.col("upto") - F.col("listeners") + 1).alias("listener_rank"))
    return totals.join(ranks, ["year", "plays"])


def listener_year_recap(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per year and listener: plays, seconds played, favourite song and artist, longest daily streak and rank.

    Songs are those that ``resolve_played_songs`` gives to the events, so a play counts for one song.  Dates are UTC.
    """
    checkpoint_dir(events.sparkSession)
    resolved = resolve_played_songs(events, songs).select("event_id", "song_id", "artist_id")
    dated = (events.where((F.col("page") == "play") & F.col("userId").isNotNull())
             .select("event_id", F.col("userId").alias("user_id"), "length", epoch_ms_to_date("ts").alias("day")).where("day is not null"))
    plays = dated.join(resolved, "event_id", "left").withColumn("year", F.year("day")).checkpoint()
    totals = plays.groupBy(*_LISTENER).agg(F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds")).checkpoint()
    recap = _ranked(totals).join(_longest_streak(plays), _LISTENER)
    for column in ("song_id", "artist_id"):
        recap = recap.join(_favourite(plays, column), _LISTENER, "left")
    return recap.select(*_LISTENER, "plays", "seconds", "top_song_id", "top_artist_id", "longest_streak", "listener_rank")


def listener_year_recap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return listener_year_recap(s.events(), s.songs())
