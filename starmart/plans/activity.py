"""Activity analytics over the staged event log and the songplays fact.

Log-based reports read staged events (every logged action, plays or not); fact-based reports read
songplays (matched plays only).  All are hash aggregates or bucketed sequence operators, so a hot
user or song is combined map-side rather than gathered in one task.  Times are UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_date, epoch_ms_to_timestamp, iso_week_monday
from starmart.operators.reports import top_per_group
from starmart.operators.sequences import running_count, time_bucket, with_previous
from starmart.plans.star import StarInputs, build_songs
from starmart.sources.event_log import LOAD_ORDER

SESSION_GAP_MS = 30 * 60 * 1000
PLAY_PAGE = "play"


def _is_play(col: str = "page"):
    return F.coalesce(F.col(col) == F.lit(PLAY_PAGE), F.lit(False))


# ---------------------------------------------------------------------------------------------
# Over staged events
# ---------------------------------------------------------------------------------------------

def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: events, distinct users, distinct users with a play."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("userId").alias("active_users"),
            F.count_distinct(F.when(_is_play(), F.col("userId"))).alias("listeners"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (userId, sessionId): events, plays, first and last event and length in ms."""
    return (
        events.where(F.col("sessionId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is_play()).alias("plays"),
            F.min("ts").alias("__lo"),
            F.max("ts").alias("__hi"),
        )
        .select(
            "user_id", "session_id", "events", F.col("plays").cast("bigint"),
            epoch_ms_to_timestamp("__lo").alias("started"),
            epoch_ms_to_timestamp("__hi").alias("ended"),
            (F.col("__hi") - F.col("__lo")).alias("duration_ms"),
        )
    )


def active_stretches(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Events reduced to stretches of ``gap_ms`` of a user's time: ``(userId, first_ms, last_ms, events)``.

    The events of a stretch always belong to one session, so only one row per user and active stretch has to be put
    in order afterwards.
    """
    return (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
            .groupBy("userId", F.floor(F.col("ts") / gap_ms).alias("stretch"))
            .agg(F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"), F.count(F.lit(1)).alias("events")).drop("stretch"))


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join the spans of a user that lie at most ``gap_ms`` apart, and number the results from 1 by time.

    A user's spans are at most as many as fit the time covered, however many events there are.
    """
    by_time = Window.partitionBy("userId").orderBy("first_ms", "last_ms")
    reached = F.max("last_ms").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.when(F.col("first_ms") - reached <= gap_ms, 0).otherwise(1))
    return (starts.withColumn("session_no", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .groupBy("userId", "session_no")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("events").alias("events")))


def as_sessions(spans: DataFrame) -> DataFrame:
    """Numbered spans as a table of sessions."""
    return spans.select(F.col("userId").alias("user_id"), "session_no", epoch_ms_to_timestamp("first_ms").alias("session_start"),
                        epoch_ms_to_timestamp("last_ms").alias("session_end"), "events")


def sessionize_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS, order: Sequence[str] = ()) -> DataFrame:
    """Sessions rebuilt from activity: a new session after more than ``gap_ms`` of silence.

    ``order`` may name columns that order events of one moment; the sessions are the same in any such order.
    """
    return as_sessions(merge_spans(active_stretches(events, gap_ms), gap_ms))


def _level_rows(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    ).select("event_id", "userId", "ts", "level")


def user_level_changes(events: DataFrame) -> DataFrame:
    """Every event whose level differs from the user's previous event (by ts, then event_id)."""
    prev = with_previous(_level_rows(events), ["userId"], time_bucket(F.col("ts")),
                         ["ts", "event_id"], ["level"])
    changed = prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changed.select(
        F.col("userId").alias("user_id"),
        "event_id",
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def users_level_history(events: DataFrame) -> DataFrame:
    """Runs of equal level per user as validity intervals (a type-2 slowly changing dimension)."""
    sort = ["ts", "event_id"]
    prev = with_previous(_level_rows(events), ["userId"], time_bucket(F.col("ts")), sort,
                         ["level"])
    starts = F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    numbered = running_count(prev, ["userId"], time_bucket(F.col("ts")), sort, starts, "run_no")
    runs = numbered.groupBy("userId", "run_no").agg(
        F.min("level").alias("level"),
        F.min("ts").alias("__from"),
        F.count(F.lit(1)).alias("events"),
    )
    nxt = runs.select(
        F.col("userId").alias("__u"), (F.col("run_no") - 1).alias("__r"), F.col("__from").alias("__to")
    )
    joined = runs.join(nxt, (runs.userId == nxt.__u) & (runs.run_no == nxt.__r), "left")
    return joined.select(
        F.col("userId").alias("user_id"),
        "run_no",
        "level",
        epoch_ms_to_timestamp("__from").alias("valid_from"),
        epoch_ms_to_timestamp("__to").alias("valid_to"),
        "events",
    )


def current_users(events: DataFrame, order: tuple = LOAD_ORDER) -> DataFrame:
    """One row per known user with the attributes of the latest event.

    Latest = largest ts with NULL ts oldest, ties by later load position (equal to event_id
    order).  ``max_by`` is a hash aggregate, so a hot user is reduced map-side.
    """
    recency = F.struct(F.col("ts").isNotNull(), F.coalesce(F.col("ts"), F.lit(0)),
                       *[F.col(c) for c in order])
    latest = F.max_by(F.struct("firstName", "lastName", "gender", "level", "ts"), recency)
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(latest.alias("__l"), F.count(F.lit(1)).alias("events"))
        .select(
            "user_id",
            F.col("__l.firstName").alias("first_name"),
            F.col("__l.lastName").alias("last_name"),
            F.col("__l.gender").alias("gender"),
            F.col("__l.level").alias("level"),
            epoch_ms_to_timestamp(F.col("__l.ts")).alias("last_seen"),
            "events",
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each first-seen month active in each later month."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    active = rows.select(
        "userId", F.trunc(epoch_ms_to_date("ts"), "month").alias("month")
    ).distinct()
    cohorts = active.groupBy("userId").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "userId")
    months = (F.year("month") * 12 + F.month("month")) - (
        F.year("cohort_month") * 12 + F.month("cohort_month")
    )
    return joined.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("users")
    )


def _year_month(ts_ms_col: str = "ts"):
    day = epoch_ms_to_date(ts_ms_col)
    return [F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")]


def listening_time_by_month(events: DataFrame) -> DataFrame:
    """Per (year, month, level): seconds played, plays and listeners, from play events."""
    rows = events.where(_is_play() & F.col("ts").isNotNull() & F.col("length").isNotNull())
    return rows.groupBy(*_year_month(), "level").agg(
        F.sum("length").alias("seconds"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
    )


def page_counts_by_month(events: DataFrame) -> DataFrame:
    """Per (year, month, page): events, distinct users and anonymous events."""
    rows = events.where(F.col("ts").isNotNull())
    return rows.groupBy(*_year_month(), "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("userId").alias("users"),
        F.count_if(F.col("userId").isNull()).cast("bigint").alias("anonymous"),
    )


def late_log_rows(events_with_source: DataFrame) -> DataFrame:
    """Staged events filed under a later day than the UTC day of their ts."""
    file_date = F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})-[^/]*$", 1).try_cast("date")
    rows = events_with_source.where(F.col("ts").isNotNull()).select(
        file_date.alias("file_date"), epoch_ms_to_date("ts").alias("__event_date")
    )
    late = rows.select("file_date", F.datediff("file_date", "__event_date").alias("days_late"))
    return late.where(F.col("days_late") > 0).groupBy("file_date", "days_late").agg(
        F.count(F.lit(1)).alias("rows")
    )


def log_file_summary(parsed_lines: DataFrame) -> DataFrame:
    """Per log file: lines, blank, staged and rejected counts and the range of staged ts."""
    staged = F.col("load_status") == F.lit("staged")
    staged_ts = F.when(staged, F.col("ts"))
    return parsed_lines.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("load_status") == F.lit("blank")).cast("bigint").alias("blank_lines"),
        F.count_if(staged).cast("bigint").alias("staged"),
        F.count_if(~F.col("load_status").isin("staged", "blank")).cast("bigint").alias("rejected"),
        epoch_ms_to_timestamp(F.min(staged_ts)).alias("min_ts"),
        epoch_ms_to_timestamp(F.max(staged_ts)).alias("max_ts"),
    )


def duplicate_log_lines(log: DataFrame) -> DataFrame:
    """Non-blank line texts delivered more than once, with the earliest copy's location."""
    rows = log.where(~F.col("line").rlike(r"^\s*$"))
    first = F.min_by(F.struct("file_path", "line_no"), F.struct(*LOAD_ORDER))
    return (
        rows.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("__first"))
        .where(F.col("copies") >= 2)
        .select("line", "copies", F.col("__first.file_path").alias("first_file_path"),
                F.col("__first.line_no").alias("first_line_no"))
    )


# ---------------------------------------------------------------------------------------------
# Over the songplays fact
# ---------------------------------------------------------------------------------------------

def _fact_year_month():
    return [F.year("start_time").cast("int").alias("year"),
            F.month("start_time").cast("int").alias("month")]


def monthly_plays_by_level(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("start_time").isNotNull()).groupBy(*_fact_year_month(), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
    )


def user_listening_summary(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("distinct_songs"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def top_songs_per_month(plays: DataFrame, songs_dim: DataFrame, n: int = 3) -> DataFrame:
    """Top titles of each month: plays per (month, song_id) joined to songs, summed per title."""
    per_song = (
        plays.where(F.col("start_time").isNotNull())
        .groupBy(*_fact_year_month(), "song_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    dim = songs_dim.select(F.col("song_id").alias("__sid"), F.col("title").alias("song_title"))
    joined = per_song.join(dim, per_song.song_id == dim.__sid)
    per_title = joined.groupBy("year", "month", "song_title").agg(
        F.sum("__n").cast("bigint").alias("play_count")
    )
    ranked = top_per_group(per_title, ["year", "month"], "play_count", "song_title", n)
    return ranked.select("year", "month", F.col("rank").cast("int"), "song_title", "play_count")


def weekly_song_trend(plays: DataFrame) -> DataFrame:
    """Plays per (song, ISO week) with the same song's plays in the previous week (0 if none)."""
    weekly = (
        plays.where(F.col("start_time").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("song_id", iso_week_monday("start_time").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    prev = weekly.select(
        F.col("song_id").alias("__sid"),
        F.date_add("week_start", 7).alias("__wk"),
        F.col("plays").alias("__prev"),
    )
    joined = weekly.join(
        prev, (weekly.song_id == prev.__sid) & (weekly.week_start == prev.__wk), "left"
    )
    return joined.select("song_id", "week_start", "plays",
                         F.coalesce(F.col("__prev"), F.lit(0)).cast("bigint").alias("prev_week_plays"))


def artist_play_share(plays: DataFrame) -> DataFrame:
    """Plays per artist and their share of all fact rows (total as a scalar subquery)."""
    total = plays.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        plays.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select("artist_id", "plays", (F.col("plays") / total).cast("double").alias("share"))
    )


def plays_by_hour_weekday(plays_time: DataFrame) -> DataFrame:
    return plays_time.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def daily_active_users_job(spark, source_dir):
    return daily_active_users(StarInputs(spark, source_dir).events_unnumbered())


def session_summary_job(spark, source_dir):
    return session_summary(StarInputs(spark, source_dir).events_unnumbered())


def sessionize_by_gap_job(spark, source_dir):
    return sessionize_by_gap(StarInputs(spark, source_dir).events_unnumbered())


def user_level_changes_job(spark, source_dir):
    return user_level_changes(StarInputs(spark, source_dir).events())


def users_level_history_job(spark, source_dir):
    return users_level_history(StarInputs(spark, source_dir).events())


def current_users_job(spark, source_dir):
    return current_users(StarInputs(spark, source_dir).events_unnumbered())


def retention_cohorts_job(spark, source_dir):
    return retention_cohorts(StarInputs(spark, source_dir).events_unnumbered())


def listening_time_by_month_job(spark, source_dir):
    return listening_time_by_month(StarInputs(spark, source_dir).events_unnumbered())


def page_counts_by_month_job(spark, source_dir):
    return page_counts_by_month(StarInputs(spark, source_dir).events_unnumbered())


def late_log_rows_job(spark, source_dir):
    return late_log_rows(StarInputs(spark, source_dir).events_unnumbered())


def log_file_summary_job(spark, source_dir):
    from starmart.sources.event_log import parse_log_lines

    s = StarInputs(spark, source_dir)
    return log_file_summary(parse_log_lines(s.log(), s.paths))


def duplicate_log_lines_job(spark, source_dir):
    return duplicate_log_lines(StarInputs(spark, source_dir).log())


def monthly_plays_by_level_job(spark, source_dir):
    return monthly_plays_by_level(StarInputs(spark, source_dir).plays())


def user_listening_summary_job(spark, source_dir):
    return user_listening_summary(StarInputs(spark, source_dir).plays())


def top_songs_per_month_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return top_songs_per_month(s.plays(), build_songs(s.songs(), with_id=False))


def weekly_song_trend_job(spark, source_dir):
    return weekly_song_trend(StarInputs(spark, source_dir).plays())


def artist_play_share_job(spark, source_dir):
    plays = StarInputs(spark, source_dir).plays()
    return artist_play_share(plays.select("artist_id").checkpoint())
