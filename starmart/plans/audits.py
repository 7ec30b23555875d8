"""Data-quality audits of the loads and the star: constraints, keys, unmatched and ambiguous plays.

The star's declared keys and limits are not enforced by Parquet, and the fact's exact-text match
silently drops or multiplies plays; these reports size each effect.  Wherever an audit compares
events with the catalog, events are first reduced to one row per distinct (artist, song) with a
count, so the comparison joins pairs, not raw events, and a hot song is combined map-side.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import nfc, trimmed
from starmart.operators.quality import duplicate_keys, violations
from starmart.plans import inputs
from starmart.plans.star import (
    StarInputs, build_artists, build_songplays, build_songs, build_time, build_users,
)
from starmart.session import written_once
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from starmart.sources.event_log import parse_log_lines
from starmart.sources.song_files import parse_song_bodies


# ---------------------------------------------------------------------------------------------
# Keys and constraints
# ---------------------------------------------------------------------------------------------

def primary_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Declared key values occurring twice or more, per table (union of per-table aggregates)."""
    parts = [duplicate_keys(df, name, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(events_loose: DataFrame, songs_loose: DataFrame) -> DataFrame:
    """Required-column and byte-limit violations of the seven tables built without enforcement.

    ``events_loose`` / ``songs_loose`` are staged rows with limits and required columns not
    applied.  Surrogate ids and event ids are generated, so they are never NULL and are not built
    here; every other rule is counted in one aggregation pass per table.
    """
    plays = build_songplays(events_loose, songs_loose, with_id=False)
    songs_dim = songs_loose.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists_dim = songs_loose.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()
    time_dim = plays.select("start_time").distinct()
    users = events_loose.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )
    # A star column is held to the limit of the staged column it copies.
    star_limits = {"location": 256, "user_agent": 256, "level": 16, "song_id": 256,
                   "artist_id": 256}
    parts = [
        violations(events_loose, STAGING_EVENTS),
        violations(songs_loose, STAGING_SONGS),
        violations(plays, SONGPLAYS, star_limits),
        violations(users, USERS),
        violations(songs_dim, SONGS),
        violations(artists_dim, ARTISTS),
        violations(time_dim, TIME),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Matching between the log and the catalog
# ---------------------------------------------------------------------------------------------

def _play_pairs(events: DataFrame) -> DataFrame:
    """Distinct (artist, song) of play events with their event counts."""
    return (
        events.where(
            F.coalesce(F.col("page") == F.lit("play"), F.lit(False))
            & F.col("artist").isNotNull() & F.col("song").isNotNull()
        )
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def unmatched_play_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (artist, song) pairs with no staged song of equal artist_name and title."""
    catalog = songs.select(F.col("artist_name").alias("__a"), F.col("title").alias("__t"))
    pairs = _play_pairs(events)
    return pairs.join(
        catalog, (pairs.artist == catalog.__a) & (pairs.song == catalog.__t), "left_anti"
    )


def _normalisers() -> dict[str, callable]:
    return {
        "letter_case": lambda c: F.lower(c),
        "white_space": trimmed,
        "unicode_form": nfc,
    }


def near_miss_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Unmatched plays that would match under case folding, trimming or Unicode NFC."""
    unmatched = unmatched_play_events(events, songs)
    catalog = songs.select("artist_name", "title").where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull()
    ).distinct()
    parts = []
    for label, norm in _normalisers().items():
        u = unmatched.select(norm(F.col("artist")).alias("__a"), norm(F.col("song")).alias("__s"),
                             "events")
        c = catalog.select(norm(F.col("artist_name")).alias("__ca"),
                           norm(F.col("title")).alias("__ct")).distinct()
        hit = u.join(c, (u.__a == c.__ca) & (u.__s == c.__ct), "left_semi")
        parts.append(
            hit.agg(
                F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
                F.count(F.lit(1)).alias("pairs"),
            ).select(F.lit(label).alias("normalisation"), "events", "pairs")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ambiguous_event_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Events matching two or more staged song rows, with match and distinct song_id counts.

    The catalog is reduced to one row per (artist_name, title) first, so each event meets one
    row and the join cannot multiply a hot song's events.
    """
    per_key = songs.groupBy("artist_name", "title").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("song_id").alias("song_ids")
    ).where(F.col("matches") >= 2)
    e = events.select("event_id", "artist", "song")
    joined = e.join(per_key, (e.artist == per_key.artist_name) & (e.song == per_key.title))
    return joined.select("event_id", "matches", "song_ids")


def artist_name_conflicts(songs: DataFrame) -> DataFrame:
    return (
        songs.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count_distinct("artist_name").alias("names"),
            F.count_distinct("artist_location").alias("locations"),
            F.min("artist_name").alias("first_name"),
        )
        .where((F.col("names") > 1) | (F.col("locations") > 1))
    )


def shared_song_titles(songs: DataFrame) -> DataFrame:
    return (
        songs.where(F.col("title").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("song_id").alias("song_ids"),
             F.count_distinct("artist_id").alias("artists"))
        .where(F.col("song_ids") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def primary_key_audit_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    events, songs = s.events(), s.songs()
    plays = build_songplays(events, songs)
    return primary_key_audit({
        "staging_events_table": (events, "event_id"),
        "staging_songs_table": (songs, "song_id"),
        "songplays": (plays, "songplay_id"),
        "users": (build_users(events), "id"),
        "songs": (build_songs(songs), "id"),
        "artists": (build_artists(songs), "id"),
        "time": (build_time(plays), "start_time"),
    })


def constraint_violations_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    # Every table's rules read the parsed rows again.
    ev = written_once(parse_log_lines(s.log(), s.paths).where(F.col("convertible")))
    so = written_once(parse_song_bodies(inputs.song_files(spark, source_dir)).where(F.col("convertible")))
    return constraint_violations(ev, so)


def unmatched_play_events_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return unmatched_play_events(s.events_unnumbered(), s.songs())


def near_miss_matches_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    events = s.events_unnumbered().select("page", "artist", "song").checkpoint()  # every form reads them again
    return near_miss_matches(events, s.songs())


def ambiguous_event_matches_job(spark, source_dir):
    s = StarInputs(spark, source_dir)
    return ambiguous_event_matches(s.events(), s.songs())


def artist_name_conflicts_job(spark, source_dir):
    return artist_name_conflicts(StarInputs(spark, source_dir).songs())


def shared_song_titles_job(spark, source_dir):
    return shared_song_titles(StarInputs(spark, source_dir).songs())
