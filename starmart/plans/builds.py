"""Jobs that load one staging table or build one star table, write it and return it read back.

Every call works in a new database of its own.  A table is switched to its new contents only after they
are completely written, so a row that breaks a required column fails the job and leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.quality import enforce
from starmart.plans import inputs
from starmart.plans.refresh import LAYOUT, stage_catalog, stage_log, stage_sources
from starmart.plans.star import (
    build_artists, build_artists_dedup, build_artists_unique, build_songplays, build_songs, build_songs_dedup,
    build_songs_unique, build_time, build_users, build_users_dedup,
)
from starmart.sources.song_files import select_prefixes, stage_songs
from starmart.sources.warehouse import Warehouse
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAGING_SONGS, TIME, USERS, TableSpec

# Catalog folders loaded by the partial song load unless others are given.
DEFAULT_SONG_PREFIXES = ("song-data/A/B/", "song-data/B/B/")


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"music_build_{uuid.uuid4().hex[:12]}")


def write_star_table(wh: Warehouse, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the star table of ``spec`` in its layout, with its required columns and limits enforced."""
    return wh.replace(spec.name, enforce(df, spec), **LAYOUT[spec.name])


def append_song_folders(wh: Warehouse, song_files: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Append the catalog files under the given folder prefixes to the song staging table."""
    return wh.append("staging_songs_table", enforce(stage_songs(select_prefixes(song_files, prefixes)), STAGING_SONGS))


def _staged_log(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    return stage_log(inputs.listen_log(spark, source_dir), inputs.json_paths(spark, source_dir), wh)


def _staged_catalog(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    return stage_catalog(inputs.song_files(spark, source_dir), wh)


def stage_event_logs_job(spark, source_dir):
    return _staged_log(spark, source_dir, _new_warehouse(spark))


def stage_song_files_job(spark, source_dir):
    return _staged_catalog(spark, source_dir, _new_warehouse(spark))


def stage_song_subfolders_job(spark, source_dir):
    return append_song_folders(_new_warehouse(spark), inputs.song_files(spark, source_dir), DEFAULT_SONG_PREFIXES)


def build_songplays_job(spark, source_dir):
    wh = _new_warehouse(spark)
    return write_star_table(wh, build_songplays(*stage_sources(spark, source_dir, wh)), SONGPLAYS)


def build_time_job(spark, source_dir):
    wh = _new_warehouse(spark)
    plays = write_star_table(wh, build_songplays(*stage_sources(spark, source_dir, wh)), SONGPLAYS)
    return write_star_table(wh, build_time(plays), TIME)


def build_users_job(spark, source_dir):
    wh = _new_warehouse(spark)
    return write_star_table(wh, build_users(_staged_log(spark, source_dir, wh)), USERS)


def build_users_dedup_job(spark, source_dir):
    wh = _new_warehouse(spark)
    return write_star_table(wh, build_users_dedup(_staged_log(spark, source_dir, wh)), USERS)


def _song_table(spark, source_dir, build, spec):
    wh = _new_warehouse(spark)
    return write_star_table(wh, build(_staged_catalog(spark, source_dir, wh)), spec)


def build_songs_job(spark, source_dir):
    return _song_table(spark, source_dir, build_songs, SONGS)


def build_songs_dedup_job(spark, source_dir):
    return _song_table(spark, source_dir, build_songs_dedup, SONGS)


def build_songs_unique_job(spark, source_dir):
    return _song_table(spark, source_dir, build_songs_unique, SONGS)


def build_artists_job(spark, source_dir):
    return _song_table(spark, source_dir, build_artists, ARTISTS)


def build_artists_dedup_job(spark, source_dir):
    return _song_table(spark, source_dir, build_artists_dedup, ARTISTS)


def build_artists_unique_job(spark, source_dir):
    return _song_table(spark, source_dir, build_artists_unique, ARTISTS)
