"""The main star refresh and its variants: full refresh, restart, append-only runs, layout.

``refresh_star`` stages both sources once (each JSON text is parsed in one pass that writes staged
rows and quarantined rows together), then builds the fact and the four dimensions from the written
staging tables, and finally the top-N reports.  Each table is replaced atomically (see
``starmart.sources.warehouse``), so a run stopped at any point leaves every table whole and a
rerun converges to the state of one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import enforce
from starmart.operators.reports import count_rows
from starmart.plans import inputs
from starmart.plans.star import (
    build_artists, build_songplays, build_songs, build_time, build_users, top_artists, top_hours,
    top_songs,
)
from starmart.session import written_once
from starmart.sources.event_log import number_staged, parse_in_load_order, rejected
from starmart.sources.song_files import parse_song_bodies
from starmart.sources.warehouse import Warehouse
from starmart.spec import (
    ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TABLE_ORDER, TIME, USERS,
)

Hook = Callable[[str], None]

# Physical layout of the star tables: the fact bucketed and sorted on its key, the dimensions
# range-partitioned and sorted on their sort keys.  The users' ranges end on the row id, so the many rows
# of one busy user can be split.
LAYOUT = {
    "songplays": {"bucket_by": "songplay_id", "sort_by": SONGPLAYS.sort_key},
    "users": {"range_sort": (*USERS.sort_key, "id")},
    "songs": {"range_sort": SONGS.sort_key},
    "artists": {"range_sort": ARTISTS.sort_key},
    "time": {"range_sort": TIME.sort_key},
}


def _noop(_: str) -> None:
    return None


def stage_sources(spark: SparkSession, source_dir: str, wh: Warehouse,
                  before_write: Hook = _noop) -> tuple[DataFrame, DataFrame]:
    """Stage both inputs of ``source_dir`` (see ``stage_inputs``)."""
    return stage_inputs(inputs.listen_log(spark, source_dir), inputs.song_files(spark, source_dir),
                        inputs.json_paths(spark, source_dir), wh, before_write)


def stage_inputs(log: DataFrame, song_files: DataFrame, paths: list[str], wh: Warehouse,
                 before_write: Hook = _noop) -> tuple[DataFrame, DataFrame]:
    """Parse each source once into a table; publish staging and quarantine from it."""
    return (stage_log(log, paths, wh, before_write), stage_catalog(song_files, wh, before_write))


def stage_log(log: DataFrame, paths: list[str], wh: Warehouse, before_write: Hook = _noop) -> DataFrame:
    """Write the event staging table and the refused log lines; return the staged events."""
    before_write("parsed_log_lines")
    parsed = wh.replace("parsed_log_lines", parse_in_load_order(log, paths))
    before_write("staging_events_table")
    events = wh.replace("staging_events_table", enforce(number_staged(parsed), STAGING_EVENTS))
    before_write("event_log_rejects")
    wh.replace("event_log_rejects", rejected(parsed))
    return events


def stage_catalog(song_files: DataFrame, wh: Warehouse, before_write: Hook = _noop) -> DataFrame:
    """Write the song staging table and the refused catalog files; return the staged songs."""
    before_write("parsed_song_files")
    songs_parsed = wh.replace("parsed_song_files", parse_song_bodies(song_files))
    before_write("staging_songs_table")
    songs = wh.replace("staging_songs_table", enforce(
        songs_parsed.where(F.col("load_status") == "staged").select(*STAGING_SONGS.names),
        STAGING_SONGS))
    before_write("song_file_rejects")
    wh.replace("song_file_rejects", songs_parsed.where(F.col("load_status") != "staged")
               .select("file_path", F.col("load_status").alias("reason")))
    return songs


def refresh_star(spark: SparkSession, source_dir: str, database: str = "music_star",
                 before_write: Hook = _noop, layout: bool = True) -> Warehouse:
    """Full refresh from the raw-line tables of ``source_dir``."""
    wh = Warehouse(spark, database)
    events, songs = stage_sources(spark, source_dir, wh, before_write)
    return build_star(wh, events, songs, before_write, layout)


def refresh_star_from_files(spark: SparkSession, log_prefixes, song_prefixes, json_paths,
                            database: str = "music_star", layout: bool = True) -> Warehouse:
    """Full refresh from raw JSON files in folders (``starmart.sources.files``)."""
    from starmart.sources.files import read_log_files, read_song_files

    wh = Warehouse(spark, database)
    events, songs = stage_inputs(read_log_files(spark, log_prefixes),
                                 read_song_files(spark, song_prefixes), list(json_paths), wh)
    return build_star(wh, events, songs, layout=layout)


def build_star(wh: Warehouse, events: DataFrame, songs: DataFrame, before_write: Hook = _noop,
               layout: bool = True) -> Warehouse:
    """Build the fact, the four dimensions (time from the written fact) and the three reports."""
    lay = LAYOUT if layout else {}
    before_write("songplays")
    plays = wh.replace("songplays", enforce(build_songplays(events, songs), SONGPLAYS),
                       **lay.get("songplays", {}))
    before_write("users")
    wh.replace("users", enforce(build_users(events), USERS), **lay.get("users", {}))
    before_write("songs")
    songs_dim = wh.replace("songs", enforce(build_songs(songs), SONGS), **lay.get("songs", {}))
    before_write("artists")
    artists_dim = wh.replace("artists", enforce(build_artists(songs), ARTISTS),
                             **lay.get("artists", {}))
    before_write("time")
    time_dim = wh.replace("time", enforce(build_time(plays), TIME), **lay.get("time", {}))
    before_write("reports")
    wh.replace("top_songs", top_songs(plays, songs_dim))
    wh.replace("top_hours", top_hours(plays, time_dim))
    wh.replace("top_artists", top_artists(plays, artists_dim))
    return wh


def star_counts(wh: Warehouse, names=TABLE_ORDER) -> DataFrame:
    return count_rows({name: wh.table(name) for name in names})


def run_star_etl(spark: SparkSession, source_dir: str, database: str = "music_star") -> DataFrame:
    """Main entry point: full refresh, then the row counts of the seven tables."""
    return star_counts(refresh_star(spark, source_dir, database))


class StopRequested(RuntimeError):
    """Raised by an interruption hook to stop a refresh part-way."""


def restart_star_refresh(spark: SparkSession, source_dir: str, stop_before: str = "users",
                         database: str | None = None) -> DataFrame:
    """Stop a refresh before ``stop_before`` is written, then run it again to completion.

    The second run rebuilds every table from the sources; the counts equal one clean run and no
    table mixes the two runs.
    """
    database = database or f"music_restart_{uuid.uuid4().hex[:8]}"

    def stop(table: str) -> None:
        if table == stop_before:
            raise StopRequested(f"stopped before writing {table}")

    try:
        refresh_star(spark, source_dir, database, before_write=stop)
    except StopRequested:
        pass
    return star_counts(refresh_star(spark, source_dir, database))


def reset_schema(wh: Warehouse, specs=STAR_TABLES) -> None:
    """Drop the seven tables, then create them empty with their declared column types."""
    for spec in specs:
        wh.drop(spec.name)
    for spec in specs:
        wh.create(spec.name, spec.ddl)


def append_etl_run(spark: SparkSession, source_dir: str, wh: Warehouse) -> None:
    """One run of the append-only job: every table receives rows, nothing is replaced."""
    paths = inputs.json_paths(spark, source_dir)
    top = wh.table("staging_events_table").agg(F.max("event_id")).first()[0]
    first_id = 0 if top is None else top + 1
    parsed = written_once(parse_in_load_order(inputs.listen_log(spark, source_dir), paths))
    wh.append("staging_events_table", number_staged(parsed, first_id).select(*STAGING_EVENTS.names))
    songs_parsed = parse_song_bodies(inputs.song_files(spark, source_dir))
    wh.append("staging_songs_table",
              songs_parsed.where(F.col("load_status") == "staged").select(*STAGING_SONGS.names))
    all_events = wh.table("staging_events_table")
    all_songs = wh.table("staging_songs_table")
    plays = build_songplays(all_events, all_songs)
    wh.append("songplays", plays)
    top = wh.table("users").agg(F.max("id")).first()[0]
    user_base = 0 if top is None else top + 1
    users = build_users(all_events).withColumn("id", F.col("id") + F.lit(user_base))
    wh.append("users", users)
    for name, builder in (("songs", build_songs), ("artists", build_artists)):
        top = wh.table(name).agg(F.max("id")).first()[0]
        base = 0 if top is None else top + 1
        dim = builder(all_songs).withColumn("id", F.col("id") + F.lit(base))
        wh.append(name, dim)
    wh.append("time", build_time(wh.table("songplays")))


def append_etl_twice(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """From empty tables, run the append-only job twice; the row counts show the multiplication."""
    wh = Warehouse(spark, database or f"music_append_{uuid.uuid4().hex[:8]}")
    reset_schema(wh)
    append_etl_run(spark, source_dir, wh)
    append_etl_run(spark, source_dir, wh)
    return star_counts(wh)


def write_star_layout(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Refresh with the fact bucketed and sorted and the dimensions range-sorted; counts read back."""
    wh = refresh_star(spark, source_dir, database or f"music_layout_{uuid.uuid4().hex[:8]}",
                      layout=True)
    return star_counts(wh, ("songplays", "users", "songs", "artists", "time"))


def run_star_etl_job(spark, source_dir):
    return run_star_etl(spark, source_dir, f"music_star_{uuid.uuid4().hex[:8]}")


def restart_star_refresh_job(spark, source_dir):
    return restart_star_refresh(spark, source_dir)


def append_etl_twice_job(spark, source_dir):
    return append_etl_twice(spark, source_dir)


def write_star_layout_job(spark, source_dir):
    return write_star_layout(spark, source_dir)
