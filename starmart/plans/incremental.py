"""Incremental loads: append newly landed log files, merge users, upsert the fact.

State lives in the warehouse next to the tables:

* ``loaded_log_files`` - (file_path, load_batch): the manifest of files each committed batch
  loaded.  A batch's staged and quarantined rows are written first, tagged with the batch; the
  manifest rows are written last and are the commit point.  Rows of a batch whose manifest rows
  are missing (a run stopped before committing) are ignored by every reader and the files are
  loaded again by the next run.
* ``parsed_log_lines`` and ``event_id_ranges`` - the lines as they were parsed, written once, and the
  few rows per batch that number its staged events.  ``staging_events_table`` is a view over both.
* ``loaded_song_files`` - the same for the catalog, where song files arrive in batches too.
* ``current_users`` carries the last batch it merged, written in the same atomic table replacement
  as its rows, so a repeated merge of the same batches is a no-op.
* ``merged_batches`` - (target, load_batch): the batches that the fact and the daily summary have
  taken in.  They are merged one by one, each replaces only the partitions it touches, and merging
  a batch again gives the same rows; so a run stopped before its entry is written is simply repeated.

Batches are named by a running number, so their order doesn't depend on clocks.

Event ids continue from the largest committed id plus one, in (landed_at, file_path, line_no)
order, so loading in several runs gives the same ids as one full load when files land in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import ROW_TAG
from starmart.plans import inputs
from starmart.plans.star import build_songplays
from starmart.sources.event_log import LOAD_ORDER, STAGED, id_ranges, parse_in_load_order, rejected
from starmart.sources.song_files import stage_songs
from starmart.sources.warehouse import Warehouse
from starmart.spec import STAGING_EVENTS

DEFAULT_CUT = "2026-04-01 00:00:00"
MANIFEST = "loaded_log_files"
STAGING = "staging_events_table"
LINES = "parsed_log_lines"
ID_RANGES = "event_id_ranges"
REJECTS = "event_log_rejects"
SONG_MANIFEST = "loaded_song_files"
SONG_STAGING = "staging_songs_table"
MERGED = "merged_batches"
ID_RANGE = 1_000_000  # fact rows of so many event ids share a partition


def _new_batch(wh: Warehouse, manifest: str) -> str:
    """Name of the next batch: the running number orders batches, the rest sets those of stopped runs apart."""
    last = wh.table(manifest).agg(F.max("load_batch")).first()[0] if wh.exists(manifest) else None
    return f"{int(last.split('-')[0]) + 1 if last else 1:015d}-{uuid.uuid4().hex[:8]}"


def committed_batches(wh: Warehouse, manifest: str = MANIFEST) -> DataFrame | None:
    if not wh.exists(manifest):
        return None
    return wh.table(manifest).select("load_batch").distinct()


def visible_staging(wh: Warehouse) -> DataFrame | None:
    """Staged rows of committed batches, with their batch tag."""
    batches = committed_batches(wh)
    if batches is None or not wh.exists(STAGING):
        return None
    return wh.table(STAGING).join(batches, "load_batch", "left_semi")


def _next_id(wh: Warehouse) -> int:
    """The event id after the largest one of committed batches."""
    batches = committed_batches(wh)
    if batches is None:
        return 0
    return wh.table(ID_RANGES).join(batches, "load_batch", "left_semi").agg(F.max("next_id")).first()[0] or 0


def _create_staging_view(wh: Warehouse) -> None:
    columns = ", ".join(f"l.{name}" for name in (*STAGING_EVENTS.names[1:], *LOAD_ORDER, "load_batch"))
    wh.spark.sql(f"""
        CREATE OR REPLACE VIEW {wh.qualified(STAGING)} AS
        SELECT /*+ BROADCAST(r) */ l.{ROW_TAG} + r.shift AS event_id, {columns}
        FROM {wh.qualified(LINES)} l
        JOIN {wh.qualified(ID_RANGES)} r ON l.load_batch = r.load_batch AND shiftright(l.{ROW_TAG}, 33) = r.id_range
        WHERE l.load_status = '{STAGED}'""")


def load_new_log_files(spark: SparkSession, source_dir: str, wh: Warehouse,
                       landed_before: str | None = None) -> str | None:
    """Stage the log files not yet in the manifest (optionally only those landed before a cut).

    Returns the committed batch token, or None when there was nothing new.
    """
    paths = inputs.json_paths(spark, source_dir)
    log = inputs.listen_log(spark, source_dir)
    if landed_before is not None:
        log = log.where(F.col("landed_at") < F.lit(f"{landed_before}+00:00").cast("timestamp"))
    if wh.exists(MANIFEST):
        log = log.join(wh.table(MANIFEST).select("file_path"), "file_path", "left_anti")
    new_files = log.select("file_path").distinct()
    if new_files.isEmpty():
        return None
    first_id = _next_id(wh)
    batch = _new_batch(wh, MANIFEST)
    parsed = wh.add_files(LINES, parse_in_load_order(log, paths).withColumn("load_batch", F.lit(batch)))
    wh.append(ID_RANGES, id_ranges(parsed, first_id).withColumn("load_batch", F.lit(batch)))
    _create_staging_view(wh)
    wh.append(REJECTS, rejected(parsed).withColumn("load_batch", F.lit(batch)))
    wh.append(MANIFEST, new_files.select("file_path", F.lit(batch).alias("load_batch")))
    return batch


def incremental_event_load(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT,
                           database: str | None = None) -> DataFrame:
    """Run 1 loads files landed before ``cut``, run 2 the rest, and run 2 is repeated."""
    wh = Warehouse(spark, database or f"music_incremental_{uuid.uuid4().hex[:8]}")
    load_new_log_files(spark, source_dir, wh, landed_before=cut)
    load_new_log_files(spark, source_dir, wh)
    load_new_log_files(spark, source_dir, wh)
    return visible_staging(wh).select(*STAGING_EVENTS.names)


# ---------------------------------------------------------------------------------------------
# Merges driven by committed batches
# ---------------------------------------------------------------------------------------------

def _merged_through(wh: Warehouse, table: str) -> str | None:
    if not wh.exists(table):
        return None
    return wh.table(table).agg(F.max("merged_batch")).first()[0]


def _new_events(wh: Warehouse, after: str | None) -> tuple[DataFrame, str | None]:
    batches = committed_batches(wh)
    if batches is None:
        return None, None
    if after is not None:
        batches = batches.where(F.col("load_batch") > F.lit(after))
    last = batches.agg(F.max("load_batch")).first()[0]
    if last is None:
        return None, None
    rows = wh.table(STAGING).join(batches, "load_batch", "left_semi")
    return rows, last


def merge_users(wh: Warehouse, table: str = "current_users") -> None:
    """Upsert per-user latest attributes and event counts from batches not merged yet."""
    done = _merged_through(wh, table)
    events, last = _new_events(wh, done)
    if events is None:
        return
    # Recency of a user's latest event: ts (NULL oldest), then event_id.
    fresh = events.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max_by(
            F.struct("firstName", "lastName", "gender", "level", "ts"),
            F.struct(F.col("ts").isNotNull(), F.coalesce("ts", F.lit(0)), "event_id"),
        ).alias("__l"),
        F.max(F.struct(F.col("ts").isNotNull(), F.coalesce("ts", F.lit(0)), "event_id")).alias("__key"),
        F.count(F.lit(1)).alias("events"),
    ).select(
        "user_id",
        F.col("__l.firstName").alias("first_name"), F.col("__l.lastName").alias("last_name"),
        F.col("__l.gender").alias("gender"), F.col("__l.level").alias("level"),
        F.col("__l.ts").alias("last_ts"), F.col("__key").alias("recency"), "events",
    )
    cols = ["first_name", "last_name", "gender", "level", "last_ts", "recency"]
    if wh.exists(table):
        old = wh.table(table).drop("merged_batch")
        o, n = old.alias("o"), fresh.alias("n")
        joined = o.join(n, F.col("o.user_id") == F.col("n.user_id"), "full_outer")
        take_new = F.col("o.user_id").isNull() | (
            F.col("n.user_id").isNotNull() & (F.col("n.recency") > F.col("o.recency"))
        )
        merged = joined.select(
            F.coalesce("o.user_id", "n.user_id").alias("user_id"),
            *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols],
            (F.coalesce("o.events", F.lit(0)) + F.coalesce("n.events", F.lit(0))).alias("events"),
        )
    else:
        merged = fresh
    wh.replace(table, merged.select("user_id", *cols, "events", F.lit(last).alias("merged_batch")))


def merge_users_increment(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT,
                          database: str | None = None) -> DataFrame:
    """Build current users from early files, merge the later ones, then repeat the merge."""
    from starmart.functions.temporal import epoch_ms_to_timestamp

    wh = Warehouse(spark, database or f"music_users_{uuid.uuid4().hex[:8]}")
    load_new_log_files(spark, source_dir, wh, landed_before=cut)
    merge_users(wh)
    load_new_log_files(spark, source_dir, wh)
    merge_users(wh)
    load_new_log_files(spark, source_dir, wh)
    merge_users(wh)
    return wh.table("current_users").select(
        "user_id", "first_name", "last_name", "gender", "level",
        epoch_ms_to_timestamp("last_ts").alias("last_seen"), "events",
    )


def _merge_each(wh: Warehouse, target: str, merge) -> None:
    """Call ``merge(events, batch)`` for every committed batch that ``target`` hasn't taken in, oldest first."""
    batches = committed_batches(wh)
    if batches is None:
        return
    if wh.exists(MERGED):
        batches = batches.join(wh.table(MERGED).where(F.col("target") == target), "load_batch", "left_anti")
    for (batch,) in batches.orderBy("load_batch").collect():  # one row per load
        merge(wh.table(STAGING).where(F.col("load_batch") == batch), batch)
        wh.append(MERGED, wh.spark.createDataFrame([(target, batch)], "target string, load_batch string"))


def upsert_songplays(wh: Warehouse, songs: DataFrame, table: str = "songplays_merged", range_size: int = ID_RANGE) -> None:
    """Merge the fact rows of new batches, replacing as a group rows of the same songplay_id.

    The fact is partitioned by ranges of ``range_size`` ids; only ranges with new rows are written.
    """
    def merge(events: DataFrame, batch: str) -> None:
        merged = fresh = build_songplays(events, songs).withColumn("id_range", F.floor(F.col("songplay_id") / range_size)).checkpoint()
        if wh.exists(table):
            touched = wh.table(table).join(fresh.select("id_range").distinct(), "id_range", "left_semi")
            merged = fresh.unionByName(touched.join(fresh.select("songplay_id").distinct(), "songplay_id", "left_anti"))
        wh.replace_partitions(table, merged, ["id_range"])

    _merge_each(wh, table, merge)


def merge_daily_song_plays(wh: Warehouse, songs: DataFrame, table: str = "daily_song_plays") -> None:
    """Bring the plays and listeners per day and song up to date with new batches.

    Each batch's plays per day, song and user are kept, so listeners of several batches count once.  The days
    that a batch touches are summed up anew; all others stay as stored.
    """
    parts = f"{table}_by_user"

    def merge(events: DataFrame, batch: str) -> None:
        plays = build_songplays(events, songs, with_id=False).where(F.col("start_time").isNotNull())
        per_user = (plays.groupBy(F.to_date("start_time").alias("day"), "song_id", "user_id").agg(F.count(F.lit(1)).alias("plays"))
                    .withColumn("load_batch", F.lit(batch)))
        stored = wh.replace_partitions(parts, per_user, ["day", "load_batch"])
        touched = stored.where(F.col("load_batch") == batch).select("day").distinct()
        wh.replace_partitions(table, stored.join(touched, "day", "left_semi").groupBy("day", "song_id").agg(
            F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")), ["day"])

    _merge_each(wh, table, merge)


def load_new_song_files(song_files: DataFrame, wh: Warehouse) -> str | None:
    """Stage the catalog files not yet in the manifest; returns the batch, or None if there was nothing new."""
    if wh.exists(SONG_MANIFEST):
        song_files = song_files.join(wh.table(SONG_MANIFEST), "file_path", "left_anti")
    new_files = song_files.select("file_path").distinct()
    if new_files.isEmpty():
        return None
    batch = _new_batch(wh, SONG_MANIFEST)
    wh.append(SONG_STAGING, stage_songs(song_files).withColumn("load_batch", F.lit(batch)))
    wh.append(SONG_MANIFEST, new_files.withColumn("load_batch", F.lit(batch)))
    return batch


def backfill_songplays(wh: Warehouse, table: str = "songplays") -> None:
    """Add the plays of new events with all songs, and those of earlier events with new songs.

    Rows are only appended.  They carry the name of their run, which counts once ``<table>_runs`` lists it together
    with the last log and song batch it has seen.
    """
    runs = f"{table}_runs"
    seen = wh.table(runs).agg(F.max(F.struct("load_batch", "log_batch", "song_batch"))).first()[0] if wh.exists(runs) else None
    logs, songs = (wh.table(name).join(committed_batches(wh, manifest), "load_batch", "left_semi")
                   for name, manifest in ((STAGING, MANIFEST), (SONG_STAGING, SONG_MANIFEST)))
    last = [committed_batches(wh, manifest).agg(F.max("load_batch")).first()[0] for manifest in (MANIFEST, SONG_MANIFEST)]
    log_seen, song_seen = (seen["log_batch"], seen["song_batch"]) if seen else ("", "")
    if [log_seen, song_seen] == last:
        return
    fresh = build_songplays(logs.where(F.col("load_batch") > log_seen), songs)
    if seen:
        earlier = logs.where(F.col("load_batch") <= log_seen)
        fresh = fresh.unionByName(build_songplays(earlier, songs.where(F.col("load_batch") > song_seen)))
    run = _new_batch(wh, runs)
    wh.append(table, fresh.withColumn("load_batch", F.lit(run)))
    wh.append(runs, wh.spark.createDataFrame([(run, *last)], "load_batch string, log_batch string, song_batch string"))


def visible_songplays(wh: Warehouse, table: str = "songplays") -> DataFrame:
    """The fact rows of completed backfill runs."""
    return wh.table(table).join(committed_batches(wh, f"{table}_runs"), "load_batch", "left_semi").drop("load_batch")


def backfill_songplays_increment(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT, songs_before: str = "song-data/H/",
                                 database: str | None = None) -> DataFrame:
    """Build the fact from the early log files and part of the catalog, extend it by the rest, then repeat that."""
    wh = Warehouse(spark, database or f"music_backfill_{uuid.uuid4().hex[:12]}")
    files = inputs.song_files(spark, source_dir)
    load_new_song_files(files.where(F.col("file_path") < songs_before), wh)
    load_new_log_files(spark, source_dir, wh, landed_before=cut)
    backfill_songplays(wh)
    for _ in range(2):
        load_new_song_files(files, wh)
        load_new_log_files(spark, source_dir, wh)
        backfill_songplays(wh)
    return visible_songplays(wh)


def daily_song_plays_increment(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT, database: str | None = None) -> DataFrame:
    """Summarise the early log files by day and song, merge the later ones, then repeat the merge."""
    wh = Warehouse(spark, database or f"music_daily_{uuid.uuid4().hex[:12]}")
    songs = wh.replace("staging_songs_table", stage_songs(inputs.song_files(spark, source_dir)))
    for landed_before in (cut, None, None):
        load_new_log_files(spark, source_dir, wh, landed_before=landed_before)
        merge_daily_song_plays(wh, songs)
    return wh.table("daily_song_plays").select("day", "song_id", "plays", "listeners")


def upsert_songplays_increment(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT,
                               database: str | None = None) -> DataFrame:
    """Build the fact from early files, upsert the later ones, then repeat the upsert."""
    wh = Warehouse(spark, database or f"music_upsert_{uuid.uuid4().hex[:8]}")
    songs = wh.replace("staging_songs_table", stage_songs(inputs.song_files(spark, source_dir)))
    load_new_log_files(spark, source_dir, wh, landed_before=cut)
    upsert_songplays(wh, songs)
    load_new_log_files(spark, source_dir, wh)
    upsert_songplays(wh, songs)
    load_new_log_files(spark, source_dir, wh)
    upsert_songplays(wh, songs)
    return wh.table("songplays_merged").drop("id_range")


def incremental_event_load_job(spark, source_dir):
    return incremental_event_load(spark, source_dir)


def merge_users_increment_job(spark, source_dir):
    return merge_users_increment(spark, source_dir)


def upsert_songplays_increment_job(spark, source_dir):
    return upsert_songplays_increment(spark, source_dir)


def backfill_songplays_job(spark, source_dir):
    return backfill_songplays_increment(spark, source_dir)


def daily_song_plays_increment_job(spark, source_dir):
    return daily_song_plays_increment(spark, source_dir)
