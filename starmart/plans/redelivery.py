"""Loads deliveries of log files in which a file may come again with corrections.

Every load appends the events and plays of new or changed files, tagged with the load.  The last step of a load lists its
files in ``log_file_versions``, and from then on the latest listed version of a file is the one that counts.  The tables to
read are views over the rows of these versions:

* ``staging_events_table`` and ``songplays`` hold the rows of current versions only;
* ``users`` and ``time`` are derived from them, so they never disagree with the fact.

All four thus change at one moment, and a load that stopped before that has no effect: the next one loads its files again.
A file is recognised by its content, so the same delivery can be loaded any number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.incremental import _new_batch
from starmart.plans.star import FACT_COLUMNS, build_songplays
from starmart.sources.event_log import stage_events
from starmart.sources.warehouse import Warehouse
from starmart.spec import STAGING_EVENTS

VERSIONS = "log_file_versions"
EVENT_ROWS = "staging_event_versions"
PLAY_ROWS = "songplay_versions"
_VERSION = ("file_path", "load_batch")


def file_contents(log: DataFrame) -> DataFrame:
    """Per log file its number of lines and a sum over them that any changed, added or missing line alters."""
    return log.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.xxhash64("line_no", "landed_at", "line").cast("decimal(38,0)")).alias("content"))


def _create_views(wh: Warehouse) -> None:
    def view(name: str, query: str) -> None:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.qualified(name)} AS {query}")

    def current(rows: str, columns: Sequence[str]) -> str:
        return (f"SELECT {', '.join(columns)} FROM {wh.qualified(rows)} "
                f"LEFT SEMI JOIN {wh.qualified('current_log_files')} USING ({', '.join(_VERSION)})")

    view("current_log_files", f"""
        SELECT file_path, last.load_batch, last.lines, last.content
        FROM (SELECT file_path, max(struct(load_batch, lines, content)) AS last FROM {wh.qualified(VERSIONS)} GROUP BY file_path)""")
    view("staging_events_table", current(EVENT_ROWS, STAGING_EVENTS.names))
    view("songplays", current(PLAY_ROWS, FACT_COLUMNS))
    view("users", f"""
        SELECT event_id AS id, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
        FROM {wh.qualified('staging_events_table')}""")
    view("time", f"""
        SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
               month(start_time) AS month, year(start_time) AS year, dayofweek(start_time) - 1 AS weekday
        FROM (SELECT DISTINCT start_time FROM {wh.qualified('songplays')} WHERE start_time IS NOT NULL)""")


def load_delivery(wh: Warehouse, log: DataFrame, json_paths: Sequence[str], songs: DataFrame) -> str | None:
    """Load the files of a delivery that are new or differ from their current version.

    A changed file's events and plays take the place of all its earlier ones, also where none of its lines can be staged any
    more.  New events are numbered after the largest id given so far; those of other files keep their ids.  Returns the name
    of the load, or None if the delivery held nothing new.
    """
    files = file_contents(log)
    if wh.exists(VERSIONS):
        _create_views(wh)  # a first load may have stopped before it did
        files = files.join(wh.table("current_log_files"), ["file_path", "lines", "content"], "left_anti")
    files = files.checkpoint()
    if files.isEmpty():
        return None
    batch = _new_batch(wh, VERSIONS)
    last_id = wh.table(EVENT_ROWS).agg(F.max("event_id")).first()[0] if wh.exists(EVENT_ROWS) else None
    events = stage_events(log.join(files.select("file_path"), "file_path", "left_semi"), json_paths, keep_source=True,
                          first_id=0 if last_id is None else last_id + 1)
    tagged = events.select(*STAGING_EVENTS.names, "file_path", F.lit(batch).alias("load_batch"))
    stored = wh.append(EVENT_ROWS, tagged).where(F.col("load_batch") == batch)
    wh.append(PLAY_ROWS, build_songplays(stored, songs, keep=_VERSION))
    wh.append(VERSIONS, files.select(*[F.lit(batch).alias(c) if c == "load_batch" else c for c in (*_VERSION, "lines", "content")]))
    _create_views(wh)
    return batch


def drop_replaced_versions(wh: Warehouse) -> None:
    """Write the stored rows anew without those of replaced versions and stopped loads; the views read the same as before.

    Run it when no load is under way.
    """
    current = wh.table("current_log_files").select(*_VERSION)
    for name in (PLAY_ROWS, EVENT_ROWS):
        rows = wh.table(name)
        wh.replace(name, rows.join(current, list(_VERSION), "left_semi").select(rows.columns))
