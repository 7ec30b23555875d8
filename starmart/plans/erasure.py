"""Erases users from the tables of a refreshed star, files included."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.refresh import LAYOUT, refresh_star
from starmart.sources.warehouse import Warehouse

ERASED_FROM = ("staging_events_table", "songplays", "users", "time")


def cancelled_users(events: DataFrame) -> DataFrame:
    """Users with an event on the page that confirms a cancellation."""
    return events.where((F.col("page") == "cancel_confirmed") & F.col("userId").isNotNull()).select(F.col("userId").alias("user_id")).distinct()


def erase_users(wh: Warehouse, users: DataFrame | None = None) -> DataFrame:
    """Delete all rows of ``users`` (one column ``user_id``), by default of those who cancelled.

    They leave the staged events, the parsed log lines, the fact and the users; the time table loses the seconds that no play
    has any more.  Rows without a user stay, and all others keep their values.  Returns ``(table_name, rows_before, rows_after)``.
    Tables without a row to erase are not written.  Files that earlier refreshes left behind are not touched: erase users
    before the next refresh, or let the storage expire such files.
    """
    spark = wh.spark
    for name in (*ERASED_FROM, "parsed_log_lines"):
        wh.finish_rewrite(name)  # of a run that stopped part-way
    gone = (cancelled_users(wh.table("staging_events_table")) if users is None else users.select("user_id").distinct()).checkpoint()

    def without(name: str, column: str) -> DataFrame:
        return wh.table(name).join(gone.withColumnRenamed("user_id", column), column, "left_anti")

    counts = []
    # The staged events name the users who cancelled, so they go last: a stopped run finds the same users again.
    for name, column in (("parsed_log_lines", "userId"), ("songplays", "user_id"), ("users", "user_id"), ("time", None), ("staging_events_table", "userId")):
        if not wh.exists(name):
            continue
        table = wh.table(name)
        kept = without(name, column) if column else table.join(wh.table("songplays").select("start_time").distinct(), "start_time", "left_semi")
        before, after = table.count(), kept.count()
        if after < before:
            wh.rewrite(name, kept.select(table.columns), **LAYOUT.get(name, {}))
        counts.append((name, before, after))
    return spark.createDataFrame([c for c in counts if c[0] in ERASED_FROM], "table_name string, rows_before bigint, rows_after bigint")


def erase_cancelled_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the star, then erase everyone who cancelled."""
    return erase_users(refresh_star(spark, source_dir, f"music_erase_{uuid.uuid4().hex[:12]}"))
