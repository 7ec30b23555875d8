"""Continuous staging of landed log files, with the fact, hourly plays and sessions kept current.

The stream reads landed log files (Parquet with the raw-line columns) in arrival order.  Each
micro-batch is handled by ``foreachBatch`` and written under ``<out>/<output>/batch_id=<n>/``
with overwrite semantics, so a batch replayed after a restart replaces exactly what it wrote
before: together with the stream checkpoint this gives exactly-once results.

Per micro-batch:

* ``lines``    - the lines as they were parsed, written once;
* ``ids``      - a few rows that number the staged events among them; event ids continue after the
  largest id of earlier batches, in (landed_at, file_path, line_no) order;
* ``rejects``  - quarantined lines with their reason;
* ``songplays`` - the batch's events matched to the staged catalog (fixed while streaming);
* ``hourly``   - plays per (UTC hour of ts, userId) of the batch; the hourly result sums them, so a
  late row counts in the hour of its ts whenever its file lands;
* ``sessions`` - the gap-based sessions of every user the batch touched: those held so far, extended
  and joined by the new events.  The latest batch touching a user holds that user's sessions, so late
  events revise sessions already reported, and earlier events are never read again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_timestamp
from starmart.plans.activity import active_stretches, as_sessions, merge_spans
from starmart.plans.star import build_songplays
from starmart.sources.event_log import events_by_range, id_ranges, parse_in_load_order, rejected
from starmart.spec import STAGING_EVENTS

LOG_SCHEMA = "file_path string, line_no int, landed_at timestamp, line string"
OUTPUTS = ("lines", "ids", "rejects", "songplays", "hourly", "sessions")


def _out(out_dir: str, name: str) -> str:
    return posixpath.join(out_dir, name)


def _read_batches(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    path = _out(out_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:  # before the first batch there is no table yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class LogBatchWriter:
    """The ``foreachBatch`` function of the log stream (see module docstring)."""

    def __init__(self, json_paths: Sequence[str], out_dir: str, songs: DataFrame | None = None,
                 sessions: bool = False, hourly: bool = False):
        self.json_paths = list(json_paths)
        self.out_dir = out_dir
        self.songs = songs
        self.sessions = sessions
        self.hourly = hourly

    def _path(self, name: str, batch_id: int) -> str:
        return posixpath.join(_out(self.out_dir, name), f"batch_id={batch_id}")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _read_batches(spark, self.out_dir, "ids")
        first_id = 0
        if prior is not None:
            first_id = prior.where(F.col("batch_id") < batch_id).agg(F.max("next_id")).first()[0] or 0
        parse_in_load_order(batch, self.json_paths).write.mode("overwrite").parquet(self._path("lines", batch_id))
        parsed = spark.read.parquet(self._path("lines", batch_id))
        self._write(id_ranges(parsed, first_id), "ids", batch_id)
        self._write(rejected(parsed), "rejects", batch_id)
        written = events_by_range(parsed, spark.read.parquet(self._path("ids", batch_id)))
        if self.songs is not None:
            self._write(build_songplays(written, self.songs), "songplays", batch_id)
        if self.hourly:
            plays = written.where(F.coalesce(F.col("page") == "play", F.lit(False))
                                  & F.col("ts").isNotNull())
            # Floor to the UTC hour in epoch arithmetic (date_trunc would return a zoned value).
            hour = epoch_ms_to_timestamp(F.floor(F.col("ts") / F.lit(3_600_000)) * F.lit(3_600_000))
            self._write(plays.groupBy(hour.alias("window_start"), "userId").agg(
                F.count(F.lit(1)).alias("plays")), "hourly", batch_id)
        if self.sessions:
            self._write(self._revised_sessions(spark, active_stretches(written), batch_id), "sessions", batch_id)

    def _revised_sessions(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Sessions of every user of the batch: the ones held so far, joined with the new activity."""
        held = _read_batches(spark, self.out_dir, "sessions")
        if held is not None:
            held = latest_sessions(held.where(F.col("batch_id") < batch_id))
            fresh = fresh.unionByName(held.join(fresh.select("userId").distinct(), "userId", "left_semi").select(fresh.columns))
        return merge_spans(fresh)


def start_log_stream(spark: SparkSession, landing_dir: str, json_paths: Sequence[str],
                     out_dir: str, checkpoint: str, songs: DataFrame | None = None,
                     sessions: bool = False, hourly: bool = False, files_per_batch: int | None = None):
    """Start the stream over ``landing_dir``; runs until the available files are processed.

    One batch takes all files that have landed, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = LogBatchWriter(json_paths, out_dir, songs, sessions, hourly)
    return (stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def staged_events(spark: SparkSession, out_dir: str) -> DataFrame:
    lines, ids = (spark.read.parquet(_out(out_dir, name)) for name in ("lines", "ids"))
    return events_by_range(lines, ids, keys=["batch_id"]).select(*STAGING_EVENTS.names)


def streamed_songplays(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(_out(out_dir, "songplays")).drop("batch_id")


def hourly_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = spark.read.parquet(_out(out_dir, "hourly"))
    return partial.groupBy("window_start").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count_distinct("userId").alias("listeners"))


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """Of all written sessions, those of the latest batch that touched their user."""
    latest = sessions.groupBy("userId").agg(F.max("batch_id").alias("batch_id"))
    return sessions.join(latest, ["userId", "batch_id"], "left_semi")


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return as_sessions(latest_sessions(spark.read.parquet(_out(out_dir, "sessions"))))
