"""Finds accounts that play songs in several sessions at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sequences import running_sum, time_bucket, with_previous
from starmart.plans.star import StarInputs

_NEVER = 2**63 - 1


def _level(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of all changes so far at every moment that changes it: ``(keys, at, change, level)``."""
    steps = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change <> 0").checkpoint()
    return running_sum(steps, keys, time_bucket(F.col("at")), ["at"], F.col("change"), "level")


def simultaneous_sessions(events: DataFrame) -> DataFrame:
    """Users with two or more sessions playing at one moment, with the peak and the total time of overlap.

    A play runs from ``ts`` for its length in whole seconds.  A sweep over the starts and ends of plays tells when each
    session plays, a second one over those times how many sessions do; both split a user's time into buckets, so the
    events of a busy account spread over tasks.  Ends and starts at one moment cancel out and don't overlap.
    """
    length_ms = F.floor(F.least("length", F.lit(1e12))).cast("bigint") * 1000
    plays = events.where((F.col("page") == "play") & (F.col("length") >= 1) & F.col("userId").isNotNull()
                         & F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    ends = F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.coalesce(F.try_add("ts", length_ms), F.lit(_NEVER)).alias("at"), F.lit(-1).alias("change")))
    in_session = _level(plays.select("userId", "sessionId", F.inline(ends)), ["userId", "sessionId"])
    turns = in_session.select("userId", "at", F.when(F.col("level") == 0, -1).when(F.col("level") == F.col("change"), 1).alias("change"))
    playing = _level(turns.where("change is not null"), ["userId"]).select("userId", "at", "level").checkpoint()
    spans = with_previous(playing, ["userId"], time_bucket(F.col("at")), ["at"], ["at", "level"])
    peak = F.min(F.struct((-F.col("level")).alias("most"), F.col("at").alias("at")))
    return (spans.groupBy(F.col("userId").alias("user_id"))
            .agg(F.max("level").alias("peak_sessions"), peak.alias("peak"),
                 F.sum(F.when(F.col("prev_level") >= 2, F.col("at") - F.col("prev_at")).otherwise(0)).alias("overlap_ms"))
            .where("peak_sessions >= 2").select("user_id", "peak_sessions", F.col("peak.at").alias("peak_ts"), "overlap_ms"))


def simultaneous_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return simultaneous_sessions(StarInputs(spark, source_dir).events_unnumbered())
