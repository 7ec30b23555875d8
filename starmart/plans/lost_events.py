"""Finds events that never reached the staged log by the gaps in each session's event numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sequences import with_previous
from starmart.plans.star import StarInputs
from starmart.plans.star_sql import with_star
from starmart.session import checkpoint_dir

_NUMBERS_PER_TASK = 100_000  # event numbers of one session that are put in order together

LOST_LOG_EVENTS_SQL = with_star(""", numbers AS (
  SELECT "sessionId" AS s, CAST("itemInSession" AS BIGINT) AS n, min(ts) AS first_ts, max(ts) AS last_ts
  FROM staged_events WHERE "sessionId" IS NOT NULL AND "itemInSession" IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lag(n) OVER w AS before, lag(last_ts) OVER w AS after_ts FROM numbers WINDOW w AS (PARTITION BY s ORDER BY n))
SELECT s AS session_id, CAST(before + 1 AS INT) AS first_missing, CAST(n - 1 AS INT) AS last_missing, n - before - 1 AS missing,
       after_ts, first_ts AS before_ts
FROM steps WHERE n - before > 1
""")


def lost_log_events(events: DataFrame) -> DataFrame:
    """One row per gap in a session's event numbers, with the times between which the missing events happened.

    Returns ``(session_id, first_missing, last_missing, missing, after_ts, before_ts)``; a time is NULL if no event beside the
    gap has one.  Events lost before the first or after the last number of a session leave no gap.  Events are reduced to
    one row per number first, and a session's numbers are split into ranges, so no session has to fit in one task.
    """
    checkpoint_dir(events.sparkSession)
    numbers = (events.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
               .groupBy(F.col("sessionId").alias("session_id"), F.col("itemInSession").cast("bigint").alias("number"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).checkpoint())
    steps = with_previous(numbers, ["session_id"], F.floor(F.col("number") / _NUMBERS_PER_TASK), ["number"], ["number", "last_ts"])
    return steps.where(F.col("number") - F.col("prev_number") > 1).select(
        "session_id", (F.col("prev_number") + 1).cast("int").alias("first_missing"), (F.col("number") - 1).cast("int").alias("last_missing"),
        (F.col("number") - F.col("prev_number") - 1).alias("missing"), F.col("prev_last_ts").alias("after_ts"), F.col("first_ts").alias("before_ts"))


def lost_log_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lost_log_events(StarInputs(spark, source_dir).events_unnumbered())
