"""Approximate aggregates: sketches that trade a bounded error for one cheap pass.

Distinct counts use HyperLogLog sketches merged map-side, so a hot song or day costs a sketch of fixed
size instead of a set of user ids.  A sketch holds few values exactly and grows into registers, so small
and large groups take the same path.  ``percentile_approx`` is
a mergeable quantile summary with rank error 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_date
from starmart.plans.star import StarInputs

SKETCH_BITS = 13  # log2 of a sketch's registers: a relative standard deviation of about 1 %
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, group: str, value: str, name: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``group``, in one aggregation pass."""
    sketch = F.hll_sketch_agg(value, F.lit(bits))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def approx_distinct_listeners(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per song (0 when every play is anonymous)."""
    return distinct_estimate(plays.where(F.col("song_id").isNotNull()), "song_id", "user_id", "listeners")


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day of ts."""
    days = events.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_date("ts").alias("day"), "userId")
    return distinct_estimate(days, "day", "userId", "active_users")


def approx_length_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of played length per level (rank error 1e-4)."""
    rows = events.where(
        F.coalesce(F.col("page") == F.lit("play"), F.lit(False)) & F.col("length").isNotNull()
    )
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return rows.groupBy("level").agg(q.alias("__q")).select(
        "level", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def approx_heavy_songs(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with at least ``share`` of all fact rows, in one aggregation pass.

    Per-song counts are combined map-side (each task sends one partial count per song it saw) and
    compared with the total row count, a scalar subquery of the same scan; the counts are exact,
    which is within any error bound.
    """
    total = plays.agg(F.count(F.lit(1))).scalar()
    counts = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return counts.where(F.col("__n") >= total * F.lit(share)).select(
        "song_id", F.col("__n").cast("double").alias("plays_estimate")
    )


def approx_distinct_listeners_job(spark, source_dir):
    return approx_distinct_listeners(StarInputs(spark, source_dir).plays())


def approx_daily_active_users_job(spark, source_dir):
    return approx_daily_active_users(StarInputs(spark, source_dir).events_unnumbered())


def approx_length_quantiles_job(spark, source_dir):
    return approx_length_quantiles(StarInputs(spark, source_dir).events_unnumbered())


def approx_heavy_songs_job(spark, source_dir):
    return approx_heavy_songs(StarInputs(spark, source_dir).plays())
