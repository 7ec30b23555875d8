"""Estimates how long users stay on the free level before they first pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.star import StarInputs
from starmart.plans.star_sql import with_star

DAY_MS = 86_400_000

PAID_CONVERSION_CURVE_SQL = with_star(f""", seen AS (
  SELECT "userId" AS u, min(ts) AS first_ts, max(ts) AS last_ts, min(ts) FILTER (level = 'free') AS free_ts, min(ts) FILTER (level = 'paid') AS paid_ts
  FROM staged_events WHERE "userId" IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid') GROUP BY ALL),
stays AS (SELECT (coalesce(paid_ts, last_ts) - first_ts) // {DAY_MS} AS day, paid_ts IS NOT NULL AS paid FROM seen WHERE free_ts = first_ts),
days AS (SELECT d.day, (SELECT count(*) FROM stays s WHERE s.day >= d.day) AS at_risk, count(*) FILTER (paid) AS converted
         FROM stays d GROUP BY d.day HAVING count(*) FILTER (paid) > 0)
SELECT day, at_risk, converted, (SELECT product(1 - e.converted / e.at_risk) FROM days e WHERE e.day <= d.day) AS still_free FROM days d
""")


def paid_conversion_curve(events: DataFrame) -> DataFrame:
    """The share of users still on the free level after each day on which one first pays (a Kaplan-Meier estimate).

    Users who start on 'free' count from their first event until their first 'paid' one, or until they are last seen, after
    which they no longer count as at risk.  Returns ``(day, at_risk, converted, still_free)``.  Users are counted per day
    before the days are put in order, so the ordered part has one row per day that the log covers.
    """
    level = F.col("level")
    users = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & level.isin("free", "paid"))
             .groupBy("userId").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                    F.min(F.when(level == "free", F.col("ts"))).alias("free_ts"),
                                    F.min(F.when(level == "paid", F.col("ts"))).alias("paid_ts")))
    # Decimals, as two extreme times can lie further apart than a bigint holds.
    day = F.expr(f"(CAST(coalesce(paid_ts, last_ts) AS DECIMAL(20,0)) - first_ts) div {DAY_MS}").alias("day")
    days = users.where("free_ts = first_ts").groupBy(day).agg(F.count(F.lit(1)).alias("users"), F.count("paid_ts").alias("converted"))
    later = Window.orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("users").over(later)).where("converted > 0")
    stay = 1 - F.col("converted") / F.col("at_risk")
    return at_risk.select("day", "at_risk", "converted", F.product(stay).over(Window.orderBy("day")).alias("still_free"))


def paid_conversion_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return paid_conversion_curve(StarInputs(spark, source_dir).events_unnumbered())
