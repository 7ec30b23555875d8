"""Profiles the keys and value types that log lines carry, to spot fields that the field-path list misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import STRICT_JSON, fence, is_single_json_object
from starmart.plans.star import StarInputs
from starmart.sources.event_log import path_key, spread_for_parsing

LOG_KEY_PROFILE_SQL = """
WITH objects AS (SELECT landed_at, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS o FROM listen_log),
keys AS (SELECT landed_at, o, unnest(json_keys(o)) AS k FROM objects WHERE o IS NOT NULL),
typed AS (SELECT landed_at, k, json_type(o, '$."' || k || '"') AS t FROM keys)
SELECT k AS json_key,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
       count(*) AS lines, '$[''' || k || ''']' IN (SELECT json_path FROM log_json_paths) AS mapped,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM typed GROUP BY ALL
"""


def _value_type(value: Column) -> Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def log_key_profile(log: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Per top-level key and type of value: lines, whether a field path names the key, and when such lines landed.

    Keys that differ in letter case are two keys.  Lines that are not exactly one JSON object don't count; of a key that
    an object has twice, the first value does.
    """
    parsed = fence(spread_for_parsing(log).select("line", "landed_at", F.from_json("line", "map<string, variant>", STRICT_JSON).alias("values")))
    objects = parsed.where(is_single_json_object(F.col("line"), F.col("values").isNotNull()))
    found = objects.select("landed_at", "values", F.explode(F.array_distinct(F.map_keys("values"))).alias("json_key"))
    return (found.groupBy("json_key", _value_type(F.col("values")[F.col("json_key")]).alias("value_type"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
            .select("json_key", "value_type", "lines", F.col("json_key").isin([path_key(p) for p in json_paths]).alias("mapped"),
                    "first_landed", "last_landed"))


def log_key_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return log_key_profile(s.log(), s.paths)
