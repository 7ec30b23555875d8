"""Readers of raw JSON files in nested folders, producing the raw-line tables the loaders take.

* ``read_song_files`` - one row per catalog file ``(file_path, body)``; each file holds one small
  JSON document (one song), read whole.
* ``read_log_files``  - one row per line ``(file_path, line_no, landed_at, line)``; ``landed_at`` is
  the file's modification time.  Large files are read in parallel by byte ranges.

Both scan every file under the given prefixes at any depth (``recursiveFileLookup``), on any
Hadoop-compatible URI; credentials come from the Spark configuration.  Several prefixes are read
by one reader, so a partial load of chosen sub-folders lists only those folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _read(spark: SparkSession, prefixes: Sequence[str] | str, **options: str | bool) -> DataFrame:
    paths = [prefixes] if isinstance(prefixes, str) else list(prefixes)
    return spark.read.option("recursiveFileLookup", "true").text(paths, **options)


def read_song_files(spark: SparkSession, prefixes: Sequence[str] | str) -> DataFrame:
    """(file_path, body) for every file under the prefixes."""
    return _read(spark, prefixes, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def read_log_files(spark: SparkSession, prefixes: Sequence[str] | str) -> DataFrame:
    """(file_path, line_no, landed_at, line) for every line of every file under the prefixes.

    Lines end at LF (a CR before it is dropped); a final line break does not start an extra empty
    line, and an empty file has no lines.

    A first pass counts the lines of each byte range that Spark reads as one piece.  A line's number is
    its place in its range plus the lines of the ranges before, so no line is moved or held with others.
    """
    lines = _read(spark, prefixes, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("__range"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value"),
        F.monotonically_increasing_id().alias("__at"))
    ranges = lines.groupBy("file_path", "__range").agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy("file_path").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("file_path", "__range", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return lines.join(starts, ["file_path", "__range"]).select(
        "file_path", (F.col("__at") + F.col("__shift")).cast("int").alias("line_no"),
        "landed_at", F.regexp_replace("value", r"\r\z", "").alias("line"))
