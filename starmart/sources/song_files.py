"""Stage song catalog files into the typed song staging table, matching keys in any letter case.

Input: one row per catalog file ``(file_path, body)``; the body is normally one JSON object, on
one line or pretty-printed.  A top-level key fills the column whose name equals it ignoring letter
case (``SONG_ID`` fills ``song_id``; ``SONGID`` fills nothing).  The object is read once as a
``map<string,string>``; each column picks the first entry whose lower-cased key equals its name.
Filtering entries avoids ``transform_keys``, which fails when two keys differ only in case.

Statuses, first that applies: ``malformed``, ``missing_song_id``, ``bad_value``, ``too_long``,
``staged``.  Files with equal content stage one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import (
    STRICT_JSON, converts, fence, is_single_json_object, needs_type, numeric_value, over_byte_limit, source_token, to_string,
)
from starmart.sources.event_log import spread_for_parsing
from starmart.spec import STAGING_SONGS, TableSpec

STAGED = "staged"
MALFORMED = "malformed"
MISSING_SONG_ID = "missing_song_id"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"


def _entries_named(entries: Column, name: str) -> Column:
    return F.map_filter(entries, lambda k, _v: F.lower(k) == F.lit(name))


def parse_song_bodies(files: DataFrame, spec: TableSpec = STAGING_SONGS) -> DataFrame:
    """Classify every catalog file and convert its values (see module docstring)."""
    files = spread_for_parsing(files, keys=("file_path",))
    parsed = files.select(
        "file_path", "body", F.from_json("body", "map<string,string>", STRICT_JSON).alias("__m"),
        # Keys that are not all lower case (or are escaped) need the case-insensitive lookup;
        # every other file is read with exact lookups, which are cheaper.
        F.col("body").rlike(r'"[^"]*\p{Lu}[^"]*"\s*:|\\u').alias("__mixed"),
    )
    entries = parsed.select(
        "file_path", "body", "__m", "__mixed",
        is_single_json_object(F.col("body"), F.col("__m").isNotNull()).alias("__object"),
    )

    def lookup(name: str, values: str = "__m") -> Column:
        folded = F.try_element_at(F.map_values(_entries_named(F.col(values), name)), F.lit(1))
        return F.when(F.col("__mixed"), folded).otherwise(F.try_element_at(values, F.lit(name)))

    # Step 1: pick each column's text once (first key equal to the name ignoring case).
    raw = entries.select(
        "file_path",
        "body",
        "__object",
        "__mixed",
        lookup("song_id").isNotNull().alias("__has_song_id"),
        *[lookup(c.name).alias(f"__raw{i}") for i, c in enumerate(spec.columns)],
    )
    # The few files with a text that may not have been a JSON string are read again with their types.
    unsure = F.lit(False)
    for i, c in enumerate(spec.columns):
        if c.type == "string":
            unsure = unsure | F.coalesce(needs_type(F.col(f"__raw{i}")), F.lit(False))
    raw = raw.withColumn("__typed", F.when(unsure, F.from_json("body", "map<string,variant>", STRICT_JSON)))
    raw = raw.select("*", *[
        (source_token(F.col("body"), c.name, F.col(f"__raw{i}"), lookup(c.name, "__typed"), any_case=True) if c.type == "string"
         else numeric_value(F.col(f"__raw{i}"), c.type)).alias(f"__read{i}") for i, c in enumerate(spec.columns)])
    # Step 2: convert each text once.
    values, oks, longs = [], [], []
    for i, col_spec in enumerate(spec.columns):
        text, read = F.col(f"__raw{i}"), F.col(f"__read{i}")
        value, ok = to_string(text, read) if col_spec.type == "string" else (read, converts(text, read))
        values.append(value.alias(col_spec.name))
        oks.append(ok)
        longs.append(over_byte_limit(value, col_spec.max_bytes) if col_spec.type == "string" else F.lit(False))
    convertible = F.lit(True)
    for ok in oks:
        convertible = convertible & ok
    fits = F.lit(True)
    for long_ in longs:
        fits = fits & ~long_
    typed = raw.select(
        "file_path", "__object", "__has_song_id",
        convertible.alias("__convertible"), fits.alias("fits"), *values,
    )
    # Step 3: first reason that applies.
    status = (
        F.when(~F.col("__object"), F.lit(MALFORMED))
        .when(~F.col("__has_song_id"), F.lit(MISSING_SONG_ID))
        .when(~F.col("__convertible"), F.lit(BAD_VALUE))
        .when(~F.col("fits"), F.lit(TOO_LONG))
        .otherwise(F.lit(STAGED))
    )
    return fence(typed.select(
        "file_path",
        status.alias("load_status"),
        (F.col("__object") & F.col("__convertible")).alias("convertible"),
        "fits",
        *spec.names,
    ))


def stage_songs(files: DataFrame) -> DataFrame:
    """The song staging table: one row per staged file, no row id."""
    parsed = parse_song_bodies(files)
    return parsed.where(F.col("load_status") == STAGED).select(*STAGING_SONGS.names)


def song_rejects(files: DataFrame) -> DataFrame:
    """Quarantine: one row per refused catalog file, with the reason."""
    parsed = parse_song_bodies(files)
    return parsed.where(F.col("load_status") != STAGED).select(
        "file_path", F.col("load_status").alias("reason")
    )


def select_prefixes(files: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Files under any of the folder prefixes (plain, case-sensitive), each file once.

    A disjunction of ``startswith`` filters is pushed to the scan as string-prefix predicates, so
    row groups outside the prefixes are skipped; a file under two prefixes matches the disjunction
    once, so nothing is doubled.
    """
    if not prefixes:
        return files.where(F.lit(False))
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("file_path").startswith(p)
    return files.where(cond)
