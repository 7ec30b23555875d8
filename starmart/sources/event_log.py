"""Stage activity log lines into the typed event staging table through an ordered field-path list.

Input: a table of raw log lines ``(file_path, line_no, landed_at, line)``, one row per line of the
landed log files, and the field-path list ``(position, json_path)``.  The path at position ``i``
fills the ``i``-th column after ``event_id``.

Each line gets one status:

* ``blank``     - empty or white space only; neither staged nor rejected;
* ``malformed`` - not exactly one JSON object (parse error, trailing content, non-object root);
* ``bad_value`` - a value does not convert to its column type (see ``starmart.functions.convert``);
* ``too_long``  - a string exceeds its UTF-8 byte limit;
* ``staged``    - everything else.

Staged lines are numbered by ``event_id``, the 0-based rank of ``(landed_at, file_path, line_no)``.
Repeated lines are staged each time; duplicates are a reporting concern, not a load concern.

Every step is a per-row column expression on the JVM (one ``from_json`` for most lines), so the parse
runs inside whole-stage code generation, scales with the number of input splits, and never falls back to
Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VariantType

from starmart.functions.convert import (
    STRICT_JSON, converts, fence, is_blank, is_single_json_object, needs_type, numeric_value, over_byte_limit, source_token,
    to_string,
)
from starmart.operators.keys import index_by_range, index_tagged, tag_ranges, with_row_tags
from starmart.session import shuffle_partitions, written_once
from starmart.spec import STAGING_EVENTS, TableSpec

# Order of staged events, and the tie-break every per-user ordering uses after ts.
LOAD_ORDER = ("landed_at", "file_path", "line_no")
SOURCE_COLUMNS = ("file_path", "line_no", "landed_at")

STAGED = "staged"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

_CORRUPT = "__corrupt"  # field that holds a line which is no valid JSON


def read_json_paths(paths: DataFrame, spec: TableSpec = STAGING_EVENTS) -> list[str]:
    """The field paths in position order; a list of the wrong length is refused before any job.

    The list is a fixed-size configuration table (one row per staged column), so reading it to the
    driver moves a bounded amount of data.
    """
    expected = len(spec.columns) - 1
    rows = paths.select("position", "json_path").orderBy("position").limit(expected + 1).collect()
    if len(rows) != expected:
        raise ValueError(f"the field-path list must have {expected} entries, found {len(rows)}")
    positions = [r["position"] for r in rows]
    if positions != list(range(1, expected + 1)):
        raise ValueError(f"field-path positions must be 1..{expected}, found {positions}")
    if any(r["json_path"] is None for r in rows):
        raise ValueError("the field-path list has an empty path")
    return [r["json_path"] for r in rows]


def path_key(path: str) -> str:
    """The top-level key that a field path such as ``$['userId']`` or ``$.userId`` names."""
    found = re.fullmatch(r"""\$(?:\['([^']+)'\]|\["([^"]+)"\]|\.([^.\[\]]+))""", path.strip())
    if not found:
        raise ValueError(f"a field path must name one top-level key, found {path!r}")
    return next(key for key in found.groups() if key)


def parse_log_lines(
    log: DataFrame, json_paths: Sequence[str], spec: TableSpec = STAGING_EVENTS, spread: bool = True
) -> DataFrame:
    """Classify every log line and convert its values.

    Returns the source columns, ``status`` and one typed column per staged column (NULL unless the
    line is staged or refused only for length), plus ``convertible`` and ``fits`` flags used by the
    constraint report.  ``spread=False`` parses the lines in the partitions they are in.
    """
    targets = spec.columns[1:]
    if len(json_paths) != len(targets):
        raise ValueError(f"expected {len(targets)} field paths, got {len(json_paths)}")
    if spread:
        log = spread_for_parsing(log)
    # Step 1: parse once, take every value as text.
    keys = [path_key(path) for path in json_paths]
    schema = StructType()
    for key in [*dict.fromkeys(keys), _CORRUPT]:
        schema = schema.add(key, StringType())
    parsed = log.select(*SOURCE_COLUMNS, "line", F.from_json(
        "line", schema, STRICT_JSON | {"columnNameOfCorruptRecord": _CORRUPT}).alias("__v"))
    value = F.col("__v")
    raw = parsed.select(
        *SOURCE_COLUMNS, "line",
        is_blank(F.col("line")).alias("__blank"),
        is_single_json_object(F.col("line"), value.isNotNull() & value[_CORRUPT].isNull()).alias("__object"),
        *[value[key].alias(f"__text{i}") for i, key in enumerate(keys)],
    )
    # Step 2: read each numeric text and the source form of each other value once.
    numeric = [i for i, c in enumerate(targets) if c.type != "string"]
    strings = [i for i, c in enumerate(targets) if c.type == "string"]
    # The few lines with a text that may not have been a JSON string are read again with their types.
    types = StructType()
    for key in dict.fromkeys(keys[i] for i in strings):
        types = types.add(key, VariantType())
    unsure = _any([F.coalesce(needs_type(F.col(f"__text{i}")), F.lit(False)) for i in strings])
    raw = raw.withColumn("__typed", F.when(unsure, F.from_json("line", types, STRICT_JSON)))
    raw = raw.select(
        "*", *[numeric_value(F.col(f"__text{i}"), targets[i].type).alias(f"__num{i}") for i in numeric],
        *[source_token(F.col("line"), keys[i], F.col(f"__text{i}"), F.col("__typed")[keys[i]]).alias(f"__token{i}") for i in strings])
    # Step 3: per-value flags, each computed once.
    as_string = {i: to_string(F.col(f"__text{i}"), F.col(f"__token{i}")) for i in strings}
    flagged = raw.select(
        *SOURCE_COLUMNS, "__blank", "__object",
        *[as_string[i][0].alias(f"__raw{i}") for i in strings],
        *[F.col(f"__num{i}") for i in numeric],
        *[as_string[i][1].alias(f"__ok{i}") for i in strings],
        *[converts(F.col(f"__text{i}"), F.col(f"__num{i}")).alias(f"__ok{i}") for i in numeric],
        *[over_byte_limit(as_string[i][0], targets[i].max_bytes).alias(f"__long{i}")
          for i in strings if targets[i].max_bytes is not None],
    )
    # Step 4: typed values and line-level flags.
    values = [F.col(f"__raw{i}" if c.type == "string" else f"__num{i}").alias(c.name)
              for i, c in enumerate(targets)]
    oks = [F.col(f"__ok{i}") for i in range(len(targets))]
    longs = [F.col(f"__long{i}") for i in strings if targets[i].max_bytes is not None]
    typed = flagged.select(
        *SOURCE_COLUMNS, "__blank", "__object",
        _all(oks).alias("__convertible"), (~_any(longs)).alias("fits"), *values,
    )
    # Step 5: one status per line, first rule that applies.
    status = (
        F.when(F.col("__blank"), F.lit(BLANK))
        .when(~F.col("__object"), F.lit(MALFORMED))
        .when(~F.col("__convertible"), F.lit(BAD_VALUE))
        .when(~F.col("fits"), F.lit(TOO_LONG))
        .otherwise(F.lit(STAGED))
    )
    return fence(typed.select(
        *SOURCE_COLUMNS,
        status.alias("load_status"),
        (F.col("__object") & F.col("__convertible")).alias("convertible"),
        "fits",
        *[c.name for c in targets],
    ))


def spread_for_parsing(df: DataFrame, keys: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Spread a scan with fewer splits than task slots before CPU-heavy parsing.

    Large inputs arrive in many splits and are parsed where they are read; a scan of a few large
    row groups would otherwise parse on a few cores.  The check reads only the planned split count.
    Hash partitioning on the row's identity (rather than round-robin, which sorts every partition
    first to be repeatable) spreads rows evenly and deterministically.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *keys)
    return df


def staged_lines(log: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Staged events without ids, keeping their source columns (cheap: no ranking pass).

    Analyses that only need the load order use ``LOAD_ORDER`` instead of ``event_id``; the two
    orders are the same by construction.
    """
    parsed = parse_log_lines(log, json_paths)
    names = STAGING_EVENTS.names[1:]
    return parsed.where(F.col("load_status") == STAGED).select(*SOURCE_COLUMNS, *names)


def parse_in_load_order(log: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Every line parsed, ready to be written once; ``number_staged`` then gives the event ids.

    The raw lines are dealt into ranges of the load order before they are parsed, so choosing the ranges parses nothing.
    Within a range the staged lines come first, which leaves no gaps between their tags.
    """
    n = max(shuffle_partitions(log.sparkSession), log.sparkSession.sparkContext.defaultParallelism, log.rdd.getNumPartitions())
    parsed = parse_log_lines(log.repartitionByRange(n, *LOAD_ORDER), json_paths, spread=False)
    return with_row_tags(parsed, [F.col("load_status") != STAGED, *LOAD_ORDER])


def number_staged(parsed: DataFrame, first_id: int = 0) -> DataFrame:
    """Staged events of the written lines of ``parse_in_load_order``, with ids and source columns."""
    return index_tagged(parsed.where(F.col("load_status") == STAGED), [*SOURCE_COLUMNS, *STAGING_EVENTS.names[1:]], "event_id", first_id)


def id_ranges(parsed: DataFrame, first_id: int = 0) -> DataFrame:
    """What turns the tags of the written lines of ``parse_in_load_order`` into event ids: one row per range of the load order.

    Kept next to the lines, these few rows number the events whenever they are read, so the lines need not be written again.
    """
    return tag_ranges(parsed.where(F.col("load_status") == STAGED)).select(
        "id_range", (F.col("shift") + first_id).alias("shift"), (F.col("next_index") + first_id).alias("next_id"))


def events_by_range(parsed: DataFrame, ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Staged events of written lines, numbered by their ``id_ranges``; ``keys`` tells several sets of lines apart."""
    return index_by_range(parsed.where(F.col("load_status") == STAGED), ranges, [*STAGING_EVENTS.names[1:], *LOAD_ORDER],
                          "event_id", keys=keys)


def rejected(parsed: DataFrame) -> DataFrame:
    """One row per refused non-blank line, with the reason."""
    return parsed.where(~F.col("load_status").isin(STAGED, BLANK)).select("file_path", "line_no", F.col("load_status").alias("reason"))


def stage_events(
    log: DataFrame,
    json_paths: Sequence[str],
    keep_source: bool = False,
    first_id: int = 0,
) -> DataFrame:
    """The event staging table: staged lines numbered by ``event_id`` in load order."""
    numbered = number_staged(written_once(parse_in_load_order(log, json_paths)), first_id)
    names = STAGING_EVENTS.names
    if keep_source:
        return numbered.select(*names, *SOURCE_COLUMNS)
    return numbered.select(*names)


def event_rejects(log: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Quarantine: one row per refused non-blank line, with the reason."""
    return rejected(parse_log_lines(log, json_paths))


def _all(flags):
    out = F.lit(True)
    for f in flags:
        out = out & f
    return out


def _any(flags):
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out
