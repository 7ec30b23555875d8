"""Epoch and calendar arithmetic that does not depend on the session time zone.

Log timestamps are epoch milliseconds in UTC.  Converting through ``timestamp_seconds`` would give a
zoned value whose wall-clock fields follow the session zone, so every conversion here adds an
interval to the UTC epoch as a ``timestamp_ntz``; calendar fields of that value are then the UTC
ones whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999  # the years 1 to 9999


def _in_calendar(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a long, NULL where they name no moment of the years 1 to 9999."""
    ts_ms = (F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms).cast("bigint")
    return F.when(ts_ms.between(_FIRST_MS, _LAST_MS), ts_ms)


def epoch_ms_to_second(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp_ntz`` cut to the second, truncating toward zero.

    ``%`` keeps the sign of the dividend, so ``ts - ts % 1000`` drops the milliseconds toward zero
    (-1999 ms becomes -1 s, i.e. 1969-12-31 23:59:59).
    """
    ts_ms = _in_calendar(ts_ms)
    return F.timestamp_add("MILLISECOND", ts_ms - ts_ms % F.lit(1000), F.expr(_EPOCH))


def epoch_ms_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _in_calendar(ts_ms), F.expr(_EPOCH))


def epoch_ms_to_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds (floor for instants before 1970)."""
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """hour, day, ISO week, month, calendar year and weekday (0 = Sunday) of a ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": (F.dayofweek(ts) - 1).cast("int"),
    }


def iso_week_monday(ts: Column | str) -> Column:
    """The Monday (a date) of the ISO week holding ``ts``."""
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days back to Monday = (dayofweek + 5) % 7.
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
