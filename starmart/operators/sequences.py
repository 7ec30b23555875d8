"""Ordered per-key operators (previous row, running counts) that do not gather a key in one task.

A window ``partitionBy(user).orderBy(ts)`` sends every event of a user to one task; one shared
account can hold a large share of all events.  These operators split each key's timeline into
time buckets: the row-level window runs per (key, bucket), and what crosses a bucket boundary
(the last row of the previous bucket, the running total before the bucket) is computed on a
per-(key, bucket) aggregate, whose size per key is bounded by the time span, not by the data.
The results equal the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the previous row of the same keys in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (e.g. ``floor(ts / 10 min)``
    when ``order`` starts with ``ts``).  Key columns must not be NULL.  The first row of a key gets
    NULLs.
    """
    order_cols = _cols(order)
    framed = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    framed = framed.withColumn("__first_in_bucket", F.row_number().over(w_in) == 1)
    framed = framed.withColumns({prefix + v: F.lag(v).over(w_in) for v in values})
    last = framed.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("__last")
    )
    w_b = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("__last").over(w_b).alias("__carry"))
    joined = framed.join(carry, [*keys, _B])
    out = joined.withColumns(
        {
            prefix + v: F.when(F.col("__first_in_bucket"), F.col("__carry")[v]).otherwise(
                F.col(prefix + v)
            )
            for v in values
        }
    )
    return out.drop(_B, "__first_in_bucket", "__carry")


def running_sum(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str | Column],
                value: Column, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` up to and including this row, per key; ``df`` is read twice."""
    order_cols = _cols(order)
    framed = df.withColumn(_B, bucket).withColumn("__value", value)
    w_in = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = framed.groupBy(*keys, _B).agg(F.sum("__value").alias("__n"))
    w_b = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, _B, F.coalesce(F.sum("__n").over(w_b), F.lit(0)).alias("__pre"))
    joined = framed.withColumn("__cum", F.sum("__value").over(w_in)).join(before, [*keys, _B])
    return joined.withColumn(name, F.col("__pre") + F.col("__cum")).drop(_B, "__value", "__cum", "__pre")


def running_count(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str | Column],
                  flag: Column, name: str) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including this row, per key."""
    return running_sum(df, keys, bucket, order, flag.cast("long"), name).withColumn(name, F.col(name).cast("int"))


def time_bucket(ts_ms: Column, width_ms: int = 600_000) -> Column:
    """Bucket number of an epoch-millisecond timestamp (floor, so negatives order correctly)."""
    return F.floor(ts_ms / F.lit(width_ms)).cast("long")
