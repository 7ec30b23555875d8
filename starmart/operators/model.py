"""Dimensional modelling operators: facts by equi-join, distinct dimensions, canonical values.

All operators are built from joins and hash aggregates, never from windows partitioned by a
business key: a key holding a large share of the rows would put all of them in one task, while a
partial/final aggregate combines it map-side and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_index


def equi_join(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "inner"
) -> DataFrame:
    """Join on equal column pairs; NULL never matches and repeated keys multiply rows."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def distinct_dimension(
    df: DataFrame, columns: Sequence[tuple[str, str | Column]], id_col: str | None = "id"
) -> DataFrame:
    """Distinct tuples of ``columns`` ((output name, source) pairs), NULLs equal, with dense ids.

    Ids are the rank of each tuple in ascending order of all its columns (NULL last), so the same
    input always gives the same ids.
    """
    projected = df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                            for name, src in columns]).distinct()
    if id_col is None:
        return projected
    names = [name for name, _ in columns]
    return with_dense_index(projected, [F.col(n).asc_nulls_last() for n in names], id_col)


def one_row_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The row of each key whose ``columns``, compared in turn, are smallest; NULL counts as largest."""
    ranked = F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    return df.groupBy(key).agg(F.min(ranked).alias("__row")).select(key, *[F.col("__row")[c].alias(c) for c in columns])


def canonicalize(df: DataFrame, key: str, value: str) -> DataFrame:
    """Replace ``value`` by the smallest non-null value of its ``key`` (NULL keys keep NULL).

    Equivalent to ``first_value(value) over (partition by key order by value nulls last rows
    between unbounded preceding and unbounded following)``, computed as an aggregate joined back
    so that a hot key is reduced map-side.  NULL keys form their own group.
    """
    smallest = df.groupBy(F.col(key).alias("__key")).agg(F.min(value).alias("__canon"))
    joined = df.join(smallest, F.col(key).eqNullSafe(F.col("__key")), "left")
    return joined.select(
        *[F.col("__canon").alias(value) if c == value else F.col(c) for c in df.columns]
    )
