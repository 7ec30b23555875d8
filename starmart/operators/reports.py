"""Reporting operators: counts, top-N, slices and rollups over a star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in the given order; 0 for an empty table.

    Each count is a global aggregate (partial counts per task, one final row), and the results are
    unioned, so no table is collected to the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_n(
    counts: DataFrame, value: str, label: str, n: int, label_nulls_last: bool = True
) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``label`` ascending (NULL last).

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by one merge of ``n`` rows per
    partition (TakeOrderedAndProject), never a global sort.
    """
    tie = F.col(label).asc_nulls_last() if label_nulls_last else F.col(label).asc()
    return counts.orderBy(F.col(value).desc(), tie).limit(n)


def count_then_join(
    fact: DataFrame,
    fact_key: str,
    dimension: DataFrame,
    dim_key: str,
    label: Column | str,
    label_name: str,
    count_name: str = "play_count",
) -> DataFrame:
    """Rows of ``fact`` joined to ``dimension`` on the key, counted per ``label``.

    Equal to ``count(*)`` over the joined rows grouped by label, but the fact is first reduced to
    one row per key (a partial aggregate, so hot keys are combined map-side) and only the per-key
    counts are joined; a key with several dimension rows still counts once per dimension row.
    """
    per_key = fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(
        F.count(F.lit(1)).alias("__n")
    )
    label_col = F.col(label) if isinstance(label, str) else label
    dim = dimension.select(F.col(dim_key).alias("__dk"), label_col.alias(label_name))
    joined = per_key.join(dim, per_key[fact_key] == dim["__dk"])
    return joined.groupBy(label_name).agg(F.sum("__n").cast("bigint").alias(count_name))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    label: str,
    n: int,
    rank_name: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Top ``n`` rows per group by ``value`` desc, ties by ``label`` ascending NULL last.

    Two window passes so no group is ranked in one task whole: rows are first ranked within
    (group, hash(label) % spread) slices and only each slice's top ``n`` survive; the final rank
    then sees at most ``spread * n`` rows per group.  Labels must be unique within a group (the
    input is one row per group and label), which makes the order total and the result exact.
    """
    from pyspark.sql import Window

    order = [F.col(value).desc(), F.col(label).asc_nulls_last()]
    salted = df.withColumn("__slice", F.pmod(F.hash(F.col(label)), F.lit(spread)))
    w1 = Window.partitionBy(*group, "__slice").orderBy(*order)
    kept = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = kept.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= n)
    return ranked.drop("__slice", "__r")


ROLLUP_LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}
