"""Constraint checks: required columns, UTF-8 byte limits and declared keys.

Parquet tables in the session catalog accept NULL in a NOT NULL column and count VARCHAR widths in
characters, so the rules are enforced here.  ``enforce`` puts a ``raise_error`` guard inside the
projection that is written, so the write fails and nothing is committed; ``violations`` reports the
same rules as counts without refusing anything; ``duplicate_keys`` reports repeated key values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.spec import TableSpec


def require_not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Fail any action on ``df`` that meets a NULL in one of ``columns``; values pass unchanged."""
    guarded = {
        c: F.when(
            F.col(c).isNull(),
            F.raise_error(F.lit(f"NOT NULL violated: {table}.{c} is NULL")),
        ).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(guarded)


def enforce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Guard every required column and every byte limit of ``spec`` inside the projection."""
    exprs = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.required:
            col = F.when(
                col.isNull(), F.raise_error(F.lit(f"NOT NULL violated: {spec.name}.{c.name}"))
            ).otherwise(col)
        if c.max_bytes is not None:
            col = F.when(
                F.octet_length(col) > F.lit(c.max_bytes),
                F.raise_error(
                    F.lit(f"value too long: {spec.name}.{c.name} exceeds {c.max_bytes} bytes")
                ),
            ).otherwise(col)
        exprs.append(col.cast(c.type).alias(c.name))
    return df.select(*exprs)


def violations(df: DataFrame, spec: TableSpec, byte_limits: dict | None = None) -> DataFrame:
    """Counts of rows breaking each rule of ``spec``: (table_name, column_name, rule, violations).

    All rules are counted in one aggregation pass; rules with no violating row are dropped.
    ``byte_limits`` overrides the limits of the spec (a star column is held to the limit of the
    staged column it copies).
    """
    limits = {c.name: c.max_bytes for c in spec.columns}
    if byte_limits:
        limits.update(byte_limits)
    checks = []
    present = set(df.columns)
    for c in spec.columns:
        if c.name not in present:
            continue
        if c.required:
            checks.append((c.name, "not_null", F.col(c.name).isNull()))
        if limits.get(c.name) is not None:
            checks.append((c.name, "max_bytes", F.octet_length(c.name) > F.lit(limits[c.name])))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint"
        )
    counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"v{i}").cast("bigint").alias("violations"),
                )
                for i, (name, rule, _) in enumerate(checks)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.*").where(F.col("violations") > 0)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring two or more times: (table_name, key_value, occurrences).

    A partial/final hash aggregate, so a hot key is combined map-side before the shuffle.
    ``key_value`` is the value as text (timestamps as yyyy-MM-dd HH:mm:ss).
    """
    kind = dict(df.dtypes)[key]
    return (
        df.groupBy(F.col(key).alias("__k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            _as_text(F.col("__k"), kind).alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def _as_text(col, kind: str):
    if kind.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")
