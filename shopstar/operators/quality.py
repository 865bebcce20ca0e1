"""Constraint and data-quality checks as distributed queries.

Each check returns its violations as a DataFrame instead of aborting on the
first bad row, so one pass reports everything.  Counting checks use one
aggregate per table (all columns at once); key checks look ids up in sets
that hold one bit per id, so rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.columns import count_if
from shopstar.operators.joins import crowded_ids, id_set, where_in


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value, rows) for each key held by several rows, plus one row for NULL keys.

    Groups of 64 neighbouring ids tell where keys repeat; only the keys there are counted one by
    one, so no task holds a counter for every key of the table.
    """
    keys = df.select(F.col(key).alias("key_value"))
    counted = where_in(keys, "key_value", crowded_ids(df, key)).unionByName(keys.where("key_value is null"))
    counts = counted.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col("key_value").isNull()).checkpoint()


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(value, rows) for each non-NULL child value with no parent row."""
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    return where_in(values, "value", id_set(parent, key), inside=False).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))


def _unpivot_counts(counts: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    return counts.unpivot([], list(names), label, value)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, rows): number of NULLs in each column, zero included."""
    counts = df.agg(*[count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, columns, "column_name", "rows")


def violation_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """(column_name, rows): rows for which each column's violation test is true."""
    counts = df.agg(*[count_if(cond).alias(name) for name, cond in checks.items()])
    return _unpivot_counts(counts, list(checks), "column_name", "rows")


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def missing(df: DataFrame, column: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL, with ``columns`` (all by default)."""
    out = df.where(F.col(column).isNull())
    return out if columns is None else out.select(*columns)


def distribution(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``column``; NULL forms its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def repeated_ids(df: DataFrame, column: str) -> DataFrame:
    """(source_id, rows) for each non-NULL id held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("source_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def key_integrity(df: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """One row: NULL rows of ``column`` and rows whose non-NULL value is not a key of ``dim``.

    Values are counted before the join, so the join sees each distinct value
    once however skewed the column is.
    """
    per_value = df.groupBy(F.col(column).alias("__value")).agg(F.count(F.lit(1)).alias("__rows"))
    keys = dim.groupBy(F.col(dim_key).alias("__key")).agg(F.lit(True).alias("__known"))
    joined = per_value.join(keys, per_value["__value"] == keys["__key"], "left")
    null_rows = F.sum(F.when(F.col("__value").isNull(), F.col("__rows")).otherwise(F.lit(0)))
    dangling = F.sum(
        F.when(F.col("__value").isNotNull() & F.col("__known").isNull(), F.col("__rows")).otherwise(F.lit(0))
    )
    return joined.agg(
        F.coalesce(null_rows, F.lit(0)).cast(T.LongType()).alias("null_rows"),
        F.coalesce(dangling, F.lit(0)).cast(T.LongType()).alias("dangling_rows"),
    )
