"""Counting and reconciling tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, column ``n``: the exact row count, nulls and copies included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct values of the key columns; a null key is one value."""
    return df.select(*keys).distinct()


def align_by_position(source: DataFrame, target: DataFrame) -> DataFrame:
    """Give ``target`` the column names of ``source``, pairing columns by position."""
    if len(source.columns) != len(target.columns):
        raise ValueError("source and target have different numbers of columns")
    return target.toDF(*source.columns)


def reconcile(source: DataFrame, target: DataFrame, side: str = "side") -> DataFrame:
    """Set difference in both directions, each row tagged with the side it is on.

    Columns pair by position and types widen as in a SQL ``EXCEPT``; repeats
    do not matter and null equals null. Catalyst turns each difference into a
    null-safe anti join after a distinct, so both sides shuffle once on all
    columns and partial aggregation removes repeats before the shuffle.
    """
    target = align_by_position(source, target)
    only_source = source.subtract(target).select(F.lit("source").alias(side), "*")
    only_target = target.subtract(source).select(F.lit("target").alias(side), "*")
    return only_source.unionByName(only_target)


def reconcile_counts(
    source: DataFrame,
    target: DataFrame,
    source_count: str = "source_count",
    target_count: str = "target_count",
) -> DataFrame:
    """Multiset difference: every distinct row whose number of copies differs.

    Each side is first reduced to (row, copies) with a partial aggregation,
    so a heavily repeated row costs one row per map task in the shuffle; the
    two counts are then matched with a null-safe full outer join.
    """
    target = align_by_position(source, target)
    cols = source.columns
    left = source.groupBy(*cols).agg(F.count(F.lit(1)).alias(source_count))
    right = target.groupBy(*cols).agg(F.count(F.lit(1)).alias(target_count))
    right = right.select(*[F.col(c).alias(f"_t_{c}") for c in cols], target_count)
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_t_{c}"]) for c in cols])
    joined = left.join(right, cond, "full_outer")
    return joined.select(
        *[F.coalesce(left[c], right[f"_t_{c}"]).alias(c) for c in cols],
        F.coalesce(left[source_count], F.lit(0)).alias(source_count),
        F.coalesce(right[target_count], F.lit(0)).alias(target_count),
    ).filter(F.col(source_count) != F.col(target_count))
