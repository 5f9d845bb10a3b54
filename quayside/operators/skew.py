"""Joins on keys of which a few hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import staged

#: Rows of one key that a task should join.
ROWS_PER_PART = 1_000_000


def frequent_keys(rows: DataFrame, key: str, above: int) -> DataFrame:
    """``key`` and ``rows`` of the keys with more than ``above`` rows: at most one for every ``above`` rows of the table."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > above)


def split_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner", rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``large.join(small, key, how)`` for the joins that keep or match rows of ``large`` (inner, left, left_semi, left_anti).

    Rows of a frequent key are dealt out evenly to several parts, and the rows
    of ``small`` with that key are repeated for each. All other keys are joined
    as usual. The table of frequent keys is small by its definition, so it is
    sent to every task. A row's part depends on its content alone, so a task that
    runs again deals its rows out as before; where many rows of ``large`` are
    equal, give it a column that tells them apart.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the small side")
    parts = F.ceil(F.col("rows") / rows_per_part).cast("int").alias("_parts")
    frequent = F.broadcast(staged(frequent_keys(large, key, rows_per_part).select(key, parts), "frequent-keys"))
    columns = [*large.columns, *([c for c in small.columns if c != key] if how in ("inner", "left") else [])]
    n = F.coalesce("_parts", F.lit(1))
    dealt = large.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(*large.columns), n).cast("int"))
    repeated = small.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [key, "_part"], how).select(*columns)
