"""Stratified random samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, stratum: Column, per_stratum: int, seed: int = 17, row_cols: Sequence[str] | None = None, source: str | None = None
) -> DataFrame:
    """Up to ``per_stratum`` distinct rows from each stratum, uniformly without replacement.

    Rows are made distinct, then each gets a pseudo-random key: a seeded
    64-bit hash of the row, so a retried task draws exactly the same sample.
    Keeping the rows with the smallest keys in each stratum is a uniform
    sample without replacement. The rank filter lets Spark keep only the top
    rows of each stratum within every map task before the shuffle, so a
    stratum holding a large share of the table sends at most
    ``per_stratum`` rows per task. Output: the stratum as ``_stratum`` plus
    the row columns.

    Where ``stratum`` is costly and depends on one column only, name that as
    ``source``: rows are then sampled for each of its values first, which leaves the
    sample as it is, and ``stratum`` is worked out for the rows left.
    """
    cols = list(row_cols) if row_cols is not None else df.columns
    distinct = df.select(*cols).distinct()
    keyed = distinct.withColumn("_rkey", F.xxhash64(F.lit(seed), *cols))

    def smallest(rows: DataFrame, part: str) -> DataFrame:
        w = Window.partitionBy(part).orderBy("_rkey", *cols)
        return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= per_stratum).drop("_rank")

    few = smallest(keyed, source) if source else keyed
    return smallest(few.withColumn("_stratum", stratum), "_stratum").select("_stratum", *cols)
