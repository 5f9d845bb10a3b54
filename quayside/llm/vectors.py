"""Vector tables for searches, and the dealing of queries and candidates to tasks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import staged

#: Candidates and queries that one task compares; a task holds both in memory.
BLOCK_CANDIDATES, BLOCK_QUERIES = 4096, 2048


def finite_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and only finite components; equal rows once."""
    vector = F.col(vector_col).cast("array<double>")
    # The difference of an infinite number or NaN with itself is not 0.
    finite = F.forall(vector, lambda x: F.coalesce(x - x == 0, F.lit(False)))
    valid = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return valid.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)).distinct()


def bounded_sample(vectors: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors, those with the smallest hashes, that share the commonest length."""
    rows = [r[0] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(size).select("vector").collect()]
    lengths = [len(r) for r in rows]
    usual = max(set(lengths), key=lengths.count, default=0)
    return np.array([r for r in rows if len(r) == usual]).reshape(-1, usual)


def search_in_blocks(
    vectors: DataFrame, is_query: str, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], k: int, score_type: str, largest: bool
) -> DataFrame:
    """Run ``search`` on every pair of a query block and a candidate block and merge the best ``k``.

    ``vectors`` has ``id``, ``vector`` and further columns for ``search``, which
    gets the rows of both sides and returns ``query_id``, ``vec_id`` and
    ``score``. Only vectors of equal length meet. Blocks are dealt by a hash of
    the id, so no value or neighbourhood can fill one task, and their sizes do
    not depend on the table's.
    """
    vectors = staged(vectors.withColumn("asks", F.expr(is_query)), "vectors")
    counts = vectors.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = (max(1, math.ceil(n / size)) for n, size in zip(counts, (BLOCK_CANDIDATES, BLOCK_QUERIES), strict=True))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    candidates = dealt(vectors.withColumn("asks", F.lit(False)), "block", n_blocks, "queries", n_query_blocks)
    queries = dealt(vectors.filter("asks"), "queries", n_query_blocks, "block", n_blocks)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"]
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(rows[asks], rows[~asks])

    found = (
        candidates.unionByName(queries)
        .withColumn("length", F.size("vector"))
        .groupBy("block", "queries", "length")
        .applyInPandas(compared, f"query_id long, vec_id long, score {score_type}")
    )
    order = F.desc("score") if largest else F.asc("score")
    best = Window.partitionBy("query_id").orderBy(order, "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list())


def best_of(query_id: int, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The first ``k`` by score, smallest first, then id."""
    order = np.lexsort((ids, scores))[:k]
    return pd.DataFrame({"query_id": query_id, "vec_id": ids[order], "score": scores[order]})
