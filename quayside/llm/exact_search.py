"""Exact search for the largest inner products by pivot-table elimination.

Each vector's distances to a set of pivots are worked out once. By the
triangle inequality, the largest difference between a query's and a
candidate's distance to the same pivot is a lower bound of their distance and
so, with the two lengths, an upper bound of their inner product. Candidates
are evaluated in order of that bound, until the next bound is below the k-th
score found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.vectors import best_of, bounded_sample, finite_vectors, search_in_blocks, stacked

PIVOTS, PIVOT_SAMPLE = 24, 2000
#: Candidates evaluated between two looks at the bound.
STEP = 256
#: Vectors are compared as whole multiples of 1/256.
SCALE = 256


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that are far from each other, each the farthest from those before it."""
    chosen: list[int] = []
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _top_products(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        ids, found = candidates["id"].to_numpy(), []
        points, table = stacked(candidates["vector"]).astype(np.int64), stacked(candidates["pivots"])
        squares = (points.astype(float) ** 2).sum(axis=1)
        for query_id, vector, distances in zip(queries["id"], queries["vector"], queries["pivots"], strict=True):
            query = np.asarray(vector).astype(np.int64)
            least = np.abs(table - distances).max(axis=1, initial=0)
            bound = (squares + float((query.astype(float) ** 2).sum()) - least**2) / 2
            bound += 1e-9 * (np.abs(bound) + squares + 1)  # rounding of the distances
            bound[ids == query_id] = -np.inf
            order = np.argsort(-bound)[: len(ids) - np.count_nonzero(ids == query_id)]
            scores = np.empty(len(order), np.int64)
            done = 0
            while done < len(order) and (done < k or bound[order[done]] >= np.partition(scores[:done], -k)[-k]):
                more = order[done : done + STEP]
                scores[done : done + len(more)] = points[more] @ query
                done += len(more)
            best = best_of(query_id, ids[order[:done]], -scores[:done], k)
            found.append(best.assign(score=-best["score"]))
        return pd.concat(found)

    return search


def top_inner_products(rows: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest integer inner product for each query.

    Components count as ``floor(256 * x)``. ``is_query`` is an SQL condition on
    ``id`` that marks the queries; candidates are all rows with another id.
    Output: ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the
    smaller id. Vectors that are null, empty or hold a null or non-finite
    component, and rows with a null id, take no part; equal rows count once.
    Vectors of different lengths are not compared. Sums must fit 64 bits.
    """
    vectors = finite_vectors(rows, id_col, vector_col)
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    pivots = choose_pivots(bounded_sample(scaled, PIVOT_SAMPLE))

    @F.pandas_udf("array<double>")
    def distances(points: pd.Series) -> pd.Series:
        # Vectors of an unusual length have no pivots in common and are all evaluated.
        return pd.Series([np.linalg.norm(pivots - p, axis=1) if len(p) == pivots.shape[1] else np.zeros(1) for p in points])

    return search_in_blocks(scaled.withColumn("pivots", distances("vector")), is_query, _top_products(k), k, "long", largest=True)
