"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids each
make many cells. A query visits cells by the sum of its halves' distances to
their centroids, nearest first, until they hold enough entries, and these are
ranked again by their true distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.vectors import best_of, bounded_sample, finite_vectors, search_in_blocks, stacked

#: Centroids of each half; they are fitted on at most so many vectors. Every vector is indexed.
CENTROIDS, FIT_SAMPLE, FIT_STEPS = 32, 20_000, 12
#: Share of all entries that a query looks at.
VISITED = 0.5


def fit_centroids(points: np.ndarray, count: int = CENTROIDS) -> np.ndarray:
    """k-means from a fixed random start; empty clusters keep their centroid."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(7).permutation(len(distinct))[:count]]
    for _ in range(FIT_STEPS):
        nearest = squared_distances(points, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance until they hold ``wanted`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half; ``entries`` counts the vectors of each pair of centroids.
    """
    one, two = np.argsort(first), np.argsort(second)
    heap, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append(int(one[i] * len(second) + two[j]))
        held += entries[one[i], two[j]]
        if j + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def _nearest(k: int, n_cells: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        ids, cells, points = candidates["id"].to_numpy(), candidates["cell"].to_numpy(), stacked(candidates["vector"])
        found = []
        for query_id, vector, visited in zip(queries["id"], queries["vector"], queries["visited"], strict=True):
            wanted = np.zeros(n_cells, bool)
            wanted[visited] = True
            entries = np.flatnonzero(wanted[cells] & (ids != query_id))
            distances = np.sqrt(((points[entries] - vector) ** 2).sum(axis=1))
            found.append(best_of(query_id, ids[entries], distances, k))
        return pd.concat(found)

    return search


def nearest_neighbours(
    rows: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, visited: float = VISITED
) -> DataFrame:
    """About the ``k`` nearest candidates of each query by Euclidean distance.

    ``is_query`` is an SQL condition on ``id`` that marks the queries;
    candidates are all rows with another id. Output: ``query_id``, ``rank``,
    ``vec_id``, ``score`` (the exact distance); ties go to the smaller id.
    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows with a null id, take no part; equal rows count once. Vectors of
    an unusual length share one cell that only they visit.
    """
    vectors = finite_vectors(rows, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    sample = bounded_sample(vectors, FIT_SAMPLE)
    length, half = sample.shape[1], sample.shape[1] // 2
    codes = [fit_centroids(part) for part in (sample[:, :half], sample[:, half:])] if len(sample) else []
    shape = tuple(len(c) for c in codes) or (0, 0)
    odd_cell = shape[0] * shape[1]

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        found = np.full(len(points), odd_cell, np.int32)
        usual = np.flatnonzero([len(p) == length for p in points])
        if len(usual):
            both = stacked(points.iloc[usual])
            one, two = (squared_distances(p, c).argmin(axis=1) for p, c in zip((both[:, :half], both[:, half:]), codes, strict=True))
            found[usual] = one * shape[1] + two
        return pd.Series(found)

    indexed = vectors.withColumn("cell", cell("vector"))
    entries = np.zeros(odd_cell + 1, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # one row per pair of centroids
        entries[row["cell"]] = row["count"]
    table, wanted = entries[:-1].reshape(shape), visited * entries.sum() + k

    @F.pandas_udf("array<int>")
    def cells_to_visit(points: pd.Series, asks: pd.Series) -> pd.Series:
        def visit(point: np.ndarray) -> list[int]:
            if len(point) != length:
                return [odd_cell]
            one, two = (squared_distances(p[None], c)[0] for p, c in zip((point[:half], point[half:]), codes, strict=True))
            return visited_cells(one, two, table, wanted)

        return pd.Series([visit(p) if a else None for p, a in zip(points, asks, strict=True)])

    indexed = indexed.withColumn("visited", cells_to_visit("vector", F.expr(is_query)))
    return search_in_blocks(indexed, is_query, _nearest(k, odd_cell + 1), k, "double", largest=False)
