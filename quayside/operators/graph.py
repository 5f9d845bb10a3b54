"""Connected components of graphs and of entity-attribute relations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import staged

log = logging.getLogger(__name__)


def linked_components(links: DataFrame, entity: str, attribute: str) -> DataFrame:
    """Group entities that share an attribute value, transitively.

    ``links`` holds (entity, attribute) pairs, e.g. (customer, phone). Two
    entities are linked when they share an attribute; components are the
    connected groups. Output: ``entity``, ``component`` (the smallest entity
    in its group) for every entity in ``links``. Pairs with a null entity are
    ignored; a null attribute links nothing.

    The relation is never expanded into entity pairs, which would be
    quadratic in the size of a popular attribute: each attribute links its
    entities to the smallest one of them only.
    """
    pairs = links.select(F.col(entity).alias("_e"), F.col(attribute).alias("_a"))
    pairs = staged(pairs.filter(F.col("_e").isNotNull()).distinct(), "links")
    first = staged(pairs.filter(F.col("_a").isNotNull()).groupBy("_a").agg(F.min("_e").alias("_first")), "first-entities")
    stars = pairs.join(first, "_a").select("_e", "_first")
    roots = component_roots(stars, "_e", "_first")
    return (
        pairs.select("_e")
        .distinct()
        .join(roots.withColumnRenamed("node", "_e"), "_e", "left")
        .select(F.col("_e").alias(entity), F.coalesce("component", "_e").alias("component"))
    )


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` for every node that is not the smallest of its component.

    Large-star and small-star steps alternate: every node first hands its
    larger neighbours, then its smaller ones, to its smallest neighbour. Each
    step keeps components as they are and never adds edges, and the number of
    steps grows with the logarithm of the number of nodes, so long chains need
    no round limit. Steps are written to the shared folder to cut lineage.
    So is the smallest neighbour of each node before it is joined: adaptive
    execution splits a node that holds a large share of the edges only where
    the join reads both sides from files, not from an aggregation.
    """
    u, v = F.col("u"), F.col("v")
    current = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    current = staged(current.filter(u != v).distinct(), "edges")
    steps = 0
    while not _is_star_forest(current):
        both = current.union(current.select(v, u))
        smallest = staged(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "smallest")
        large = both.join(smallest, "u").filter(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large, "edges")
        smallest = staged(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        moved = large.join(smallest, "u").filter(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        current = staged(moved.union(smallest).distinct(), "edges")
        steps += 1
    log.info("components settled after %d steps", steps)
    return current.select(u.alias("node"), v.alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one edge to its root and no root has one itself."""
    ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    degrees = ends.groupBy("n").agg(F.sum("up").alias("ups"), F.min("up").alias("root"))
    return degrees.filter((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("root") == 0))).isEmpty()
