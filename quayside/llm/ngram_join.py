"""Exact Jaccard join of texts on their word n-grams, counted in fragments.

All n-grams have a global order, that of their hashes, which is cut into
fragments of equal width. Equal sets are compared once.

1. The lowest fragment alone shows which sets can have a partner: a set that
   is linked to another shares nearly all of its n-grams, so few of those in
   any fragment may be its own. Most texts end here.
2. For the others, two linked sets share one of their rarest n-grams. Sets
   that do are paired, unless their sizes or the parities of their n-grams in
   512 bins already differ too much. Both tests only rule out pairs that
   cannot be linked.
3. The overlap of each pair is counted in every fragment separately; the sum
   of the partial counts decides.
4. One set in 16 leads: links with leaders are found first. They hold most of a
   large group of near-copies together, so that only pairs of sets which
   are not yet connected are left for a second pass over all sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.near_duplicates import shingle_hashes
from quayside.operators.graph import component_roots
from quayside.workspace import staged

#: The order of n-grams is cut into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 2
#: Parity words of 64 bits each.
PARITY_WORDS = 8
#: Rarest n-grams of a set that tell whether a pair has met before.
FIRST_GRAMS = 32
#: One set in so many is a leader.
LEADERS = 16
#: Sets that share an n-gram are compared in blocks of this many.
BLOCK_SETS = 2048


def _parities(grams: np.ndarray) -> list[int]:
    """Whether each of 512 bins holds an odd number of the n-grams."""
    odd = np.bincount((grams % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _summaries(width: int):
    """Size, digest and lowest fragment of each text's n-gram set."""
    limit = np.uint64(2 ** (64 - FRAGMENT_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lowest = [], [], []
            for text in batch.column(2).cast(pa.binary()):
                grams = shingle_hashes(text.as_py() or b"", width)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                lowest.append(grams[: np.searchsorted(grams, limit)].view(np.int64))
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(lowest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["id", "row", "size", "digest", "lowest"])

    return run


def _whole_sets(width: int):
    """All n-grams of each text and their parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), width) for t in batch.column(2).cast(pa.binary())]
            grams = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            parities = pa.array(map(_parities, sets), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), grams, parities], ["digest", "size", "grams", "parities"])

    return run


def _shared_grams(grams: DataFrame) -> DataFrame:
    """n-grams that more than one set holds, with the number of sets that do."""
    return grams.groupBy("gram").agg(F.count("*").alias("holders")).filter("holders > 1")


def linked_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of digests whose sets overlap by ``percent`` or more.

    Links between sets that others connect already may be missing. ``sets`` has ``digest``, ``size``, ``grams`` and ``parities``, each digest once.
    """
    slim = sets.select("digest", "size", F.explode("grams").alias("gram"))
    ranked = slim.join(staged(_shared_grams(slim.select("gram")), "shared-grams"), "gram")
    ordered = ranked.groupBy("digest", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "gram"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    # Own n-grams are the rarest; what is left of the allowance, and one more, are the rarest shared ones.
    allowed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - own
    prefixes = ordered.filter(allowed > 0).select("digest", "size", F.slice("shared", F.lit(1), allowed.cast("int")).alias("keys"))
    prefixes = prefixes.withColumn("first", F.slice(F.col("keys.gram"), 1, FIRST_GRAMS)).join(sets.select("digest", "parities"), "digest")
    rarest = staged(prefixes.select("digest", "size", "first", "parities", F.explode("keys").alias("key")), "rarest-grams")
    fragment = F.shiftrightunsigned("gram", 64 - FRAGMENT_BITS)
    fragments = staged(slim.groupBy("digest", fragment.alias("fragment")).agg(F.collect_list("gram").alias("grams")), "fragments")
    leads = F.pmod(F.xxhash64("digest"), F.lit(LEADERS)) == 0
    with_leaders = _confirmed(_possible_pairs(rarest.withColumn("mark", leads), F.col("mark_a") | F.col("mark_b"), percent), fragments, percent)
    with_leaders = staged(with_leaders, "links-with-leaders")
    groups = staged(component_roots(with_leaders, "a", "b").withColumnRenamed("node", "digest"), "groups")
    marked = rarest.join(groups, "digest", "left").withColumn("mark", F.coalesce("component", "digest"))
    return with_leaders.unionByName(_confirmed(_possible_pairs(marked, F.col("mark_a") != F.col("mark_b"), percent), fragments, percent))


def _possible_pairs(rarest: DataFrame, wanted: Column, percent: int) -> DataFrame:
    """Pairs of sets that share one of their rarest n-grams and may be linked, among those whose ``mark`` columns are ``wanted``."""
    # A common n-gram's sets are dealt out in blocks, each block of one side meeting all of the other.
    blocks = F.ceil(F.col("key.holders") / BLOCK_SETS).cast("int")
    columns = ("digest", "size", "first", "parities", "mark")
    sides = rarest.select(F.col("key.gram").alias("gram"), blocks.alias("blocks"), *columns)
    left = sides.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    right = sides.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left, right = (s.select("gram", "block", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for s, side in ((left, "a"), (right, "b")))
    differ = reduce(Column.__add__, [F.bit_count(F.col("parities_a")[k].bitwiseXOR(F.col("parities_b")[k])) for k in range(PARITY_WORDS)])
    possible = (
        (F.col("digest_a") < F.col("digest_b"))
        & wanted
        & (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        & (differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
    )
    # A pair that shares several of its rarest n-grams comes from the first one.
    common = F.array_intersect("first_a", "first_b")
    once = (F.size(common) == 0) | (F.get(common, F.lit(0)) == left["gram"])
    joined = left.join(right, (left["gram"] == right["gram"]) & (left["block"] == right["block"]) & possible & once)
    return staged(joined.select("digest_a", "digest_b", "size_a", "size_b").distinct(), "possible-pairs")


def _confirmed(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlaps in all fragments add up to ``percent`` or more."""
    one, other = (fragments.select(F.col("digest").alias(f"digest_{s}"), "fragment", F.col("grams").alias(f"grams_{s}")) for s in "ab")
    partial = pairs.join(one, "digest_a").join(other, ["digest_b", "fragment"])
    partial = partial.select("digest_a", "digest_b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("n"))
    overlaps = partial.groupBy("digest_a", "digest_b", "size_a", "size_b").agg(F.sum("n").alias("shared"))
    linked = F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * percent
    return overlaps.filter(linked).select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b"))


def ngram_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Class of every document under links between sets of word n-grams that overlap by ``percent`` or more.

    A text with fewer than ``width`` words has one n-gram, all its words.
    A-Z count as a-z. Output, one row per input row: ``id_col``,
    ``n_shingles`` (size of the set) and ``component_id`` (the smallest id
    reachable by links, the own included). Texts that are null or without
    words are linked with nothing. Rows with a null id take part; a class of
    such rows only has a null ``component_id``. Other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    found = staged(slim.mapInArrow(_summaries(width), f"id {id_type}, row long, size long, digest binary, lowest array<long>"), "gram-sets")
    distinct = found.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.first("size").alias("size"), F.first("lowest").alias("lowest")
    )
    distinct = staged(distinct, "distinct-sets")

    low = distinct.select("digest", F.explode("lowest").alias("gram"))
    shared = low.join(staged(_shared_grams(low.select("gram")), "shared-grams"), "gram").groupBy("digest").agg(F.count("*").alias("n"))
    own = F.size("lowest") - F.coalesce("n", F.lit(0))
    hopeful = distinct.join(shared, "digest", "left").filter(own * 100 <= F.col("size") * (100 - percent)).select("digest", "size", "row")
    texts = slim.select("row", "text").join(staged(hopeful, "hopeful-sets"), "row").dropDuplicates(["digest"]).select("digest", "size", "text")
    sets = texts.mapInArrow(_whole_sets(width), "digest binary, size long, grams array<long>, parities array<long>")
    links = linked_pairs(staged(sets, "whole-sets"), percent)

    roots = component_roots(links, "a", "b").withColumnRenamed("node", "digest")
    grouped = distinct.select("digest", "id").join(roots, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = staged(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "classes")
    classes = grouped.join(smallest, "component").select("digest", "component_id")
    known = found.select("id", "size", "digest").join(staged(classes, "set-classes"), "digest", "left")
    own_class = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return known.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), own_class.alias("component_id"))
