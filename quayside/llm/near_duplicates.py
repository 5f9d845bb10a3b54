"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts gives each document its set of word shingles as
   64-bit hashes, a digest of that set, 128 minima cut to their low 4 bits and
   packed into 64 bytes, and one key per band of 4 minima.
2. Documents with equal sets collapse to one digest, so copies cost nothing
   further down.
3. Digests that share a band key, directly or through others, form a family.
   Two sets at the threshold of 0.75 miss each other in all 32 bands with
   probability 0.000005.
4. Within a family, the packed signatures estimate each pair's similarity
   (corrected for chance agreement of 4 bits); pairs that may reach the
   threshold and are not yet connected are confirmed on their full sets.
   Large families are dealt out in blocks; each pair of blocks is one task.
5. Confirmed links form the groups; each group keeps its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.graph import component_roots, linked_components
from quayside.workspace import staged

MINIMA, BANDS, BITS = 128, 32, 4
#: Estimates from 128 minima deviate by 0.04; five deviations below the threshold lose no link.
ESTIMATE_SLACK = 0.2
#: Sets and shingles that one task compares at a time.
BLOCK_SETS, BLOCK_SHINGLES = 3000, 2_000_000

_SKETCH = "n_shingles long, digest binary, signature binary, bands array<long>"


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z read as a-z.

    A text with fewer than ``width`` words has one shingle, the whole
    sequence; a text without words has none.
    """
    words = text.lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashed
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= hashed[k : len(words) - span + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 128 random linear hashes over the shingles."""
    random = np.random.default_rng(20)
    factor = random.integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
    offset = random.integers(0, 2**32, MINIMA, np.uint32)
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        values = factor[:, None] * short[None, start : start + 1024]
        values += offset[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


def pack(low: np.ndarray) -> bytes:
    """The low 4 bits of each minimum, two to a byte."""
    bits = (low & np.uint32(2**BITS - 1)).astype(np.uint8)
    return (bits[0::2] | (bits[1::2] << BITS)).tobytes()


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, freed of the 1 in 16 that agree by chance."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    differ &= np.uint64(0x1111111111111111)
    agree = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / MINIMA
    chance = 2.0**-BITS
    return (agree - chance) / (1 - chance)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_hashes(text.as_py() or b"", width)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                low = minima(shingles)
                bands = [xxhash.xxh3_64_intdigest(part.tobytes(), seed=k) >> 1 for k, part in enumerate(low.reshape(BANDS, -1))]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), pack(low), bands))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *arrays], ["id", "row", "n_shingles", "digest", "signature", "bands"])

    return run


def _confirmed(width: int, percent: int):
    """Links of one pair of blocks: a spanning forest of the pairs at or over the threshold."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("digest", ignore_index=True)
        sets = [shingle_hashes((t or "").encode(), width) for t in rows["text"]]
        size = np.array([len(s) for s in sets])
        start = np.concatenate([[0], np.cumsum(size)])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        packed = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(rows), -1)
        side, across = rows["block"].to_numpy(), rows["block"].nunique() > 1
        group, marked, links = np.arange(len(rows)), np.zeros(len(flat), bool), []
        for i in range(len(rows)):
            near = size[i + 1 :] * 100 >= percent * size[i]
            near &= size[i] * 100 >= percent * size[i + 1 :]
            near &= group[i + 1 :] != group[i]
            if across:
                near &= side[i + 1 :] != side[i]
            other = np.flatnonzero(near) + i + 1
            if len(other):
                other = other[estimated_similarity(packed[i], packed[other]) >= percent / 100 - ESTIMATE_SLACK]
            if not len(other):
                continue
            own = flat[start[i] : start[i + 1]]
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[flat[start[j] : start[j + 1]]]) for j in other])
            marked[own] = False
            for j in other[100 * shared >= percent * (size[i] + size[other] - shared)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((rows["digest"][i], rows["digest"][j]))
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` or more, transitively.

    Output, one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (smallest id of the group), ``kept`` (this row has that
    id). Texts that are null or without words are linked with nothing. Rows
    with a null id take part; a group of such rows only has a null
    ``component_id``, and ``kept`` is false for them. Other columns are
    ignored. ``id_col`` may have any type that can be ordered.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    slim = slim.select("id", "text", F.xxhash64("id", "text").alias("row"))
    id_type = slim.schema["id"].dataType.simpleString()
    sketches = staged(slim.mapInArrow(_sketches(width), f"id {id_type}, row long, {_SKETCH}"), "sketches")

    distinct = sketches.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("row").alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
        F.first("bands").alias("bands"),
    )
    distinct = staged(distinct, "distinct-sets")
    members = distinct.select("digest", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    families = linked_components(members.join(shared, "band"), "digest", "band").withColumnRenamed("component", "family")
    families = distinct.drop("bands").join(families, "digest")

    blocks = families.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks")
    )
    # Every set goes to each pair of blocks that its own block is part of.
    dealt = (
        families.join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("pair", F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other")))
    )
    texts = slim.join(families.select("digest", "row"), "row").dropDuplicates(["digest"]).select("digest", "text")
    links = (
        dealt.select("digest", "signature", "family", "block", "pair")
        .join(texts, "digest")
        .groupBy("family", "pair")
        .applyInPandas(_confirmed(width, percent), "a binary, b binary")
    )
    roots = component_roots(links, "a", "b")
    grouped = distinct.select("digest", "id").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "digest"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "component").select("digest", "component_id")
    return (
        sketches.select("id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )
