"""Mix of sources to target weights by systematic sampling.

Every document expects as many copies as its source's target is times its
source's size. Those expectations are summed up along the documents of a
source, in order of size, from one random offset on; a document is emitted
once for each whole number that its stretch of the sum crosses, so none is
taken more often than its expectation rounded up. Of 32 random offsets each
source uses the one that brings it nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import word_count
from quayside.workspace import staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Fixed, so that reruns agree.
OFFSETS = tuple(Random(5).random() for _ in range(32))


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``max_repeats`` times its own.

    What a source cannot take is shared among the others by their weights,
    until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_, left = [k for k in range(len(sizes)) if sizes[k]], float(sum(sizes))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > max_repeats * sizes[k]]
        for k in full or open_:
            targets[k] = float(max_repeats * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return targets


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often each document is taken so that sources come near their targets.

    Sources in code point order, null last, get ``weights`` in turn and share
    the words of the whole table. Output, one row per input row: ``id_col``,
    ``size`` (words), ``source_size``, ``target`` (of the row's source),
    ``copies``, ``taken`` (``copies * size``). Null texts have size 0. Equal
    rows count one by one. Only one row per source reaches the driver.
    """
    spark = docs.sparkSession
    keys = ("source", "size", "shuffled", "id")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    sized = sized.withColumn("shuffled", F.xxhash64("id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = staged(sized.repartitionByRange(parts, *keys).withColumn("part", F.spark_partition_id()), "sized")

    # The range partitions follow each other in order, so a row's rank in its source
    # is its rank in the partition plus the rows of that source in earlier ones.
    counts = sized.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    rows = counts.groupBy("source").agg(F.sum("words").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["words"] for r in rows]
    targets = target_sizes(sizes, [weights[k % len(weights)] for k in range(len(rows))], max_repeats)
    goals = spark.createDataFrame(
        [(r["source"], r["words"], t) for r, t in zip(rows, targets, strict=True)],
        f"s {sized.schema['source'].dataType.simpleString()}, source_size long, target double",
    )
    goals = counts.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("s"))).drop("n", "words", "s")
    goals = goals.withColumnsRenamed({"source": "s", "part": "p"})

    within = Window.partitionBy("part", "source").orderBy("size", "shuffled", "id")
    ranked = sized.withColumn("rank", F.row_number().over(within)).join(
        goals, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s"))
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = (F.col("earlier") + F.col("rank")) * expected
    before = (F.col("earlier") + F.col("rank") - 1) * expected
    ranked = staged(ranked.select("id", "source", "size", "source_size", "target", upto.alias("upto"), before.alias("before")), "ranked")

    def copies(offset: Column) -> Column:
        return F.floor(F.col("upto") + offset) - F.floor(F.col("before") + offset)

    misses = [
        F.struct(F.abs(F.sum(copies(F.lit(x)) * F.col("size")) - F.first("target")).alias("miss"), F.lit(x).alias("offset")) for x in OFFSETS
    ]
    best = ranked.groupBy(F.col("source").alias("s")).agg(F.least(*misses)["offset"].alias("offset"))
    # One row per source, as many as the goals above.
    mixed = ranked.join(F.broadcast(best), F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies(F.col("offset")))
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
