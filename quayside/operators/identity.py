"""Identity columns: unique, gap-free, increasing ids without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_identity(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n`` in ``order``.

    A global ``row_number()`` would pull the whole table into one task.
    Instead the rows are range-partitioned on the order, sorted within each
    partition and checkpointed, which pins every partition's contents. Row
    positions within partitions then come from ``monotonically_increasing_id``,
    and each partition's offset from a per-partition count: a table with one
    row per partition, small by construction, so it is broadcast. Rows equal
    in ``order`` get consecutive ids in no particular order.

    Input that already carries ``id_col`` is refused: ids are assigned here
    and nowhere else.
    """
    if id_col in df.columns:
        raise ValueError(f"input already carries identity column {id_col!r}; ids are assigned by the load")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = pinned.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)
