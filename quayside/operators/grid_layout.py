"""Tables laid out in a grid, so that lookups on either of two columns skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.identity import assign_identity


def cluster_by_either(df: DataFrame, path: str, first: str, second: str, side: int = 8) -> None:
    """Write ``df`` to ``path`` as ``side * side`` Parquet files of equal numbers of rows.

    Rows are cut by rank in ``first`` into ``side`` slabs, and each slab by
    rank in ``second`` into ``side`` files. A value of either column thus lies
    in about one file of ``side``, and the files' least and greatest values tell
    a scan which ones to open. Ranks count rows, not values, so a value that
    holds many rows is spread over as many files as it fills; nulls come first.

    Folder ``file_no=k`` holds file ``k``, counted from 1; there are fewer if the
    table has fewer rows. The table is sorted twice and written to the
    checkpoint folder each time. Choose ``side`` so that a file fits a task.
    """
    copies = F.xxhash64(*df.columns)  # keeps apart many rows that are equal in both columns
    rows = df.count()

    def part(rank: str, parts: int) -> Column:
        return F.expr(f"({rank} - 1) * {parts} div {max(rows, 1)}").cast("int")

    slabs = assign_identity(df, [first, second, copies], "_rank").withColumn("_slab", part("_rank", side)).drop("_rank")
    files = assign_identity(slabs, ["_slab", second, first, copies], "_rank").withColumn("file_no", part("_rank", side * side) + 1)
    dealt = files.drop("_rank", "_slab").repartition(side * side, "file_no")
    dealt.sortWithinPartitions("file_no", first, second).write.partitionBy("file_no").parquet(path)
