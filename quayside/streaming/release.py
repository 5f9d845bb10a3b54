"""Streamed rows held back until the row that they refer to has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.streaming.jobs import run_available, start_batches


def release_when_known(children: DataFrame, parents: DataFrame, key: str, sink: str, checkpoint: str) -> None:
    """Publish the distinct rows of ``children`` whose ``key`` is null or has arrived in ``parents`` to the Parquet folder ``sink``.

    Both inputs are streams. Either side may come first, by any length of
    time: waiting rows and known parents are kept in tables beside the
    checkpoint's own files, without a time limit. Each row comes out once,
    however often it or its parent arrives.

    Call it again, with the same ``checkpoint``, whenever more has arrived or
    after a stop. A batch publishes only rows that the sink lacks, so one that
    was stopped and runs again leaves no row twice.
    """
    spark, row = children.sparkSession, children.schema
    parent = StructType([row[key]])
    folders = {f"{checkpoint}/waiting": row, f"{checkpoint}/known": parent, sink: row}
    for folder, schema in folders.items():
        spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(folder)
    waiting, known, _ = folders

    def stored(folder: str) -> DataFrame:
        return spark.read.schema(folders[folder]).parquet(folder)

    def release(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.filter(F.col("child").isNotNull()).select("child.*")
        new_parents = batch.select(F.col("parent").alias(key)).filter(F.col(key).isNotNull()).distinct()
        new_parents.write.mode("append").parquet(known)
        arrived.filter(F.col(key).isNotNull()).join(stored(known), key, "left_anti").select(*row.names).write.mode("append").parquet(waiting)
        free = arrived.filter(F.col(key).isNull())
        due = [rows.join(parents, key, "left_semi").select(*row.names) for rows, parents in ((arrived, stored(known)), (stored(waiting), new_parents))]
        free.union(due[0]).union(due[1]).subtract(stored(sink)).write.mode("append").parquet(sink)

    both = children.select(F.struct(*row.names).alias("child"), F.lit(None).cast(row[key].dataType).alias("parent")).union(
        parents.select(F.lit(None).cast(row), F.col(key).cast(row[key].dataType))
    )
    run_available(start_batches(both, release, checkpoint))
