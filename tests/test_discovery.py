"""Keys, references, checksums and split joins against plain Python."""

import hashlib

from pyspark.sql import functions as F
from quayside.operators.skew import split_join


def test_split_joins_equal_plain_joins_and_spread_a_hot_key(spark):
    large = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 101 != 0, F.col("id")).alias("k"), "id")
    small = spark.createDataFrame([(7, "seven"), (7, "again"), (9, "nine"), (None, "none")], "k long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain, split = large.join(small, "k", how), split_join(large, small, "k", how, rows_per_part=25)
        assert split.columns == plain.columns and split.exceptAll(plain).isEmpty() and split.count() == plain.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = split_join(large, small, "k", "left", rows_per_part=25).groupBy(F.spark_partition_id()).count()
        sizes = sorted(r["count"] for r in joined.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sizes[-1] <= 2 * sizes[len(sizes) // 2]
