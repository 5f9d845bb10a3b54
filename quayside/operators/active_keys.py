"""How many keys were seen in the last days, kept up to date as new days arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.bucketed import BucketedTable

LAST_SEEN_SCHEMA = "key bigint, last_day date, days array<date>"


def last_seen_table(spark: SparkSession, root: str, buckets: int = 16) -> BucketedTable:
    """The table of each key's last day, which ``count_new_days`` keeps; empty unless it exists."""
    schema = spark.createDataFrame([], LAST_SEEN_SCHEMA).schema
    return BucketedTable(spark, root, schema, ("key",), buckets).create()


def count_new_days(seen: BucketedTable, arrivals: DataFrame, window_days: int) -> DataFrame:
    """Changes of the number of active keys that the new ``arrivals`` bring about.

    A key is active on a day that it arrived and on the ``window_days - 1``
    days after. ``arrivals`` has ``key`` and ``day``, all later than the days of
    earlier calls. Output: ``day`` and ``active``, by how many the count rises
    or falls on that day; the running sum over all calls is the number of
    active keys. Only the last day of each key is stored, and the fall on the
    day that a key expires is known when it arrives, so no old input is read again.
    """
    days = arrivals.groupBy("key").agg(F.array_sort(F.collect_set("day")).alias("days"))
    changed = seen.merge(days.withColumn("last_day", F.array_max("days")), ["last_day"])
    visits = changed.select(F.col("old.last_day").alias("before"), F.col("new.days").alias("days"), F.posexplode("new.days").alias("n", "day"))
    previous = F.when(F.col("n") > 0, F.get("days", F.col("n") - 1)).otherwise(F.col("before"))
    # While a key is active, a new visit only adds the days after its earlier end.
    begins = F.greatest("day", F.date_add(previous, window_days))
    steps = F.array(
        F.struct(begins.alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("day", window_days).alias("day"), F.lit(-1).alias("step")),
    )
    return visits.select(F.inline(steps)).groupBy("day").agg(F.sum("step").alias("active"))
