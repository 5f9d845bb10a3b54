"""A current-address table kept by monthly merges, and the feed of what each merge changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.bucketed import BucketedTable
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder

CONTENT = ["customer_id", "addresstype", "status", "address1", "address2", "address3", "city", "state", "country", "zipcode"]
#: Which of two rows of one source_ref is the current one: the greater by these columns.
RECENCY = ["updated_at", "extracted_at", "file_name", *CONTENT]


def merge_address_batch(table: BucketedTable, batch: DataFrame) -> DataFrame:
    """Merge rows of the address extract into ``table`` and return the changes of content.

    Output, one row per source_ref whose current content is new or differs:
    ``source_ref``, ``change`` (insert or update), ``changed_columns`` and the
    new content.
    """
    merged = table.merge(batch, RECENCY)
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in CONTENT]
    inserted = F.col("old").isNull()
    changed = F.when(inserted, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    changes = merged.withColumn("changed_columns", changed).filter(inserted | (F.size("changed_columns") > 0))
    change = F.when(inserted, "insert").otherwise("update").alias("change")
    return changes.select("new.source_ref", change, "changed_columns", *[f"new.{c}" for c in CONTENT])


def publish_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the address extract month by month of extraction; return every merge's changes with ``batch_month``."""
    rows = read_table(spark, data_dir, "cust_address")
    table = BucketedTable(spark, f"{new_run_folder(spark, 'current-address')}/table", rows.select("source_ref", *RECENCY).schema, ("source_ref",)).create()
    month = F.trunc("extracted_at", "month")
    feed = []
    for start in sorted(r[0] for r in rows.select(month).distinct().collect()):
        # A range of times, which the scan can use to skip files; a function of the column could not.
        first, after = (F.lit(str(start)).cast("timestamp_ntz"), F.add_months(F.lit(start), 1).cast("timestamp_ntz"))
        changes = merge_address_batch(table, rows.filter((F.col("extracted_at") >= first) & (F.col("extracted_at") < after)))
        feed.append(changes.select("source_ref", F.lit(start).alias("batch_month"), "change", "changed_columns", *CONTENT))
    if not feed:
        empty = rows.limit(0).select("source_ref", F.lit(None).cast("date").alias("batch_month"), F.lit("").alias("change"), F.array().cast("array<string>").alias("changed_columns"), *CONTENT)
        feed.append(empty)
    return reduce(DataFrame.unionByName, feed)
