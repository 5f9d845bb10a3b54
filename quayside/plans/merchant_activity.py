"""Merchants that the feed still carries, and those that depend on a single ingest run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import parse_id, strip_blanks
from quayside.operators.active_keys import count_new_days, last_seen_table
from quayside.plans.merchant_feed import feed_lines
from quayside.plans.merchants_publish import NAME_WIDTH
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder, staged

#: Days for which a feed file counts, that of its arrival included.
FILE_DAYS = 90


def active_merchants_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the files, lines and merchants of the feed files that arrived in the last 90 days.

    The feed is read once. Its arrivals are then counted year by year, as a job
    would that runs after each; every run adds to the figures of those before
    and reads none of their input again.
    """
    arrived = read_table(spark, data_dir, "feed_files").select("file_name", F.to_date("arrived_at").alias("day"))
    lines = feed_lines(spark, data_dir).select("file_name", parse_id("RetailerID").alias("key"))
    per_file = staged(lines.groupBy("file_name", "key").agg(F.count("*").alias("lines")), "file-merchants").join(arrived, "file_name")
    per_file = staged(per_file.repartitionByRange("day", "key"), "arrivals")
    files = staged(per_file.groupBy("day").agg(F.count_distinct("file_name").alias("files"), F.sum("lines").alias("lines")), "arrival-days")

    expired = files.select(F.date_add("day", FILE_DAYS).alias("day"), -F.col("files"), -F.col("lines"), F.lit(0))
    steps = [files.withColumn("merchants", F.lit(0)).union(expired)]
    seen = last_seen_table(spark, f"{new_run_folder(spark, 'active-merchants')}/last-seen")
    years = files.select(F.trunc("day", "year").alias("start")).distinct().collect()
    for start in sorted(r["start"] for r in years):
        new = per_file.filter(F.col("key").isNotNull() & (F.col("day") >= F.lit(start)) & (F.col("day") < F.add_months(F.lit(start), 12)))
        changes = count_new_days(seen, new.select("key", "day"), FILE_DAYS)
        steps.append(changes.select("day", F.lit(0).alias("files"), F.lit(0).alias("lines"), F.col("active").alias("merchants")))

    figures = ("files", "lines", "merchants")
    daily = reduce(DataFrame.union, steps).groupBy("day").agg(*[F.sum(c).alias(c) for c in figures])
    calendar = files.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row a day from here on.
    so_far = Window.orderBy("day")
    return calendar.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in figures])


def ingest_run_undo_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ingest run: the files that only it loaded, and what the merged merchant table would lose without them.

    A file belongs to at most one run that alone loaded it. So a merchant
    vanishes only with the run that owns all its lines, and changes its name only
    with the run that owns its last named line. One aggregation by merchant
    and run finds both, for all runs at once.
    """
    log = read_table(spark, data_dir, "processed_files").filter("status = 'ok'").select("file_name", "run_id").distinct()
    only_run = F.when(F.count("*") == 1, F.min("run_id"))
    loaded = staged(log.groupBy("file_name").agg(only_run.alias("owner")), "loaded-files")
    arrived = read_table(spark, data_dir, "feed_files").select("file_name", "arrived_at")
    feed = read_table(spark, data_dir, "merchant_feed")

    files = feed.select("file_name").distinct().join(loaded, "file_name").groupBy(F.col("owner").alias("run_id")).agg(F.count("*").alias("files"))

    name = strip_blanks("RetailerName")
    place = F.struct("arrived_at", "file_name", "line_no", name.alias("name"))
    named = F.when((name != "") & (F.length(name) <= NAME_WIDTH), place)
    lines = feed.withColumn("merchant_id", parse_id("RetailerID")).filter("merchant_id IS NOT NULL")
    lines = lines.join(loaded, "file_name").join(staged(arrived, "arrivals"), "file_name", "left")
    # One row for each merchant and owner; files of several runs have the owner null.
    last = lines.groupBy("merchant_id", "owner").agg(F.max(named).alias("last"))
    newest = Window.partitionBy("merchant_id").orderBy(F.col("last").desc_nulls_last())
    ranked = last.select(
        "owner",
        F.col("last.name").alias("name"),
        F.row_number().over(newest).alias("place"),
        F.lead(F.lit(True)).over(newest).isNotNull().alias("stays"),
        F.lead("last.name").over(newest).alias("next_name"),
    )
    losses = ranked.filter("place = 1 AND owner IS NOT NULL").groupBy(F.col("owner").alias("run_id")).agg(
        F.count_if(~F.col("stays")).alias("merchants_removed"),
        F.count_if(F.col("stays") & ~F.col("name").eqNullSafe(F.col("next_name"))).alias("merchants_renamed"),
    )
    found = log.select("run_id").distinct().join(files, "run_id", "left").join(losses, "run_id", "left")
    return found.select("run_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "merchants_removed", "merchants_renamed")])
