"""Reports over the applied schema versions of each environment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

# The numbered schema versions of the customer data product, in order.
SCHEMA_VERSIONS = ("100", "101", "102", "104", "105")


def pending_schema_versions(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = SCHEMA_VERSIONS
) -> DataFrame:
    """Per environment, the versions not yet applied and why each waits.

    A version is applied when a successful row exists for it. A waiting one
    is ``failed`` if an attempt failed, else ``out_of_order`` if a higher
    version is already applied, else ``new``. Versions compare as numbers.
    """
    hist = read_table(spark, data_dir, "schema_history").withColumn("_v", F.col("version").try_cast("int"))
    per_version = hist.groupBy("environment", "_v").agg(
        F.bool_or(F.col("success")).alias("_applied"), F.bool_or(~F.col("success")).alias("_failed")
    )
    top = hist.filter(F.col("success")).groupBy("environment").agg(F.max("_v").alias("_top"))
    wanted = hist.select("environment").distinct().select(
        "environment", F.explode(F.array(*[F.lit(v) for v in versions])).alias("version")
    ).withColumn("_v", F.col("version").cast("int"))
    joined = wanted.join(per_version, ["environment", "_v"], "left").join(top, "environment", "left")
    waiting = joined.filter(~F.coalesce(F.col("_applied"), F.lit(False)))
    reason = (
        F.when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("failed"))
        .when(F.col("_top") > F.col("_v"), F.lit("out_of_order"))
        .otherwise(F.lit("new"))
    )
    return waiting.select("environment", "version", reason.alias("reason"))


def schema_checksum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied versions whose script checksum differs between environments."""
    hist = read_table(spark, data_dir, "schema_history").filter(
        F.col("success") & F.col("version").isNotNull() & F.col("checksum").isNotNull()
    )
    applied = hist.select("version", "environment", "checksum").distinct()
    drifting = applied.groupBy("version").agg(F.count_distinct("checksum").alias("_n")).filter(F.col("_n") > 1)
    return applied.join(drifting.select("version"), "version", "left_semi")


# Reference SQL (DuckDB dialect) stating the results of the reports above.
SCHEMA_CHECKSUM_DRIFT_SQL = """
WITH applied AS (
  SELECT DISTINCT version, environment, checksum FROM schema_history
  WHERE success AND version IS NOT NULL AND checksum IS NOT NULL)
SELECT * FROM applied WHERE version IN (
  SELECT version FROM applied GROUP BY version HAVING count(DISTINCT checksum) > 1)
"""
