"""Reading the raw input tables of the publishing jobs.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "cust_address",
    "cust_customer",
    "member_address",
    "merchant_feed",
    "merchant_details",
    "feed_files",
    "processed_files",
    "product_config",
    "schema_history",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read raw table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
