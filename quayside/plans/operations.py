"""Reports over the platform's own bookkeeping: product settings, file manifest and ingest log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import is_day_month_year, strip_blanks
from quayside.sources.tables import RAW_TABLES, read_table

# Settings every product needs before it can run.
REQUIRED_SETTINGS = ["file_path", "pg_schema", "pg_table", "environment", "job_date"]


def _blank(col: str):
    return F.col(col).isNull() | (strip_blanks(col) == "")


def validate_product_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and problem found in its settings.

    ``missing_<key>`` for a required setting that is null or blank;
    ``bad_job_date`` when the job date is present but not a real
    ``dd/MM/yyyy`` date; ``bad_timeout`` when the statement timeout is 0 or
    less (null means no limit).
    """
    cfg = read_table(spark, data_dir, "product_config")
    problems = [F.when(_blank(k), F.lit(f"missing_{k}")) for k in REQUIRED_SETTINGS]
    problems.append(F.when(~_blank("job_date") & ~is_day_month_year("job_date"), F.lit("bad_job_date")))
    problems.append(F.when(F.col("pg_query_timeout") <= 0, F.lit("bad_timeout")))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    return cfg.select("product_name", F.explode(found).alias("problem"))


def conform_config_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product settings whose text does not convert to its declared type.

    ``pg_port`` must be 1 to 5 digits; ``job_date`` a real ``dd/MM/yyyy``
    date. Nulls pass.
    """
    cfg = read_table(spark, data_dir, "product_config")
    fails = F.array(
        F.when(F.col("pg_port").isNotNull() & ~F.col("pg_port").rlike(r"\A[0-9]{1,5}\z"),
               F.struct(F.lit("pg_port").alias("column_name"), F.col("pg_port").alias("value"))),
        F.when(F.col("job_date").isNotNull() & ~is_day_month_year("job_date"),
               F.struct(F.lit("job_date").alias("column_name"), F.col("job_date").alias("value"))),
    )
    return cfg.select("product_name", F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("f")).select(
        "product_name", "f.column_name", "f.value"
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log with lines written twice collapsed."""
    return read_table(spark, data_dir, "processed_files").distinct()


def reprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded successfully by two or more runs, with first and last success."""
    ok = _log(spark, data_dir).filter(F.col("status") == "ok")
    return (
        ok.groupBy("file_name")
        .agg(
            F.count_distinct("run_id").alias("ok_runs"),
            F.min("loaded_at").alias("first_ok"),
            F.max("loaded_at").alias("last_ok"),
        )
        .filter(F.col("ok_runs") >= 2)
    )


def daily_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and declared rows per product per arrival day."""
    files = read_table(spark, data_dir, "feed_files")
    return files.groupBy("product", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("bigint").alias("declared_rows"),
    )


def product_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured product: its files, latest arrival and lag behind the newest file overall.

    Files are summarized per product first; the overall newest arrival is a
    window over that summary, one row per product.
    """
    cfg = read_table(spark, data_dir, "product_config").select("product_name")
    files = read_table(spark, data_dir, "feed_files")
    per_product = files.groupBy("product").agg(
        F.count(F.lit(1)).alias("files"), F.max("arrived_at").alias("last_arrival")
    )
    newest = F.max("last_arrival").over(Window.partitionBy())
    per_product = per_product.withColumn("_newest", newest)
    joined = cfg.join(per_product, cfg["product_name"] == per_product["product"], "left")
    joined = joined.withColumn("_newest", F.max("_newest").over(Window.partitionBy()))
    return joined.select(
        "product_name",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        "last_arrival",
        F.expr("timestampdiff(DAY, last_arrival, _newest)").cast("int").alias("lag_days"),
    )


def count_rows_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of each raw input table, copies and nulls included."""
    counts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest run: start, files loaded and failed, rows reported."""
    log = _log(spark, data_dir)
    ok = F.col("status") == "ok"
    return log.groupBy("run_id").agg(
        F.min("loaded_at").alias("started_at"),
        F.count_distinct(F.when(ok, F.col("file_name"))).alias("ok_files"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("file_name"))).alias("failed_files"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_loaded"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def received_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received per file name across all raw extracts.

    Feed lines count once per (file, line); extract rows count with copies.
    Each extract is reduced to one row per file before the union.
    """
    feed = (
        read_table(spark, data_dir, "merchant_feed")
        .select("file_name", "line_no")
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parts = [feed] + [
        read_table(spark, data_dir, t).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        for t in ("cust_customer", "cust_address", "member_address")
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(F.sum("n").cast("bigint").alias("received_rows"))


def feed_file_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received row count for every manifest file."""
    files = read_table(spark, data_dir, "feed_files").select("file_name", "product", "declared_rows")
    received = received_rows_per_file(spark, data_dir)
    joined = files.join(received, "file_name", "left").withColumn(
        "received_rows", F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "file_name",
        "product",
        "declared_rows",
        "received_rows",
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == F.col("received_rows")).alias("matches"),
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest files with no successful load; ``failed`` if some attempt failed, else ``never``."""
    files = read_table(spark, data_dir, "feed_files").select("file_name", "product", "arrived_at")
    log = read_table(spark, data_dir, "processed_files")
    per_file = log.groupBy("file_name").agg(
        F.bool_or(F.col("status") == "ok").alias("_ok"), F.bool_or(F.col("status") == "failed").alias("_failed")
    )
    joined = files.join(per_file, "file_name", "left").filter(~F.coalesce(F.col("_ok"), F.lit(False)))
    return joined.select(
        "file_name",
        "product",
        "arrived_at",
        F.when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("failed")).otherwise(F.lit("never")).alias("last_status"),
    )


# Reference SQL (DuckDB dialect) stating the results of the reports above.
REPROCESSED_FILES_SQL = """
SELECT file_name, count(DISTINCT run_id)::BIGINT AS ok_runs, min(loaded_at) AS first_ok, max(loaded_at) AS last_ok
FROM processed_files WHERE status = 'ok' GROUP BY file_name HAVING count(DISTINCT run_id) >= 2
"""

DAILY_FILE_ARRIVALS_SQL = """
SELECT product, arrived_at::DATE AS day, count(*)::BIGINT AS files, coalesce(sum(declared_rows), 0)::BIGINT AS declared_rows
FROM feed_files GROUP BY 1, 2
"""

INGEST_RUN_SUMMARY_SQL = """
SELECT run_id, min(loaded_at) AS started_at,
  count(DISTINCT file_name) FILTER (WHERE status = 'ok')::BIGINT AS ok_files,
  count(DISTINCT file_name) FILTER (WHERE status = 'failed')::BIGINT AS failed_files,
  coalesce(sum(rows_loaded) FILTER (WHERE status = 'ok'), 0)::BIGINT AS rows_loaded
FROM (SELECT DISTINCT * FROM processed_files) GROUP BY run_id
"""

UNPROCESSED_FILES_SQL = """
SELECT f.file_name, f.product, f.arrived_at,
  CASE WHEN EXISTS (SELECT 1 FROM processed_files p WHERE p.file_name = f.file_name AND p.status = 'failed')
       THEN 'failed' ELSE 'never' END AS last_status
FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.file_name = f.file_name AND p.status = 'ok')
"""

COUNT_ROWS_PER_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n FROM {t}" for t in RAW_TABLES
)
