"""Publishing the merchant feed to the served table ``merchant.merchant_details``.

The served table holds one bigint ``merchant_id`` and a ``merchant_name`` of
at most 256 characters. Feed files name these ``RetailerID`` and
``RetailerName``; lines whose id is unusable or whose name is too wide go to
quarantine instead of the target.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import parse_id, strip_blanks, width_length
from quayside.operators.audit import reconcile
from quayside.operators.rename import rename_columns
from quayside.operators.tables import Catalog, create_table, replace_table_contents, table_append
from quayside.operators.views import source_view, sql_view
from quayside.sources.files import counted, csv_scan
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder, run_token

log = logging.getLogger(__name__)

MERCHANT_TABLE = "merchant.merchant_details"
MERCHANT_QUARANTINE = "merchant.merchant_details_quarantine"
MERCHANT_SCHEMA = {"merchant_id": "bigint", "merchant_name": "string"}
MERCHANT_COLUMN_MAP = {"RetailerID": "merchant_id", "RetailerName": "merchant_name"}
BAD_ID_SCHEMA = {"file_name": "string", "line_no": "int", "RetailerID": "string", "RetailerName": "string", "reason": "string"}
FEED_CSV_SCHEMA = "RetailerID string, RetailerName string"
NAME_WIDTH = 256


def run_catalog(spark: SparkSession, label: str) -> Catalog:
    """A catalog area private to one run: its own folder and namespace suffix."""
    return Catalog(spark, new_run_folder(spark, label), suffix=f"_{run_token()}")


@dataclass
class PublishReport:
    rows_read: int
    rows_appended: int
    rows_quarantined: int


def publish_merchant_csv(spark: SparkSession, csv_dir: str, catalog: Catalog, target: str = MERCHANT_TABLE) -> PublishReport:
    """Read merchant CSV drops, rename, quarantine bad lines, append the rest to ``target``.

    Files are read with a header and a declared all-text schema, so there is
    no inference pass. The row count rides on the quarantine write. A line
    is appended when its id parses as a bigint key and its name fits the
    target width; it is appended as written (no trimming), repeats kept.
    """
    raw, read_obs = counted(csv_scan(spark, csv_dir, FEED_CSV_SCHEMA), "merchant_csv_read")
    lines = rename_columns(raw, MERCHANT_COLUMN_MAP).withColumn("_id", parse_id("merchant_id"))
    fits = F.col("merchant_name").isNull() | (width_length("merchant_name") <= NAME_WIDTH)
    good = F.col("_id").isNotNull() & fits

    create_table(catalog, MERCHANT_QUARANTINE, {"merchant_id": "string", "merchant_name": "string", "reason": "string"})
    reason = F.when(F.col("merchant_id").isNull(), "null_key").when(F.col("_id").isNull(), "bad_key").otherwise("too_long_name")
    rejects, rej_obs = counted(lines.filter(~good).withColumn("reason", reason), "merchant_csv_rejects")
    table_append(catalog, MERCHANT_QUARANTINE, rejects)

    accepted, acc_obs = counted(
        lines.filter(good).select(F.col("_id").alias("merchant_id"), "merchant_name"), "merchant_csv_appended"
    )
    table_append(catalog, target, accepted)
    report = PublishReport(read_obs.get["rows"], acc_obs.get["rows"], rej_obs.get["rows"])
    log.info("merchant publish: %s", report)
    return report


def scan_merchant_csv_dir(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All merchant CSV drops under ``csv_dir``: names from the header, types inferred.

    Logs the number of rows read.
    """
    df = csv_scan(spark, csv_dir)
    log.info("merchant csv: %d rows", df.agg(F.count(F.lit(1))).first()[0])
    return df


def _feed_lines_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines with their name (trimmed, or null when unusable) and order stamp."""
    feed = read_table(spark, data_dir, "merchant_feed")
    files = read_table(spark, data_dir, "feed_files").select("file_name", "arrived_at")
    lines = feed.withColumn("merchant_id", parse_id("RetailerID")).filter(F.col("merchant_id").isNotNull())
    name = strip_blanks("RetailerName")
    named = F.when((name != "") & (F.length(name) <= NAME_WIDTH), name)
    return lines.join(files, "file_name", "left").select(
        "merchant_id", named.alias("name"), "arrived_at", "file_name", "line_no"
    )


def newest_feed_names(lines: DataFrame) -> DataFrame:
    """Per merchant id: the name of its last named line (null if none).

    Lines order by file arrival (unknown files first), file name, line
    number. One aggregation; no window, so a merchant with very many lines
    never lands whole in one task.
    """
    stamped = lines.withColumn(
        "_named", F.when(F.col("name").isNotNull(), F.struct("arrived_at", "file_name", "line_no", "name"))
    )
    return stamped.groupBy("merchant_id").agg(F.max("_named").alias("_last")).select(
        "merchant_id", F.col("_last.name").alias("feed_name")
    )


def merged_merchants(feed_names: DataFrame, current: DataFrame) -> DataFrame:
    """The served table after merging feed names: feed name wins, else the stored one."""
    joined = current.join(feed_names, "merchant_id", "full_outer")
    return joined.select("merchant_id", F.coalesce("feed_name", "merchant_name").alias("merchant_name"))


def upsert_merchants(spark: SparkSession, catalog: Catalog, lines: DataFrame, target: str = MERCHANT_TABLE) -> None:
    """Merge feed lines into the served table by merchant id. Rerunning changes nothing."""
    current = spark.table(catalog.name(target))
    replace_table_contents(catalog, target, merged_merchants(newest_feed_names(lines), current))


def quarantine_bad_ids(catalog: Catalog, feed: DataFrame) -> None:
    """Replace the quarantine table's rows by the feed's distinct lines without a usable id."""
    create_table(catalog, MERCHANT_QUARANTINE, BAD_ID_SCHEMA)
    bad = feed.filter(parse_id("RetailerID").isNull()).dropDuplicates(["file_name", "line_no"])
    reason = F.when(F.col("RetailerID").isNull(), "null_key").otherwise("bad_key")
    replace_table_contents(catalog, MERCHANT_QUARANTINE, bad.withColumn("reason", reason))


def load_served_merchants(spark: SparkSession, data_dir: str, catalog: Catalog) -> str:
    """Create the served merchant table in ``catalog`` holding ``merchant_details``."""
    phys = create_table(catalog, MERCHANT_TABLE, MERCHANT_SCHEMA)
    table_append(catalog, MERCHANT_TABLE, read_table(spark, data_dir, "merchant_details"))
    return phys


def upsert_merchant_details(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Merge the feed into the served merchants so each id carries its newest valid name.

    Lines without a usable id go to quarantine. ``catalog`` is where the
    served table is kept, by default an area of this run's own.
    """
    catalog = catalog or run_catalog(spark, "upsert-merchants")
    if not catalog.exists(MERCHANT_TABLE):
        load_served_merchants(spark, data_dir, catalog)
    quarantine_bad_ids(catalog, read_table(spark, data_dir, "merchant_feed"))
    upsert_merchants(spark, catalog, _feed_lines_ordered(spark, data_dir))
    return spark.table(catalog.name(MERCHANT_TABLE))


@dataclass
class CheckOutcome:
    name: str
    failures: int


def merchant_feed_checks(feed: DataFrame, served: DataFrame) -> list[CheckOutcome]:
    """Every check a merchant load must pass, with its number of failing lines or keys."""
    lines = feed.dropDuplicates(["file_name", "line_no"]).withColumn("_id", parse_id("RetailerID"))
    counts = lines.agg(
        F.count_if(F.col("_id").isNull()).alias("bad_key"),
        F.count_if(width_length("RetailerName") > NAME_WIDTH).alias("too_long_name"),
    ).first()
    ids = lines.filter(F.col("_id").isNotNull()).select(F.col("_id").alias("merchant_id"))
    repeated = ids.groupBy("merchant_id").count().filter(F.col("count") > 1).count()
    in_target = ids.distinct().join(served.select("merchant_id"), "merchant_id", "left_semi").count()
    return [
        CheckOutcome("bad_or_null_key", counts["bad_key"]),
        CheckOutcome("repeated_key", repeated),
        CheckOutcome("key_in_target", in_target),
        CheckOutcome("too_long_name", counts["too_long_name"]),
    ]


def publish_all_or_nothing(spark: SparkSession, catalog: Catalog, feed: DataFrame, target: str = MERCHANT_TABLE) -> list[CheckOutcome]:
    """Run every check first; append the feed only if all pass. Returns the failed checks."""
    served = spark.table(catalog.name(target))
    failed = [c for c in merchant_feed_checks(feed, served) if c.failures]
    if failed:
        log.warning("merchant load refused, nothing written: %s", failed)
        return failed
    lines = feed.dropDuplicates(["file_name", "line_no"])
    table_append(
        catalog, target, lines.select(parse_id("RetailerID").alias("merchant_id"), F.col("RetailerName").alias("merchant_name"))
    )
    return []


def atomic_publish_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing merchant load; returns the served table read back."""
    catalog = run_catalog(spark, "atomic-merchants")
    phys = load_served_merchants(spark, data_dir, catalog)
    publish_all_or_nothing(spark, catalog, read_table(spark, data_dir, "merchant_feed"))
    return spark.table(phys)


def verify_published_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid feed lines to a fresh target, read it back and check the round trip.

    Three checks: equal row counts, and no distinct row in either set
    difference. Raises when any check fails; otherwise returns the checks.
    """
    catalog = run_catalog(spark, "verify-merchants")
    feed = read_table(spark, data_dir, "merchant_feed")
    source = feed.select(parse_id("RetailerID").alias("merchant_id"), F.col("RetailerName").alias("merchant_name")).filter(
        F.col("merchant_id").isNotNull()
    )
    phys = create_table(catalog, MERCHANT_TABLE, MERCHANT_SCHEMA)
    table_append(catalog, MERCHANT_TABLE, source)
    target = spark.table(phys)
    src_rows = source.count()
    tgt_rows = target.count()
    diffs = reconcile(source, target).groupBy("side").count().collect()
    by_side = {r["side"]: r["count"] for r in diffs}
    only_src, only_tgt = by_side.get("source", 0), by_side.get("target", 0)
    rows = [
        ("row_count", src_rows, tgt_rows, src_rows == tgt_rows),
        ("source_minus_target", only_src, 0, only_src == 0),
        ("target_minus_source", 0, only_tgt, only_tgt == 0),
    ]
    if not all(r[3] for r in rows):
        raise RuntimeError(f"published merchants do not match the feed: {rows}")
    return spark.createDataFrame(rows, "check string, source_rows bigint, target_rows bigint, passed boolean")


def rename_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its columns renamed by a case-insensitive map; absent names are ignored."""
    mapping = {"retailerid": "merchant_id", "RETAILERNAME": "merchant_name", "store_code": "store_id"}
    return rename_columns(read_table(spark, data_dir, "merchant_feed"), mapping)


def register_feed_view(spark: SparkSession, data_dir: str, name: str = "merchant_feed_v") -> DataFrame:
    """Expose the feed to SQL as ``name``, replacing an earlier view of that name."""
    source_view(read_table(spark, data_dir, "merchant_details"), name, count=False)
    source_view(read_table(spark, data_dir, "merchant_feed"), name)
    return spark.sql(f"SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def chained_country_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two named SQL steps: addresses of known customers, then rows per stored country."""
    suffix = run_token()
    addr, cust = f"cust_address_{suffix}", f"cust_customer_{suffix}"
    source_view(read_table(spark, data_dir, "cust_address"), addr, count=False)
    source_view(read_table(spark, data_dir, "cust_customer"), cust, count=False)
    known = f"known_customer_addresses_{suffix}"
    sql_view(
        spark,
        "SELECT a.* FROM IDENTIFIER(:addr) a LEFT SEMI JOIN IDENTIFIER(:cust) c ON a.customer_id = c.customer_id",
        known,
        args={"addr": addr, "cust": cust},
    )
    return sql_view(
        spark,
        "SELECT country, count(*) AS n FROM IDENTIFIER(:known) GROUP BY country",
        f"address_rows_per_country_{suffix}",
        args={"known": known},
    )
