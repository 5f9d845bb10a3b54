"""Reports over the customer master extract.

``cust_customer`` carries several versions per customer id, exact copies and
dirty text. Ordering of versions: latest ``updated_at`` first; ties go to the
greater file name, then the greater (status, name, title, phone), nulls
lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import digits_only, strip_blanks
from quayside.operators.contracts import check_length
from quayside.operators.graph import linked_components
from quayside.operators.known_history import history_as_known
from quayside.operators.versions import latest_per_key, transitions, version_intervals
from quayside.sources.tables import read_table

CUSTOMER_WIDTHS = {"status": 1, "name": 256, "title": 128, "phone": 128}

# Version order of customer rows, ascending: the last row is the latest.
VERSION_ORDER = ["updated_at", "file_name", "status", "name", "title", "phone"]

# A phone number needs at least this many digits to identify anyone.
MIN_PHONE_DIGITS = 8


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_customer")


def _keyed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer rows with a non-null id (exact copies count once)."""
    return _customers(spark, data_dir).filter(F.col("customer_id").isNotNull()).distinct()


def distinct_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids, a null id included once."""
    return _customers(spark, data_dir).select("customer_id").distinct()


def check_customer_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer values over their declared width, one row per row and column."""
    return check_length(_customers(spark, data_dir), CUSTOMER_WIDTHS, keep=["customer_id"])


def _phone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = _customers(spark, data_dir).select("customer_id", digits_only("phone").alias("phone_digits"))
    return cust.filter(
        F.col("customer_id").isNotNull() & (F.length("phone_digits") >= MIN_PHONE_DIGITS)
    ).distinct()


def shared_phone_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers (digits only) given by two or more distinct customers."""
    return (
        _phone_links(spark, data_dir)
        .groupBy("phone_digits")
        .agg(F.count(F.lit(1)).alias("customers"))
        .filter(F.col("customers") >= 2)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared phone numbers, transitively.

    Output: every customer in a cluster of two or more, the cluster's
    smallest customer id and its size.
    """
    comps = linked_components(_phone_links(spark, data_dir), "customer_id", "phone_digits")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    return comps.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"), "size")


def customer_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of each customer.

    Status is compared trimmed of outer blanks and in upper case.
    """
    versions = _keyed_versions(spark, data_dir).withColumn("status_norm", F.upper(strip_blanks("status")))
    out = transitions(versions, ["customer_id"], VERSION_ORDER, "status_norm")
    return out.select(
        F.col("from_status_norm").alias("from_status"), F.col("to_status_norm").alias("to_status"), "transitions"
    )


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every non-null customer id, values unchanged."""
    cust = _customers(spark, data_dir).filter(F.col("customer_id").isNotNull())
    return latest_per_key(
        cust, ["customer_id"], VERSION_ORDER, ["status", "name", "title", "phone", "load_date", "updated_at"]
    )


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of customer versions (slowly changing dimension, type 2).

    Of several rows with one ``updated_at``, the last in version order holds
    from that moment on; the others were never in force and are left out.
    """
    values = ["status", "name", "title", "phone"]
    return version_intervals(
        latest_per_key(_keyed_versions(spark, data_dir), ["customer_id", "updated_at"], VERSION_ORDER[1:], values),
        keys=["customer_id"],
        order=["updated_at"],
        compare=values,
        start="updated_at",
    )


def customer_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions as the published history held them at any time, for audits.

    A row becomes known when its file arrives. Versions that arrive late
    split, join or replace the intervals published before them, which stay on
    record with the period in which they were believed. Rows of files that
    the manifest does not list are left out.
    """
    arrivals = read_table(spark, data_dir, "feed_files").groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return history_as_known(
        _customers(spark, data_dir).join(arrivals, "file_name"),
        key="customer_id",
        moment="updated_at",
        known_at="arrived_at",
        order=["file_name"],
        compare=["status", "name", "title", "phone"],
    )


# Reference SQL (DuckDB dialect) stating the results of the reports above.
DISTINCT_CUSTOMER_IDS_SQL = "SELECT DISTINCT customer_id FROM cust_customer"

SHARED_PHONE_CUSTOMERS_SQL = """
SELECT phone_digits, count(DISTINCT customer_id)::BIGINT AS customers FROM (
  SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits FROM cust_customer
  WHERE customer_id IS NOT NULL AND phone IS NOT NULL)
WHERE length(phone_digits) >= 8 GROUP BY phone_digits HAVING count(DISTINCT customer_id) >= 2
"""

LATEST_CUSTOMER_SNAPSHOT_SQL = """
SELECT customer_id, status, name, title, phone, load_date, updated_at FROM cust_customer
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
  file_name DESC NULLS LAST, status DESC NULLS LAST, name DESC NULLS LAST, title DESC NULLS LAST,
  phone DESC NULLS LAST, load_date DESC NULLS LAST) = 1
"""


def with_version_in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, order: list[str], carry: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the version of ``key`` that was in force at time ``at``.

    ``versions`` has ``key``, ``at`` and the columns of ``order``, of which the
    greatest wins where versions start at the same time (null lowest).
    ``carry`` maps its columns to output names. Each row meets one validity
    interval at most, so it stays one row; without a version its new columns
    are null. A key with very many rows can be split between tasks.
    """
    latest = versions.filter(F.col(key).isNotNull()).groupBy(key, at).agg(F.max(F.struct(*order)).alias("_v"))
    following = Window.partitionBy(key).orderBy(at)
    spans = latest.select(
        F.col(key).alias("_key"),
        F.col(at).alias("_from"),
        F.lead(at).over(following).alias("_to"),
        *[(F.col(at) if c == at else F.col(f"_v.{c}")).alias(name) for c, name in carry.items()],
    )
    in_force = (F.col(key) == F.col("_key")) & (F.col(at) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    return rows.join(spans, in_force, "left").drop("_key", "_from", "_to")


def address_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address change with the customer's name and status at that moment."""
    changes = read_table(spark, data_dir, "cust_address").distinct().select("source_ref", "customer_id", "updated_at")
    return with_version_in_force(
        changes,
        read_table(spark, data_dir, "cust_customer"),
        key="customer_id",
        at="updated_at",
        order=["file_name", "status", "name", "title", "phone"],
        carry={"name": "customer_name", "status": "customer_status", "updated_at": "customer_since"},
    )
