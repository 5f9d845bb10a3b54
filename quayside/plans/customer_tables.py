"""Typed customer tables: loads with quarantine, identity ids, views, layout and versions.

The customer product publishes ``cust.customer`` (one row per customer id),
``cust.address`` (addresses with identity ``address_id``, referring to
customers) and the member address table ``test`` of the default namespace
``myschema``. Width, key and foreign-key rules are checked as DataFrame jobs
before anything is written; rows that fail go to a quarantine table with a
reason code.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quayside.functions import width_length
from quayside.operators.evolution import TableVersion, describe_catalog, evolve_tables
from quayside.operators.grid_layout import cluster_by_either
from quayside.operators.identity import assign_identity
from quayside.operators.skew import split_join
from quayside.operators.tables import (
    Catalog,
    cluster_by_key,
    create_table,
    create_view,
    drop_column,
    export_partitioned,
    finish_swap,
    merge_by_key,
    replace_stored_view,
    replace_table_contents,
    table_append,
)
from quayside.operators.versions import latest_with_conflicts
from quayside.plans.addresses import ADDRESS_WIDTHS
from quayside.plans.customers import CUSTOMER_WIDTHS
from quayside.plans.merchants_publish import run_catalog
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder, staged

log = logging.getLogger(__name__)

CUSTOMER_TABLE = "cust.customer"
ADDRESS_TABLE = "cust.address"
MEMBER_TABLE = "myschema.test"

CUSTOMER_SCHEMA = {
    "customer_id": "bigint",
    "status": "string",
    "name": "string",
    "title": "string",
    "phone": "string",
    "load_date": "date",
}
ADDRESS_COLUMNS = ["addresstype", "customer_id", "status", "address1", "address2", "address3", "city", "state", "country", "zipcode"]
ADDRESS_SCHEMA = {"address_id": "bigint", **{c: ("bigint" if c == "customer_id" else "string") for c in ADDRESS_COLUMNS}}
MEMBER_COLUMNS = ["address_id", "addresstype", "member_id", "status", "address1", "address2", "address3", "city", "state", "country", "zipcode", "load_date"]
MEMBER_SCHEMA = {c: ("bigint" if c in ("address_id", "member_id") else "date" if c == "load_date" else "string") for c in MEMBER_COLUMNS}
QUARANTINE_SCHEMA = {"customer_id": "bigint", "updated_at": "timestamp_ntz", "file_name": "string", "reason": "string"}

# Extracts up to this time form the first batch of a two-batch load.
BATCH_SPLIT = "2025-10-01 00:00:00"


def _reasons(widths: Mapping[str, int], key: str | None) -> F.Column:
    """Array of rule codes a row fails: ``null_key`` and ``too_long_<column>``."""
    codes = [F.when(F.col(key).isNull(), F.lit("null_key"))] if key else []
    codes += [F.when(width_length(c) > w, F.lit(f"too_long_{c}")) for c, w in widths.items()]
    return F.filter(F.array(*codes), lambda x: x.isNotNull())


def customer_load(cust: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the customer extract into rows to load and rejected rows with reasons.

    Copies count once. Rows failing the key or a width are rejected; among
    the rest, each id keeps its latest row, and an id whose latest time is
    shared by different rows is a key conflict: all those rows are rejected
    and the id is not loaded. Older versions are superseded, not rejected
    (``superseded_rows`` finds them).
    """
    rows = cust.distinct().withColumn("_why", _reasons(CUSTOMER_WIDTHS, "customer_id"))
    eligible = rows.filter(F.size("_why") == 0).drop("_why")
    others = ["status", "name", "title", "phone", "load_date", "file_name"]
    latest = latest_with_conflicts(eligible, ["customer_id"], "updated_at", others)
    accepted = latest.filter(~F.col("conflict")).select(*CUSTOMER_SCHEMA)
    conflicted = latest.filter(F.col("conflict")).select("customer_id", "updated_at")
    conflict_rows = eligible.join(conflicted, ["customer_id", "updated_at"], "left_semi").select(
        "customer_id", "updated_at", "file_name", F.lit("key_conflict").alias("reason")
    )
    failed = rows.select("customer_id", "updated_at", "file_name", F.explode("_why").alias("reason"))
    return accepted, failed.unionByName(conflict_rows)


def superseded_rows(cust: DataFrame) -> DataFrame:
    """Eligible rows older than the latest eligible row of their customer, as quarantine rows."""
    eligible = cust.distinct().filter(F.size(_reasons(CUSTOMER_WIDTHS, "customer_id")) == 0)
    latest = staged(eligible.groupBy("customer_id").agg(F.max("updated_at").alias("_latest")), "latest-times")
    older = eligible.join(latest, "customer_id").filter(F.col("updated_at") < F.col("_latest"))
    return older.select("customer_id", "updated_at", "file_name", F.lit("superseded").alias("reason"))


def load_customers(catalog: Catalog, cust: DataFrame) -> None:
    """Create ``cust.customer`` if absent and merge the extract into it by customer id.

    Every row of the extract that is not loaded is in
    ``cust.customer_quarantine`` with its reason. Rows that an earlier load of
    the same files left there are replaced, so loading again changes nothing.
    """
    accepted, rejects = customer_load(cust)
    create_table(catalog, CUSTOMER_TABLE, CUSTOMER_SCHEMA)
    create_table(catalog, "cust.customer_quarantine", QUARANTINE_SCHEMA)
    earlier = catalog.spark.table(catalog.name("cust.customer_quarantine")).join(cust.select("file_name").distinct(), "file_name", "left_anti")
    kept_out = rejects.unionByName(superseded_rows(cust)).unionByName(earlier)
    replace_table_contents(catalog, "cust.customer_quarantine", kept_out)
    merge_by_key(catalog, CUSTOMER_TABLE, accepted, ["customer_id"])


def load_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer extract into typed ``cust.customer``; loading again changes nothing."""
    catalog = run_catalog(spark, "customer-table")
    cust = read_table(spark, data_dir, "cust_customer")
    load_customers(catalog, cust)
    return spark.table(catalog.name(CUSTOMER_TABLE))


def quarantine_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer extract row the typed load rejects, one row per failed rule."""
    return customer_load(read_table(spark, data_dir, "cust_customer"))[1]


def export_published_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded customer table to Parquet partitioned by load date, then read it back."""
    accepted, _ = customer_load(read_table(spark, data_dir, "cust_customer"))
    folder = f"{new_run_folder(spark, 'customer-export')}/customers"
    written = export_partitioned(accepted, folder, ["load_date"])
    return spark.read.parquet(written).select(*CUSTOMER_SCHEMA)


def append_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``cust.customer`` if absent and append the extract in two batches by time."""
    catalog = run_catalog(spark, "customer-batches")
    cust = read_table(spark, data_dir, "cust_customer")
    early = F.col("updated_at") < F.lit(BATCH_SPLIT).cast("timestamp_ntz")
    for batch in (cust.filter(early), cust.filter(~early)):
        create_table(catalog, CUSTOMER_TABLE, CUSTOMER_SCHEMA)
        table_append(catalog, CUSTOMER_TABLE, batch)
    return spark.table(catalog.name(CUSTOMER_TABLE))


def address_load(addr: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct address rows into rows to load and rejects (widths, foreign key).

    A non-null customer id must have a customer row; null passes.
    """
    parents = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = split_join(addr.distinct(), parents, "customer_id", "left")
    fk = F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_customer"))
    why = F.concat(_reasons(ADDRESS_WIDTHS, None), F.filter(F.array(fk), lambda x: x.isNotNull()))
    rows = rows.withColumn("_why", why).drop("_known")
    return rows.filter(F.size("_why") == 0).drop("_why"), rows.filter(F.size("_why") > 0)


def load_addresses(catalog: Catalog, addr: DataFrame, customers: DataFrame, replace: bool = False) -> None:
    """Create ``cust.address`` if absent and append passing rows with new identity ids.

    With ``replace`` the rows take the place of the table's earlier ones, so a
    first load that stopped half-way can run again.
    """
    accepted, rejects = address_load(addr, customers)
    create_table(catalog, ADDRESS_TABLE, ADDRESS_SCHEMA)
    create_table(catalog, "cust.address_quarantine", {"source_ref": "string", "customer_id": "bigint", "reason": "string"})
    write = replace_table_contents if replace else table_append
    write(catalog, "cust.address_quarantine", rejects.select("source_ref", "customer_id", F.explode("_why").alias("reason")))
    top = 0 if replace else catalog.spark.table(catalog.name(ADDRESS_TABLE)).agg(F.max("address_id")).first()[0] or 0
    numbered = assign_identity(accepted, ["extracted_at", "source_ref", "updated_at"], "address_id", start_after=top)
    write(catalog, ADDRESS_TABLE, numbered)


def load_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address extract into ``cust.address`` with identity ids and the customer foreign key."""
    catalog = run_catalog(spark, "address-table")
    load_addresses(catalog, read_table(spark, data_dir, "cust_address"), read_table(spark, data_dir, "cust_customer"))
    return spark.table(catalog.name(ADDRESS_TABLE))


MEMBER_QUARANTINE_SCHEMA = {"address_id": "bigint", "file_name": "string", "reason": "string"}


def member_load(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split member addresses into rows to load and rejects.

    A row loads when its supplied key is present, its widths hold and no
    other distinct row carries the same key with different content; every
    row of a key seen with differing content is rejected. One aggregation
    compares the least and greatest content per key.
    """
    content = [c for c in MEMBER_COLUMNS if c != "address_id"]
    rows = members.distinct()
    body = F.struct(*[F.col(c) for c in content])
    per_key = rows.groupBy("address_id").agg(F.min(body).alias("_lo"), F.max(body).alias("_hi")).select(
        "address_id", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict")
    )
    checked = rows.join(per_key.filter("_conflict"), "address_id", "left").withColumn(
        "_why",
        F.concat(
            _reasons(ADDRESS_WIDTHS, "address_id"),
            F.filter(F.array(F.when(F.col("_conflict"), F.lit("key_conflict"))), lambda x: x.isNotNull()),
        ),
    )
    accepted = checked.filter(F.size("_why") == 0).select(*MEMBER_COLUMNS).distinct()
    return accepted, checked.filter(F.size("_why") > 0)


def load_member_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member address extract into ``myschema.test`` keyed by the sender's address id."""
    catalog = run_catalog(spark, "member-table")
    accepted, rejects = member_load(read_table(spark, data_dir, "member_address"))
    create_table(catalog, MEMBER_TABLE, MEMBER_SCHEMA)
    create_table(catalog, "myschema.test_quarantine", MEMBER_QUARANTINE_SCHEMA)
    table_append(catalog, "myschema.test_quarantine", rejects.select("address_id", "file_name", F.explode("_why").alias("reason")))
    merge_by_key(catalog, MEMBER_TABLE, accepted, ["address_id"])
    return spark.table(catalog.name(MEMBER_TABLE))


def assign_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity ids for distinct address rows over two loads split by extraction time.

    The second load continues after the highest id the first one wrote.
    """
    catalog = run_catalog(spark, "address-ids")
    addr = read_table(spark, data_dir, "cust_address").distinct()
    schema = {"address_id": "bigint", **{f.name: f.dataType.simpleString() for f in addr.schema.fields}}
    create_table(catalog, "cust.address_ids", schema)
    early = F.col("extracted_at") < F.lit(BATCH_SPLIT).cast("timestamp_ntz")
    for batch in (addr.filter(early), addr.filter(~early)):
        top = spark.table(catalog.name("cust.address_ids")).agg(F.max("address_id")).first()[0] or 0
        numbered = assign_identity(batch, ["extracted_at", "source_ref", "updated_at"], "address_id", start_after=top)
        table_append(catalog, "cust.address_ids", numbered)
    return spark.table(catalog.name("cust.address_ids")).select("address_id", "source_ref", "updated_at", "extracted_at")


def _address_copy(spark: SparkSession, data_dir: str, catalog: Catalog, drop: tuple[str, ...] = ()) -> str:
    """Table ``cust.address`` holding every extract row (minus ``drop`` columns), as it stands."""
    addr = read_table(spark, data_dir, "cust_address").drop(*drop)
    phys = create_table(catalog, ADDRESS_TABLE, addr.schema)
    table_append(catalog, ADDRESS_TABLE, addr)
    return phys


def address_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored view of all address columns; a column added later does not appear in it."""
    catalog = run_catalog(spark, "address-view")
    phys = _address_copy(spark, data_dir, catalog)
    create_view(catalog, "cust.test_view_customer_address", ADDRESS_TABLE)
    spark.sql(f"ALTER TABLE {phys} ADD COLUMNS (note string)")
    return spark.table(catalog.name("cust.test_view_customer_address"))


def redefine_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the customer view and define it again over the address table."""
    catalog = run_catalog(spark, "customer-view")
    create_table(catalog, CUSTOMER_TABLE, CUSTOMER_SCHEMA)
    table_append(catalog, CUSTOMER_TABLE, read_table(spark, data_dir, "cust_customer"))
    _address_copy(spark, data_dir, catalog, drop=("zipcode",))
    create_view(catalog, "cust.test_view_customer", CUSTOMER_TABLE, ["customer_id"], distinct=True)
    replace_stored_view(catalog, "cust.test_view_customer", ADDRESS_TABLE)
    return spark.table(catalog.name("cust.test_view_customer"))


def drop_address_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``zipcode`` from the populated address table with cascade; every row stays.

    Without cascade the drop is refused while a view reads the column, and
    dropping a column that does not exist is an error.
    """
    catalog = run_catalog(spark, "drop-zipcode")
    phys = _address_copy(spark, data_dir, catalog)
    create_view(catalog, "cust.address_all", ADDRESS_TABLE)
    create_view(catalog, "cust.address_city", ADDRESS_TABLE, ["source_ref", "city"])
    for attempt in ({"column": "zipcode", "cascade": False}, {"column": "zip_code", "cascade": True}):
        try:
            drop_column(catalog, ADDRESS_TABLE, **attempt)
        except ValueError as refused:
            log.info("drop refused as expected: %s", refused)
        else:
            raise RuntimeError(f"drop should have been refused: {attempt}")
    dropped = drop_column(catalog, ADDRESS_TABLE, "zipcode", cascade=True)
    log.info("views dropped with zipcode: %s", dropped)
    spark.table(catalog.name("cust.address_city")).limit(1).collect()
    return spark.table(phys)


# Customer id held by the bulk customer that owns many addresses.
BULK_CUSTOMER_ID = 20000000008


def cluster_addresses_by_customer(spark: SparkSession, data_dir: str, customer_id: int = BULK_CUSTOMER_ID) -> DataFrame:
    """Rewrite addresses laid out by (customer_id, source_ref), then look up one customer.

    The lookup filter is pushed to the Parquet scan, which skips files and
    row groups whose customer_id range cannot hold the id.
    """
    folder = f"{new_run_folder(spark, 'address-cluster')}/address"
    cluster_by_key(read_table(spark, data_dir, "cust_address"), folder, ["customer_id", "source_ref"])
    found = spark.read.parquet(folder).filter(F.col("customer_id") == F.lit(customer_id))
    return found.select("source_ref", "address1", "city", "extracted_at")


def cluster_addresses_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite addresses as 64 files for lookups by customer or by time of change; return which file holds each row."""
    folder = f"{new_run_folder(spark, 'address-grid')}/address"
    rows = read_table(spark, data_dir, "cust_address")
    cluster_by_either(rows, folder, "customer_id", "updated_at")
    written = StructType([*rows.schema.fields, StructField("file_no", IntegerType())])
    return spark.read.schema(written).parquet(folder).select("source_ref", "customer_id", "updated_at", "file_no")


def customer_schema_versions(spark: SparkSession, data_dir: str) -> list[TableVersion]:
    """The numbered versions of the customer product's tables and views."""
    cust = read_table(spark, data_dir, "cust_customer")
    addr = read_table(spark, data_dir, "cust_address")
    members = read_table(spark, data_dir, "member_address")

    def v100(cat: Catalog, params: Mapping[str, str]) -> None:
        cat.ensure_namespace("cust")

    def v101(cat: Catalog, params: Mapping[str, str]) -> None:
        load_customers(cat, cust)
        load_addresses(cat, addr, cust, replace=True)

    # Each version can run again after stopping at any point.
    def v102(cat: Catalog, params: Mapping[str, str]) -> None:
        for view in ("cust.test_view_customer_address", "cust.test_view_customer"):
            spark.sql(f"DROP VIEW IF EXISTS {cat.name(view)}")
        create_view(cat, "cust.test_view_customer_address", ADDRESS_TABLE)
        create_view(cat, "cust.test_view_customer", CUSTOMER_TABLE, ["customer_id"], distinct=True)

    def v104(cat: Catalog, params: Mapping[str, str]) -> None:
        spark.sql(f"DROP VIEW IF EXISTS {cat.name('cust.test_view_customer')}")
        finish_swap(cat, ADDRESS_TABLE)
        if "zipcode" in spark.table(cat.name(ADDRESS_TABLE)).columns:
            drop_column(cat, ADDRESS_TABLE, "zipcode", cascade=True)
        create_view(cat, "cust.test_view_customer", ADDRESS_TABLE)
        member_table = f"{params['default_namespace']}.test"
        accepted, rejects = member_load(members)
        create_table(cat, member_table, MEMBER_SCHEMA)
        replace_table_contents(cat, member_table, accepted)
        create_table(cat, f"{member_table}_quarantine", MEMBER_QUARANTINE_SCHEMA)
        reasons = rejects.select("address_id", "file_name", F.explode("_why").alias("reason"))
        replace_table_contents(cat, f"{member_table}_quarantine", reasons)

    def v105(cat: Catalog, params: Mapping[str, str]) -> None:
        table = f"{params['customer_schema']}.address"
        current = spark.table(cat.name(table))
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        laid_out = current.repartitionByRange(n, "customer_id", "address_id").sortWithinPartitions("customer_id", "address_id")
        replace_table_contents(cat, table, laid_out)

    return [
        TableVersion(100, "create schema", v100),
        TableVersion(101, "create table customer", v101),
        TableVersion(102, "create view customer", v102),
        TableVersion(104, "alter table customer drop column", v104, ("default_namespace",)),
        TableVersion(105, "create index customer", v105, ("customer_schema",)),
    ]


def migrate_customer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the populated customer tables and views to version 105; list the final catalog."""
    catalog = run_catalog(spark, "customer-schema")
    params = {"customer_schema": "cust", "default_namespace": "myschema"}
    versions = customer_schema_versions(spark, data_dir)
    catalog.ensure_namespace("myschema")
    evolve_tables(catalog, versions, params, "myschema")
    listing = describe_catalog(
        catalog, ["cust", "myschema"],
        skip=["myschema.schema_version_history", "myschema.test_quarantine", "cust.customer_quarantine", "cust.address_quarantine"],
    )
    return spark.createDataFrame(listing, "object string, kind string, column_name string, position int")
