"""The customer product's schema in several environments, each continued from its own history.

The versions here change the structure of tables that an environment already
fills: tables created now are empty, and every row of the others stays.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.evolution import TableVersion, applied_versions, evolve_tables, is_blocked
from quayside.operators.tables import Catalog, create_table, create_view, drop_column, finish_swap, replace_stored_view, replace_table_contents
from quayside.plans.customer_tables import ADDRESS_SCHEMA, ADDRESS_TABLE, CUSTOMER_SCHEMA, CUSTOMER_TABLE, MEMBER_SCHEMA, MEMBER_TABLE

log = logging.getLogger(__name__)

HISTORY_NAMESPACE = "myschema"
HISTORY_TABLE = f"{HISTORY_NAMESPACE}.schema_version_history"


def _create_tables(catalog: Catalog, params: Mapping[str, str]) -> None:
    create_table(catalog, CUSTOMER_TABLE, CUSTOMER_SCHEMA)
    create_table(catalog, ADDRESS_TABLE, ADDRESS_SCHEMA)


def _create_views(catalog: Catalog, params: Mapping[str, str]) -> None:
    catalog.spark.sql(f"DROP VIEW IF EXISTS {catalog.name('cust.test_view_customer_address')}")
    create_view(catalog, "cust.test_view_customer_address", ADDRESS_TABLE)
    replace_stored_view(catalog, "cust.test_view_customer", CUSTOMER_TABLE, ["customer_id"], distinct=True)


def _drop_zipcode(catalog: Catalog, params: Mapping[str, str]) -> None:
    finish_swap(catalog, ADDRESS_TABLE)
    if "zipcode" in catalog.spark.table(catalog.name(ADDRESS_TABLE)).columns:
        drop_column(catalog, ADDRESS_TABLE, "zipcode", cascade=True)
    replace_stored_view(catalog, "cust.test_view_customer", ADDRESS_TABLE)
    create_table(catalog, MEMBER_TABLE, MEMBER_SCHEMA)


def _cluster_addresses(catalog: Catalog, params: Mapping[str, str]) -> None:
    order = ["customer_id", "address_id"]
    rows = catalog.spark.table(catalog.name(ADDRESS_TABLE))
    replace_table_contents(catalog, ADDRESS_TABLE, rows.repartitionByRange(*order).sortWithinPartitions(*order))


#: Each can run again after it stopped at any point.
STRUCTURE_VERSIONS = [
    TableVersion(100, "create schema", lambda catalog, params: catalog.ensure_namespace("cust")),
    TableVersion(101, "create table customer", _create_tables),
    TableVersion(102, "create view customer", _create_views),
    TableVersion(104, "alter table customer drop column", _drop_zipcode),
    TableVersion(105, "create index customer", _cluster_addresses),
]


def migrate_environments(spark: SparkSession, catalogs: Mapping[str, Catalog]) -> DataFrame:
    """Bring every environment to the latest version and report where each one stands.

    ``catalogs`` maps an environment's name to its catalog, whose
    ``myschema.schema_version_history`` records what was applied there.
    Versions without a success in it are applied in order and recorded. An
    environment that skipped a version lower than one it has is ``blocked`` and
    stays as it is, since its tables may no longer suit that version.

    Output, one row per environment: ``environment``, ``outcome`` (blocked,
    current or migrated), ``applied`` (versions applied now), ``address_columns``,
    ``customer_rows`` and ``address_rows``; null for tables that do not exist.
    """
    report = []
    for name, catalog in sorted(catalogs.items()):
        applied: list[int] = []
        blocked = is_blocked(STRUCTURE_VERSIONS, applied_versions(catalog, HISTORY_TABLE))
        if not blocked:
            applied = evolve_tables(catalog, STRUCTURE_VERSIONS, {}, HISTORY_NAMESPACE)
        outcome = "blocked" if blocked else "migrated" if applied else "current"
        log.info("environment %s is %s", name, outcome)
        tables = [spark.table(catalog.name(t)) if catalog.exists(t) else None for t in (ADDRESS_TABLE, CUSTOMER_TABLE)]
        addresses, customers = tables
        sizes = [None if t is None else t.count() for t in (customers, addresses)]
        report.append((name, outcome, [str(v) for v in applied], None if addresses is None else addresses.columns, *sizes))
    schema = "environment string, outcome string, applied array<string>, address_columns array<string>, customer_rows bigint, address_rows bigint"
    return spark.createDataFrame(report, schema)
