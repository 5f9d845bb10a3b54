"""Reports compared with their reference SQL run by DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from quayside.plans import addresses, customers, merchant_feed, operations, schema_history
from quayside.sources.tables import RAW_TABLES

CASES = [
    (merchant_feed.feed_load_quality, merchant_feed.FEED_LOAD_QUALITY_SQL),
    (merchant_feed.conform_merchant_ids, merchant_feed.CONFORM_MERCHANT_IDS_SQL),
    (merchant_feed.duplicate_feed_lines, merchant_feed.DUPLICATE_FEED_LINES_SQL),
    (merchant_feed.reconcile_merchants, merchant_feed.RECONCILE_MERCHANTS_SQL),
    (addresses.late_address_rows, addresses.LATE_ADDRESS_ROWS_SQL),
    (addresses.monthly_address_changes, addresses.MONTHLY_ADDRESS_CHANGES_SQL),
    (addresses.check_address_lengths, addresses.CHECK_ADDRESS_LENGTHS_SQL),
    (addresses.customers_without_address, addresses.CUSTOMERS_WITHOUT_ADDRESS_SQL),
    (addresses.top_customers_by_addresses, addresses.TOP_CUSTOMERS_BY_ADDRESSES_SQL),
    (addresses.check_address_customer_fk, addresses.CHECK_ADDRESS_CUSTOMER_FK_SQL),
    (addresses.scan_addresses_parquet, addresses.SCAN_ADDRESSES_PARQUET_SQL),
    (addresses.check_member_address_keys, addresses.CHECK_MEMBER_ADDRESS_KEYS_SQL),
    (addresses.latest_address_per_ref, addresses.LATEST_ADDRESS_PER_REF_SQL),
    (customers.distinct_customer_ids, customers.DISTINCT_CUSTOMER_IDS_SQL),
    (customers.shared_phone_customers, customers.SHARED_PHONE_CUSTOMERS_SQL),
    (customers.latest_customer_snapshot, customers.LATEST_CUSTOMER_SNAPSHOT_SQL),
    (operations.reprocessed_files, operations.REPROCESSED_FILES_SQL),
    (operations.daily_file_arrivals, operations.DAILY_FILE_ARRIVALS_SQL),
    (operations.ingest_run_summary, operations.INGEST_RUN_SUMMARY_SQL),
    (operations.unprocessed_files, operations.UNPROCESSED_FILES_SQL),
    (operations.count_rows_per_table, operations.COUNT_ROWS_PER_TABLE_SQL),
    (schema_history.schema_checksum_drift, schema_history.SCHEMA_CHECKSUM_DRIFT_SQL),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, query, sql):
    path = os.path.join(data_root, folder)
    got = _rows(query(spark, path).collect())
    want = _rows(_duck(path, sql))
    assert got == want
