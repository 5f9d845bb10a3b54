"""Jobs and operators on small made-up rows with the expected rows written out."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import width_length
from quayside.operators.contracts import conform_types
from quayside.operators.graph import linked_components
from quayside.operators.tables import create_table, export_partitioned, merge_by_key, table_append
from quayside.plans import customer_tables
from quayside.plans.merchants_publish import run_catalog
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_long_chains_are_one_component(spark):
    chain = [(k, f"a{k + d}") for k in range(1, 41) for d in (0, 1)]
    links = spark.createDataFrame([*chain, (90, "z"), (91, "z"), (95, None), (None, "a1")], "id long, a string")
    found = linked_components(links, "id", "a")
    assert rows(found) == sorted([(k, 1) for k in range(1, 41)] + [(90, 90), (91, 90), (95, 95)])


def test_width_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab  ",), ("ab   \n",), (" a",), (None,)], "t string")
    assert [r[0] for r in df.select(width_length("t")).collect()] == [2, 6, 2, None]


def test_lost_fractions_are_reported(spark):
    df = spark.createDataFrame([(1.5, "7"), (2.0, "x"), (None, None)], "n double, t string")
    good, bad = conform_types(df, {"n": "int", "t": "int"})
    assert [tuple(r) for r in good.collect()] == [(None, 7), (2, None), (None, None)]
    assert rows(bad.select("column_name", "value")) == [("n", "1.5"), ("t", "x")]


def test_merge_replaces_adds_and_keeps(spark):
    catalog = run_catalog(spark, "merge")
    create_table(catalog, "t.x", {"k": "bigint", "v": "string"})
    table_append(catalog, "t.x", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    updates = spark.createDataFrame([(None, 2), ("c", 3)], "v string, k int")
    for _ in range(2):
        merge_by_key(catalog, "t.x", updates, ["k"])
        assert [tuple(r) for r in spark.table(catalog.name("t.x")).orderBy("k").collect()] == [(1, "a"), (2, None), (3, "c")]


def test_a_second_export_replaces_the_first(spark):
    folder = new_run_folder(spark, "export-test")
    data = spark.createDataFrame([(1, "x"), (2, None)], "k long, p string")
    first = export_partitioned(data, folder, ["p"])
    second = export_partitioned(data.filter("k = 1"), folder, ["p"])
    assert rows(spark.read.parquet(second)) == [(1, "x")]
    assert spark.read.parquet(first).count() == 2


def test_loading_customers_twice_changes_nothing(spark, odd_dir):
    catalog, extract = run_catalog(spark, "twice"), read_table(spark, odd_dir, "cust_customer")
    customer_tables.load_customers(catalog, extract)
    table = catalog.name(customer_tables.CUSTOMER_TABLE)
    first = {tuple(r) for r in spark.table(table).collect()}
    customer_tables.load_customers(catalog, extract)
    again = spark.table(table).collect()
    assert {tuple(r) for r in again} == first and len(again) == len(first)
    # Every distinct row is either loaded or kept out, and counted once however often the extract is loaded.
    kept_out = spark.table(catalog.name("cust.customer_quarantine"))
    reasons = {r["reason"] for r in kept_out.select("reason").distinct().collect()}
    assert {"null_key", "superseded"} <= reasons
    assert kept_out.select("customer_id", "updated_at", "file_name").count() == len(
        customer_tables.customer_load(extract)[1].unionByName(customer_tables.superseded_rows(extract)).collect()
    )


def test_a_stopped_version_can_run_again(spark, small_dir):
    catalog = run_catalog(spark, "resume")
    params = {"customer_schema": "cust", "default_namespace": "myschema"}
    for version in customer_tables.customer_schema_versions(spark, small_dir):
        for _ in range(2 if version.number in (101, 102, 104) else 1):
            version.apply(catalog, params)
    addresses = spark.table(catalog.name("cust.address"))
    assert addresses.count() == addresses.select("address_id").distinct().count() == addresses.agg(F.max("address_id")).first()[0]
    members = spark.table(catalog.name("myschema.test"))
    assert members.count() == members.select("address_id").distinct().count() > 0
    assert spark.table(catalog.name("myschema.test_quarantine")).count() > 0
    assert "zipcode" not in spark.table(catalog.name("cust.address")).columns
