"""Publishing and history jobs on small made-up rows with the expected rows written out."""

from datetime import datetime

import pytest
from quayside.plans import merchants_publish
from quayside.plans.customers import with_version_in_force
from quayside.plans.similar_names import one_character_apart

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
FEED = "file_name string, line_no int, RetailerID string, RetailerName string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(day):
    return datetime(2025, 1, day)


def test_names_one_character_apart(spark):
    names = spark.createDataFrame([(n,) for n in ("cafe", "café", "caf", "acfe", "cafes", "xcafes", "tea", "a", "b")], "name string")
    expected = [("a", "b"), ("caf", "cafe"), ("caf", "café"), ("cafe", "cafes"), ("cafe", "café"), ("cafes", "xcafes")]
    assert rows(one_character_apart(names)) == sorted(expected, key=repr)


def test_version_in_force(spark):
    changes = spark.createDataFrame([(1, at(1)), (1, at(3)), (1, at(9)), (2, at(9)), (None, at(9))], "k long, t timestamp_ntz")
    versions = spark.createDataFrame([(1, at(2), "a"), (1, at(3), None), (1, at(3), "b"), (1, at(9), "c"), (1, at(9), "c")], "k long, t timestamp_ntz, v string")
    found = with_version_in_force(changes, versions, "k", "t", ["v"], {"v": "name", "t": "since"})
    expected = [(1, at(1), None, None), (1, at(3), "b", at(3)), (1, at(9), "c", at(9)), (2, at(9), None, None), (None, at(9), None, None)]
    assert rows(found) == sorted(expected, key=repr)


def test_upsert_quarantines_and_can_be_repeated(spark, odd_dir):
    catalog = merchants_publish.run_catalog(spark, "upsert-test")
    first = rows(merchants_publish.upsert_merchant_details(spark, odd_dir, catalog))
    bad = spark.table(catalog.name(merchants_publish.MERCHANT_QUARANTINE))
    n_bad = bad.count()
    assert rows(merchants_publish.upsert_merchant_details(spark, odd_dir, catalog)) == first
    assert spark.table(catalog.name(merchants_publish.MERCHANT_QUARANTINE)).count() == n_bad > 0
