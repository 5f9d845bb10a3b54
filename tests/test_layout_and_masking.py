"""The grid layout and masked copies keep what they promise."""

from collections import Counter

import pytest

from quayside.operators.grid_layout import cluster_by_either
from quayside.operators.masking import mask_id
from quayside.plans.customer_tables import cluster_addresses_two_ways
from quayside.plans.masked_customers import publish_masked
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder

SECRET = b"made up for this test"


def _share_of_files(rows, column):
    """Share of the files that may hold a value, averaged over all values."""
    values = {r[column] for r in rows} - {None}
    spans = {}
    for r in rows:
        if r[column] is not None:
            low, high = spans.get(r["file_no"], (r[column], r[column]))
            spans[r["file_no"]] = min(low, r[column]), max(high, r[column])
    files = len({r["file_no"] for r in rows})
    return sum(low <= v <= high for v in values for low, high in spans.values()) / len(values) / files


def test_lookups_on_either_column_skip_most_files(spark, odd_dir):
    rows = cluster_addresses_two_ways(spark, odd_dir).collect()
    columns = ("source_ref", "customer_id", "updated_at")
    assert Counter(tuple(r[c] for c in columns) for r in rows) == Counter(map(tuple, read_table(spark, odd_dir, "cust_address").select(*columns).collect()))
    sizes = Counter(r["file_no"] for r in rows)
    assert set(sizes) == set(range(1, 65)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert _share_of_files(rows, "customer_id") < 0.25 and _share_of_files(rows, "updated_at") < 0.25


def test_layout_with_a_frequent_value_and_few_rows(spark):
    for n, files in ((600, 16), (3, 3), (0, 0)):
        folder = f"{new_run_folder(spark, 'test')}/grid"
        table = spark.range(n).selectExpr("IF(id % 2 = 0, 7, id) AS a", "id AS b")
        cluster_by_either(table, folder, "a", "b", side=4)
        if n:
            written = spark.read.parquet(folder)
            sizes = [r["count"] for r in written.groupBy("file_no").count().collect()]
            assert len(sizes) == files and sum(sizes) == n and max(sizes) - min(sizes) <= 1
            assert len(written.inputFiles()) == files


def test_masked_copies_keep_joins_and_counts(spark, odd_dir):
    customers, addresses = read_table(spark, odd_dir, "cust_customer"), read_table(spark, odd_dir, "cust_address")
    folder = new_run_folder(spark, "test")
    found = publish_masked(customers, addresses, SECRET, folder)
    assert "made up" not in found._jdf.queryExecution().toString()

    same = ("status", "title", "load_date", "updated_at", "file_name")
    rows, originals = found.collect(), customers.collect()
    assert Counter(tuple(r[c] for c in same) for r in rows) == Counter(tuple(r[c] for c in same) for r in originals)
    for table, source, columns in (
        (rows, originals, ("customer_id", "name", "phone")),
        (spark.read.parquet(f"{folder}/address").collect(), addresses.collect(), ("customer_id", "source_ref", "address1", "address2", "address3")),
    ):
        for c in columns:
            before, after = Counter(r[c] for r in source), Counter(r[c] for r in table)
            assert before.pop(None, 0) == after.pop(None, 0)
            assert sorted(before.values()) == sorted(after.values()) and not before.keys() & after.keys()

    per_id = Counter(r["customer_id"] for r in addresses.collect())
    expected = Counter(per_id[r["customer_id"]] if r["customer_id"] is not None else 0 for r in originals)
    assert Counter(r["address_rows"] for r in rows) == expected


def test_masked_ids_depend_on_the_secret_only(spark):
    ids = spark.createDataFrame([(0,), (1,), (2**60 - 1,), (None,)], "id long")
    one, again, other = ([r[0] for r in ids.select(mask_id(s)("id")).collect()] for s in (SECRET, SECRET, b"another, also made up"))
    assert one == again and one[3] is None and not set(one[:3]) & set(other[:3])
    assert len(set(one)) == 4 and min(one[:3]) >= 2**60
    with pytest.raises(Exception, match="lies outside"):
        spark.range(-1, 0).select(mask_id(SECRET)("id")).collect()
